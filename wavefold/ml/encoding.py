"""Encode survey answers as feature vectors: index and one-hot encode categories, append numeric columns and scale.

The vectors match an MLlib pipeline of StringIndexer, OneHotEncoder, VectorAssembler and StandardScaler.
All four stages are fitted from a single aggregation, optionally over weighted cells, and applied as plain
column expressions. Models use each row's sparse entries; dense vectors are built only for display.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise, starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_insert,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    raise_error,
    struct,
    try_element_at,
    when,
)

from wavefold.cluster import create_local_df
from wavefold.functions.expressions import all_of, projection_barrier, constant, quoted
from wavefold.functions.numbers import finite
from wavefold.ml.features import Bucket, FeatureSet, FeatureSummary, summarize_features
from wavefold.operators.joins import join_lookup
from wavefold.operators.missing import MISSING_LABEL

INPUTS_COLUMN = "_inputs"

# Up to this many labels, ranks and indicators are inlined as plan literals. Higher cardinalities use a hash join.
MAX_TABULATED_LABELS = 64


class Feature(NamedTuple):
    """One element of the feature vector: a numeric column, or the indicator for a categorical ``label``.

    ``scale`` is the reciprocal of its sample standard deviation in the training data, or 0 if it was constant.
    """

    column: str
    label: str | None
    scale: float

    @property
    def name(self) -> str:
        """The feature name, for example 'age' or 'seniority=Senior'."""
        return self.column if self.label is None else f"{self.column}={self.label}"


@dataclass(frozen=True)
class Encoding:
    """A feature encoding fitted on ``n_rows`` training rows.

    Each category's ``labels`` are ranked by descending count, then by code point, with null treated as 'None'.
    ``features`` holds an indicator for every label except each category's last, followed by the numeric features.
    """

    labels: Mapping[str, Sequence[str]]
    features: Sequence[Feature]
    n_rows: int

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [feature.name for feature in self.features]

    @property
    def columns(self) -> list[str]:
        """The input columns: categorical first, then numeric."""
        return [
            *self.labels,
            *(feature.column for feature in self.features if feature.label is None),
        ]

    @property
    def blocks(self) -> dict[str, slice]:
        """The slice of the feature vector that each input column occupies."""
        widths = [
            max(len(self.labels[name]) - 1, 0) if name in self.labels else 1
            for name in self.columns
        ]
        return dict(
            zip(
                self.columns,
                starmap(slice, pairwise(accumulate(widths, initial=0))),
                strict=True,
            )
        )

    def with_ranks(self, df: DataFrame) -> DataFrame:
        """Join the rank lookup tables for high-cardinality categories. Required by the expressions below."""
        salt_columns = [quoted(name) for name in df.columns]
        for name in filter(self._has_dictionary, self.labels):
            # Labels are ranked by descending count, so each covers at most 1 / (rank + 1) of the rows.
            entries = (
                (label, rank, 1 / (rank + 1))
                for rank, label in enumerate(self.labels[name])
            )
            schema = f"_label string, {quoted(_rank_column(name))} int, _share double"
            keyed_df = df.withColumn("_label", coalesce(name, lit(MISSING_LABEL)))
            lookup_df = create_local_df(df.sparkSession, entries, schema)
            df = join_lookup(
                keyed_df, lookup_df, ["_label"], salt_columns, weight="_share"
            ).drop("_label", "_share")
        return df

    def known_rows(self, df: DataFrame) -> DataFrame:
        """Apply ``with_ranks`` and drop rows with labels unseen in training."""
        return self.with_ranks(df).filter(self.knows_labels())

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add ``INPUTS_COLUMN``, a compact array with each input column's label rank, numeric value or null."""
        values = (
            self.label_rank(name) if name in self.labels else finite(col(name))
            for name in self.columns
        )
        return self.with_ranks(df).select(
            *map(quoted, df.columns),
            projection_barrier(array(*values).alias(INPUTS_COLUMN)),
        )

    def knows_labels(self) -> Column:
        """Return whether all of a row's labels were seen in training."""
        return all_of(isnotnull(self.label_rank(name)) for name in self.labels)

    def label_rank(self, name: str) -> Column:
        """Return the zero-based rank of a row's label, or null for a label unseen in training."""
        if self._has_dictionary(name):
            return col(_rank_column(name))
        ranks = constant(
            {label: rank for rank, label in enumerate(self.labels[name])},
            "map<string,int>",
        )
        return try_element_at(ranks, coalesce(name, lit(MISSING_LABEL)))

    def vector(self, scaled: bool = False) -> Column:
        """Return a row's dense feature array, or null if it has an unseen label. Missing numeric values raise."""
        numeric_values = [
            _require_finite(name) * (scale if scaled else 1.0)
            for name, label, scale in self.features
            if label is None
        ]
        return concat(
            *(self.indicators(name, scaled) for name in self.labels),
            array(*numeric_values),
        )

    def sparse_terms(self) -> Column:
        """Return an unscaled ``sparse_entry`` per numeric feature and active indicator. Labels must be known."""
        terms = []
        for name, block in self.blocks.items():
            if name in self.labels:
                index = block.start + self.label_rank(name)
                terms.append(when(index < block.stop, sparse_entry(index, lit(1.0))))
            else:
                terms.append(sparse_entry(lit(block.start), _require_finite(name)))
        return array_compact(array(*terms))

    def indicators(self, name: str, scaled: bool = False) -> Column:
        """One-hot encode a categorical column. Its last label maps to all zeros, and an unseen label to null."""
        active_values = [
            feature.scale if scaled else 1.0
            for feature in self.features
            if feature.column == name
        ]
        index = self.label_rank(name)
        if not self._has_dictionary(name):
            ranks = range(len(self.labels[name]))
            vectors = [
                [
                    value * (position == rank)
                    for position, value in enumerate(active_values)
                ]
                for rank in ranks
            ]
            return get(constant(vectors, "array<array<double>>"), index)
        active_value = get(constant([*active_values, 0.0], "array<double>"), index)
        padded_vector = array_insert(
            array_repeat(lit(0.0), len(active_values)), index + 1, active_value
        )
        return F.slice(padded_vector, 1, len(active_values))

    def _has_dictionary(self, name: str) -> bool:
        return len(self.labels[name]) > MAX_TABULATED_LABELS


class EncodedRows(NamedTuple):
    """Rows with ``features`` and ``scaled_features``, their encoding, and the count skipped for unseen labels."""

    rows: DataFrame
    encoding: Encoding
    n_skipped: int


def learn_encoding(summary: FeatureSummary) -> Encoding:
    """Rank the labels and compute the scale factors, using only the training split."""
    n_rows = summary.n_training_rows
    labels = {}
    features = []
    for name, counts in summary.training_labels.items():
        labels[name] = sorted(sorted(counts), key=counts.get, reverse=True)
        features += [
            Feature(name, label, _indicator_scale(counts[label], n_rows))
            for label in labels[name][:-1]
        ]
    features += [
        Feature(name, None, _numeric_scale(buckets))
        for name, buckets in summary.buckets.items()
    ]
    return Encoding(labels, features, n_rows)


def encode_rows(df: DataFrame, features: FeatureSet) -> EncodedRows:
    """Fit an encoding on the training split and apply it to both splits, skipping rows with unseen labels."""
    summary = summarize_features(df, features)
    encoding = learn_encoding(summary)
    ranked_df = encoding.with_ranks(df)
    is_known = encoding.knows_labels()
    unseen_counts = [
        sum(
            n_rows
            for label, n_rows in counts.items()
            if label not in summary.training_labels[name]
        )
        for name, counts in summary.test_labels.items()
    ]
    # Recount only if several columns have unseen labels, since the sum could then count a row twice.
    n_skipped = (
        sum(unseen_counts)
        if sum(map(bool, unseen_counts)) <= 1
        else ranked_df.filter(~is_known).count()
    )
    vectors = {
        "features": encoding.vector(),
        "scaled_features": encoding.vector(scaled=True),
    }
    encoded_df = (
        ranked_df.filter(is_known)
        .withColumns(vectors)
        .drop(*map(_rank_column, features.categories))
    )
    return EncodedRows(encoded_df, encoding, n_skipped)


def sparse_entry(index: Column, value: Column) -> Column:
    """Build the struct for one entry of a sparse vector."""
    return struct(index.alias("place"), value.alias("value"))


def _rank_column(name: str) -> str:
    return f"_rank_{name}"


def _require_finite(name: str) -> Column:
    return coalesce(
        finite(col(name)),
        raise_error(f"The feature {name} has a missing value; impute it first."),
    )


def _indicator_scale(n_ones: int, n_rows: int) -> float:
    return math.sqrt(n_rows * (n_rows - 1) / (n_ones * (n_rows - n_ones)))


def _numeric_scale(buckets: Sequence[Bucket]) -> float:
    if not buckets or buckets[0].lowest == buckets[-1].highest:
        return 0.0
    n_rows = sum(bucket.n_rows for bucket in buckets)
    mean = math.fsum(bucket.n_rows * bucket.mean for bucket in buckets) / n_rows
    sum_of_squares = math.fsum(
        bucket.n_rows * (bucket.variance + (bucket.mean - mean) ** 2)
        for bucket in buckets
    )
    return math.sqrt((n_rows - 1) / sum_of_squares) if sum_of_squares > 0 else 0.0
