"""Feature column definitions and the summary statistics used to fit encodings and bins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wavefold.functions.moments import weighted_mean, weighted_variance
from wavefold.functions.numbers import log_bucket
from wavefold.ml.cells import (
    WEIGHT_COLUMN,
    count_cells,
    has_cell_weights,
    get_row_weight,
)
from wavefold.operators.missing import fill_categories
from wavefold.operators.profile import unpivot_labels_and_numbers
from wavefold.operators.split import SPLIT, TEST, TRAIN

# Numeric values are summarized in buckets 0.4% wide, so integers up to 255 each get their own bucket.
BUCKET_STEPS = 256


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns. ``continuous`` indicates that a numeric column has high cardinality."""

    categories: tuple[str, ...]
    numbers: tuple[str, ...]
    continuous: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        """All feature columns, in vector order."""
        return (*self.categories, *self.numbers)

    def refuse_labels(self, *labels: str) -> None:
        """Raise if a label column is also a feature, to prevent target leakage."""
        leaked = [label for label in labels if label in self.columns]
        if leaked:
            raise ValueError(
                f"The label {leaked[0]!r} must not be one of the features."
            )


class Bucket(NamedTuple):
    """Statistics for one histogram bucket of a numeric column's training values."""

    lowest: float
    highest: float
    n_rows: float
    mean: float
    variance: float


@dataclass(frozen=True)
class FeatureSummary:
    """Label counts per split for categorical columns, and ascending training buckets for numeric columns."""

    training_labels: Mapping[str, Mapping[str, int]]
    test_labels: Mapping[str, Mapping[str, int]]
    buckets: Mapping[str, Sequence[Bucket]]
    n_training_rows: int


def summarize_features(df: DataFrame, features: FeatureSet) -> FeatureSummary:
    """Summarize rows or cells with a ``split`` column in one pass. Null labels are treated as 'None'.

    The summary is about the size of a model: it has one entry per label and per bucket, never per row.
    """
    if not has_cell_weights(df) and not features.continuous:
        df = count_cells(df, [SPLIT, *features.columns])
    weighted_df = fill_categories(
        df.withColumn(WEIGHT_COLUMN, get_row_weight(df)), features.categories
    )
    number = col("number")
    weight = col(WEIGHT_COLUMN)
    moments = weighted_mean(number, weight), weighted_variance(number, weight)
    stats_df = (
        unpivot_labels_and_numbers(
            weighted_df,
            features.categories,
            features.numbers,
            keep=[SPLIT, WEIGHT_COLUMN],
        )
        .groupBy(SPLIT, "column_name", "label", log_bucket(number, BUCKET_STEPS))
        .agg(F.min(number), F.max(number), F.sum(weight), *moments)
    )

    label_counts = {
        split: {name: {} for name in features.categories} for split in (TRAIN, TEST)
    }
    buckets = {name: [] for name in features.numbers}
    n_training_rows = 0
    for split, name, label, bucket_id, *stats in stats_df.collect():
        bucket = Bucket(*stats)
        if label is not None:
            label_counts[split][name][label] = round(bucket.n_rows)
        elif split == TRAIN and bucket_id is not None:
            buckets[name].append(bucket)
        if split == TRAIN and name == features.columns[0]:
            n_training_rows += bucket.n_rows
    sorted_buckets = {
        name: sorted(column_buckets) for name, column_buckets in buckets.items()
    }
    return FeatureSummary(
        label_counts[TRAIN], label_counts[TEST], sorted_buckets, round(n_training_rows)
    )
