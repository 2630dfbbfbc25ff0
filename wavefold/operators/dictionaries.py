"""Distributed label dictionaries for high-cardinality free text whose labels do not fit on one machine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, count_if, desc, lit, when

from wavefold.cluster import checkpoint
from wavefold.operators.joins import join_lookup
from wavefold.operators.missing import fill_categories
from wavefold.operators.profile import unpivot_answers, value_counts
from wavefold.operators.ranking import running_totals


def build_dictionaries(train_df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Index each column's labels from 0, ordered by descending frequency and then by code point.

    Returns ``column_name, label, label_index, n_rows``. Missing answers count as the label 'None'.
    """
    answers_df = unpivot_answers(
        fill_categories(train_df, cols), cols
    ).withColumnRenamed("answer", "label")
    counts_df = value_counts(answers_df, "label", ["column_name"]).withColumn(
        "labels", lit(1)
    )
    ranked_df = running_totals(
        counts_df, ["column_name"], [desc("n_rows"), "label"], ["labels"]
    )
    label_index = (col("running_labels") - 1).cast("int")
    return ranked_df.select(
        "column_name", "label", label_index.alias("label_index"), "n_rows"
    )


def encode_sparse(
    df: DataFrame, dictionaries_df: DataFrame, cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """One-hot encode ``cols`` into a single sparse vector, added as ``vector_size`` and ``active_places``.

    Each dictionary's last label is omitted from the vector. Rows with unseen labels are dropped.
    ``keys`` uniquely identify a row.
    """
    dictionaries_df = checkpoint(dictionaries_df)
    n_labels = dictionaries_df.agg(
        *(count_if(col("column_name") == name) for name in cols)
    ).first()

    encoded_df, offset = fill_categories(df, cols), 0
    index_cols = [f"_place_{i}" for i in range(len(cols))]
    for name, size, index_col in zip(cols, n_labels, index_cols, strict=True):
        label_index = col("label_index")
        lookup_df = dictionaries_df.filter(col("column_name") == name).select(
            col("label").alias(name),
            when(label_index < size - 1, label_index + offset).alias(index_col),
            col("n_rows").alias("_n"),
        )
        encoded_df = join_lookup(
            encoded_df, lookup_df, [name], spread_by=keys, how="inner", weight="_n"
        ).drop("_n")
        offset += size - 1
    vector_cols = {
        "vector_size": lit(offset),
        "active_places": array_compact(array(*index_cols)),
    }
    return encoded_df.withColumns(vector_cols).select(*df.columns, *vector_cols)
