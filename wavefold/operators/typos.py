"""Detect likely typos by fuzzy matching rare free-text answers against common ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    desc,
    get,
    inline,
    isnotnull,
    trim,
)

from wavefold.cluster import checkpoint, collect_at_most
from wavefold.functions.expressions import column, constant
from wavefold.functions.text import lower_ascii, nearest_spelling
from wavefold.operators.profile import value_counts


def common_values(
    counts_df: DataFrame, col_name: str, inverse_min_share: int
) -> list[Row]:
    """Collect the value counts that make up at least ``1 / inverse_min_share`` of the total ``n_rows``.

    Rows are sorted by descending count, then by ``col_name``. There are at most ``inverse_min_share`` of them,
    regardless of table size.
    """
    total = counts_df.agg(F.sum("n_rows")).first()[0] or 0
    common_df = counts_df.filter(col("n_rows") * inverse_min_share >= total).orderBy(
        desc("n_rows"), column(col_name)
    )
    return collect_at_most(common_df, inverse_min_share, "common values")


def suggest_corrections(
    df: DataFrame, col_name: str, inverse_min_share: int = 200
) -> DataFrame:
    """Return ``<col_name>, suggestion, distance, n_rows`` for each rare answer that is a likely typo of a common one.

    Matching ignores leading and trailing spaces and ASCII case. Each distinct rare answer is compared only with
    the bounded list of common ones. The closest match is chosen, with ties broken by higher frequency.
    """
    answer = column(col_name)
    counts_df = checkpoint(value_counts(df.filter(isnotnull(answer)), col_name))
    counts_df = counts_df.withColumn("compared", lower_ascii(trim(answer)))
    common_rows = common_values(counts_df, col_name, inverse_min_share)
    common_spellings = constant([row[col_name] for row in common_rows], "array<string>")
    match = nearest_spelling(
        col("compared"),
        constant([row["compared"] for row in common_rows], "array<string>"),
    )
    return (
        counts_df.filter(~array_contains(common_spellings, answer))
        .select(answer, inline(array(match)), "n_rows")
        .filter(isnotnull("place"))
        .select(
            answer,
            get(common_spellings, "place").alias("suggestion"),
            "distance",
            "n_rows",
        )
    )
