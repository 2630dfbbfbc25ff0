"""Deduplicate versioned responses, keeping the latest version of each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, struct

from wavefold.functions.expressions import quoted


def get_latest_versions(
    df: DataFrame, key_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``order_cols``.

    Partial aggregation reduces each task's rows first, so a hot key does not overload a single task.
    """
    latest_row = max_by(struct(*map(quoted, df.columns)), struct(*order_cols))
    return df.groupBy(key_col).agg(latest_row.alias("_newest")).select("_newest.*")


def get_newer_versions(
    updates_df: DataFrame,
    existing_df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Return each key's latest row in ``updates_df``, unless ``existing_df`` has that version or a later one."""
    version = struct(*order_cols)
    matched_df = existing_df.join(
        updates_df.select(key_col).distinct(), key_col, "left_semi"
    )
    latest_existing_df = matched_df.groupBy(key_col).agg(
        F.max(version).alias("_latest")
    )
    candidates_df = get_latest_versions(updates_df, key_col, order_cols).join(
        latest_existing_df, key_col, "left"
    )
    return candidates_df.filter(isnull("_latest") | (version > col("_latest"))).drop(
        "_latest"
    )
