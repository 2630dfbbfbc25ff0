"""Skew-resistant running totals, ranks and exact quantiles.

A window function sorts each group in a single task, which fails when one city or one wave holds a
third of the table. Here values are first counted, which removes ties, and the counts are range-partitioned
evenly. Each partition (slice) is summed independently and then offset by the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    grouping,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from wavefold.cluster import checkpoint
from wavefold.operators.filters import drop_missing
from wavefold.operators.joins import join_null_safe

_SLICE = "_slice"


def running_totals(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the per-group cumulative sum ``running_<name>`` and total ``total_<name>`` for each of ``sum_cols``.

    ``counts_df`` must be unique on ``group_cols`` and ``order_cols``, as an aggregate is, and have
    no nulls in ``sum_cols``.
    """
    # Range boundaries are sampled. Checkpoint to keep them stable for both consumers and across retries.
    partitioned_df = checkpoint(
        counts_df.repartitionByRange(*group_cols, *order_cols).withColumn(
            _SLICE, spark_partition_id()
        )
    )
    partial_totals_df = running_totals_in_small_groups(
        partitioned_df, [_SLICE, *group_cols], order_cols, sum_cols
    )
    if partitioned_df.rdd.getNumPartitions() <= 1:
        return partial_totals_df.drop(_SLICE)

    # Only one group can span each partition boundary, so there are at most two offsets per partition.
    offsets_df = broadcast(_slice_offsets(partitioned_df, group_cols, sum_cols))
    running_exprs = {
        f"running_{name}": zeroifnull(f"_before_{name}") + col(f"running_{name}")
        for name in sum_cols
    }
    total_exprs = {
        f"total_{name}": coalesce(f"_total_{name}", f"total_{name}")
        for name in sum_cols
    }
    joined_df = join_null_safe(partial_totals_df, offsets_df, [_SLICE, *group_cols])
    return joined_df.withColumns({**running_exprs, **total_exprs}).select(
        *counts_df.columns, *running_exprs, *total_exprs
    )


def running_totals_in_small_groups(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Compute ``running_totals`` with a plain window, for groups whose size is known to be bounded."""
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_exprs = {
        f"running_{name}": F.sum(name).over(running_window) for name in sum_cols
    }
    return counts_df.withColumns(
        {
            **running_exprs,
            **{f"total_{name}": F.sum(name).over(full_window) for name in sum_cols},
        }
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_rows`` and one column per ``name: q`` entry of ``quantiles`` for each group, ignoring missing values.

    The quantile ``q`` of n values is the one at ascending rank ``ceil(q * n)``, without interpolation.
    """
    counts_df = (
        drop_missing(df, [value_col])
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("n_rows"))
    )
    return quantiles_from_counts(counts_df, value_col, quantiles, group_cols)


def quantiles_from_counts(
    counts_df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    group_cols: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute ``exact_quantiles`` from distinct values and their ``n_rows``, also summing the ``sums`` columns."""
    running_count = col("running_n_rows")
    total_count = col("total_n_rows")
    return (
        running_totals(counts_df, group_cols, [value_col], ["n_rows"])
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_rows", *sums)),
            *(
                F.min(when(running_count >= total_count * q, col(value_col))).alias(
                    name
                )
                for name, q in quantiles.items()
            ),
        )
    )


def top_per_group(
    counts_df: DataFrame, group_cols: Sequence[str], item_col: str, k: int
) -> DataFrame:
    """Return each group's top ``k`` rows by ``n_rows``, with their rank (``place``) and ``share`` of the group total.

    ``counts_df`` has one row per group and item; ties are broken by ascending ``item_col``. The group total is
    ranked as an extra row ahead of the others, so no join is needed, and each task emits only its local top
    ``k + 1`` rows per group.
    """
    other_cols = [
        name
        for name in counts_df.columns
        if name not in (*group_cols, item_col, "n_rows")
    ]
    with_totals_df = counts_df.groupingSets(
        [[*group_cols, item_col], [*group_cols]], *group_cols, item_col
    ).agg(
        grouping(item_col).alias("_is_total"),
        F.sum("n_rows").alias("n_rows"),
        *(F.max(name).alias(name) for name in other_cols),
    )
    group_window = Window.partitionBy(*group_cols)
    rank_window = group_window.orderBy(desc("_is_total"), desc("n_rows"), item_col)
    return (
        with_totals_df.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= k + 1)
        .withColumns(
            {
                "place": col("place") - 1,
                "share": col("n_rows") / F.max("n_rows").over(group_window),
            }
        )
        .filter(col("place") > 0)
        .drop("_is_total")
    )


def _slice_offsets(
    partitioned_df: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Return sums over the preceding partitions and over all partitions, for groups that span more than one."""
    window = Window.partitionBy(*group_cols).orderBy(_SLICE)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        partitioned_df.groupBy(_SLICE, *group_cols)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            _SLICE,
            *group_cols,
            count("*").over(full_window).alias("_n_slices"),
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(full_window).alias(f"_total_{name}")
                for name in sum_cols
            ),
        )
        .filter(col("_n_slices") > 1)
    )
