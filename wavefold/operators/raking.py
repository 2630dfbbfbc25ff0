"""Raking (iterative proportional fitting): weight rows so that every group has the same marginal distributions.

Each weight is the product of two factors: one for the category of a high-cardinality column, and one for the
combination of the other columns' categories. The first stays distributed and is derived from the second,
which is a small table, so a full sweep over the columns takes a single aggregation over the cell counts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    explode,
    get,
    lit,
    struct,
)

from wavefold.cluster import checkpoint, collect_at_most, create_local_df
from wavefold.functions.expressions import projection_barrier, constant
from wavefold.operators.joins import join_null_safe

MAX_COMBINATIONS = 100_000


def rake(
    cells: DataFrame,
    group_col: str,
    wide_col: str,
    narrow_cols: Sequence[str],
    tolerance: float = 1e-9,
    max_sweeps: int = 100,
) -> DataFrame:
    """Add a raking ``weight`` and a ``converged`` flag to each cell.

    ``cells`` has one row, with its ``n_rows``, per distinct combination of ``group_col``, the high-cardinality
    ``wide_col`` and the low-cardinality ``narrow_cols``.

    A category's target in a group is its share of all rows times the group's size. Weights start at 1, and each
    sweep scales them to the targets of ``wide_col`` and then of each of ``narrow_cols``, skipping categories that
    are absent from the group. A group converges, and is no longer updated, once a sweep changes none of its
    weights by more than the relative ``tolerance``. Null is treated as a regular category.
    """
    join_keys = [group_col, *narrow_cols]
    counts_df = cells.groupBy(*join_keys).agg(F.sum("n_rows").alias("n_rows"))
    combination_rows = collect_at_most(
        counts_df, MAX_COMBINATIONS, "combinations of labels"
    )
    schema = f"{cells.select(join_keys).schema.toNullable().toDDL()}, _combination int"
    index_df = create_local_df(
        cells.sparkSession,
        [(*row[:-1], index) for index, row in enumerate(combination_rows)],
        schema,
    )
    combinations = pd.DataFrame(combination_rows, columns=counts_df.columns)

    def sum_by(values: np.ndarray, *col_names: str) -> np.ndarray:
        group_keys = [combinations[name] for name in col_names]
        return (
            pd.Series(values)
            .groupby(group_keys, dropna=False)
            .transform("sum")
            .to_numpy()
        )

    n_rows = combinations["n_rows"].to_numpy(float)
    group_shares = sum_by(n_rows, group_col) / max(n_rows.sum(), 1)

    # Each window partition has at most one row per group, and each list at most one cell per combination.
    categories_df = checkpoint(
        join_null_safe(cells, broadcast(index_df), join_keys)
        .groupBy(group_col, wide_col)
        .agg(
            collect_list(struct(*cells.columns, "_combination")).alias("cells"),
            F.sum("n_rows").alias("size"),
        )
        .select("cells", F.sum("size").over(Window.partitionBy(wide_col)).alias("size"))
    )

    def compute_wide_factor(factors: np.ndarray) -> Column:
        weighted_total = aggregate(
            "cells",
            lit(0.0),
            lambda acc, cell: acc
            + cell["n_rows"] * _lookup_combination_value(factors, cell),
        )
        return (
            col("size")
            * _lookup_combination_value(group_shares, col("cells")[0])
            / weighted_total
        )

    # A cell's weight is compute_wide_factor(prev_factors) times its entry in factors.
    prev_factors = factors = np.ones(len(combination_rows))
    converged = np.zeros(len(combination_rows), bool)
    for sweep in range(max_sweeps):
        if converged.all():
            break
        weighted_counts, min_ratio, max_ratio = _apply_wide_factors(
            categories_df,
            compute_wide_factor(factors),
            compute_wide_factor(prev_factors) if sweep else lit(1.0),
        )
        new_factors = factors.copy()
        for name in narrow_cols:
            new_factors *= (
                sum_by(n_rows, name)
                * group_shares
                / sum_by(weighted_counts * new_factors, group_col, name)
            )
        exceeds_tolerance = (
            np.maximum(
                max_ratio * new_factors / factors - 1,
                1 - min_ratio * new_factors / factors,
            )
            > tolerance
        )
        prev_factors, factors = np.where(converged, prev_factors, factors), np.where(
            converged, factors, new_factors
        )
        converged |= sum_by(exceeds_tolerance, group_col) == 0

    cell = col("cell")
    weighted_cells = categories_df.select(
        "cells", projection_barrier(compute_wide_factor(prev_factors).alias("factor"))
    )
    return weighted_cells.select("factor", explode("cells").alias("cell")).select(
        *(cell[name].alias(name) for name in cells.columns),
        (col("factor") * _lookup_combination_value(factors, cell)).alias("weight"),
        (_lookup_combination_value(converged.astype(float), cell) > 0).alias(
            "converged"
        ),
    )


def _lookup_combination_value(values: np.ndarray, cell: Column) -> Column:
    return get(constant(values.tolist(), "array<double>"), cell["_combination"])


def _apply_wide_factors(
    categories_df: DataFrame, new_factor: Column, old_factor: Column
) -> np.ndarray:
    """Return each combination's row count weighted by ``new_factor``, and its min and max new-to-old factor ratio."""
    ratio = col("new") / col("old")
    stats_df = (
        categories_df.select(
            "cells",
            projection_barrier(new_factor.alias("new"), old_factor.alias("old")),
        )
        .select("new", "old", explode("cells").alias("cell"))
        .groupBy("cell._combination")
        .agg(F.sum(col("new") * col("cell.n_rows")), F.min(ratio), F.max(ratio))
    )
    return np.array(sorted(stats_df.collect()))[:, 1:].T
