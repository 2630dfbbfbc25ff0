"""Aggregate responses with identical features into weighted rows, called cells.

Survey features have low cardinality, so the cell count grows sublinearly with the number of responses. Cells
preserve the label's count, sum and sum of squares, which are sufficient statistics for trees and least squares.
Training on cells gives the same model as training on all rows, while each pass scans only the cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    size,
    stddev_pop,
    when,
)

from wavefold.functions.moments import has_multiple_values

WEIGHT_COLUMN = "cell_weight"


def has_cell_weights(df: DataFrame) -> bool:
    """Return whether ``df`` has been aggregated into weighted cells."""
    return WEIGHT_COLUMN in df.columns


def get_row_weight(df: DataFrame) -> Column:
    """Return the number of responses each row represents: its cell weight, or 1 if ``df`` is unweighted."""
    return col(WEIGHT_COLUMN) if has_cell_weights(df) else lit(1.0)


def count_cells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum the row weights, producing one cell per group."""
    return df.groupBy(*keys).agg(F.sum(get_row_weight(df)).alias(WEIGHT_COLUMN))


def collapse_to_moment_cells(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Aggregate each ``keys`` group into at most two cells that preserve the mean and variance of ``value_col``.

    The two cells lie one standard deviation below and above the mean, each with half the group's weight.
    """
    has_variance = has_multiple_values(col(value_col))
    group_stats = df.groupBy(*keys).agg(
        count("*").alias("_n_rows"),
        when(has_variance, avg(value_col)).otherwise(F.min(value_col)).alias("_mean"),
        when(has_variance, stddev_pop(value_col)).alias("_spread"),
    )
    mean, stddev = col("_mean"), col("_spread")
    points = when(stddev > 0, array(mean - stddev, mean + stddev)).otherwise(
        array(mean)
    )
    return group_stats.select(
        *keys,
        explode(points).alias(value_col),
        (col("_n_rows") / size(points)).alias(WEIGHT_COLUMN),
    )
