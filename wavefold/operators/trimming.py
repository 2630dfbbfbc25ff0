"""Derive outlier bounds from the data by iterative sigma clipping."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, try_element_at

from wavefold.cluster import checkpoint, collect_at_most, create_local_df
from wavefold.functions.expressions import column, constant
from wavefold.functions.moments import weighted_mean, weighted_variance
from wavefold.functions.numbers import finite
from wavefold.operators.profile import value_counts

MAX_WAVES = 1_000

_SCHEMA = (
    "wave int, n_start bigint, n_kept bigint, n_passes int, "
    "mean_value double, std_dev double, min_value double, max_value double"
)


def trim_until_stable(
    df: DataFrame, col_name: str, n_std_devs: float = 3.0
) -> DataFrame:
    """Per wave, drop values more than ``n_std_devs`` standard deviations from the mean until convergence.

    Returns the initial and final counts, the number of passes that dropped values, and summary statistics
    of the remaining values. The table is scanned once, and each pass aggregates its checkpointed value counts.
    The remaining values always form one interval, so only two bounds per wave carry over to the next pass.
    """
    values_df = df.select("wave", finite(column(col_name)).alias("value")).dropna()
    counts_df = checkpoint(value_counts(values_df, "value", ["wave"]))

    remaining_df = counts_df
    initial_counts = {}
    results = []
    for n_passes in itertools.count():
        bounds = {}
        for wave, n_kept, mean, std_dev, min_value, max_value in _collect_wave_stats(
            remaining_df
        ):
            initial_counts.setdefault(wave, n_kept)
            max_deviation = math.inf if std_dev is None else n_std_devs * std_dev
            if min_value < mean - max_deviation or max_value > mean + max_deviation:
                bounds[wave] = [
                    max(min_value, mean - max_deviation),
                    min(max_value, mean + max_deviation),
                ]
            else:
                results.append(
                    (
                        wave,
                        initial_counts[wave],
                        n_kept,
                        n_passes,
                        mean,
                        std_dev,
                        min_value,
                        max_value,
                    )
                )
        if not bounds:
            return create_local_df(df.sparkSession, results, _SCHEMA)
        interval = try_element_at(
            constant(bounds, "map<string,array<double>>"), col("wave").cast("string")
        )
        remaining_df = counts_df.filter(col("value").between(interval[0], interval[1]))


def _collect_wave_stats(counts_df: DataFrame) -> list[Row]:
    value = col("value")
    weight = col("n_rows")
    n_rows = F.sum("n_rows")
    std_dev = sqrt(weighted_variance(value, weight) * try_divide(n_rows, n_rows - 1))
    stats_df = counts_df.groupBy("wave").agg(
        n_rows, weighted_mean(value, weight), std_dev, F.min(value), F.max(value)
    )
    return collect_at_most(stats_df, MAX_WAVES, "waves")
