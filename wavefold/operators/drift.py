"""Measure drift in answer distributions between consecutive waves."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from wavefold.operators.joins import fill_missing_groups
from wavefold.operators.profile import unpivot_labels_and_numbers
from wavefold.operators.ranking import running_totals


def distribution_drift(
    df: DataFrame,
    waves: Sequence[int],
    categories: Sequence[str],
    numbers: Sequence[str],
) -> DataFrame:
    """Compare each wave with the previous one, returning ``wave, column_name, n_earlier, n_later, distance``.

    Categorical columns use total variation distance, with null as its own value. Numeric columns use the
    exact Kolmogorov-Smirnov distance, with null as the lowest value. Both range from 0 to 1 and are null
    if either wave is empty.
    """
    counts_df = (
        unpivot_labels_and_numbers(df, categories, numbers, keep=["wave"])
        .groupBy("column_name", "label", "number")
        .agg(*(count_if(col("wave") == wave).alias(f"n_{wave}") for wave in waves))
    )
    totals_df = running_totals(
        counts_df, ["column_name"], ["number", "label"], [f"n_{wave}" for wave in waves]
    )

    def compare_waves(earlier: int, later: int) -> Column:
        def abs_diff(count_prefix: str) -> Column:
            proportions = [
                try_divide(f"{count_prefix}_{wave}", f"total_n_{wave}")
                for wave in (earlier, later)
            ]
            return F.abs(proportions[0] - proportions[1])

        distance = when(
            col("column_name").isin(*numbers), F.max(abs_diff("running_n"))
        ).otherwise(F.sum(abs_diff("n")) / 2)
        return struct(
            lit(later).alias("wave"),
            F.sum(f"n_{earlier}").alias("n_earlier"),
            F.sum(f"n_{later}").alias("n_later"),
            distance.alias("distance"),
        )

    drift_df = (
        totals_df.groupBy("column_name")
        .agg(
            array(*(compare_waves(*pair) for pair in pairwise(waves))).alias(
                "comparisons"
            )
        )
        .select("column_name", inline("comparisons"))
    )
    expected_groups = [
        (wave, name) for wave in waves[1:] for name in (*categories, *numbers)
    ]
    return fill_missing_groups(
        drift_df,
        expected_groups,
        "wave int, column_name string",
        ["n_earlier", "n_later"],
    )
