"""Pay distribution statistics: quantiles, bands and ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_if, isnotnull

from wavefold.functions.numbers import band_start, threshold_label
from wavefold.operators.joins import join_lookup
from wavefold.operators.profile import approx_quantiles, value_counts
from wavefold.operators.ranking import (
    exact_quantiles,
    quantiles_from_counts,
    running_totals,
)
from wavefold.study.forms import RESPONSE_KEY
from wavefold.study.stages import cleaned_rows, cohort_rows

BAND_WIDTH = 10_000.0
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def approx_median_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cohort's median total pay within 1% rank error, for choosing the high-pay threshold."""
    return approx_quantiles(
        cohort_rows(spark, data_dir), "total_comp", {"median_pay": 0.5}
    )


def approx_city_pay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total pay quartiles by city and seniority, within 1% rank error."""
    rows_with_city = cohort_rows(spark, data_dir).filter(isnotnull("city"))
    return approx_quantiles(
        rows_with_city, "total_comp", QUARTILES, ["city", "seniority"]
    )


def pay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact total pay quartiles by wave and seniority."""
    return exact_quantiles(
        cohort_rows(spark, data_dir), "total_comp", QUARTILES, ["wave", "seniority"]
    )


def pay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each wave's cleaned responses into 10,000-euro bands of total pay and return counts and shares."""
    binned = cleaned_rows(spark, data_dir).withColumn(
        "band_start", band_start(col("total_comp"), BAND_WIDTH)
    )
    counts = value_counts(binned, "band_start", ["wave"])
    return running_totals(counts, ["wave"], ["band_start"], ["n_rows"]).select(
        *counts.columns,
        (col("n_rows") / col("total_n_rows")).alias("share"),
        (col("running_n_rows") / col("total_n_rows")).alias("cumulative_share"),
    )


def label_by_wave_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the cohort's high earners, using each wave's exact median pay as the threshold."""
    pay = cohort_rows(spark, data_dir).select(*RESPONSE_KEY, "total_comp")
    # Safe to broadcast: there is only one row per wave.
    medians = broadcast(
        exact_quantiles(pay, "total_comp", {"median_pay": 0.5}, ["wave"]).drop("n_rows")
    )
    return pay.join(medians, "wave").withColumn(
        "high_pay", threshold_label(col("total_comp"), col("median_pay"))
    )


def peer_pay_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each cleaned response by pay within its wave and city.

    Ranks are computed once per distinct pay value and joined back, to avoid sorting a whole city in one task.
    """
    group_keys = ["wave", "city"]
    pay = cleaned_rows(spark, data_dir).select(*RESPONSE_KEY, "city", "total_comp")
    counts = value_counts(pay.filter(isnotnull("city")), "total_comp", group_keys)
    running_counts = running_totals(counts, group_keys, ["total_comp"], ["n_rows"])
    n_at_or_below = col("running_n_rows")
    n_peers = col("total_n_rows")
    return join_lookup(
        pay,
        running_counts,
        [*group_keys, "total_comp"],
        spread_by=RESPONSE_KEY,
        weight="n_rows",
    ).select(
        *pay.columns,
        n_peers.alias("n_peers"),
        (n_peers - n_at_or_below + 1).alias("pay_rank"),
        (n_at_or_below / n_peers).alias("share_at_or_below"),
    )


def raise_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raised, unchanged and cut base salaries by wave and seniority, with the median year-over-year ratio."""
    salary = col("base_salary")
    prev_salary = col("prev_base_salary")
    changes = {
        "n_raised": salary > prev_salary,
        "n_same": salary == prev_salary,
        "n_cut": salary < prev_salary,
    }
    counts = (
        cohort_rows(spark, data_dir)
        .filter((salary > 0) & (prev_salary > 0))
        .groupBy("wave", "seniority", (salary / prev_salary).alias("ratio"))
        .agg(
            count("*").alias("n_rows"),
            *(count_if(change).alias(name) for name, change in changes.items()),
        )
    )
    summary = quantiles_from_counts(
        counts,
        "ratio",
        {"median_ratio": 0.5},
        ["wave", "seniority"],
        sums=list(changes),
    )
    return summary.drop("n_rows")
