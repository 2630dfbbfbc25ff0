"""Pay by city, seniority, gender and technology. Responses are aggregated before any further shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    grouping_id,
    isnotnull,
    size,
    split,
    transform,
    trim,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from wavefold.cluster import checkpoint
from wavefold.functions.moments import has_multiple_values
from wavefold.operators.filters import drop_missing
from wavefold.operators.ranking import quantiles_from_counts, top_per_group
from wavefold.operators.spelling import normalize_spelling_array
from wavefold.study.cleaning import HIGH_PAY_THRESHOLD
from wavefold.study.forms import forms_with_question
from wavefold.study.stages import cleaned_rows, cohort_rows, grouped_rows, read_rules

# Coefficients below this magnitude (in euros) are rounding error and are set to zero.
EPSILON = 1e-6

# Delimiter regex for answers that list multiple technologies.
LIST_SEPARATOR = r",|/| \+ | and "


def pay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and mean pay for every combination of wave, city and seniority, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask (wave=4, city=2, seniority=1), which distinguishes subtotals from
    null answers. The cube is built from pre-aggregated groups to avoid replicating each response eight times.
    """
    dimensions = ["wave", "city", "seniority"]
    pre_aggregated = (
        cleaned_rows(spark, data_dir)
        .groupBy(*dimensions)
        .agg(
            count("*").alias("n"),
            count_if(col("total_comp") >= HIGH_PAY_THRESHOLD).alias("n_high"),
            F.sum("base_salary").alias("base"),
            F.sum("total_comp").alias("total"),
        )
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("n").alias("n_rows"),
        F.sum("n_high").alias("n_high"),
        (F.sum("base") / F.sum("n")).alias("mean_base"),
        (F.sum("total") / F.sum("n")).alias("mean_total"),
    )
    return cube.select(
        "rolled_up", *dimensions, "n_rows", "n_high", "mean_base", "mean_total"
    )


def gender_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of women's to men's pay per wave, both unadjusted and matched on city and seniority."""
    is_male = col("is_male") == 1
    pay = col("total_comp")
    peer_groups = (
        cohort_rows(spark, data_dir)
        .groupBy("wave", "city", "seniority")
        .agg(
            count_if(~is_male).alias("women"),
            count_if(is_male).alias("men"),
            F.sum(when(~is_male, pay)).alias("women_pay"),
            F.sum(when(is_male, pay)).alias("men_pay"),
        )
    )

    def mean_pay(gender: str) -> Column:
        return try_divide(F.sum(f"{gender}_pay"), F.sum(gender))

    def sum_matched(amount: Column) -> Column:
        return F.sum(when(isnotnull("city") & (col("men") > 0), amount))

    peer_pay = col("women") * try_divide("men_pay", "men")
    return peer_groups.groupBy("wave").agg(
        F.sum("women").alias("n_women"),
        F.sum("men").alias("n_men"),
        try_divide(mean_pay("women"), mean_pay("men")).alias("raw_ratio"),
        zeroifnull(sum_matched(col("women"))).alias("n_matched"),
        try_divide(sum_matched(col("women_pay")), sum_matched(peer_pay)).alias(
            "peer_ratio"
        ),
    )


def pay_slope_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of total pay on years of experience for each city."""
    years = col("experience_years")
    pay = col("total_comp")
    slope = when(
        has_multiple_values(years), try_divide(covar_pop(years, pay), var_pop(years))
    )
    coefficients = {"slope": slope, "intercept": avg(pay) - slope * avg(years)}
    return (
        drop_missing(cohort_rows(spark, data_dir), ["city"])
        .groupBy("city")
        .agg(
            count("*").alias("n_rows"),
            *(
                when(F.abs(value) < EPSILON, 0.0).otherwise(value).alias(name)
                for name, value in coefficients.items()
            ),
        )
    )


def top_technologies_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most used technologies per wave and city, with their share and mean pay."""
    responses = drop_missing(
        grouped_rows(spark, data_dir, forms_with_question("technology")),
        ["city", "technology"],
    )
    usage = responses.groupBy("wave", "city", "technology_group").agg(
        count("*").alias("n_rows"), avg("total_comp").alias("mean_total")
    )
    top = top_per_group(usage, ["wave", "city"], "technology_group", 3)
    return top.select(
        "wave", "city", "place", "technology_group", "n_rows", "share", "mean_total"
    )


def pay_by_listed_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response count and exact lower median pay per wave and technology, listed alone or with others.

    Each list item is normalized by the spelling rules and counted once per response. ``share`` is relative to the
    wave's responses that list at least one technology.
    """
    responses = drop_missing(
        cleaned_rows(spark, data_dir, forms_with_question("technology")), ["technology"]
    )
    counts = responses.groupBy("wave", "technology", "total_comp").agg(
        count("*").alias("n_rows")
    )
    tokens = array_remove(
        transform(split("technology", LIST_SEPARATOR), lambda token: trim(token)), ""
    )
    normalized = normalize_spelling_array(tokens, read_rules(spark, data_dir))
    tech_lists = checkpoint(
        counts.select("wave", normalized.alias("named"), "total_comp", "n_rows")
    ).filter(size("named") > 0)

    group_keys = ["wave", "listed_technology"]
    n_alone = when(size("named") == 1, col("n_rows")).otherwise(0)
    mentions = (
        tech_lists.select(
            "wave",
            "total_comp",
            "n_rows",
            n_alone.alias("n_alone"),
            explode("named").alias(group_keys[1]),
        )
        .groupBy(*group_keys, "total_comp")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_alone").alias("n_alone"))
    )
    # Safe to broadcast: there is only one row per wave.
    totals = broadcast(
        tech_lists.groupBy("wave").agg(F.sum("n_rows").alias("n_naming"))
    )
    return (
        quantiles_from_counts(
            mentions, "total_comp", {"median_total": 0.5}, group_keys, sums=["n_alone"]
        )
        .join(totals, "wave")
        .select(
            *group_keys,
            "n_rows",
            "n_alone",
            (col("n_rows") / col("n_naming")).alias("share"),
            "median_total",
        )
    )
