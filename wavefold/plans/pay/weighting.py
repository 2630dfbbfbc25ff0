"""Survey weighting that adjusts for differences in sample composition between waves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    when,
)

from wavefold.cluster import checkpoint
from wavefold.operators.joins import join_lookup
from wavefold.operators.raking import rake
from wavefold.study.forms import RESPONSE_KEY
from wavefold.study.stages import cohort_rows

RAKING_COLUMNS = ("seniority", "company_type", "is_male")

# A city needs at least this many responses in every wave to be its own category. All others are pooled into one.
MIN_CITY_RESPONSES = 10


def reweight_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake each wave to the full cohort's marginal distributions of city, seniority, company type and gender.

    Returns each response with its weight, its wave's weighted mean pay and whether the wave's weights converged.
    """
    cohort = cohort_rows(spark, data_dir)
    group_keys = ["wave", *RAKING_COLUMNS]
    sums = F.sum("n_rows").alias("n_rows"), F.sum("total_comp").alias("total_comp")
    counts = checkpoint(
        cohort.withColumn("n_rows", lit(1)).groupBy("city", *group_keys).agg(*sums)
    )
    cities = _large_cities(counts)

    def add_city_group(df: DataFrame, spread_by: list[str]) -> DataFrame:
        # Represent pooled cities as an empty array, because null join keys never match.
        joined = join_lookup(df, cities, ["city"], spread_by, weight="city_size")
        return joined.withColumn(
            "place", array_compact(array(when(isnotnull("city_size"), col("city"))))
        )

    cells = add_city_group(counts, group_keys).groupBy("place", *group_keys).agg(*sums)
    weights = rake(checkpoint(cells), "wave", "place", RAKING_COLUMNS)
    weight = col("weight")
    mean = F.sum(weight * col("total_comp")) / F.sum(weight * col("n_rows"))
    # Safe to broadcast: there is only one row per wave.
    means = broadcast(weights.groupBy("wave").agg(mean.alias("weighted_mean")))
    responses = add_city_group(cohort, ["response_id"])
    lookup = weights.drop("total_comp").join(means, "wave")
    weighted = join_lookup(
        responses, lookup, ["place", *group_keys], RESPONSE_KEY, weight="n_rows"
    )
    return weighted.select(
        *RESPONSE_KEY, "total_comp", "weight", "weighted_mean", "converged"
    )


def _large_cities(counts: DataFrame) -> DataFrame:
    n_waves = counts.select("wave").distinct().count()
    return (
        counts.groupBy("city", "wave")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter(col("n_rows") >= MIN_CITY_RESPONSES)
        .groupBy("city")
        .agg(F.sum("n_rows").alias("city_size"), count("*").alias("n_waves"))
        .filter(isnotnull("city") & (col("n_waves") == n_waves))
        .drop("n_waves")
    )
