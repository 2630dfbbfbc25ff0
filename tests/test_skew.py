"""Operators must return complete results and keep partitions balanced when a hot key holds a third of the rows."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit, repeat, spark_partition_id, when

from tests.support import LARGE_DATA_CONF, physical_plan, settings, collect_sorted_rows
from wavefold.cluster import create_local_df
from wavefold.operators.joins import join_lookup
from wavefold.operators.ranking import exact_quantiles, running_totals, top_per_group
from wavefold.operators.revisions import get_latest_versions

N_ROWS = 30_000


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "32"}):
        yield


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    bucket = col("id") % 3
    return spark.range(N_ROWS).withColumn(
        "key", when(bucket == 0, 0).when(bucket == 1, col("id"))
    )


@pytest.mark.parametrize("weight", ["count", None])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_join_avoids_partition_skew(spark, how, weight):
    skewed_df = make_skewed_df(spark)
    lookup_df = skewed_df.filter(col("key") % 2 == 0).groupBy("key").count()
    joined_df = join_lookup(
        skewed_df, lookup_df, ["key"], spread_by=["id"], how=how, weight=weight
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert max_partition_fraction(joined_df) < 0.15


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    lookup_df = spark.range(10).select(
        col("id").alias("key"), repeat(lit("x"), 1_000).alias("text")
    )
    for threshold, expect_shuffle in (("20000", False), ("10000", True)):
        with settings(
            spark,
            {
                "spark.wavefold.broadcastBytes": threshold,
                "spark.sql.autoBroadcastJoinThreshold": "1g",
            },
        ):
            joined_df = join_lookup(
                make_skewed_df(spark), lookup_df, ["key"], spread_by=["id"]
            )
            assert ("SortMergeJoin" in physical_plan(joined_df)) == expect_shuffle


def test_running_totals_distribute_large_group_across_partitions(spark):
    totals_df = running_totals(
        spark.range(N_ROWS).withColumn("n", lit(2)), [], ["id"], ["n"]
    )
    assert collect_sorted_rows(totals_df) == [
        (key, 2, 2 * key + 2, 2 * N_ROWS) for key in range(N_ROWS)
    ]
    assert max_partition_fraction(totals_df.filter(col("running_n") > 0)) < 0.25


def test_running_totals_span_slices_with_null_groups_and_descending_string_order(spark):
    rng = random.Random(1)
    group_sizes = {
        None: 400,
        "hot": 700,
        "alone": 1,
        **{f"town {i}": 30 for i in range(30)},
    }
    rows, expected = [], []
    for group, size in group_sizes.items():
        labels = sorted({f"{rng.random():.8f}" for _ in range(size)}, reverse=True)
        amounts = [rng.randrange(5) for _ in labels]
        rows += [(group, *pair) for pair in zip(labels, amounts, strict=True)]
        expected += [
            (group, *row, sum(amounts))
            for row in zip(labels, amounts, accumulate(amounts), strict=True)
        ]
    counts_df = create_local_df(
        spark, rng.sample(rows, len(rows)), "city string, label string, n bigint"
    )
    assert Counter(
        collect_sorted_rows(running_totals(counts_df, ["city"], [desc("label")], ["n"]))
    ) == Counter(expected)


def test_exact_quantiles_with_heavy_ties(spark):
    rng = random.Random(2)
    groups = {
        "tied": [rng.choice([50.0, rng.uniform(0, 100)]) for _ in range(2_001)],
        "four": [1.0, 2.0, 4.0, 8.0],
        "one": [-3.0],
    }
    quantiles = {"lowest": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "highest": 1.0}
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, math.nan]
    ]
    actual_df = exact_quantiles(
        create_local_df(spark, rows, "name string, value double"),
        "value",
        quantiles,
        ["name"],
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (
            name,
            len(values),
            *(
                sorted(values)[max(math.ceil(q * len(values)), 1) - 1]
                for q in quantiles.values()
            ),
        )
        for name, values in groups.items()
    )


def test_top_per_group_limits_before_shuffle_but_computes_shares_over_full_group(spark):
    counts_df = spark.range(1_000).select(
        lit("hot").alias("city"), "id", (col("id") % 10 + 1).alias("n_rows")
    )
    top_df = top_per_group(counts_df, ["city"], "id", 2)
    assert collect_sorted_rows(top_df.select("place", "id", "share")) == [
        (1, 9, 10 / 5_500),
        (2, 19, 10 / 5_500),
    ]
    assert "row_number(), 3, Partial" in physical_plan(top_df)


def test_get_latest_versions_uses_partial_aggregation_before_shuffle(spark):
    latest_df = get_latest_versions(make_skewed_df(spark).dropna(), "key", ["id"])
    assert latest_df.filter(col("key") == 0).first().id == N_ROWS - 3
    assert "partial_max_by" in physical_plan(latest_df)
