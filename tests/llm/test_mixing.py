from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from tests.llm.corpora import INTERNAL_COLUMN_NAMES, with_conflicting_columns
from tests.support import LARGE_DATA_CONF, settings, collect_sorted_rows
from wavefold.cluster import create_local_df
from wavefold.llm.mixing import (
    MixtureConfig,
    Weights,
    allocate_leaf_budgets,
    sample_mixture,
)

SCHEMA = "doc_id long, text string, lang string, source string"


def collect_budgets(spark, supplies, **config_kwargs):
    leaves_df = create_local_df(
        spark,
        [(list(path), n) for path, n in supplies.items()],
        "path array<string>, supply long",
    )
    return {
        "".join(row.path): row.budget
        for row in allocate_leaf_budgets(
            leaves_df, MixtureConfig(max_epochs=1, **config_kwargs)
        ).collect()
    }


@pytest.mark.parametrize(
    ("supplies", "wanted"),
    [
        pytest.param((999, 999, 999, 999), (100, 100, 200, 400), id="no shortage"),
        pytest.param(
            (10, 999, 999, 999), (10, 190, 200, 400), id="a sibling source makes it up"
        ),
        pytest.param(
            (10, 20, 999, 999), (10, 20, 370, 400), id="then a sibling language"
        ),
        pytest.param((10, 20, 30, 999), (10, 20, 30, 740), id="then another domain"),
        pytest.param((10, 20, 30, 40), (10, 20, 30, 40), id="nobody can"),
    ],
)
def test_reallocates_unused_budget_to_nearest_leaves(spark, supplies, wanted):
    paths = ("Ae1", "Ae2", "Af1", "Be3")
    assert collect_budgets(spark, dict(zip(paths, supplies)), total_tokens=800) == dict(
        zip(paths, wanted)
    )


def test_weights_multiply_and_zero_weight_excludes_leaf(spark):
    supplies = {"Ae1": 900, "Af1": 900, "Ax1": 900, "Be2": 900, "Cx3": 900}
    weights = {
        "domains": Weights({"A": 4}),
        "languages": Weights({"e": 3, "f": 1}, other=0),
    }
    assert collect_budgets(spark, supplies, total_tokens=1000, **weights) == {
        "Ae1": 600,
        "Af1": 200,
        "Be2": 200,
    }


def test_high_cardinality_source_budgets_match_bisection(spark):
    n_sources, total_tokens = 300_000, 400_000_000
    path = array(lit("web"), lit(None), col("id").cast("string"))
    leaves_df = spark.range(n_sources).select(
        path.alias("path"), (col("id") % 5000 + 1).alias("supply")
    )
    actual = allocate_leaf_budgets(
        leaves_df,
        MixtureConfig(
            sources=Weights({"4999": 0.3}), total_tokens=total_tokens, max_epochs=1
        ),
    )
    actual = (
        actual.orderBy(col("path")[2].cast("long"))
        .select("budget")
        .toArrow()["budget"]
        .to_numpy()
    )

    source_ids = np.arange(n_sources)
    low = 0
    high = total_tokens
    supplies = source_ids % 5000 + 1
    weights = np.where(source_ids == 4999, 0.3, 1)
    for _ in range(80):
        rate = (low + high) / 2
        expected = np.minimum(supplies, rate * weights)
        low, high = (rate, high) if expected.sum() < total_tokens else (low, rate)
    assert np.array_equal(actual, expected.round())


@pytest.mark.parametrize("options", [{}, LARGE_DATA_CONF])
def test_samples_prefix_of_shuffled_epochs_per_leaf(spark, options):
    rng = random.Random(2)
    sources = rng.choices(["hot", "small", None], [20, 3, 8], k=400)
    rows = [
        (n, "w " * rng.randint(1, 30), "en", source) for n, source in enumerate(sources)
    ]
    docs = create_local_df(spark, rows, SCHEMA)
    candidates_by_source = defaultdict(list)
    for epoch in range(9):
        sort_key = xxhash64(lit(7), lit(epoch).cast("long"), xxhash64("doc_id", "text"))
        for row in sorted(docs.select(sort_key, "*").collect()):
            candidates_by_source[row.source].append(
                (row.doc_id, epoch, len(row.text.split()))
            )
    expected = []
    for candidates in candidates_by_source.values():
        n_sampled_tokens = 0
        while n_sampled_tokens < 2000:
            expected.append(candidates.pop(0))
            n_sampled_tokens += expected[-1][2]

    with settings(spark, options):
        mixture_df = sample_mixture(
            docs.repartition(3), MixtureConfig(total_tokens=6000, max_epochs=9, seed=7)
        )
        assert collect_sorted_rows(
            mixture_df.select("doc_id", "epoch", "n_tokens")
        ) == sorted(expected)


def test_handles_edge_case_rows(spark):
    rows = [(None, "a b", None, None)] * 2 + [
        (1, None, "en", "s"),
        (2, "", "en", "s"),
        (3, "w " * 100_000, "en", "s"),
    ]
    sampled_rows = sample_mixture(
        with_conflicting_columns(create_local_df(spark, rows, SCHEMA), "epoch"),
        MixtureConfig(total_tokens=2),
    ).collect()
    assert sorted((row.n_tokens, row.epoch) for row in sampled_rows) == [
        (2, 0),
        (2, 0),
        (100_000, 0),
    ]
    assert all(sampled_rows[0][name] == "mine" for name in INTERNAL_COLUMN_NAMES)


def test_handles_empty_input(spark):
    assert (
        sample_mixture(create_local_df(spark, [], SCHEMA), MixtureConfig()).count() == 0
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Weights({"a": -1})
