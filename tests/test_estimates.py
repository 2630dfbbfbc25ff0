"""Check that sketch-based queries stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import compute_expected_result, collect_sorted_rows
from wavefold.cluster import create_local_df
from wavefold.operators.profile import MERGE_SHARDS, approx_quantiles
from wavefold.plans.features.preparation import impute_median
from wavefold.plans.pay.distribution import (
    QUARTILES,
    approx_city_pay_bands,
    approx_median_pay,
)
from wavefold.plans.profiles.quality import TEXT_COLUMNS, approx_distinct_answers
from wavefold.plans.steps.profiling import approx_median_pay_by_wave


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantile(estimate, values, probability, rank_error):
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def test_approx_median_pay_is_within_rank_error(spark, data_dir):
    cohort = compute_expected_result("cohort_rows", data_dir).to_pandas()
    [overall] = approx_median_pay(spark, data_dir).collect()
    assert overall.n_rows == len(cohort)
    assert_quantile(overall.median_pay, cohort.total_comp, 0.5, 0.01)
    medians = {
        row.wave: row.median_pay
        for row in approx_median_pay_by_wave(spark, data_dir).collect()
    }
    for wave, pay in cohort.groupby("wave").total_comp:
        assert_quantile(medians[wave], pay, 0.5, 0.01)


def test_empty_input_returns_global_aggregate_rows(spark, empty_data):
    assert collect_sorted_rows(approx_median_pay(spark, empty_data)) == [(0, None)]
    assert collect_sorted_rows(approx_distinct_answers(spark, empty_data)) == [
        (None, name, 0, 0) for name in sorted(TEXT_COLUMNS)
    ]


def test_computes_quartiles_for_every_city_and_seniority(spark, data_dir):
    groups = (
        compute_expected_result("cohort_rows", data_dir)
        .to_pandas()
        .groupby(["city", "seniority"])
        .total_comp
    )
    bands = {
        (row.city, row.seniority): row
        for row in approx_city_pay_bands(spark, data_dir).collect()
    }
    assert len(bands) == groups.ngroups
    for group, pay in groups:
        assert bands[group].n_rows == len(pay)
        for name, probability in QUARTILES.items():
            assert_quantile(bands[group][name], pay.to_numpy(), probability, 0.01)


def test_quantiles_stay_within_rank_error_after_merging_many_sketches(spark):
    n_rows = 2_000_000
    probabilities = {"least": 0, **QUARTILES, "most": 1}
    [row] = approx_quantiles(
        spark.range(n_rows, numPartitions=MERGE_SHARDS + 44), "id", probabilities
    ).collect()
    assert row.n_rows == n_rows
    for name, probability in probabilities.items():
        assert_quantile(row[name], np.arange(n_rows), probability, 0.01)


def test_group_without_finite_values_has_null_quantiles(spark):
    df = create_local_df(
        spark,
        [("a", None), ("a", float("nan")), (None, 2.0), (None, np.inf)],
        "city string, x double",
    )
    assert collect_sorted_rows(
        approx_quantiles(df, "x", {"median": 0.5}, ["city"])
    ) == [(None, 1, 2.0), ("a", 0, None)]
    with pytest.raises(ValueError, match="exact_quantiles"):
        approx_quantiles(df, "x", {"median": 0.5}, rank_error=1e-6)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    harmonized = compute_expected_result("harmonize_waves", data_dir).to_pandas()
    estimates = approx_distinct_answers(spark, data_dir).collect()
    assert (
        len({(row.wave, row.column_name) for row in estimates})
        == len(estimates)
        == 4 * len(TEXT_COLUMNS)
    )
    for wave, name, n_values, n_distinct in estimates:
        answers = (
            harmonized[name]
            if wave is None
            else harmonized[name][harmonized.wave == wave]
        )
        assert n_values == answers.count()
        assert n_distinct == pytest.approx(answers.nunique(), rel=0.05)


def test_imputes_missing_values_with_training_median(spark, data_dir):
    key_columns = ["wave", "response_id"]
    cohort = (
        compute_expected_result("split_rows", data_dir)
        .to_pandas()
        .set_index(key_columns)
        .sort_index()
    )
    imputed = (
        impute_median(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index(key_columns)
        .sort_index()
    )
    assert imputed.split.equals(cohort.split)
    assert (
        imputed[["age", "experience_years"]] == cohort[["age", "experience_years"]]
    ).all(axis=None)
    for name, flag_column in (
        ("vacation_days", "vacation_missing"),
        ("prev_total_comp", "prev_total_missing"),
    ):
        is_missing = cohort[name].isna()
        assert imputed[flag_column].equals(is_missing)
        assert (imputed[name][~is_missing] == cohort[name][~is_missing]).all()
        [median] = imputed[name][is_missing].unique()
        assert_quantile(
            median, cohort[name][cohort.split == "train"].dropna(), 0.5, 0.001
        )
