"""Tests for raking waves to common marginal distributions and for train/test splits without a key."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.made_up_data import make_response, write_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_table,
    compute_expected_result,
    settings,
    collect_sorted_rows,
)
from wavefold.cluster import create_local_df
from wavefold.operators.raking import rake
from wavefold.operators.split import assign_split_by_content
from wavefold.plans.features.preparation import split_without_key
from wavefold.plans.pay.weighting import reweight_waves
from wavefold.study.forms import FORM_2019, FORM_2020


def brute_force_weights(data_dir):
    cohort = compute_expected_result("model_cohort", data_dir).to_pandas()
    min_city_counts = (
        cohort.groupby(["city", "wave"]).size().unstack(fill_value=0).min(axis=1)
    )
    cohort["city"] = [
        f"={city}" if min_city_counts.get(city, 0) >= 10 else "pooled"
        for city in cohort.city
    ]
    tables = []
    for _, group in cohort.groupby("wave"):
        group = group.assign(weight=1.0, converged=False)
        for _ in range(100):
            previous_weights = group.weight.copy()
            for column in ("city", "seniority", "company_type", "is_male"):
                target = group[column].map(
                    cohort[column].value_counts(normalize=True)
                ) * len(group)
                group["weight"] *= target / group.groupby(column).weight.transform(
                    "sum"
                )
            if (group.weight / previous_weights - 1).abs().max() <= 1e-9:
                group["converged"] = True
                break
        group["weighted_mean"] = np.average(group.total_comp, weights=group.weight)
        columns = [
            "wave",
            "response_id",
            "total_comp",
            "weight",
            "weighted_mean",
            "converged",
        ]
        tables.append(pa.Table.from_pandas(group[columns], preserve_index=False))
    return pa.concat_tables(tables)


def test_weights_match_row_level_raking(spark, awkward_data):
    with settings(spark, LARGE_DATA_CONF):
        assert_same_table(
            reweight_waves(spark, awkward_data), brute_force_weights(awkward_data)
        )


def test_raking_skips_categories_missing_from_wave(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        survey_2019=[
            make_response(FORM_2019, key, city=None if key < 3 else "Aldby")
            for key in range(15)
        ],
        survey_2020=[
            make_response(FORM_2020, key, seniority="Lead" if key < 5 else "Senior")
            for key in range(12)
        ],
    )
    assert_same_table(reweight_waves(spark, data_dir), brute_force_weights(data_dir))


def test_empty_input_returns_no_weights(spark, empty_data):
    assert reweight_waves(spark, empty_data).count() == 0


def test_raking_reports_convergence_per_group(spark):
    counts = [(1, "a", "x", 9), (1, "a", None, 1), (1, "b", None, 9), (2, "a", "x", 3)]
    cells_df = create_local_df(
        spark, counts, "wave int, city string, level string, n_rows long"
    )
    raked_df = rake(cells_df, "wave", "city", ["level"], max_sweeps=3)
    assert collect_sorted_rows(raked_df.select("wave", "converged").distinct()) == [
        (1, False),
        (2, True),
    ]


def test_split_without_key_preserves_rows_and_train_ratio(spark, medium_data):
    result = split_without_key(spark, medium_data).toArrow()
    assert_same_table(
        result.drop("split"),
        compute_expected_result("model_cohort", medium_data).drop(
            ["wave", "response_id"]
        ),
    )
    distinct_rows = result.to_pandas().drop_duplicates()
    for column in ("seniority", "is_male", "high_pay", "submitted_on"):
        for _, group in distinct_rows.groupby(column, dropna=False):
            assert len(group) < 100 or (group.split == "train").mean() == pytest.approx(
                0.8, abs=2 / len(group) ** 0.5
            )


def test_split_without_key_depends_only_on_row_values(spark):
    def collect_splits(df):
        return collect_sorted_rows(
            assign_split_by_content(df).select("id", "split").distinct()
        )

    def make_df(a, b):
        return spark.range(300).withColumns(
            {"a": lit(a).cast("string"), "b. c": lit(b).cast("string")}
        )

    df = make_df("x", None)
    assert (
        collect_splits(df.union(df).where("id < 200").repartition(5))
        == collect_splits(df)[:200]
    )
    assert collect_splits(df) not in [
        collect_splits(make_df(*texts))
        for texts in [(None, "x"), ("x", ""), ("X", None)]
    ]
