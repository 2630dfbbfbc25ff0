"""Check physical plans for performance problems that would not show up in run times on small tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from tests.support import physical_plan, settings
from wavefold.catalog import all_queries

QUERIES = all_queries()

# The JVM interprets larger methods instead of JIT-compiling them, which makes a stage ten times slower.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture(autouse=True)
def whole_plans(spark):
    full_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.codegen.hugeMethodLimit": "65535",
    }
    with settings(spark, full_plan_conf):
        yield


def max_generated_method_size(df):
    debug = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.execution.debug.package"
    )
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))


@pytest.mark.parametrize(
    "name",
    [
        "harmonize_waves",
        "clean_survey",
        "model_cohort",
        "impute_median",
        "gender_features",
        "classify_gender",
        "linear_pay_predictions",
    ],
)
def test_row_level_queries_avoid_shuffles_and_udfs_and_fit_jit_limit(
    spark, small_data, name
):
    result_df = QUERIES[name](spark, small_data)
    assert not re.search(
        "Exchange|EvalPython|InPandas|UDF|from_json", physical_plan(result_df)
    )
    assert max_generated_method_size(result_df) <= MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize(
    "name",
    [
        "cleaning_report",
        "null_profile",
        "category_counts",
        "describe_numbers",
        "outlier_rows",
        "frequent_answers",
        "approx_distinct_answers",
        "pay_cube",
        "gender_pay_gap",
        "feature_correlations",
        "top_technologies_by_city",
    ],
)
def test_reports_scan_each_wave_once(spark, small_data, name):
    scans = re.findall(
        r"FileScan parquet .*?(survey_\d+)",
        physical_plan(QUERIES[name](spark, small_data)),
    )
    assert scans
    assert len(scans) == len(set(scans))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = physical_plan(QUERIES["seniority_counts"](spark, small_data))
    assert plan.count("PushedFilters: [In(gender") == 3
    assert not re.search(
        "city|remarks|technology|timestamp",
        " ".join(re.findall(r"ReadSchema: \S+", plan)),
    )


def test_wave_filter_prunes_other_table_scans(spark, small_data):
    filtered_df = QUERIES["clean_survey"](spark, small_data).where(col("wave") == 2019)
    assert re.findall(
        r"FileScan parquet .*?(survey_\d+)", physical_plan(filtered_df)
    ) == ["survey_2019"]


def test_continuous_features_skip_cell_aggregation(spark, small_data, monkeypatch):
    monkeypatch.setattr(
        "wavefold.ml.features.count_cells",
        lambda *_: pytest.fail("the cohort was shuffled"),
    )
    QUERIES["imputed_features"](spark, small_data)
