from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col

from tests.made_up_data import make_response, write_tables
from tests.support import assert_same_table, collect_sorted_rows
from wavefold.cluster import create_local_df
from wavefold.ml.binning import apply_bins, learn_bin_edges
from wavefold.ml.cells import WEIGHT_COLUMN, collapse_to_moment_cells
from wavefold.ml.encoding import MAX_TABULATED_LABELS, encode_rows
from wavefold.ml.features import FeatureSet, summarize_features
from wavefold.operators.split import training_rows
from wavefold.plans.features.vectors import pay_features
from wavefold.study.forms import FORM_2020

FEATURES = FeatureSet(("level", "size"), ("age",))
SCHEMA = "id int, split string, level string, size string, age double"


def table(spark, rows):
    return create_local_df(
        spark, [(row_id, *row) for row_id, row in enumerate(rows)], SCHEMA
    )


@pytest.mark.parametrize("n_sizes", [4, 3 * MAX_TABULATED_LABELS])
def test_feature_vectors_match_mllib_pipeline(spark, n_sizes):
    rng = random.Random(4)
    splits = rng.choices(["train", "test"], [4, 1], k=400)
    sizes = [f"about {size}" for size in range(n_sizes)]
    df = table(
        spark,
        [
            (split, rng.choice("abc"), rng.choice(sizes), rng.gauss(30, 9))
            for split in splits
        ],
    )
    stages = [
        StringIndexer(
            inputCols=["level", "size"],
            outputCols=["level_no", "size_no"],
            handleInvalid="skip",
        ),
        OneHotEncoder(
            inputCols=["level_no", "size_no"], outputCols=["levels", "sizes"]
        ),
        VectorAssembler(inputCols=["levels", "sizes", "age"], outputCol="features"),
        StandardScaler(inputCol="features", outputCol="scaled_features"),
    ]
    vector_columns = ["features", "scaled_features"]
    expected = Pipeline(stages=stages).fit(training_rows(df)).transform(df)
    expected = expected.select(
        "id", *(vector_to_array(name).alias(name) for name in vector_columns)
    ).toArrow()

    encoded = encode_rows(df, FEATURES)
    assert_same_table(encoded.rows.select("id", *vector_columns), expected)
    assert encoded.n_skipped == len(splits) - expected.num_rows


def test_labels_sort_by_frequency_then_code_point_with_null_as_none(spark):
    sizes = ["🚀", "ｗide", "b", "B", None, "None"]
    encoded = encode_rows(
        table(spark, [("train", "only", size, 30.0) for size in sizes]), FEATURES
    )
    assert encoded.encoding.names == [
        "size=None",
        "size=B",
        "size=b",
        "size=ｗide",
        "age",
    ]
    last_label_row = encoded.rows.where(col("id") == 0).first()
    assert (last_label_row.features, last_label_row.scaled_features) == (
        [0, 0, 0, 0, 30],
        [0, 0, 0, 0, 0],
    )


def test_row_with_two_unseen_labels_is_counted_as_skipped_once(spark):
    labels = [("new", "new"), ("new", "s"), ("a", "new"), ("a", "s")]
    df = table(
        spark, [("train", "a", "s", 1.0), *(("test", *pair, 2.0) for pair in labels)]
    )
    encoded = encode_rows(df, FEATURES)
    assert (encoded.n_skipped, collect_sorted_rows(encoded.rows.select("id"))) == (
        3,
        [(0,), (4,)],
    )


def test_pay_features_metadata_has_feature_names_and_skipped_count(spark, tmp_path):
    # IDs 0 and 3 fall in the training split, 1 and 2 in the test split.
    sizes = {0: "1000+", 3: None, 1: "1000+", 2: "about 70"}
    rows = [
        make_response(FORM_2020, response_id, company_size=size)
        for response_id, size in sizes.items()
    ]
    metadata = (
        pay_features(spark, write_tables(tmp_path, survey_2020=rows))
        .schema["features"]
        .metadata
    )
    assert metadata == {
        "names": ["company_size=1000+", "is_male", "age", "experience_years"],
        "n_skipped": 1,
    }


def test_null_numeric_feature_raises(spark):
    encoded = encode_rows(
        table(spark, [("train", "a", "s", 1.0), ("train", "a", "s", None)]), FEATURES
    )
    with pytest.raises(Exception, match="age has a missing value"):
        encoded.rows.collect()


def test_bins_are_equal_frequency_with_edges_from_training_values(spark):
    ages = np.random.default_rng(5).lognormal(3.5, 1, 4_000)
    df = table(
        spark,
        [*(("train", "a", "s", age) for age in ages.tolist()), ("test", "a", "s", 1e9)],
    )
    edges = learn_bin_edges(summarize_features(df, FEATURES), max_bins=8)
    assert len(edges["age"]) == 8
    assert set(edges["age"]) <= set(ages)
    bin_indices = np.searchsorted(edges["age"], ages)
    assert np.bincount(bin_indices) == pytest.approx([500] * 8, rel=0.05)
    binned = [
        age for _, age in collect_sorted_rows(apply_bins(df, edges).select("id", "age"))
    ]
    assert binned == [*np.array(edges["age"])[bin_indices], ages.max()]


def test_moment_cells_preserve_count_mean_and_variance(spark):
    groups = {
        "varied": [1.0, 2.0, 2.0, 40.0, -7.5],
        "constant": [0.1] * 3,
        "single": [5.0],
    }
    df = create_local_df(
        spark,
        [(name, pay) for name in groups for pay in groups[name]],
        "g string, pay double",
    )
    for name, cells in (
        collapse_to_moment_cells(df, ["g"], "pay").toArrow().to_pandas().groupby("g")
    ):
        assert len(cells) == min(2, len(set(groups[name])))
        for power in range(3):
            assert (cells[WEIGHT_COLUMN] * cells.pay**power).sum() == pytest.approx(
                np.sum(np.array(groups[name]) ** power)
            )
