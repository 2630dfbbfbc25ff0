"""Training on pre-aggregated cells must produce the same models and metrics as training on individual rows."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql.functions import col, lit, when

from tests.support import assert_same_table, collect_sorted_rows
from wavefold.cluster import create_local_df
from wavefold.ml.encoding import encode_rows
from wavefold.ml.features import FeatureSet
from wavefold.ml.linear import ElasticNet, Moments
from wavefold.ml.metrics import area_under_roc, regression_metrics, tree_auc
from wavefold.ml.models import Model, Task, fit, prepare_training_data, train
from wavefold.ml.selection import regularization_path
from wavefold.ml.trees import Tree
from wavefold.operators.split import training_rows
from wavefold.study.tasks import PAY_ELASTIC_NET_TASK, TASKS

FEATURES = FeatureSet(("level",), ("years",))
LINEAR_TASK = Task(
    "pay", FEATURES, ElasticNet(penalty=200.0, max_iterations=500, tolerance=1e-12)
)
TREE_TASK = Task("pay", FEATURES, Tree(max_depth=3))
CLASSIFIER_TASK = Task("high", FEATURES, Tree(max_depth=4), binary=True)
SCHEMA = "id int, split string, level string, years int, noise double, pay double, high double"


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(6)

    def make_row(key):
        level = rng.choice("abc")
        years = rng.randrange(12)
        pay = (
            50_000
            + 2_000 * years
            + {"a": 0, "b": 9_000, "c": -4_000}[level]
            + rng.gauss(0, 6_000)
        )
        return (
            key,
            "test" if key % 5 == 0 else "train",
            level,
            years,
            rng.gauss(pay, 9_000),
            pay,
            float(pay > 62_000),
        )

    return create_local_df(spark, map(make_row, range(3_000)), SCHEMA)


@pytest.fixture(scope="module")
def vectors(rows):
    return encode_rows(rows, FEATURES).rows.withColumn(
        "features", array_to_vector("scaled_features")
    )


def test_task_rejects_label_used_as_feature():
    with pytest.raises(ValueError, match="'years'"):
        Task("years", FEATURES, Tree())


def test_linear_model_matches_mllib(rows, vectors):
    estimator = LinearRegression(
        labelCol="pay",
        regParam=200,
        elasticNetParam=0.8,
        standardization=False,
        tol=1e-12,
    )
    mllib_model = estimator.fit(training_rows(vectors))
    data = prepare_training_data(rows, LINEAR_TASK)
    model = fit(data)
    assert model.predictor.coefficients == pytest.approx(
        mllib_model.coefficients.toArray(), rel=1e-4
    )
    metrics = regression_metrics(model.score(training_rows(data.cells)), "pay").first()
    assert (metrics.n_rows, metrics.rmse) == (
        2_400,
        pytest.approx(mllib_model.summary.rootMeanSquaredError),
    )
    assert metrics.r2 == pytest.approx(mllib_model.summary.r2)


@pytest.fixture(scope="module")
def write_ins():
    """Synthetic responses with 5,000 company sizes, where 'about 77' has much higher pay and only women."""
    rng, n_rows = np.random.default_rng(8), 10_000
    years = rng.integers(0, 25, n_rows)
    size = np.where(np.arange(n_rows) < 9_000, np.arange(n_rows) % 5_000, 77)
    noise = rng.normal(0, 3_000, 5_000)[size] + rng.normal(0, 900, n_rows)
    pay = 40_000 + 1_500 * years + 50_000 * (size == 77) + noise
    columns = {
        "split": "train",
        "seniority": [
            f"level {level}" for level in (years + rng.integers(0, 4, n_rows)) // 5
        ],
        "company_size": [f"about {number}" for number in size],
        "company_type": rng.choice(["Bank", "Product", "Startup"], n_rows),
        "is_male": 1.0 * (size != 77),
        "age": 21 + years + rng.integers(0, 4, n_rows),
        "experience_years": years,
        "total_comp": pay,
        "high_pay": 1.0 * (pay >= 70_000),
    }
    return pd.DataFrame(columns)


def test_elastic_net_converges_in_ten_iterations_with_high_cardinality_feature(
    spark, write_ins
):
    encoded_df = pd.get_dummies(
        write_ins[[*PAY_ELASTIC_NET_TASK.features.columns, "total_comp"]].drop(
            columns="company_size"
        )
    )
    # Demeaning within each company size is equivalent to fitting one coefficient per size.
    demeaned_df = encoded_df.astype(float) - encoded_df.groupby(
        write_ins.company_size
    ).transform("mean")
    pay = demeaned_df.pop("total_comp")
    ols_rmse = np.std(
        pay - demeaned_df @ np.linalg.lstsq(demeaned_df, pay, rcond=None)[0]
    )

    df = spark.createDataFrame(write_ins)
    model = train(df, PAY_ELASTIC_NET_TASK)
    metrics = regression_metrics(model.score(df), "total_comp").first()
    assert (len(model.encoding.labels["company_size"]), metrics.n_rows) == (
        5_000,
        len(write_ins),
    )
    assert ols_rmse <= metrics.rmse <= 1.01 * ols_rmse


@pytest.mark.parametrize("name", [name for name in TASKS if name.endswith("tree")])
def test_trees_split_on_predictive_category_of_high_cardinality_feature(
    spark, write_ins, name
):
    df = spark.createDataFrame(write_ins)
    model = train(df, TASKS[name])
    split_features = {
        model.encoding.features[node.feature_no].name
        for node in model.predictor.nodes
        if node.threshold
    }
    assert "company_size=about 77" in split_features
    assert (len(model.encoding.labels["company_size"]), model.score(df).count()) == (
        5_000,
        len(write_ins),
    )


@pytest.mark.parametrize(
    ("marked", "wanted"), [("a", "level=a"), ("bc", "level=a"), ("c", "years")]
)
def test_tree_prefers_categorical_over_numeric_feature_only_for_equivalent_splits(
    spark, marked, wanted
):
    records = [
        ("train", level, int(level in marked), 100.1 * (level in marked))
        for level in "abc" * 10
    ]
    model = train(
        create_local_df(
            spark, records, "split string, level string, years int, pay double"
        ),
        TREE_TASK,
    )
    assert model.encoding.features[model.predictor.nodes[0].feature_no].name == wanted


def test_linear_model_is_numerically_stable_with_large_mean(rows):
    shifted_df = rows.withColumns(
        {"years": col("years") + 1e9, "pay": col("pay") + 1e13}
    )
    expected = train(rows, LINEAR_TASK).predictor.coefficients
    assert train(shifted_df, LINEAR_TASK).predictor.coefficients == pytest.approx(
        expected, rel=1e-4
    )


def test_regularization_path_computes_moments_once(rows, monkeypatch):
    calls, compute_moments = [], Moments.of
    monkeypatch.setattr(
        Moments, "of", lambda *args: calls.append(args) or compute_moments(*args)
    )
    assert regularization_path(rows, LINEAR_TASK, [1, 10, 100]).count() == 12
    assert len(calls) == 1


def test_regression_tree_matches_mllib(rows, vectors):
    expected_df = (
        DecisionTreeRegressor(labelCol="pay", maxDepth=3)
        .fit(training_rows(vectors))
        .transform(vectors)
    )
    scored_df = train(rows, TREE_TASK).score(rows)
    assert_same_table(
        scored_df.select("id", "prediction"),
        expected_df.select("id", "prediction").toArrow(),
    )
    r2 = RegressionEvaluator(labelCol="pay", metricName="r2").evaluate(expected_df)
    assert regression_metrics(scored_df, "pay").first().r2 == pytest.approx(r2)


def test_binary_label_split_matches_mllib_gini_split(rows, vectors):
    stump = DecisionTreeClassifier(labelCol="high", maxDepth=1, impurity="gini").fit(
        training_rows(vectors)
    )
    assert stump.depth == 1
    expected_df = stump.transform(vectors).select(
        "id", vector_to_array("probability")[1].alias("probability"), "prediction"
    )
    scored_df = fit(prepare_training_data(rows, CLASSIFIER_TASK), max_depth=1).score(
        rows
    )
    assert_same_table(scored_df.select(expected_df.columns), expected_df.toArrow())


def test_truncated_deep_tree_matches_shallow_tree(rows):
    data = prepare_training_data(rows, CLASSIFIER_TASK)
    deep_tree = fit(data, max_depth=6).predictor
    routed_df = deep_tree.route(data.encoding.with_inputs(rows), data.encoding)
    shallow_df = fit(data, max_depth=2).score(rows)
    assert collect_sorted_rows(
        routed_df.select("id", deep_tree.mean_at(2))
    ) == collect_sorted_rows(shallow_df.select("id", "probability"))


def test_tree_is_independent_of_partitioning_and_test_rows(rows):
    task = replace(
        CLASSIFIER_TASK,
        features=FeatureSet(("level",), ("years", "noise"), continuous=True),
    )
    is_test = col("split") == "test"
    overrides = {"high": 1 - col("high"), "noise": col("noise") * 50, "level": lit("z")}
    modified_df = rows.withColumns(
        {
            name: when(is_test, expr).otherwise(col(name))
            for name, expr in overrides.items()
        }
    )
    assert (
        fit(prepare_training_data(modified_df.repartition(7), task)).predictor
        == fit(prepare_training_data(rows, task)).predictor
    )


@pytest.mark.parametrize("task", [LINEAR_TASK, CLASSIFIER_TASK])
def test_saved_model_round_trips_and_handles_invalid_rows(spark, rows, tmp_path, task):
    model = train(rows, task)
    model.save(spark, tmp_path)
    loaded_model = Model.load(spark, tmp_path)
    assert loaded_model == model
    input_df = create_local_df(
        spark,
        [("a", 3), ("unseen", 3), (None, 3), ("a", None)],
        "level string, years int",
    )
    assert [
        row.prediction is None for row in loaded_model.score(input_df, "keep").collect()
    ] == [False, True, True, True]
    assert loaded_model.score(input_df).count() == 1


@pytest.mark.parametrize("task", [LINEAR_TASK, TREE_TASK])
@pytest.mark.parametrize("n_rows", [2, 3_000])
def test_constant_label_yields_zero_rmse_and_null_r2(rows, task, n_rows):
    constant_pay_df = training_rows(rows.where(col("id") < n_rows)).withColumn(
        "pay", lit(61_234.1)
    )
    data = prepare_training_data(constant_pay_df, task)
    model = fit(data)
    metrics = regression_metrics(model.score(data.cells), "pay").first()
    assert (metrics.rmse, metrics.constant_rmse, metrics.r2) == (
        pytest.approx(0, abs=1e-6),
        0,
        None,
    )
    assert task is LINEAR_TASK or len(model.predictor.nodes) == 1


def test_auc_matches_unbinned_mllib_evaluator(rows):
    scored_df = rows.withColumn("probability", col("years") / 12)
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="high", numBins=0
    ).evaluate(scored_df)
    assert area_under_roc(
        scored_df, "probability", "high"
    ).first().auc == pytest.approx(expected)
    assert tree_auc(scored_df, "high").first().auc == pytest.approx(expected)


def test_auc_handles_single_class_and_count_product_overflow(spark):
    cells = [
        ("huge", 0.3, 0.0, 7e11),
        ("huge", 0.3, 1.0, 3e11),
        ("huge", 0.9, 0.0, 1e10),
        ("huge", 0.9, 1.0, 9e10),
    ]
    schema = "g string, probability double, high double, cell_weight double"
    scored_df = create_local_df(spark, [*cells, ("one class", 0.5, 1.0, 4.0)], schema)
    assert [
        row[-1] for row in collect_sorted_rows(tree_auc(scored_df, "high", ["g"]))
    ] == [pytest.approx(0.608342, abs=1e-6), None]
