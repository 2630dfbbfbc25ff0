"""Tests for the study's models, verified with NumPy on feature vectors built by DuckDB."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from tests.made_up_data import make_response, version, write_tables
from tests.support import compute_expected_result, run_queries, run_sql
from wavefold.duckdb_sql import load_sql
from wavefold.plans.models.training import (
    classify_gender,
    classify_high_pay,
    regress_pay_elastic_net,
    regress_pay_tree,
)
from wavefold.study.forms import FORMS

KEY = ["wave", "response_id"]
QUERIES = (
    "run_salary_study",
    "tune_tree_depth",
    "classify_gender",
    "classify_high_pay",
    "regress_pay_tree",
    "regress_pay_elastic_net",
    "compare_pay_models",
    "pay_tree_rules",
    "high_pay_errors_by_group",
    "score_feed_high_pay",
    "stream_score_pay",
    "elastic_net_path",
    "validate_next_wave",
    "pay_model_with_roles",
)
SINGLE_STEP_QUERIES = (
    "linear_pay_predictions",
    "pay_tree_importances",
    "held_out_high_pay_scores",
    "preview_pay_predictions",
    "high_pay_test_auc",
    "linear_training_fit",
    "pay_tree_test_fit",
)


@pytest.fixture(scope="module")
def result(spark, medium_data):
    futures = run_queries(spark, medium_data, [*QUERIES, *SINGLE_STEP_QUERIES])

    def get_result_df(name):
        df = futures[name].result().to_pandas()
        return df.sort_values(KEY, ignore_index=True) if set(KEY) <= set(df) else df

    return get_result_df


@pytest.fixture(scope="module")
def cohort(medium_data):
    """Scorable rows with their survey answers and feature vectors."""
    features_df = compute_expected_result("pay_features", medium_data).to_pandas()[
        [*KEY, "features", "scaled_features"]
    ]
    return (
        compute_expected_result("split_rows", medium_data)
        .to_pandas()
        .merge(features_df)
        .sort_values(KEY, ignore_index=True)
    )


@pytest.fixture(scope="module")
def feed_cohort(medium_data):
    """Response versions from the feed that pass the cohort filters."""
    return run_sql(
        load_sql("cohort_rows", answers="feed_answers"), medium_data
    ).to_pandas()


def part(df, split):
    return df[df.split == split]


def auc(label, score):
    n_positive = label.sum()
    n_negative = (1 - label).sum()
    return (score.rank()[label == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def rmse(actual, predicted):
    return np.sqrt(np.mean((actual - predicted) ** 2))


def r2(actual, predicted):
    return 1 - rmse(actual, predicted) ** 2 / np.var(actual)


def predict_least_squares(train_df, eval_df):
    """Fit ordinary least squares on ``train_df`` and return predictions for ``eval_df``."""
    feature_cols = [
        "seniority",
        "company_size",
        "company_type",
        "is_male",
        "age",
        "experience_years",
    ]
    design = pd.get_dummies(
        pd.concat([train_df[feature_cols], eval_df[feature_cols]]).fillna("None")
    ).to_numpy(float)
    return (
        design[len(train_df) :]
        @ np.linalg.lstsq(design[: len(train_df)], train_df.total_comp, rcond=None)[0]
    )


def assert_leaves_predict_training_means(scored_df, label, output_col, max_leaves):
    assert scored_df[output_col].notna().all()
    assert scored_df[output_col].nunique() <= max_leaves
    leaf_means = part(scored_df, "train").groupby(output_col)[label].mean()
    assert leaf_means.to_numpy() == pytest.approx(leaf_means.index.to_numpy())
    assert set(scored_df[output_col]) == set(leaf_means.index)


@pytest.mark.parametrize(
    ("name", "label", "max_leaves", "lowest_auc"),
    [
        ("classify_high_pay", "high_pay", 32, 0.8),
        ("classify_gender", "is_male", 1024, 0.6),
    ],
)
def test_classifiers(result, cohort, name, label, max_leaves, lowest_auc):
    scored_df = result(name)
    assert scored_df[[*KEY, "split", label]].equals(cohort[[*KEY, "split", label]])
    assert_leaves_predict_training_means(scored_df, label, "probability", max_leaves)
    assert (scored_df.prediction == (scored_df.probability > 0.5)).all()
    assert (
        lowest_auc
        < auc(part(scored_df, "test")[label], part(scored_df, "test").probability)
        < 0.9
    )


def test_regression_tree_outperforms_seniority_mean_baseline(result, cohort):
    scored_df = result("regress_pay_tree")
    assert scored_df[[*KEY, "split", "total_comp"]].equals(
        cohort[[*KEY, "split", "total_comp"]]
    )
    assert_leaves_predict_training_means(scored_df, "total_comp", "prediction", 32)
    test_df = part(cohort, "test")
    baseline = test_df.seniority.map(
        part(cohort, "train").groupby("seniority").total_comp.mean()
    )
    assert rmse(test_df.total_comp, part(scored_df, "test").prediction) < rmse(
        test_df.total_comp, baseline
    )
    assert r2(test_df.total_comp, part(scored_df, "test").prediction) > 0.2


@pytest.mark.parametrize(
    ("query", "label", "output", "metric"),
    [
        (classify_high_pay, "high_pay", "probability", auc),
        (classify_gender, "is_male", "probability", auc),
        (regress_pay_tree, "total_comp", "prediction", r2),
    ],
)
def test_trees_preserve_invariants_and_report_test_metric_on_edge_cases(
    spark, awkward_data, query, label, output, metric
):
    predictions_df = query(spark, awkward_data)
    scored_df = predictions_df.toArrow().to_pandas()
    assert (
        len(scored_df) == compute_expected_result("pay_features", awkward_data).num_rows
    )
    assert_leaves_predict_training_means(scored_df, label, output, max_leaves=1024)
    test_df = part(scored_df, "test")
    metadata = predictions_df.schema["prediction"].metadata
    assert metadata == {
        f"test_{metric.__name__}": pytest.approx(
            metric(test_df[label], test_df[output])
        )
    }


def test_tree_rules_reproduce_predictions_and_importances(result, cohort):
    rules_df = result("pay_tree_rules").set_index("node_id").sort_index()
    feature_indices = (
        result("regress_pay_elastic_net")
        .dropna()
        .set_index("term")
        .feature_no.astype(int)
    )
    train_df = part(cohort, "train")
    features = np.stack(train_df.features)
    pay = train_df.total_comp.to_numpy()
    predicted = part(result("regress_pay_tree"), "train").prediction.to_numpy()

    node_masks = {1: np.ones(len(pay), bool)}
    for node_id, node in rules_df.iterrows():
        mask = node_masks.pop(node_id)
        assert (node.n_rows, node.mean_pay) == (
            mask.sum(),
            pytest.approx(pay[mask].mean()),
        )
        if node.term is None:
            assert predicted[mask] == pytest.approx(node.mean_pay)
            continue
        goes_left = features[:, feature_indices[node.term]] <= node.threshold
        child_masks = mask & goes_left, mask & ~goes_left
        node_masks[2 * node_id], node_masks[2 * node_id + 1] = child_masks
        assert node.gain == pytest.approx(
            mask.sum() * pay[mask].var()
            - sum(m.sum() * pay[m].var() for m in child_masks)
        )
    assert not node_masks

    importances = result("pay_tree_importances").set_index("term").importance
    normalized_gains = rules_df.groupby("term").gain.sum() / rules_df.gain.sum()
    assert importances[importances > 0].to_dict() == pytest.approx(
        normalized_gains.to_dict()
    )


def test_elastic_net_approximates_least_squares_in_ten_iterations(result, cohort):
    terms_df = result("regress_pay_elastic_net").sort_values(
        "feature_no", na_position="first"
    )
    assert [terms_df.term.iloc[0], *terms_df.term[-3:]] == [
        "intercept",
        "is_male",
        "age",
        "experience_years",
    ]
    intercept, *coefficients = terms_df.coefficient
    scored_df = cohort.assign(
        prediction=intercept + np.stack(cohort.scaled_features) @ coefficients
    )
    assert result("linear_pay_predictions").prediction.to_numpy() == pytest.approx(
        scored_df.prediction.to_numpy()
    )

    train_df = part(scored_df, "train")
    test_df = part(scored_df, "test")
    metrics = (
        len(train_df),
        rmse(train_df.total_comp, train_df.prediction),
        r2(train_df.total_comp, train_df.prediction),
    )
    assert terms_df[
        ["n_train", "train_rmse", "train_r2"]
    ].drop_duplicates().to_numpy().tolist() == [pytest.approx(metrics)]
    assert tuple(result("linear_training_fit").iloc[0]) == pytest.approx(metrics)
    assert metrics[1] <= 1.01 * rmse(
        train_df.total_comp, predict_least_squares(train_df, train_df)
    )
    assert rmse(test_df.total_comp, test_df.prediction) <= 1.01 * rmse(
        test_df.total_comp, predict_least_squares(train_df, test_df)
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_elastic_net_converges_in_ten_iterations_with_many_rare_categories(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    train_df = part(
        compute_expected_result("split_rows", data_dir).to_pandas(), "train"
    )
    train_rmse = regress_pay_elastic_net(spark, data_dir).first().train_rmse
    assert train_rmse == pytest.approx(
        rmse(train_df.total_comp, predict_least_squares(train_df, train_df)), rel=1e-4
    )


def test_model_with_roles_is_compared_against_linear_baseline(result):
    metrics_df = (
        result("pay_model_with_roles").set_index(["model", "split"]).sort_index()
    )
    baseline_df = (
        result("compare_pay_models")
        .set_index(["model", "split"])
        .sort_index()
        .loc["elastic_net"]
    )
    pd.testing.assert_frame_equal(metrics_df.loc["without_roles"], baseline_df)
    assert metrics_df.n_rows["with_roles"].equals(baseline_df.n_rows)
    assert metrics_df.rmse["with_roles", "train"] < baseline_df.rmse["train"]
    assert metrics_df.rmse["with_roles", "test"] < 1.01 * baseline_df.rmse["test"]


def test_regularization_path_satisfies_optimality_conditions(result, cohort):
    train_df = part(cohort, "train")
    features = np.stack(train_df.scaled_features)
    pay = train_df.total_comp.to_numpy()
    feature_names = (
        result("regress_pay_elastic_net").dropna().sort_values("feature_no").term
    )

    terms_by_penalty = result("elastic_net_path").set_index("term").groupby("penalty")
    assert terms_by_penalty.size().to_dict() == dict.fromkeys(
        [0.3, 30, 300, 3000], len(feature_names) + 1
    )
    for penalty, terms_df in terms_by_penalty:
        weights = terms_df.coefficient[feature_names].to_numpy()
        residuals = terms_df.coefficient["intercept"] + features @ weights - pay
        regularizer = 0.8 * np.abs(weights).sum() + 0.1 * (weights**2).sum() / pay.std()
        assert terms_df.objective.to_numpy() == pytest.approx(
            np.mean(residuals**2) / 2 + penalty * regularizer, rel=1e-9
        )

        # The objective is convex, so it is minimized where an L1 subgradient cancels the gradient of the smooth terms.
        gradient = (
            features.T @ residuals / len(pay) + 0.2 * penalty * weights / pay.std()
        )
        assert residuals.mean() == pytest.approx(0, abs=1e-5)
        assert gradient[weights != 0] == pytest.approx(
            -0.8 * penalty * np.sign(weights[weights != 0]), rel=1e-3
        )
        assert (np.abs(gradient[weights == 0]) <= 0.8 * penalty).all()


def test_reported_metrics_match_predictions(result):
    predictions = {
        "elastic_net": result("linear_pay_predictions"),
        "pay_tree": result("regress_pay_tree"),
    }
    comparison_df = result("compare_pay_models").set_index(["model", "split"])
    assert len(comparison_df) == 4
    for (model, split), metrics in comparison_df.iterrows():
        pay = part(predictions[model], split).total_comp
        predicted = part(predictions[model], split).prediction
        assert tuple(metrics) == pytest.approx(
            (len(pay), np.std(pay), rmse(pay, predicted), r2(pay, predicted))
        )
    linear_metrics = comparison_df.loc["elastic_net", "train"]
    tree_metrics = comparison_df.loc["pay_tree", "test"]
    assert tuple(result("pay_tree_test_fit").iloc[0]) == pytest.approx(
        (tree_metrics.n_rows, tree_metrics.rmse, tree_metrics.r2)
    )

    gender_df = part(result("classify_gender"), "test")
    high_pay_df = part(result("classify_high_pay"), "test")
    high_pay_auc = auc(high_pay_df.high_pay, high_pay_df.probability)
    assert result("high_pay_test_auc").auc[0] == pytest.approx(high_pay_auc)
    assert sorted(result("run_salary_study").itertuples(index=False)) == [
        (
            "elastic_net",
            "r2",
            "train",
            linear_metrics.n_rows,
            pytest.approx(linear_metrics.r2),
        ),
        (
            "elastic_net",
            "rmse",
            "train",
            linear_metrics.n_rows,
            pytest.approx(linear_metrics.rmse),
        ),
        (
            "gender_tree",
            "auc",
            "test",
            len(gender_df),
            pytest.approx(auc(gender_df.is_male, gender_df.probability)),
        ),
        ("high_pay_tree", "auc", "test", len(high_pay_df), pytest.approx(high_pay_auc)),
        ("pay_tree", "r2", "test", tree_metrics.n_rows, pytest.approx(tree_metrics.r2)),
    ]


def test_held_out_scores_previews_and_group_errors_match_tree_predictions(
    result, cohort
):
    head_df = part(result("regress_pay_tree"), "test").head(20)
    preview_df = result("preview_pay_predictions")
    assert (list(preview_df.row_no), list(preview_df.response_id)) == (
        list(range(1, 21)),
        list(head_df.response_id),
    )
    assert preview_df.prediction.to_numpy() == pytest.approx(
        head_df.prediction.to_numpy()
    )

    test_df = part(
        cohort.assign(prediction=result("classify_high_pay").prediction), "test"
    )
    assert list(result("held_out_high_pay_scores").prediction) == list(
        test_df.prediction
    )
    outcomes = {
        "n_high": test_df.high_pay,
        "n_low": 1 - test_df.high_pay,
        "true_positives": test_df.high_pay * test_df.prediction,
        "false_positives": (1 - test_df.high_pay) * test_df.prediction,
    }
    group_cols = ["wave", "seniority", "is_male"]
    groups = test_df.assign(
        **outcomes, right=test_df.high_pay == test_df.prediction
    ).groupby(group_cols)
    expected_df = groups[list(outcomes)].sum().assign(accuracy=groups.right.mean())
    actual_df = result("high_pay_errors_by_group").set_index(group_cols).sort_index()
    pd.testing.assert_frame_equal(actual_df, expected_df, check_dtype=False)


def test_cross_validation_uses_training_rows_and_selects_best_depth(result, cohort):
    trials_df = result("tune_tree_depth")
    train_df = part(cohort, "train")
    folds = train_df.response_id.map(
        lambda key: int(hashlib.md5(f"1:{key}".encode()).hexdigest()[:8], 16) % 3
    )
    assert sorted(zip(trials_df.max_depth, trials_df.fold)) == [
        (depth, fold) for depth in (3, 5, 10) for fold in range(3)
    ]
    assert list(trials_df.n_held) == list(trials_df.fold.map(folds.value_counts()))
    assert (trials_df.n_fit + trials_df.n_held == len(train_df)).all()
    assert trials_df.auc.between(0.7, 0.95).all()
    mean_auc_by_depth = trials_df.groupby("max_depth").auc.mean()
    assert list(trials_df.mean_auc) == pytest.approx(
        list(trials_df.max_depth.map(mean_auc_by_depth))
    )
    assert list(trials_df.chosen) == list(
        trials_df.max_depth == mean_auc_by_depth.idxmax()
    )


def test_next_wave_validation_trains_on_earlier_waves(result, medium_data):
    cohort_df = (
        compute_expected_result("cohort_rows", medium_data)
        .to_pandas()
        .fillna({"company_size": "None"})
    )
    validation_df = result("validate_next_wave")
    assert sorted(validation_df.test_wave) == [2019, 2020]
    for metrics in validation_df.itertuples():
        train_df = cohort_df[cohort_df.wave < metrics.test_wave]
        test_df = cohort_df[cohort_df.wave == metrics.test_wave]
        scorable_df = test_df[test_df.company_size.isin(train_df.company_size)]
        assert (metrics.n_train, metrics.n_scored, metrics.n_unseen) == (
            len(train_df),
            len(scorable_df),
            len(test_df) - len(scorable_df),
        )
        assert metrics.mean_actual == pytest.approx(scorable_df.total_comp.mean())
        predicted = predict_least_squares(train_df, scorable_df)
        assert metrics.mean_predicted == pytest.approx(predicted.mean(), rel=0.01)
        assert metrics.test_rmse == pytest.approx(
            rmse(scorable_df.total_comp, predicted), rel=0.02
        )
        assert metrics.train_rmse == pytest.approx(
            rmse(train_df.total_comp, predict_least_squares(train_df, train_df)),
            rel=0.01,
        )


def test_feed_scoring_uses_latest_response_version(
    result, cohort, feed_cohort, medium_data
):
    scores_df = result("score_feed_high_pay")
    latest_sql = "SELECT arg_max(delivery_id, (saved_at, delivery_id)) FROM response_feed GROUP BY response_id"
    assert sorted(scores_df.delivery_id) == sorted(
        run_sql(latest_sql, medium_data).column(0).to_pylist()
    )
    assert scores_df.scorable.equals(scores_df.probability.notna())
    assert scores_df.scorable.equals(scores_df.prediction.notna())

    cohort_scores_df = feed_cohort.merge(scores_df[scores_df.scorable])
    assert len(cohort_scores_df) < scores_df.scorable.sum() < len(scores_df)
    assert auc(cohort_scores_df.high_pay, cohort_scores_df.probability) > 0.8
    feature_cols = [
        "seniority",
        "company_size",
        "company_type",
        "is_male",
        "age",
        "experience_years",
    ]
    matched_df = cohort_scores_df.merge(
        cohort[feature_cols]
        .assign(in_batch=result("classify_high_pay").probability)
        .drop_duplicates()
    )
    assert len(matched_df) > 1_000
    assert matched_df.probability.equals(matched_df.in_batch)


def test_streaming_prediction_rmse_is_comparable_to_least_squares(
    result, cohort, feed_cohort
):
    train_df = part(cohort, "train")
    scored_df = feed_cohort.merge(result("stream_score_pay"), validate="one_to_one")
    assert len(scored_df) == len(feed_cohort) == len(result("stream_score_pay"))
    assert scored_df.predicted_pay.notna().equals(
        scored_df.company_size.isin(train_df.company_size)
    )
    scored_df = scored_df.dropna(subset="predicted_pay")
    pay = scored_df.total_comp
    assert rmse(pay, scored_df.predicted_pay) < 1.02 * rmse(
        pay, predict_least_squares(train_df, scored_df)
    )


def test_model_queries_handle_empty_input(spark, empty_data):
    tables = {
        name: future.result()
        for name, future in run_queries(spark, empty_data, QUERIES).items()
    }
    assert tables.pop("run_salary_study")["metric_value"].to_pylist() == [None] * 5
    assert tables.pop("tune_tree_depth")["auc"].to_pylist() == [None] * 9
    assert {name: table.num_rows for name, table in tables.items()} == dict.fromkeys(
        tables, 0
    )


def test_two_responses_with_identical_features_yield_constant_models(spark, tmp_path):
    survey_tables = {
        form.table: [make_response(form, 3, base_salary=pay)]
        for form, pay in zip(FORMS, [50_000.0, 90_000.0])
    }
    feed = [version(1, 1, hour=0), version(2, 2, hour=0, seniority="Head")]
    data_dir = write_tables(tmp_path, **survey_tables, response_feed=feed)
    tables = {
        name: future.result().to_pandas()
        for name, future in run_queries(spark, data_dir, QUERIES).items()
    }
    assert list(tables["regress_pay_tree"].split) == ["train", "train"]
    assert (
        tables["classify_high_pay"][["probability", "prediction"]].to_numpy().tolist()
        == [[0.5, 0.0]] * 2
    )
    assert tables["pay_tree_rules"][
        ["node_id", "n_rows", "mean_pay"]
    ].to_numpy().tolist() == [[1, 2, 70_000]]
    assert sorted(tables["regress_pay_elastic_net"].coefficient) == [0, 0, 0, 70_000]
    assert list(
        tables["stream_score_pay"].sort_values("delivery_id").predicted_pay.fillna(0)
    ) == [70_000, 0]
    assert list(tables["score_feed_high_pay"].sort_values("delivery_id").scorable) == [
        True,
        False,
    ]
    assert tables["tune_tree_depth"].auc.isna().all()
    assert list(
        tables["validate_next_wave"].sort_values("test_wave").test_rmse.fillna(0)
    ) == [40_000, 0]
