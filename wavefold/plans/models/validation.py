"""Hyperparameter tuning, model validation and baselines."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from wavefold.ml.baselines import find_best_splits, group_mean_metrics
from wavefold.ml.cells import WEIGHT_COLUMN, count_cells
from wavefold.ml.metrics import area_under_roc, roc_curve
from wavefold.ml.selection import (
    compare_tasks,
    cross_validate_depth,
    regularization_path,
    walk_forward_validate,
)
from wavefold.operators.joins import fill_missing_groups
from wavefold.operators.split import SPLIT, draw, training_rows
from wavefold.study.forms import RESPONSE_KEY, WAVES
from wavefold.study.roles import add_role
from wavefold.study.stages import cohort_rows, split_rows
from wavefold.study.tasks import (
    BINARY_LABELS,
    CATEGORIES,
    HIGH_PAY_TREE_TASK,
    PAY_ELASTIC_NET_TASK,
    PAY_FEATURES,
)

SINGLE_FEATURE_PREDICTORS = (
    "age",
    "experience_years",
    "prev_base_salary",
    "vacation_days",
)


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the high-pay tree's depth with three-fold cross-validation on the training split."""
    return cross_validate_depth(
        split_rows(spark, data_dir),
        HIGH_PAY_TREE_TASK,
        (3, 5, 10),
        draw("response_id"),
        n_folds=3,
    )


def elastic_net_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear pay model's regularization path, showing which coefficients stay nonzero."""
    return regularization_path(
        split_rows(spark, data_dir), PAY_ELASTIC_NET_TASK, (0.3, 30, 300, 3000)
    )


def validate_next_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run walk-forward validation of the linear pay model, predicting each wave from the earlier waves only."""
    return walk_forward_validate(
        cohort_rows(spark, data_dir), PAY_ELASTIC_NET_TASK, WAVES[1:]
    )


def pay_model_with_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear pay model's metrics with and without job role as a feature.

    Roles are derived from job titles only, without using pay.
    """
    task_with_roles = replace(
        PAY_ELASTIC_NET_TASK,
        features=replace(PAY_FEATURES, categories=(*CATEGORIES, "role")),
    )
    df = add_role(split_rows(spark, data_dir), RESPONSE_KEY)
    return compare_tasks(
        df, {"without_roles": PAY_ELASTIC_NET_TASK, "with_roles": task_with_roles}
    )


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of individual features for each label, as a baseline for the classifiers."""
    scores = cohort_rows(spark, data_dir).unpivot(
        list(BINARY_LABELS), list(SINGLE_FEATURE_PREDICTORS), "score_name", "score"
    )
    cells = count_cells(scores, scores.columns)
    labelled = cells.unpivot(
        ["score_name", "score", WEIGHT_COLUMN],
        list(BINARY_LABELS),
        "label_name",
        "label",
    )
    return fill_missing_groups(
        area_under_roc(labelled, "score", "label", ["label_name", "score_name"]),
        product(BINARY_LABELS, SINGLE_FEATURE_PREDICTORS),
        "label_name string, score_name string",
        ["n_positive", "n_negative"],
    )


def prev_salary_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of last year's base salary as a high-pay predictor, for threshold selection."""
    return roc_curve(cohort_rows(spark, data_dir), "prev_base_salary", "high_pay")


def baseline_pay_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate baselines that predict the mean pay by seniority, or by seniority and city."""
    metrics = group_mean_metrics(
        split_rows(spark, data_dir), "total_comp", level="seniority", peer="city"
    )
    return metrics.select("baseline", SPLIT, "n_rows", "rmse", "r2")


def best_pay_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the split threshold for each numeric feature that explains the most pay variance in the training data."""
    return find_best_splits(
        training_rows(split_rows(spark, data_dir)),
        ("is_male", *SINGLE_FEATURE_PREDICTORS),
        "total_comp",
    )
