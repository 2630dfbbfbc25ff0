"""Train the study's models and report their predictions, fitted parameters and metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from wavefold.cluster import new_scratch_path
from wavefold.functions.expressions import all_of
from wavefold.ml.explain import linear_terms, tree_rules
from wavefold.ml.metrics import confusion_counts, regression_metrics, tree_auc
from wavefold.ml.models import Model, Task, fit, prepare_training_data, train
from wavefold.ml.selection import compare_tasks
from wavefold.operators.revisions import get_latest_versions
from wavefold.operators.schema import rename_columns
from wavefold.operators.split import SPLIT, held_out_rows, training_rows
from wavefold.sources.stores import VERSION_ORDER
from wavefold.study import cleaning
from wavefold.study.forms import RESPONSE_KEY, VERSION_KEY
from wavefold.study.harmonize import harmonize_feed
from wavefold.study.stages import read_feed, split_rows
from wavefold.study.tasks import (
    GENDER_TREE_TASK,
    HIGH_PAY_TREE_TASK,
    PAY_ELASTIC_NET_TASK,
    PAY_TREE_TASK,
)

log = logging.getLogger(__name__)


def classify_high_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each respondent's probability of earning at least 70,000 with a depth-5 decision tree."""
    return _fit_predict(split_rows(spark, data_dir), HIGH_PAY_TREE_TASK)


def classify_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each respondent's probability of being male with a depth-10 tree. Features include pay, not gender."""
    return _fit_predict(split_rows(spark, data_dir), GENDER_TREE_TASK)


def regress_pay_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each respondent's total pay with a depth-5 regression tree."""
    return _fit_predict(split_rows(spark, data_dir), PAY_TREE_TASK)


def regress_pay_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net model of total pay and return its coefficients and training metrics."""
    data = prepare_training_data(
        training_rows(split_rows(spark, data_dir)), PAY_ELASTIC_NET_TASK
    )
    model = fit(data)
    metrics = regression_metrics(model.score(data.cells), data.task.label).first()
    return linear_terms(spark, model).withColumns(
        {
            "n_train": lit(metrics.n_rows).cast("bigint"),
            "train_rmse": lit(metrics.rmse).cast("double"),
            "train_r2": lit(metrics.r2).cast("double"),
        }
    )


def pay_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression tree's decision rules with each split's reduction in squared error."""
    model = train(split_rows(spark, data_dir), PAY_TREE_TASK)
    return rename_columns(tree_rules(spark, model), {"mean_label": "mean_pay"})


def compare_pay_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the metrics of the linear model and the regression tree on the same train/test split."""
    return compare_tasks(
        split_rows(spark, data_dir),
        {"elastic_net": PAY_ELASTIC_NET_TASK, "pay_tree": PAY_TREE_TASK},
    )


def high_pay_errors_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-pay classifier's true and false positives on the test split by wave, seniority and gender."""
    data = prepare_training_data(
        split_rows(spark, data_dir), HIGH_PAY_TREE_TASK, keep=["wave"]
    )
    predictions = fit(data).score(held_out_rows(data.cells))
    counts = confusion_counts(
        predictions, data.task.label, ["wave", "seniority", "is_male"]
    )
    return rename_columns(counts, {"n_positive": "n_high", "n_negative": "n_low"})


def score_feed_high_pay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the classifier, save it to ``output`` and score the latest version of each late or edited response."""
    output = output or new_scratch_path(spark, "high_pay_model")
    train(split_rows(spark, data_dir), HIGH_PAY_TREE_TASK).save(spark, output)
    return score_latest_versions(read_feed(spark, data_dir), Model.load(spark, output))


def score_latest_versions(feed: DataFrame, model: Model) -> DataFrame:
    """Score the latest version of each response. Pay is ignored because it is the prediction target.

    A response is ``scorable`` if it passes the other cohort checks and all its categories were seen in training.
    """
    checks = {**cleaning.cleaning_checks(), **cleaning.cohort_checks()}
    eligible = all_of(
        checks[name] for name in ("gender", "experience", "company_type", "seniority")
    )
    harmonized = harmonize_feed(feed).withColumn("eligible", eligible)
    recoded = cleaning.recode_for_models(cleaning.recode_answers(harmonized))
    versions = recoded.select(*VERSION_KEY, "eligible", *model.encoding.columns)
    latest_versions = get_latest_versions(versions, "response_id", VERSION_ORDER)
    predictions = model.score(
        latest_versions, unscorable="keep", only_if=col("eligible")
    )
    scorable = isnotnull("probability").alias("scorable")
    return predictions.select(
        "response_id", "delivery_id", scorable, "probability", "prediction"
    )


def _fit_predict(df: DataFrame, task: Task) -> DataFrame:
    """Fit on the training split and predict on both splits.

    The test metric is logged and stored in the ``prediction`` column's metadata.
    """
    data = prepare_training_data(df, task)
    model = fit(data)
    test_df = model.score(held_out_rows(data.cells))
    if task.binary:
        metrics = {"test_auc": tree_auc(test_df, task.label).first().auc}
        output_columns = ["probability", "prediction"]
    else:
        metrics = {"test_r2": regression_metrics(test_df, task.label).first().r2}
        output_columns = ["prediction"]
    log.info("Tree for %s: %s", task.label, metrics)
    return (
        model.score(df)
        .select(*RESPONSE_KEY, SPLIT, task.label, *output_columns)
        .withMetadata("prediction", metrics)
    )
