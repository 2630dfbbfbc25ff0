"""Exact evaluation metrics over scored rows or cells, computed for any number of groups at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from wavefold.functions.moments import weighted_count, weighted_mean, weighted_variance
from wavefold.ml.cells import get_row_weight
from wavefold.operators.filters import drop_missing
from wavefold.operators.ranking import running_totals, running_totals_in_small_groups

_CLASSES = ["positive", "negative"]


def regression_metrics(
    scored_df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows, n_unscored, mean_actual, mean_predicted, constant_rmse, rmse, r2`` for each group.

    Rows with a null ``prediction`` count only toward ``n_unscored``. ``constant_rmse`` is the baseline error
    from predicting the group mean; ``r2`` is null if that error is 0.
    """
    weight = get_row_weight(scored_df)
    predicted = col("prediction")
    actual = when(isnotnull(predicted), col(label))
    variance = weighted_variance(actual, weight)
    mse = weighted_mean(F.pow(actual - predicted, 2), weight)
    return scored_df.groupBy(*by).agg(
        weighted_count(when(isnotnull(predicted), weight)).alias("n_rows"),
        weighted_count(when(isnull(predicted), weight)).alias("n_unscored"),
        weighted_mean(actual, weight).alias("mean_actual"),
        weighted_mean(predicted, weight).alias("mean_predicted"),
        sqrt(variance).alias("constant_rmse"),
        sqrt(mse).alias("rmse"),
        (1 - try_divide(mse, variance)).alias("r2"),
    )


def roc_curve(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``threshold, true_positives, false_positives, tpr, fpr`` for each distinct score, without binning."""
    return _cumulative_class_counts(df, score, label, by).select(
        *by,
        "threshold",
        col("running_positive").alias("true_positives"),
        col("running_negative").alias("false_positives"),
        try_divide("running_positive", "total_positive").alias("tpr"),
        try_divide("running_negative", "total_negative").alias("fpr"),
    )


def area_under_roc(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_positive, n_negative, auc`` for each group.

    ``auc`` is the probability that a positive row scores higher than a negative one, counting ties as half.
    It is null unless both classes are present.
    """
    return _compute_auc(_cumulative_class_counts(df, score, label, by), by)


def tree_auc(scored_df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``area_under_roc`` for a tree's ``probability``, which has at most one distinct value per leaf."""
    counts_df = _count_classes(scored_df, "probability", label, by)
    return _compute_auc(
        running_totals_in_small_groups(counts_df, by, [desc("threshold")], _CLASSES), by
    )


def confusion_counts(
    scored_df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_positive, n_negative, true_positives, false_positives, accuracy`` for a 0/1 ``prediction``."""
    weight = get_row_weight(scored_df)
    is_positive = col(label) == 1
    predicted_positive = col("prediction") == 1
    return scored_df.groupBy(*by).agg(
        weighted_count(when(is_positive, weight)).alias("n_positive"),
        weighted_count(when(~is_positive, weight)).alias("n_negative"),
        weighted_count(when(is_positive & predicted_positive, weight)).alias(
            "true_positives"
        ),
        weighted_count(when(~is_positive & predicted_positive, weight)).alias(
            "false_positives"
        ),
        weighted_mean(is_positive == predicted_positive, weight).alias("accuracy"),
    )


def _cumulative_class_counts(
    df: DataFrame, score: str, label: str, by: Sequence[str]
) -> DataFrame:
    """Compute cumulative class counts in descending score order, excluding rows with a missing score."""
    counts_df = _count_classes(drop_missing(df, [score]), score, label, by)
    return running_totals(counts_df, by, [desc("threshold")], _CLASSES)


def _count_classes(
    df: DataFrame, score: str, label: str, by: Sequence[str]
) -> DataFrame:
    """Count the positive and negative rows at each score."""
    weight = get_row_weight(df)
    return df.groupBy(*by, col(score).cast("double").alias("threshold")).agg(
        weighted_count(when(col(label) == 1, weight)).alias("positive"),
        weighted_count(when(col(label) == 0, weight)).alias("negative"),
    )


def _compute_auc(cumulative_df: DataFrame, by: Sequence[str]) -> DataFrame:
    positives_above = col("running_positive") - col("positive") / 2
    n_positive = F.sum("positive")
    n_negative = F.sum("negative")
    auc = try_divide(
        F.sum(positives_above * col("negative")), n_positive.cast("double") * n_negative
    )
    return cumulative_df.groupBy(*by).agg(
        zeroifnull(n_positive).alias("n_positive"),
        zeroifnull(n_negative).alias("n_negative"),
        auc.alias("auc"),
    )
