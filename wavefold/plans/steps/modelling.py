"""Feature engineering, prediction and model evaluation steps for the cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavefold.ml.encoding import Encoding, encode_rows, learn_encoding
from wavefold.ml.explain import feature_importances
from wavefold.ml.features import FeatureSet, summarize_features
from wavefold.ml.metrics import regression_metrics, tree_auc
from wavefold.ml.models import fit, prepare_training_data, train
from wavefold.operators.missing import impute, learn_fill_values
from wavefold.operators.profile import preview
from wavefold.operators.split import SPLIT, held_out_rows, training_rows
from wavefold.study.forms import RESPONSE_KEY
from wavefold.study.stages import split_rows
from wavefold.study.tasks import (
    CATEGORIES,
    HIGH_PAY_TREE_TASK,
    PAY_ELASTIC_NET_TASK,
    PAY_FEATURES,
    PAY_TREE_TASK,
)


def category_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode seniority level, company size and company type into separate array columns."""
    df, encoding = _encodable_rows(spark, data_dir)
    return df.select(
        *RESPONSE_KEY, *(encoding.indicators(name).alias(name) for name in CATEGORIES)
    )


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the pay models' unscaled feature vectors: one-hot indicators, then gender, age and experience."""
    df, encoding = _encodable_rows(spark, data_dir)
    return df.select(*RESPONSE_KEY, encoding.vector().alias("features"))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pay models' feature vectors, with each feature divided by its training standard deviation."""
    df, encoding = _encodable_rows(spark, data_dir)
    return df.select(
        *RESPONSE_KEY, encoding.vector(scaled=True).alias("scaled_features")
    )


def imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add vacation days and previous-year pay to the features, imputing their many missing values with the training mean."""
    optional_columns = ("vacation_days", "prev_total_comp")
    df = split_rows(spark, data_dir)
    imputed_df = impute(
        df, learn_fill_values(training_rows(df), optional_columns, "mean")
    )
    encoded = encode_rows(
        imputed_df,
        FeatureSet(
            CATEGORIES, (*PAY_FEATURES.numbers, *optional_columns), continuous=True
        ),
    )
    return encoded.rows.select(*RESPONSE_KEY, SPLIT, "features", "scaled_features")


def linear_pay_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each response's total pay with the linear model."""
    df = split_rows(spark, data_dir)
    model = train(df, PAY_ELASTIC_NET_TASK)
    return model.score(df).select(*RESPONSE_KEY, SPLIT, "total_comp", "prediction")


def pay_tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression tree's feature importances as shares of the total reduction in squared error."""
    return feature_importances(spark, train(split_rows(spark, data_dir), PAY_TREE_TASK))


def held_out_high_pay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with the high-pay classifier, keeping the input features and label."""
    df = split_rows(spark, data_dir)
    predictions_df = train(df, HIGH_PAY_TREE_TASK).score(held_out_rows(df))
    return predictions_df.select(
        *RESPONSE_KEY, *PAY_FEATURES.columns, "high_pay", "probability", "prediction"
    )


def preview_pay_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression tree's pay predictions for the first 20 test rows, ordered by wave and ID."""
    df = split_rows(spark, data_dir)
    predictions_df = train(df, PAY_TREE_TASK).score(held_out_rows(df))
    return preview(
        predictions_df.select(
            *RESPONSE_KEY, *PAY_FEATURES.columns, "total_comp", "prediction"
        ),
        RESPONSE_KEY,
    )


def high_pay_test_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-pay classifier's ROC AUC on the test set."""
    data = prepare_training_data(split_rows(spark, data_dir), HIGH_PAY_TREE_TASK)
    return tree_auc(fit(data).score(held_out_rows(data.cells)), data.task.label)


def linear_training_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's RMSE and R-squared on the training set."""
    data = prepare_training_data(
        training_rows(split_rows(spark, data_dir)), PAY_ELASTIC_NET_TASK
    )
    return regression_metrics(fit(data).score(data.cells), data.task.label).select(
        "n_rows", "rmse", "r2"
    )


def pay_tree_test_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regression tree's RMSE and R-squared on the test set."""
    data = prepare_training_data(split_rows(spark, data_dir), PAY_TREE_TASK)
    predictions_df = fit(data).score(held_out_rows(data.cells))
    return regression_metrics(predictions_df, data.task.label).select(
        "n_rows", "rmse", "r2"
    )


def _encodable_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Encoding]:
    df = split_rows(spark, data_dir)
    encoding = learn_encoding(summarize_features(df, PAY_FEATURES))
    return encoding.known_rows(df), encoding
