"""Cohort preprocessing for modeling. All fitted values are computed from the training split only."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, try_divide

from wavefold.functions.numbers import sum_non_null
from wavefold.operators.joins import fill_missing_groups
from wavefold.operators.missing import fill_categories, impute, learn_fill_values
from wavefold.operators.profile import correlations, unpivot_answers, value_counts
from wavefold.operators.split import (
    SPLIT,
    TEST,
    TRAIN,
    assign_split_by_content,
    training_rows,
)
from wavefold.study.cleaning import filter_to_cohort
from wavefold.study.forms import RESPONSE_KEY
from wavefold.study.stages import cohort_rows, grouped_rows, split_rows
from wavefold.study.tasks import BINARY_LABELS

IMPUTED_NUMBERS = ("age", "experience_years", "vacation_days", "prev_total_comp")
OPTIONAL_TEXTS = (
    "city",
    "job_title",
    "work_language",
    "company_size",
    "technology",
    "technology_group",
)


def split_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each cohort response to the training (about 80%) or test split."""
    return split_rows(spark, data_dir).select(*RESPONSE_KEY, SPLIT)


def split_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the key columns and deterministically split the cohort about 80/20 by row content."""
    return assign_split_by_content(
        filter_to_cohort(grouped_rows(spark, data_dir)).drop(*RESPONSE_KEY), 0.8, seed=1
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class counts and proportions for each binary label and split."""
    labels = unpivot_answers(split_rows(spark, data_dir), BINARY_LABELS, [SPLIT]).toDF(
        SPLIT, "label_name", "label_value"
    )
    counts = fill_missing_groups(
        value_counts(labels, "label_value", [SPLIT, "label_name"]),
        product((TRAIN, TEST), BINARY_LABELS, (0.0, 1.0)),
        "split string, label_name string, label_value double",
        ["n_rows"],
    )
    split_size = F.sum("n_rows").over(Window.partitionBy(SPLIT, "label_name"))
    return counts.withColumn("share", try_divide("n_rows", split_size))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's numeric columns as doubles, imputing missing values with the training mean."""
    columns = ("total_comp", *IMPUTED_NUMBERS)
    numeric_df = split_rows(spark, data_dir).select(*RESPONSE_KEY, SPLIT, *columns)
    return impute(
        numeric_df, learn_fill_values(training_rows(numeric_df), columns, "mean")
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's numeric columns as doubles, imputed with the training median, plus missing-value flags."""
    numeric_df = split_rows(spark, data_dir).select(
        *RESPONSE_KEY,
        SPLIT,
        *IMPUTED_NUMBERS,
        isnull("vacation_days").alias("vacation_missing"),
        isnull("prev_total_comp").alias("prev_total_missing"),
    )
    return impute(
        numeric_df,
        learn_fill_values(training_rows(numeric_df), IMPUTED_NUMBERS, "median"),
    )


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the cohort's optional text columns with 'None' and count the filled values per row."""
    n_filled = sum_non_null(*(isnull(name).cast("int") for name in OPTIONAL_TEXTS))
    cohort = filter_to_cohort(grouped_rows(spark, data_dir))
    return fill_categories(
        cohort.select(*RESPONSE_KEY, *OPTIONAL_TEXTS, n_filled.alias("n_filled")),
        OPTIONAL_TEXTS,
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the cohort's numeric columns, using rows where both values are present."""
    numeric_columns = [
        "age",
        "experience_years",
        "is_male",
        "prev_total_comp",
        "total_comp",
        "vacation_days",
    ]
    return correlations(cohort_rows(spark, data_dir), numeric_columns)
