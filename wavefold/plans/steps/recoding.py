"""Filtering and recoding steps, each applied independently to all harmonized responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wavefold.functions.numbers import indicator, threshold_label
from wavefold.functions.text import replace_values
from wavefold.operators.filters import (
    drop_missing,
    exclude_value,
    keep_categories,
    trim_outliers,
)
from wavefold.operators.missing import fill_categories
from wavefold.study import cleaning
from wavefold.study.forms import RESPONSE_KEY
from wavefold.study.stages import harmonized_rows, raw_answers, read_rules


def without_diverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep responses that report a gender other than 'Diverse', a group too small for the study to compare."""
    return exclude_value(
        _select_harmonized_columns(spark, data_dir, "gender"), "gender", "Diverse"
    )


def with_gender_and_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop responses whose raw gender or base salary is null or NaN."""
    required_columns = ["gender", "base_salary"]
    return drop_missing(
        raw_answers(spark, data_dir, required_columns), required_columns
    )


def within_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep responses whose pay and experience are non-null and within the outlier bounds."""
    return trim_outliers(
        _select_harmonized_columns(spark, data_dir, *cleaning.UPPER_BOUNDS),
        cleaning.UPPER_BOUNDS,
    )


def in_modelled_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep responses with a modelled company type and seniority level, before aliases are normalized."""
    return keep_categories(
        _select_harmonized_columns(spark, data_dir, *cleaning.COHORT_LABELS),
        cleaning.COHORT_LABELS,
    )


def recoded_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gender answer alongside its ``is_male`` flag."""
    return _select_harmonized_columns(spark, data_dir, "gender").withColumn(
        "is_male", cleaning.is_male(col("gender"))
    )


def gender_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gender answer with ``is_male`` encoded as 1.0 or 0.0 for the models."""
    return recoded_genders(spark, data_dir).withColumn(
        "is_male", indicator(col("is_male"))
    )


def merged_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company size alongside its normalized size band."""
    size_band = replace_values(col("company_size"), cleaning.COMPANY_SIZE_ALIASES)
    return _select_harmonized_columns(spark, data_dir, "company_size").withColumn(
        "size_band", size_band
    )


def merged_company_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company type alongside its normalized category."""
    return _select_harmonized_columns(spark, data_dir, "company_type").withColumn(
        "merged_type", cleaning.merged_company_type()
    )


def folded_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technology answer alongside its value normalized by the spelling rules."""
    return cleaning.group_technologies(
        _select_harmonized_columns(spark, data_dir, "technology"),
        read_rules(spark, data_dir),
    )


def high_pay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's total pay alongside its ``high_pay`` label."""
    high_pay = threshold_label(col("total_comp"), cleaning.HIGH_PAY_THRESHOLD)
    return _select_harmonized_columns(spark, data_dir, "total_comp").withColumn(
        "high_pay", high_pay
    )


def filled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the optional text columns with the string 'None'."""
    text_columns = ["city", "job_title", "work_language", "company_size", "technology"]
    return fill_categories(
        _select_harmonized_columns(spark, data_dir, *text_columns), text_columns
    )


def filled_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute unknown ages. Experience is returned unchanged, since 0 is a valid value there."""
    return cleaning.fill_unknown_age(
        _select_harmonized_columns(spark, data_dir, "age", "experience_years")
    )


def _select_harmonized_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return harmonized_rows(spark, data_dir).select(*RESPONSE_KEY, *columns)
