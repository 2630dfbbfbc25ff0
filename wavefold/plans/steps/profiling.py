"""Per-wave counts and summary statistics for tracing data quality issues to a specific year's form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavefold.operators import profile
from wavefold.plans.free_text.spellings import SEARCH_TEXTS
from wavefold.plans.profiles.quality import ADULT_AGE
from wavefold.study.cleaning import has_studied_gender
from wavefold.study.forms import forms_with_question
from wavefold.study.stages import (
    cleaned_rows,
    cohort_rows,
    harmonized_rows,
    raw_answers,
    split_rows,
)


def nan_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NaN base salaries per wave among the responses that pass the gender filter."""
    salaries_df = raw_answers(spark, data_dir, ["gender", "base_salary"]).filter(
        has_studied_gender()
    )
    return profile.missing_number_counts(salaries_df, ["base_salary"], ["wave"]).select(
        "wave", "n_nan"
    )


def size_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts of the raw company size labels per wave."""
    return profile.value_counts(
        harmonized_rows(spark, data_dir), "company_size", ["wave"]
    )


def underage_counts_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts of ages under 18 per wave, before cleaning."""
    return profile.value_counts_below(
        harmonized_rows(spark, data_dir), "age", ADULT_AGE, ["wave"]
    )


def technology_search_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-wave value counts of technology answers containing a search term, before cleaning."""
    answers_df = harmonized_rows(spark, data_dir, forms_with_question("technology"))
    return profile.value_counts_containing(
        answers_df, "technology", SEARCH_TEXTS, ["wave"]
    )


def number_summaries_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of each cleaned numeric column per wave."""
    pay_columns = ["base_salary", "prev_base_salary", "total_comp", "prev_total_comp"]
    return profile.describe(
        cleaned_rows(spark, data_dir),
        ["age", "experience_years", "vacation_days", *pay_columns],
        ["wave"],
    )


def approx_median_pay_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort's approximate median total pay per wave, with at most 1% rank error."""
    return profile.approx_quantiles(
        cohort_rows(spark, data_dir), "total_comp", {"median_pay": 0.5}, ["wave"]
    )


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training and test rows per wave."""
    return profile.value_counts(split_rows(spark, data_dir), "split", ["wave"])
