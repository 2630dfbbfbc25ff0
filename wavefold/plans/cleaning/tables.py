"""The study's harmonized, cleaned and cohort tables, and the response counts by seniority."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavefold.operators.profile import value_counts
from wavefold.study.cleaning import filter_to_cohort
from wavefold.study.stages import cohort_rows, grouped_rows, harmonized_rows


def harmonize_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all waves into one typed table, with total pay for the current and previous year.

    No response is dropped. An answer that is not a valid number or date becomes null.
    """
    return harmonized_rows(spark, data_dir)


def clean_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid responses, with labels recoded, missing ages imputed and technology spellings normalized."""
    return grouped_rows(spark, data_dir)


def model_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned responses for the modelled company types and seniority levels, with the target labels."""
    return filter_to_cohort(grouped_rows(spark, data_dir))


def seniority_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cohort's responses by seniority level."""
    return value_counts(cohort_rows(spark, data_dir), "seniority")
