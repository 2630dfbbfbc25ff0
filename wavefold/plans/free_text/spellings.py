"""Search, normalize and group spelling variants of technologies and job titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnotnull

from wavefold.operators.profile import (
    unpivot_answers,
    value_counts,
    value_counts_containing,
)
from wavefold.operators.spelling import trace_spelling
from wavefold.operators.typos import suggest_corrections
from wavefold.study.forms import forms_with_question
from wavefold.study.roles import assign_roles
from wavefold.study.stages import grouped_rows, harmonized_rows, read_rules

# Substrings that match spelling variants of Python, JavaScript, TypeScript, C and C++.
SEARCH_TEXTS = ("Py", "py", "script", "Script", "C", "C++")


def technology_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the technology answers containing each search string, before and after normalization."""
    cleaned = grouped_rows(spark, data_dir, forms_with_question("technology"))
    answers = unpivot_answers(cleaned, ["technology", "technology_group"])
    return value_counts_containing(answers, "answer", SEARCH_TEXTS, ["column_name"])


def fold_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct technology answer with its normalized value and the spelling rules that changed it."""
    responses = harmonized_rows(
        spark, data_dir, forms_with_question("technology")
    ).filter(isnotnull("technology"))
    trace = trace_spelling(col("technology"), read_rules(spark, data_dir))
    normalized = value_counts(responses, "technology").select(
        "technology", inline(array(trace)), "n_rows"
    )
    return normalized.withColumnRenamed("text", "technology_group")


def suggest_technology_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling rules for rare technology answers that are likely typos of common ones."""
    return suggest_corrections(
        grouped_rows(spark, data_dir, forms_with_question("technology")),
        "technology_group",
    )


def group_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct job title to its canonical spelling and one of a dozen role categories."""
    return assign_roles(harmonized_rows(spark, data_dir))
