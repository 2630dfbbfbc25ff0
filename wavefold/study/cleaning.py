"""Filtering and recoding rules for the study's responses. None of these transformations trigger a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    when,
)

from wavefold.functions.expressions import all_of
from wavefold.functions.numbers import indicator, threshold_label
from wavefold.functions.text import recode_boolean, replace_values
from wavefold.operators.filters import keep_categories, trim_outliers
from wavefold.operators.missing import replace_sentinel
from wavefold.operators.schema import rename_columns
from wavefold.operators.spelling import SpellingRule, normalize_spellings

# The study compares two genders; the forms spell each in two ways.
MALE_LABELS = ("Male", "M")
FEMALE_LABELS = ("Female", "F")

# Values above these bounds are treated as data entry errors. The bounds are checked in this order.
UPPER_BOUNDS = {"base_salary": 500_000, "total_comp": 500_000, "experience_years": 50}

# Approximate mean age, used to impute ages that are missing or 0.
DEFAULT_AGE = 31

# Canonical labels for company size ranges and company types that differ between forms.
COMPANY_SIZE_ALIASES = {"11-50": "10-50", "50-100": "51-100", "100-1000": "101-1000"}
COMPANY_TYPE_ALIASES = {
    "Agency": "Consulting / Agency",
    "Outsource": "Bodyshop / Outsource",
}

# Company types and seniority levels with enough responses to model.
COHORT_LABELS = {
    "company_type": (
        "Bank",
        "Bodyshop / Outsource",
        "Consulting / Agency",
        "Product",
        "Startup",
        "University",
    ),
    "seniority": ("Junior", "Middle", "Senior", "Lead", "Principal", "Head"),
}

# Approximate median total compensation, in euros per year.
HIGH_PAY_THRESHOLD = 70_000


def clean(harmonized_df: DataFrame) -> DataFrame:
    """Filter to responses with a studied gender and with pay and experience within bounds, then recode them."""
    return recode_answers(
        trim_outliers(harmonized_df.filter(has_studied_gender()), UPPER_BOUNDS)
    )


def recode_answers(harmonized_df: DataFrame) -> DataFrame:
    """Recode ``gender`` as ``is_male``, normalize company sizes and impute unknown ages. No rows are dropped."""
    recoded_df = harmonized_df.withColumns(
        {
            "gender": is_male(col("gender")),
            "company_size": replace_values(col("company_size"), COMPANY_SIZE_ALIASES),
        }
    )
    return fill_unknown_age(rename_columns(recoded_df, {"gender": "is_male"}))


def fill_unknown_age(df: DataFrame) -> DataFrame:
    """Replace a null or zero ``age`` with ``DEFAULT_AGE``."""
    return replace_sentinel(df, ["age"], 0, DEFAULT_AGE)


def group_technologies(df: DataFrame, rules: Sequence[SpellingRule]) -> DataFrame:
    """Add ``technology_group`` by normalizing ``technology`` with the spelling rules."""
    return normalize_spellings(df, "technology", "technology_group", rules)


def filter_to_cohort(cleaned_df: DataFrame) -> DataFrame:
    """Filter to modelled company types and seniority levels, encoding ``is_male`` and ``high_pay`` as 1.0 or 0.0."""
    return keep_categories(recode_for_models(cleaned_df), COHORT_LABELS)


def recode_for_models(cleaned_df: DataFrame) -> DataFrame:
    """Normalize company types and encode the ``is_male`` and ``high_pay`` labels. No rows are dropped."""
    return cleaned_df.withColumns(
        {
            "company_type": merged_company_type(),
            "is_male": indicator(col("is_male")),
            "high_pay": threshold_label(col("total_comp"), HIGH_PAY_THRESHOLD),
        }
    )


def is_male(gender: Column) -> Column:
    """Return true for male labels, false for female labels and null otherwise."""
    return recode_boolean(gender, MALE_LABELS, FEMALE_LABELS)


def has_studied_gender() -> Column:
    """Return whether a harmonized response has one of the two genders that the study compares."""
    return col("gender").isin(*MALE_LABELS, *FEMALE_LABELS)


def merged_company_type() -> Column:
    """Return ``company_type`` with aliases mapped to their canonical labels."""
    return replace_values(col("company_type"), COMPANY_TYPE_ALIASES)


def cleaning_checks() -> dict[str, Column]:
    """Return the predicates that ``clean`` applies to harmonized responses, in order. Null counts as a failure."""
    return {
        "gender": has_studied_gender(),
        "base_present": isnotnull("base_salary"),
        "base_bound": _within_bound("base_salary"),
        "total_bound": _within_bound("total_comp"),
        "experience": _within_bound("experience_years"),
    }


def cohort_checks() -> dict[str, Column]:
    """Return the predicates that ``filter_to_cohort`` applies in addition to the cleaning checks."""
    return {
        "company_type": merged_company_type().isin(*COHORT_LABELS["company_type"]),
        "seniority": col("seniority").isin(*COHORT_LABELS["seniority"]),
    }


def add_stage_flags(harmonized_df: DataFrame) -> DataFrame:
    """Add non-null ``is_cleaned`` and ``in_cohort`` flags so that a single pass can report on every stage."""
    is_cleaned = coalesce(all_of(cleaning_checks().values()), lit(False))
    in_cohort = is_cleaned & coalesce(all_of(cohort_checks().values()), lit(False))
    return harmonized_df.withColumns({"is_cleaned": is_cleaned, "in_cohort": in_cohort})


def rejection_reasons() -> Column:
    """Return an array of all reasons why ``clean`` rejects a harmonized response, empty for valid responses."""
    conditions = {
        "gender_missing": isnull("gender"),
        "gender_other": ~has_studied_gender(),
        "base_missing": isnull("base_salary"),
        "base_too_high": ~_within_bound("base_salary"),
        "total_too_high": ~_within_bound("total_comp"),
        "experience_missing": isnull("experience_years"),
        "experience_too_high": ~_within_bound("experience_years"),
    }
    return array_compact(
        array(*(when(condition, reason) for reason, condition in conditions.items()))
    )


def _within_bound(column_name: str) -> Column:
    return col(column_name) <= UPPER_BOUNDS[column_name]
