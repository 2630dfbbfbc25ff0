"""Audit reports covering every response and answer that cleaning changes or removes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from wavefold.functions.dates import DATE_TEXT_LENGTH, parse_day_first
from wavefold.functions.numbers import parse_double, truncate_to_int
from wavefold.functions.text import text_prefix
from wavefold.operators.audit import find_duplicates, funnel
from wavefold.operators.filters import list_outliers
from wavefold.operators.joins import fill_missing_groups
from wavefold.operators.profile import unpivot_answers, value_counts
from wavefold.operators.schema import union_tables
from wavefold.study import cleaning
from wavefold.study.forms import (
    NUMERIC_QUESTIONS,
    RESPONSE_KEY,
    WAVES,
    INTEGER_QUESTIONS,
)
from wavefold.study.harmonize import align_wave_schema
from wavefold.study.stages import harmonized_rows, read_waves


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, dropped and remaining responses per wave for each cleaning and cohort rule."""
    checks = {**cleaning.cleaning_checks(), **cleaning.cohort_checks()}
    steps = [
        (wave, step_no, step)
        for wave in WAVES
        for step_no, step in enumerate(checks, start=1)
    ]
    funnel_df = funnel(harmonized_rows(spark, data_dir), checks, ["wave"])
    count_cols = ["rows_in", "rows_dropped", "rows_left"]
    return fill_missing_groups(
        funnel_df, steps, "wave int, step_no int, step string", count_cols
    )


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that cleaning drops, each with all of its rejection reasons."""
    rejected_df = cleaning.add_stage_flags(harmonized_rows(spark, data_dir)).filter(
        ~col("is_cleaned")
    )
    return rejected_df.select(
        *RESPONSE_KEY, cleaning.rejection_reasons().alias("reasons")
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pay and experience answers that reach the outlier filter and are at or above their upper bound."""
    return outliers_of(harmonized_rows(spark, data_dir))


def outliers_of(harmonized: DataFrame) -> DataFrame:
    """Compute ``outlier_rows`` for a harmonized table."""
    return list_outliers(
        harmonized.filter(cleaning.has_studied_gender()),
        RESPONSE_KEY,
        cleaning.UPPER_BOUNDS,
    )


def double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate responses: those with identical answers within the same wave and day."""
    return find_duplicates(
        harmonized_rows(spark, data_dir), "response_id", keep=["wave"]
    )


def unparsed_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw date or number string that harmonization parses to null."""
    failure_dfs = []
    for form, wave_df in read_waves(spark, data_dir).items():
        answers_df = align_wave_schema(wave_df, form)
        string_cols = [
            name
            for name, dtype in answers_df.dtypes
            if dtype == "string" and name in ("submitted", *NUMERIC_QUESTIONS)
        ]
        unparsed_df = answers_df.withColumns(
            {name: _text_if_unparsed(name) for name in string_cols}
        )
        failure_dfs.append(unpivot_answers(unparsed_df, string_cols, ["wave"]))
    counts_df = value_counts(
        union_tables(failure_dfs).filter(isnotnull("answer")),
        "answer",
        ["wave", "column_name"],
    )
    return counts_df.toDF("wave", "field_name", "raw_text", "n_rows")


def _text_if_unparsed(col_name: str) -> Column:
    text = col(col_name)
    if col_name == "submitted":
        # Strip the time of day: parsing ignores it, and it would make every failure distinct.
        return when(isnull(parse_day_first(text)), text_prefix(text, DATE_TEXT_LENGTH))
    number = (
        truncate_to_int(parse_double(text))
        if col_name in INTEGER_QUESTIONS
        else parse_double(text)
    )
    return when(isnull(number), text)
