"""Harmonize the wave tables into one typed schema. All transformations are row-wise, so they support streaming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from wavefold.functions.dates import parse_day_first
from wavefold.functions.numbers import finite, parse_decimal, total_pay, truncate_to_int
from wavefold.operators.schema import align_schema, pad_columns, union_tables
from wavefold.study.forms import (
    FEED_FORM,
    FORMS,
    NUMERIC_QUESTIONS,
    QUESTIONS,
    VERSION_KEY,
    INTEGER_QUESTIONS,
    WaveForm,
)

ANSWER_COLUMNS = (
    "submitted_on",
    "age",
    "gender",
    "city",
    "job_title",
    "experience_years",
    "seniority",
    "work_language",
    "company_size",
    "company_type",
    "base_salary",
    "prev_base_salary",
    "total_comp",
    "prev_total_comp",
    "vacation_days",
    "technology",
)


def harmonize(
    tables: Mapping[WaveForm, DataFrame], keys: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Union the waves into one DataFrame with ``wave``, ``keys`` and ``ANSWER_COLUMNS``. No rows are dropped."""
    unioned_df = union_tables(
        parse_numbers(align_wave_schema(df, form, keys)) for form, df in tables.items()
    )
    return derive_answers(pad_columns(unioned_df, QUESTIONS), ["wave", *keys])


def harmonize_feed(feed_df: DataFrame) -> DataFrame:
    """Harmonize the feed's response versions, returning ``VERSION_KEY`` and ``ANSWER_COLUMNS``."""
    return harmonize({FEED_FORM: feed_df}, VERSION_KEY).drop("wave")


def align_wave_schema(
    df: DataFrame, form: WaveForm, keys: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Map a wave's raw columns to their canonical names and add ``wave``. Fails if a source column is missing."""
    column_mapping = {**{name: name for name in keys}, **form.columns}
    return align_schema(df, column_mapping, form.table).withColumn(
        "wave", lit(form.wave)
    )


def parse_numbers(df: DataFrame) -> DataFrame:
    """Parse the numeric question columns that are stored as strings."""
    string_cols = [
        name
        for name, data_type in df.dtypes
        if name in NUMERIC_QUESTIONS and data_type == "string"
    ]
    return (
        df.withColumns({name: parse_decimal(col(name)) for name in string_cols})
        if string_cols
        else df
    )


def derive_answers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Derive the submission date, integer answers and both years' total pay from ``wave`` and all ``QUESTIONS``."""
    return df.select(*keys, *_answer_columns())


@cache
def _answer_columns() -> tuple[Column, ...]:
    """Build the expressions for ``ANSWER_COLUMNS``.

    Cached because nearly every query uses them and building each expression node requires JVM calls.
    """
    numeric = {name: finite(col(name)) for name in NUMERIC_QUESTIONS}
    no_prev_total = col("wave").isin(
        [form.wave for form in FORMS if not form.has_prev_total]
    )
    prev_total = total_pay(
        numeric["prev_base_salary"], numeric["prev_bonus"], numeric["prev_stocks"]
    )
    derived = {
        **numeric,
        **{name: truncate_to_int(numeric[name]) for name in INTEGER_QUESTIONS},
        "submitted_on": parse_day_first(col("submitted")),
        "total_comp": total_pay(
            numeric["base_salary"], numeric["bonus"], numeric["stocks"]
        ),
        "prev_total_comp": when(~no_prev_total, prev_total),
    }
    return tuple(
        derived[name].alias(name) if name in derived else col(name)
        for name in ANSWER_COLUMNS
    )
