"""Steps that harmonize the three survey wave tables into a common schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wavefold.functions.dates import DATE_TEXT_LENGTH, parse_day_first
from wavefold.functions.numbers import (
    finite,
    parse_double,
    sum_non_null,
    truncate_to_int,
)
from wavefold.functions.text import regex_rewrite, text_prefix
from wavefold.operators.missing import fill_numbers
from wavefold.operators.schema import (
    copy_column,
    pad_columns,
    rename_columns,
    select_columns,
    union_tables,
)
from wavefold.sources.tables import read_table
from wavefold.study.forms import (
    FORM_2018,
    FORM_2019,
    FORM_2020,
    FORMS,
    QUESTIONS,
    RESPONSE_KEY,
    INTEGER_QUESTIONS,
    WaveForm,
    forms_with_question,
)
from wavefold.study.harmonize import align_wave_schema, parse_numbers
from wavefold.study.stages import harmonized_rows, raw_answers

EXTRA_PAY_COLUMNS = ("bonus", "stocks", "prev_bonus", "prev_stocks")


def studied_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns used by the study from the 2019 table."""
    return select_columns(
        read_table(spark, data_dir, FORM_2019.table),
        ["response_id", *FORM_2019.columns.values()],
    )


def aligned_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2020 answers with canonical column names and order, without converting values."""
    return _read_wave_answers(spark, data_dir, FORM_2020)


def padded_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2018 answers with typed null columns for questions added in later forms."""
    return pad_columns(_read_wave_answers(spark, data_dir, FORM_2018), QUESTIONS)


def salary_as_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy ``base_salary`` to ``total_comp`` for 2018, whose form does not distinguish the two."""
    salaries_df = _read_wave_answers(spark, data_dir, FORM_2018).select(
        *RESPONSE_KEY, "base_salary"
    )
    return copy_column(salaries_df, "base_salary", "total_comp")


def programming_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the technology answers under the column name used by dashboards."""
    answers_df = harmonized_rows(spark, data_dir).select(*RESPONSE_KEY, "technology")
    return rename_columns(answers_df, {"technology": "programming_language"})


def appended_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the text columns common to all waves by name, keeping every row."""
    common_columns = [
        "submitted",
        "gender",
        "city",
        "job_title",
        "seniority",
        "work_language",
        "company_size",
        "company_type",
    ]
    return raw_answers(spark, data_dir, common_columns)


def parsed_bonuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2020 free-text bonuses alongside their parsed amounts."""
    amount_columns = {
        f"{name}_amount": parse_double(col(name)) for name in ("bonus", "prev_bonus")
    }
    return (
        _read_wave_answers(spark, data_dir, FORM_2020)
        .select(*RESPONSE_KEY, "bonus", "prev_bonus")
        .withColumns(amount_columns)
    )


def parsed_whole_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return age, experience and vacation days alongside their values truncated to integers."""
    integer_columns = {
        f"whole_{name}": truncate_to_int(col(name)) for name in INTEGER_QUESTIONS
    }
    return _numbers(spark, data_dir, FORMS, INTEGER_QUESTIONS).withColumns(
        integer_columns
    )


def zero_filled_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing bonus and stock amounts with 0 for the waves that ask about bonuses."""
    return fill_numbers(
        _numbers(spark, data_dir, forms_with_question("bonus"), EXTRA_PAY_COLUMNS),
        EXTRA_PAY_COLUMNS,
    )


def variable_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the 2019 wave's bonus and stocks for the current and previous year. The 2020 form asks for these sums directly."""
    bonus, stocks, prev_bonus, prev_stocks = (
        finite(col(name)) for name in EXTRA_PAY_COLUMNS
    )
    return _read_wave_answers(spark, data_dir, FORM_2019).select(
        *RESPONSE_KEY,
        sum_non_null(bonus, stocks).alias("variable_pay"),
        sum_non_null(prev_bonus, prev_stocks).alias("prev_variable_pay"),
    )


def total_compensation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's base and total pay for the current and previous year."""
    pay_columns = ["base_salary", "total_comp", "prev_base_salary", "prev_total_comp"]
    return harmonized_rows(spark, data_dir).select(*RESPONSE_KEY, *pay_columns)


def date_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission timestamp alongside its date substring."""
    submitted_df = raw_answers(spark, data_dir, ["submitted"])
    return submitted_df.withColumn(
        "date_text", text_prefix(col("submitted"), DATE_TEXT_LENGTH)
    )


def dotted_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission timestamp alongside a copy normalized to the 2019 form's dot separators."""
    submitted_df = raw_answers(spark, data_dir, ["submitted"])
    return submitted_df.withColumn(
        "dotted", regex_rewrite(col("submitted"), [("/", ".")])
    )


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission timestamp alongside its parsed date."""
    return raw_answers(spark, data_dir, ["submitted"]).withColumn(
        "submitted_on", parse_day_first(col("submitted"))
    )


def _read_wave_answers(spark: SparkSession, data_dir: str, form: WaveForm) -> DataFrame:
    return align_wave_schema(read_table(spark, data_dir, form.table), form)


def _numbers(
    spark: SparkSession,
    data_dir: str,
    forms: Sequence[WaveForm],
    columns: Sequence[str],
) -> DataFrame:
    """Return the given columns as finite numbers, with nulls where a form omits the question."""
    waves_df = union_tables(
        parse_numbers(_read_wave_answers(spark, data_dir, form)) for form in forms
    )
    return waves_df.select(
        *RESPONSE_KEY, *(finite(col(name)).alias(name) for name in columns)
    )
