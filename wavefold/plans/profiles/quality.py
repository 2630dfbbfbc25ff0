"""Data quality profiles before and after cleaning. Each scans the waves once, however many stages it covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit, split, when

from wavefold.functions.text import replace_values
from wavefold.operators import profile
from wavefold.operators.drift import distribution_drift
from wavefold.operators.schema import rename_columns, union_tables
from wavefold.operators.trimming import trim_until_stable
from wavefold.study import cleaning
from wavefold.study.forms import WAVES
from wavefold.study.harmonize import ANSWER_COLUMNS
from wavefold.study.stages import cleaned_rows, harmonized_rows, read_waves

ADULT_AGE = 18
CATEGORY_COLUMNS = ("gender", "company_size", "company_type", "seniority", "technology")
NUMERIC_COLUMNS = ("age", "experience_years", "base_salary", "total_comp")
TEXT_COLUMNS = (
    "city",
    "job_title",
    "seniority",
    "work_language",
    "company_size",
    "company_type",
    "technology",
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per wave and column, for all responses and for the cohort."""
    return nulls_by_stage(harmonized_rows(spark, data_dir))


def nulls_by_stage(harmonized: DataFrame) -> DataFrame:
    """Compute ``null_profile`` for a harmonized DataFrame."""
    counts = profile.null_counts(
        cleaning.add_stage_flags(harmonized), ANSWER_COLUMNS, ["wave", "in_cohort"]
    )
    name = col("column_name")
    in_cohort = col("stage") == "cohort"
    # Recoding renames gender and imputes all missing ages. Other null counts are unchanged.
    recoded = {
        "column_name": when(in_cohort & (name == "gender"), "is_male").otherwise(name),
        "n_null": when(in_cohort & (name == "age"), 0).otherwise(col("n_null")),
    }
    return (
        _explode_by_stage(counts, cohort=col("in_cohort"))
        .withColumns(recoded)
        .groupBy("stage", "wave", "column_name")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_null").alias("n_null"))
    )


def nan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN and zero values in each raw double column. All three can represent a missing answer."""
    counts = []
    for form, df in read_waves(spark, data_dir).items():
        double_columns = [
            name for name, data_type in df.dtypes if data_type == "double"
        ]
        counts.append(
            profile.missing_number_counts(df, double_columns).select(
                lit(form.wave).alias("wave"), "*"
            )
        )
    return union_tables(counts)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses per category value before cleaning, after cleaning and in the cohort."""
    return categories_by_stage(harmonized_rows(spark, data_dir))


def categories_by_stage(harmonized: DataFrame) -> DataFrame:
    """Compute ``category_counts`` for a harmonized DataFrame. Values are recoded after aggregation, not per row."""
    flags = ["is_cleaned", "in_cohort"]
    answers = profile.unpivot_answers(
        cleaning.add_stage_flags(harmonized), CATEGORY_COLUMNS, flags
    )
    counts = profile.value_counts(answers, "answer", ["column_name", *flags])
    stage = col("stage")
    name = col("column_name")
    answer = col("answer")
    recoded = (
        when(stage == "harmonized", answer)
        .when(name == "gender", cleaning.is_male(answer).cast("string"))
        .when(
            name == "company_size",
            replace_values(answer, cleaning.COMPANY_SIZE_ALIASES),
        )
        .when(
            (name == "company_type") & (stage == "cohort"),
            replace_values(answer, cleaning.COMPANY_TYPE_ALIASES),
        )
        .otherwise(answer)
    )
    return (
        _explode_by_stage(counts, cleaned=col("is_cleaned"), cohort=col("in_cohort"))
        .groupBy("stage", "column_name", recoded.alias("answer"))
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def describe_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of age, experience and pay, before and after cleaning."""
    return numbers_by_stage(harmonized_rows(spark, data_dir))


def numbers_by_stage(harmonized: DataFrame) -> DataFrame:
    """Compute ``describe_numbers`` for a harmonized DataFrame."""
    before = {f"harmonized {name}": col(name) for name in NUMERIC_COLUMNS}
    after = {
        f"cleaned {name}": when(col("is_cleaned"), col(name))
        for name in NUMERIC_COLUMNS
    }
    combined = cleaning.fill_unknown_age(
        cleaning.add_stage_flags(harmonized).withColumns(before)
    ).withColumns(after)
    summary = profile.describe(combined, [*before, *after])
    name_parts = split("column_name", " ")
    return summary.select(
        name_parts[0].alias("stage"),
        name_parts[1].alias("column_name"),
        *summary.columns[1:],
    )


def underage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned responses at each age under 18, before and after imputing unknown ages."""
    valid_df = cleaning.add_stage_flags(harmonized_rows(spark, data_dir)).filter(
        "is_cleaned"
    )
    counts = profile.value_counts_below(valid_df, "age", ADULT_AGE).withColumn(
        "given_age", col("age")
    )
    unchanged = col("age") == col("given_age")
    return cleaning.fill_unknown_age(counts).select(
        col("given_age").alias("age"),
        col("n_rows").alias("n_before"),
        when(unchanged, col("n_rows")).otherwise(0).alias("n_after"),
    )


def approx_distinct_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each text column, per wave and overall (reported with a null wave)."""
    return profile.approx_distinct_counts(
        harmonized_rows(spark, data_dir), TEXT_COLUMNS, "wave"
    )


def frequent_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities, job titles and technologies that account for at least 1% of answers."""
    text_columns = ["city", "job_title", "technology"]
    frequent = profile.frequent_values(
        harmonized_rows(spark, data_dir), text_columns, one_in=100
    )
    return frequent.select(
        "column_name", "answer", "n_values", col("n_rows").alias("n_estimate")
    )


def wave_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each column's distribution drift between consecutive waves, on a scale of 0 to 1."""
    return distribution_drift(
        cleaned_rows(spark, data_dir),
        WAVES,
        categories=["city", "job_title", "seniority", "company_size", "company_type"],
        numbers=["age", "experience_years", "total_comp"],
    )


def trim_pay_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wave's base salary range after iteratively removing outliers beyond three standard deviations."""
    trimmed = trim_until_stable(harmonized_rows(spark, data_dir), "base_salary")
    salary_aliases = {
        "mean_value": "mean_salary",
        "min_value": "min_salary",
        "max_value": "max_salary",
    }
    return rename_columns(trimmed, {"n_passes": "n_rounds", **salary_aliases})


def _explode_by_stage(counts: DataFrame, **later_stages: Column) -> DataFrame:
    """Explode each row by ``stage``: 'harmonized' plus each later stage whose condition the row meets."""
    stages = array(
        lit("harmonized"),
        *(when(condition, stage) for stage, condition in later_stages.items()),
    )
    return counts.withColumn("stage", explode(stages)).filter(isnotnull("stage"))
