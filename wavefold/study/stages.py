"""DataFrames for each stage of the study pipeline, read lazily from a data directory.

Each stage only projects and filters the previous one, so Spark can prune the columns a job does not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wavefold.cluster import run_concurrently
from wavefold.operators.schema import union_tables
from wavefold.operators.spelling import SpellingRule, rules_from_table
from wavefold.operators.split import assign_split
from wavefold.operators.uploads import WaveHeaders, headers_from_table
from wavefold.sources.tables import read_table
from wavefold.study.cleaning import clean, group_technologies, filter_to_cohort
from wavefold.study.forms import FORMS, RESPONSE_KEY, WaveForm
from wavefold.study.harmonize import harmonize, align_wave_schema

EXPORTS_TABLE = "wave_exports"
FEED_TABLE = "response_feed"
HEADERS_TABLE = "wave_headers"
RULES_TABLE = "technology_rules"
UPLOADS_TABLE = "survey_csv"


def read_waves(
    spark: SparkSession, data_dir: str, forms: Sequence[WaveForm] = FORMS
) -> dict[WaveForm, DataFrame]:
    """Read each wave's raw table, keyed by form."""
    tables = run_concurrently(
        spark, lambda form: read_table(spark, data_dir, form.table), forms
    )
    return dict(zip(forms, tables, strict=True))


def read_rules(spark: SparkSession, data_dir: str) -> list[SpellingRule]:
    """Read the ordered list of technology spelling rules."""
    return rules_from_table(read_table(spark, data_dir, RULES_TABLE))


def read_headers(spark: SparkSession, data_dir: str) -> WaveHeaders:
    """Read the expected CSV header for each question in each wave."""
    return headers_from_table(read_table(spark, data_dir, HEADERS_TABLE))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full delivery history of late and edited responses."""
    return read_table(spark, data_dir, FEED_TABLE)


def read_uploads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, WaveHeaders]:
    """Read the unparsed records of the uploaded CSV files and the required headers for each wave."""
    return read_table(spark, data_dir, UPLOADS_TABLE), read_headers(spark, data_dir)


def raw_answers(
    spark: SparkSession, data_dir: str, questions: Sequence[str]
) -> DataFrame:
    """Union the raw answers to ``questions``, which must exist with the same data type in every wave."""
    wave_dfs = (
        align_wave_schema(df, form) for form, df in read_waves(spark, data_dir).items()
    )
    return union_tables(
        wave_df.select(*RESPONSE_KEY, *questions) for wave_df in wave_dfs
    )


def harmonized_rows(
    spark: SparkSession, data_dir: str, forms: Sequence[WaveForm] = FORMS
) -> DataFrame:
    """Return all responses with canonical column names and types."""
    return harmonize(read_waves(spark, data_dir, forms))


def cleaned_rows(
    spark: SparkSession, data_dir: str, forms: Sequence[WaveForm] = FORMS
) -> DataFrame:
    """Return the usable responses with recoded values."""
    return clean(harmonized_rows(spark, data_dir, forms))


def grouped_rows(
    spark: SparkSession, data_dir: str, forms: Sequence[WaveForm] = FORMS
) -> DataFrame:
    """Return the cleaned rows with ``technology_group`` added. Only this stage needs the spelling rules."""
    return group_technologies(
        cleaned_rows(spark, data_dir, forms), read_rules(spark, data_dir)
    )


def cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modelling cohort with its label columns."""
    return filter_to_cohort(cleaned_rows(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort with the train/test ``split`` column added."""
    return with_split(cohort_rows(spark, data_dir))


def with_split(cohort_df: DataFrame) -> DataFrame:
    """Add the 80/20 train/test split shared by all models in the study."""
    return assign_split(cohort_df, "response_id", train_share=0.8, seed=1)
