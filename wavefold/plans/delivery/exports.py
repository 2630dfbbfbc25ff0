"""CSV exports of the cleaned responses. Each job reads its output back and returns it as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavefold.cluster import new_scratch_path
from wavefold.functions.expressions import projection_barrier
from wavefold.plans.uploads.loading import load_survey_csv
from wavefold.sources.csv_files import (
    read_csv_folder,
    read_single_csv,
    write_csv_folder,
    write_single_csv,
)
from wavefold.study.cleaning import clean, group_technologies
from wavefold.study.harmonize import derive_answers, parse_numbers
from wavefold.study.stages import grouped_rows, read_rules


def export_dashboard_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the uploaded files and write them to ``<output>/export`` as CSV files for a dashboard.

    Files and records that cannot be loaded go to ``<output>/quarantine``. A rerun overwrites both.
    """
    output = output or new_scratch_path(spark, "dashboard")
    answers_df = parse_numbers(load_survey_csv(spark, data_dir, f"{output}/quarantine"))
    harmonized_df = derive_answers(answers_df, ["file_id", "record_no", "wave"]).select(
        projection_barrier("*")
    )
    cleaned_df = group_technologies(clean(harmonized_df), read_rules(spark, data_dir))
    write_csv_folder(cleaned_df, output)
    return read_csv_folder(spark, output, cleaned_df.schema)


def export_cleaned_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned waves as CSV files with headers to the folder ``<output>/export``. A rerun overwrites it."""
    output = output or new_scratch_path(spark, "cleaned_csv")
    cleaned_df = grouped_rows(spark, data_dir)
    write_csv_folder(cleaned_df, output)
    return read_csv_folder(spark, output, cleaned_df.schema)


def export_single_csv(
    spark: SparkSession, data_dir: str, output: str | None = None, header: bool = True
) -> DataFrame:
    """Write the cleaned waves to a single file, ``<output>/export.csv``, for tools that cannot read a folder.

    A rerun overwrites it.
    """
    output = output or new_scratch_path(spark, "single_file")
    cleaned_df = grouped_rows(spark, data_dir)
    write_single_csv(cleaned_df, output, header)
    return read_single_csv(spark, output, cleaned_df.schema, header)


def export_headerless_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``export_single_csv`` without a header row, for bulk loaders that expect only data."""
    return export_single_csv(spark, data_dir, output, header=False)
