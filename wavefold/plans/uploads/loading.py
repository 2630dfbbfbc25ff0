"""Queries over raw CSV text: uploaded file records in ``survey_csv`` and full survey form exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wavefold.cluster import run_concurrently, new_scratch_path
from wavefold.operators import uploads
from wavefold.operators.header_matching import propose_field_mappings
from wavefold.operators.joins import join_lookup
from wavefold.sources.versions import VersionedFolder
from wavefold.study.defaults import default_proposals
from wavefold.study.forms import FORMS, QUESTIONS
from wavefold.study.importing import read_export_records, write_wave_tables
from wavefold.study.stages import harmonized_rows, read_headers, read_uploads


def load_survey_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the answers from all accepted files as strings with canonical column names.

    Rejected input is quarantined with its reason in ``<output>/refused_files`` and ``<output>/bad_records``.
    """
    return _load_valid_records(
        *read_uploads(spark, data_dir), output or new_scratch_path(spark, "quarantine")
    )


def load_mapped_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    proposals: Sequence[uploads.HeaderProposal] | None = None,
) -> DataFrame:
    """Reload files rejected for missing columns, using the accepted header mappings in ``proposals``.

    ``mapped_fields`` lists the fields resolved by a proposal; no other mappings are inferred. The defaults cover
    common rewordings and translations. ``output`` is the quarantine directory, as in ``load_survey_csv``.
    """
    records_df, headers = read_uploads(spark, data_dir)
    rejected_files_df = (
        uploads.validate_headers(records_df, headers)
        .filter(col("status") == "missing_columns")
        .select("file_id")
    )
    retry_df = join_lookup(
        records_df, rejected_files_df, ["file_id"], spread_by=["record_no"], how="inner"
    )
    proposals = default_proposals(headers) if proposals is None else proposals
    return _load_valid_records(
        retry_df,
        headers,
        output or new_scratch_path(spark, "quarantine"),
        proposals,
        keep=["mapped_fields"],
    )


def import_wave(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_files: Mapping[int, str] | None = None,
) -> DataFrame:
    """Import each form's CSV export into a wave table in ``output`` and return the harmonized rows.

    ``csv_files`` maps each wave to its export path; if omitted, the ``wave_exports`` table is used. Rejected input
    is written with its reason to ``<output>/quarantine``. Reruns overwrite the tables and produce the same IDs.
    """
    output = output or new_scratch_path(spark, "waves")
    forms = [form for form in FORMS if csv_files is None or form.wave in csv_files]
    write_wave_tables(
        read_export_records(spark, data_dir, csv_files),
        read_headers(spark, data_dir),
        output,
        forms,
    )
    return harmonized_rows(spark, output, forms)


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's validation status and any missing or unexpected headers."""
    return uploads.report_files(*read_uploads(spark, data_dir))


def bad_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that fail validation, with their rejection reason and raw text."""
    return uploads.bad_records(uploads.validate_records(*read_uploads(spark, data_dir)))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each accepted file, revealing numeric columns that contain non-numeric text."""
    return uploads.infer_column_types(*read_uploads(spark, data_dir))


def propose_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely field for each unrecognized header, based on its text and column values."""
    return propose_field_mappings(*read_uploads(spark, data_dir))


def _load_valid_records(
    records_df: DataFrame,
    headers: uploads.WaveHeaders,
    output: str,
    proposals: Sequence[uploads.HeaderProposal] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    spark = records_df.sparkSession
    validated_df = uploads.validate_records(
        records_df, headers, list(QUESTIONS), proposals
    )
    quarantine_tables = {
        "refused_files": uploads.report_files(records_df, headers, proposals).filter(
            col("status") != uploads.ACCEPTED
        ),
        "bad_records": uploads.bad_records(validated_df),
    }
    run_concurrently(
        spark,
        lambda name: VersionedFolder(spark, output, name).write(
            quarantine_tables[name]
        ),
        quarantine_tables,
    )
    return uploads.extract_valid_answers(validated_df, list(QUESTIONS), keep)
