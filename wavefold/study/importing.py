"""Import the survey's CSV exports into per-wave tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wavefold.cluster import checkpoint, run_concurrently, create_local_df
from wavefold.functions.numbers import parse_double, truncate_to_int
from wavefold.operators import uploads
from wavefold.operators.schema import union_tables
from wavefold.operators.spelling import RULE_SCHEMA
from wavefold.sources.csv_records import parse_block_records, read_file_records
from wavefold.sources.storage import StoragePath
from wavefold.sources.tables import read_table, table_path
from wavefold.sources.versions import VersionedFolder
from wavefold.study.defaults import REMARKS_HEADER, WAVE_HEADERS, default_rules
from wavefold.study.forms import FORMS, QUESTIONS, WaveForm
from wavefold.study.stages import EXPORTS_TABLE, HEADERS_TABLE, RULES_TABLE

log = logging.getLogger(__name__)

REMARKS = "remarks"


def read_export_records(
    spark: SparkSession, data_dir: str, csv_files: Mapping[int, str] | None = None
) -> DataFrame:
    """Read ``wave, record_no, csv_text`` from ``csv_files`` (one per wave), or from ``wave_exports`` by default."""
    if csv_files is None:
        blocks_df = read_table(spark, data_dir, EXPORTS_TABLE).select(
            "wave", "block_id", "block_text"
        )
        records_df = parse_block_records(blocks_df.toDF("file", "place", "text"))
        return records_df.select(
            col("file").cast("int").alias("wave"), "record_no", "csv_text"
        )

    def read_wave(wave: int) -> DataFrame:
        if not StoragePath(spark, csv_files[wave]).is_file():
            raise FileNotFoundError(f"{csv_files[wave]} is not a file.")
        return read_file_records(spark, csv_files[wave]).select(
            lit(wave).alias("wave"), "record_no", "csv_text"
        )

    return union_tables(run_concurrently(spark, read_wave, csv_files))


def write_wave_tables(
    records_df: DataFrame,
    headers: uploads.WaveHeaders,
    folder: str,
    forms: Sequence[WaveForm] = FORMS,
    note: str = "",
) -> None:
    """Overwrite each form's table in ``folder`` with its valid records from ``read_export_records``.

    The record number becomes ``response_id``, so IDs are stable across reruns. Invalid records are never padded or
    truncated: they are written to ``quarantine/bad_records`` with a reason. Rejected exports are listed with their
    missing fields in ``quarantine/refused_exports``. Both outputs are partitioned by wave. A rejected or missing
    export produces an empty table.
    """
    spark = records_df.sparkSession
    records_df = checkpoint(records_df.withColumn("file_id", col("wave")))
    validated_df = uploads.validate_records(
        records_df, headers, [*QUESTIONS, REMARKS], optional={REMARKS: REMARKS_HEADER}
    )
    answers_df = uploads.extract_valid_answers(validated_df, [*QUESTIONS, REMARKS])
    report_df = uploads.report_files(records_df, headers)
    # Safe to collect: there is only one export per wave.
    exports = report_df.collect()
    rejected_exports = [
        export for export in exports if export.status != uploads.ACCEPTED
    ]
    for export in rejected_exports:
        log.warning(
            "The export of %s is refused: %s %s",
            export.wave,
            export.status,
            export.missing_fields or "",
        )

    def write_wave(wave: int) -> None:
        wave_filter = col("file_id") == wave
        quarantine_dfs = {
            "bad_records": uploads.bad_records(validated_df),
            "refused_exports": create_local_df(
                spark, rejected_exports, report_df.schema.toNullable().toDDL()
            ),
        }
        for name, df in quarantine_dfs.items():
            output = VersionedFolder(
                spark, f"{folder}/quarantine/{name}", f"wave={wave}"
            )
            output.write(df.filter(wave_filter).drop("file_id", "wave"))
        # Write the table last, so its note also confirms that the quarantine writes completed.
        for form in (form for form in forms if form.wave == wave):
            columns = (
                _to_storage_type(form, question).alias(name)
                for question, name in form.columns.items()
            )
            wave_df = answers_df.filter(wave_filter).select(
                col("record_no").alias("response_id"), *columns, REMARKS
            )
            wave_table_folder(spark, folder, form).write(wave_df, note)

    run_concurrently(
        spark,
        write_wave,
        {form.wave for form in forms} | {export.wave for export in exports},
    )


def wave_table_folder(
    spark: SparkSession, folder: str, form: WaveForm
) -> VersionedFolder:
    """Return the versioned folder for a form's imported table, at the path that queries read from."""
    return VersionedFolder(spark, folder, f"{form.table}.parquet")


def _to_storage_type(form: WaveForm, question: str) -> Column:
    if QUESTIONS[question] == "string" or question in form.free_text_numbers:
        return col(question)
    number = parse_double(col(question))
    return truncate_to_int(number) if question in form.integers else number


def write_default_settings(spark: SparkSession, data_dir: str) -> None:
    """Create the default ``wave_headers`` and ``technology_rules`` tables if they do not exist."""
    headers = [
        (wave, field, text)
        for wave, questions in WAVE_HEADERS.items()
        for field, text in questions.items()
    ]
    tables = {
        HEADERS_TABLE: create_local_df(
            spark, headers, "wave int, field_name string, header_text string"
        ),
        RULES_TABLE: create_local_df(spark, default_rules(), RULE_SCHEMA),
    }
    for name, df in tables.items():
        df.write.mode("ignore").parquet(table_path(data_dir, name))
