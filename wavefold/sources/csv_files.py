"""Read and write the CSV dialect used by spreadsheets and dashboards: doubled quotes and literal backslashes.

A round trip preserves all values, except that empty strings are read back as null.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    format_string,
    get,
    lit,
    nullif,
    posexplode,
    raise_error,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from wavefold.cluster import collect_at_most
from wavefold.functions.csv import (
    FIELD_TYPES,
    field_text,
    is_valid_record,
    narrowest_type,
    quote_field,
    split_record,
)
from wavefold.functions.expressions import column, projection_barrier
from wavefold.sources.csv_records import read_file_records
from wavefold.sources.versions import VersionedFolder

# By default Spark escapes with backslashes, trims whitespace on write and drops NUL characters in quoted fields.
WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}
READ_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Most tools read a multiline CSV file in a single task, so cap the number of records per exported file.
RECORDS_PER_FILE = 500_000
FOLDER_NAME = "export"
SINGLE_FILE_NAME = "export.csv"

_LF, _CRLF = "\n", "\r\n"

# Marker file stored with a single-file export version in which CRLF occurs only as the record terminator. It holds
# the export's signature, so editing the export invalidates it.
_SINGLE_LINE_MARKER = "_ONE_RECORD_PER_LINE"
# These types are written unquoted and never contain a comma, quote or line break.
_UNQUOTED_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
    record_end: str | None = None,
) -> DataFrame:
    """Read CSV files using multiple tasks per file. Supports quoted line breaks and LF or CRLF line endings.

    Without ``schema``, column names come from the files' common header and an extra pass infers the types. Records
    with malformed quoting or the wrong field count raise an error; ``study.importing`` quarantines them instead.
    Passing a known ``record_end`` skips the record boundary scan; see ``read_file_records``.
    """
    records_df = read_file_records(spark, path, record_end)
    csv_text = col("csv_text")
    fields = col("fields")
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = _common_header(records_df) if schema is None else schema.names
    is_header = lit(bool(header)) & col("record_no").eqNullSafe(0)
    # In a single-column file, an empty line represents a null. Otherwise it is skipped as a blank line.
    data_df = records_df.filter(
        ~is_header & ((csv_text != "") | lit(len(columns) == 1))
    )
    parsed_df = data_df.select(
        "*",
        projection_barrier(
            when(is_valid_record(csv_text), split_record(csv_text)).alias("fields")
        ),
    )
    record_label = coalesce(concat(lit("Record "), "record_no"), lit("A record"))
    error_message = format_string(
        f"%s of %s is not {len(columns)} well-quoted fields.", record_label, "file"
    )
    is_valid = array_size(fields) == len(columns)
    validated_df = parsed_df.select(
        when(is_valid, fields).otherwise(raise_error(error_message)).alias("fields")
    )

    values = [
        field_text(nullif(get(fields, index), lit(""))) for index in range(len(columns))
    ]
    types = (
        _infer_types(validated_df, len(columns))
        if schema is None
        else [field.dataType for field in schema]
    )
    return validated_df.select(
        *(value.cast(data_type) for value, data_type in zip(values, types, strict=True))
    ).toDF(*columns)


def write_csv_folder(
    df: DataFrame, output: str, name: str = FOLDER_NAME, note: str = ""
) -> str:
    """Overwrite the folder ``<output>/<name>`` with CSV files, each with a header, and return its path."""
    export = VersionedFolder(df.sparkSession, output, name)
    with export.new_version(note) as staging_path:
        df.write.options(**WRITE_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(
            str(staging_path), header=True, lineSep=_LF
        )
    return str(export.current())


def read_csv_folder(
    spark: SparkSession, output: str, schema: StructType | str, name: str = FOLDER_NAME
) -> DataFrame:
    """Read a ``write_csv_folder`` export. Its files are small and well-formed, so Spark's built-in reader suffices."""
    reader = spark.read.options(
        **READ_OPTIONS, header=True, multiLine=True, lineSep=_LF, mode="FAILFAST"
    )
    return reader.csv(
        str(VersionedFolder(spark, output, name).current()), schema=schema
    )


def write_single_csv(df: DataFrame, output: str, header: bool = True) -> str:
    """Overwrite the file ``<output>/export.csv`` and return its path.

    Part files are written in parallel and then concatenated. Destinations that do not support this are rejected
    before any row is read. The write also tracks whether any value contains CRLF, to speed up later reads.
    """
    fields = (
        coalesce(
            (
                quote_field(column(name))
                if data_type == "string"
                else column(name).cast("string")
            ),
            lit(""),
        )
        for name, data_type in df.dtypes
    )
    # Spark's CSV writer would rewrite embedded line breaks to match the line separator.
    lines_df = df.select(concat_ws(",", *fields).alias("line"))
    observation = Observation()
    lines_df = lines_df.observe(
        observation, count_if(col("line").contains(_CRLF)).alias("with_crlf")
    )
    export = VersionedFolder(df.sparkSession, output, SINGLE_FILE_NAME)
    with export.new_version() as staging_path, staging_path.parent.resolved().staging_folder() as parts_dir:
        parts_dir.require_assembly()
        lines_df.write.mode("append").text(
            str(parts_dir), compression="none", lineSep=_CRLF
        )
        (parts_dir / "header").write_text(_header_record(df.columns) if header else "")
        part_sizes = {
            name: size
            for name, size in parts_dir.sizes().items()
            if name.startswith(("header", "part-"))
        }
        (parts_dir.parent / staging_path.name).assemble(parts_dir, part_sizes)
    csv_path = export.current()
    if observation.get["with_crlf"] == 0 and _is_single_line_schema(df.schema):
        (staging_path.parent / _SINGLE_LINE_MARKER).write_text(csv_path.signature())
    return str(csv_path)


def read_single_csv(
    spark: SparkSession, output: str, schema: StructType | str, header: bool = True
) -> DataFrame:
    """Read a ``write_single_csv`` export. Takes a single pass unless a value contains CRLF or the file was edited."""
    export = VersionedFolder(spark, output, SINGLE_FILE_NAME)
    csv_path = export.current()
    marker_path = export.version() / _SINGLE_LINE_MARKER
    is_line_delimited = (
        marker_path.exists() and marker_path.read_text() == csv_path.signature()
    )
    return read_csv(
        spark,
        str(csv_path),
        schema,
        header,
        record_end=_CRLF if is_line_delimited else None,
    )


def _is_single_line_schema(schema: StructType) -> bool:
    """Return True if neither the header nor any unquoted value can break the one-record-per-line layout."""
    return all(
        _CRLF not in field.name
        and (
            field.dataType == StringType()
            or isinstance(field.dataType, _UNQUOTED_TYPES)
        )
        for field in schema
    )


def _header_record(columns: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=_CRLF).writerow(columns)
    return buffer.getvalue()


def _common_header(records_df: DataFrame) -> list[str]:
    headers_df = records_df.filter(col("record_no") == 0).select(
        transform(split_record(col("csv_text")), field_text)
    )
    return [
        name
        for (names,) in collect_at_most(headers_df.distinct(), 1, "distinct header")
        for name in names
    ]


def _infer_types(records_df: DataFrame, n_columns: int) -> list[str]:
    values_df = records_df.select(posexplode("fields").alias("place", "value")).filter(
        col("value") != ""
    )
    widest_types = dict(
        values_df.groupBy("place").agg(F.max(narrowest_type(col("value")))).collect()
    )
    return [FIELD_TYPES[widest_types.get(index, -1)] for index in range(n_columns)]
