"""Validate and parse uploaded CSV files that each have their own header.

The input is a table of unparsed records: ``file_id, record_no, wave, csv_text``, with the header as
record 0. Headers are validated once per file. Records are then parsed without being grouped by
file, so skewed file sizes are not a problem.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_keys,
    map_values,
    nullif,
    posexplode,
    signum,
    size,
    sort_array,
    transform,
    transform_values,
    try_element_at,
    when,
    zeroifnull,
)

from wavefold.cluster import collect_at_most
from wavefold.functions.csv import (
    FIELD_TYPES,
    count_fields,
    field_text,
    is_valid_record,
    narrowest_type,
    split_record,
)
from wavefold.functions.expressions import projection_barrier, constant
from wavefold.operators.joins import join_lookup

# Maps wave -> field name -> header text.
WaveHeaders = Mapping[int, Mapping[str, str]]

ACCEPTED = "accepted"
MAX_QUESTIONS = 10_000


class HeaderProposal(NamedTuple):
    """A fallback header for a field, used when a file of the wave lacks the field's expected header."""

    wave: int
    header: str
    field: str


def headers_from_table(df: DataFrame) -> WaveHeaders:
    """Collect the expected headers from a table of ``wave, field_name, header_text``."""
    headers: dict[int, dict[str, str]] = {}
    rows = collect_at_most(
        df.select("wave", "field_name", "header_text"), MAX_QUESTIONS, "questions"
    )
    for wave, field_name, header_text in sorted(rows):
        headers.setdefault(wave, {})[field_name] = header_text
    return headers


def expected_headers(headers: WaveHeaders) -> Column:
    """Return the map from field name to header text for a row's ``wave``, or null for an unknown wave."""
    return try_element_at(
        constant(headers, "map<string,map<string,string>>"), col("wave").cast("string")
    )


def validate_headers(
    records: DataFrame, headers: WaveHeaders, proposals: Sequence[HeaderProposal] = ()
) -> DataFrame:
    """Return ``file_id, wave, header, status`` for each file that has a header record.

    ``header`` is the array of column names, or null if the record is not valid CSV. A file is accepted if it has
    every expected header of its wave, or a fallback from ``proposals``. Column order and extra columns are ignored.
    """
    csv_text = col("csv_text")
    expected = _resolve_headers(headers, proposals)
    header = when(
        is_valid_record(csv_text), transform(split_record(csv_text), field_text)
    )
    status = (
        when(isnull("header"), "bad_header")
        .when(isnull(expected), "unknown_wave")
        .when(size(array_except(map_values(expected), "header")) > 0, "missing_columns")
        .otherwise(ACCEPTED)
    )
    header_records = records.filter(col("record_no") == 0)
    return header_records.select("file_id", "wave", header.alias("header")).withColumn(
        "status", status
    )


def report_files(
    records: DataFrame, headers: WaveHeaders, proposals: Sequence[HeaderProposal] = ()
) -> DataFrame:
    """Return each file's ``status``, ``n_records``, ``missing_fields`` and ``unexpected_headers``."""
    expected = _resolve_headers(headers, proposals)
    header = col("header")
    counts_df = records.groupBy("file_id").agg(
        count_if(col("record_no") > 0).alias("n_records")
    )
    return counts_df.join(
        validate_headers(records, headers, proposals), "file_id", "left"
    ).select(
        "file_id",
        "wave",
        coalesce("status", lit("no_header")).alias("status"),
        "n_records",
        when(isnotnull(header), _missing_fields(expected)).alias("missing_fields"),
        sort_array(array_except(header, map_values(expected))).alias(
            "unexpected_headers"
        ),
    )


def validate_records(
    records: DataFrame,
    headers: WaveHeaders,
    fields: Sequence[str] = (),
    proposals: Sequence[HeaderProposal] = (),
    optional: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each data record with its file's ``wave`` and layout, parse error (``fault``) and rejection ``reason``.

    ``reason`` is null for a valid record of an accepted file. ``places`` holds the 0-based column index of each of
    ``fields``; a duplicate header resolves to its first occurrence. ``mapped_fields`` lists the fields whose
    expected header is missing from the file. ``optional`` maps optional fields to their headers.
    """
    header = col("header")
    header_maps = _resolve_headers(headers, proposals), constant(
        optional or {}, "map<string,string>"
    )

    def get_column_index(field: Column) -> Column:
        header_text = coalesce(
            *(try_element_at(header_map, field) for header_map in header_maps)
        )
        return (array_position(header, header_text) - 1).cast("int")

    layouts_df = validate_headers(records, headers, proposals).select(
        "file_id",
        "wave",
        "status",
        array_size(header).alias("width"),
        transform(constant(list(fields), "array<string>"), get_column_index).alias(
            "places"
        ),
        _missing_fields(expected_headers(headers)).alias("mapped_fields"),
    )
    data_records = records.filter(col("record_no") > 0).drop("wave")

    csv_text = col("csv_text")
    width_diff_sign = signum(count_fields(csv_text) - col("width")).cast("int")
    field_count_error = get(
        lit(["too_few_fields", None, "too_many_fields"]), width_diff_sign + 1
    )
    return (
        join_lookup(data_records, layouts_df, ["file_id"], spread_by=["record_no"])
        .withColumn(
            "fault",
            when(is_valid_record(csv_text), field_count_error).otherwise("bad_quoting"),
        )
        .withColumn(
            "reason",
            when(col("status") == ACCEPTED, col("fault")).otherwise("file_refused"),
        )
    )


def extract_valid_answers(
    validated_df: DataFrame, fields: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse the valid records from ``validate_records`` into one string column for each of the same ``fields``.

    Empty fields and fields that the wave does not have are null. ``passthrough_cols`` come last.
    """
    key_cols = ["file_id", "record_no", "wave"]
    field_cols = (
        get("values", get("places", index)).alias(name)
        for index, name in enumerate(fields)
    )
    return (
        validated_df.filter(isnull("reason"))
        .select(
            projection_barrier(
                *key_cols,
                *passthrough_cols,
                "places",
                split_record(col("csv_text")).alias("values"),
            )
        )
        .select(*key_cols, *field_cols, *passthrough_cols)
        .select(projection_barrier("*"))
        .withColumns({name: field_text(nullif(name, lit(""))) for name in fields})
    )


def bad_records(validated_df: DataFrame) -> DataFrame:
    """Return the records rejected by ``validate_records``, with their raw text and ``reason``."""
    return validated_df.filter(isnotnull("reason")).select(
        "file_id", "record_no", "reason", "csv_text"
    )


def explode_headers(files_df: DataFrame) -> DataFrame:
    """Explode the output of ``validate_headers`` to one row per 1-based ``column_no``, with its ``header_text``."""
    columns_df = files_df.select(
        "*", posexplode("header").alias("column_no", "header_text")
    ).drop("header")
    return columns_df.withColumn("column_no", col("column_no") + 1)


def explode_values(validated_df: DataFrame) -> DataFrame:
    """Return ``file_id, column_no, value`` for every non-empty field of the given records."""
    values_df = validated_df.select(
        "file_id", posexplode(split_record(col("csv_text"))).alias("column_no", "value")
    )
    return values_df.filter(col("value") != "").withColumn(
        "column_no", col("column_no") + 1
    )


def infer_column_types(records: DataFrame, headers: WaveHeaders) -> DataFrame:
    """Return ``n_values`` and the narrowest type that fits all values, for each column of each accepted file."""
    valid_df = validate_records(records, headers).filter(isnull("reason"))
    stats_df = (
        explode_values(valid_df)
        .groupBy("file_id", "column_no")
        .agg(
            count("*").alias("n_values"),
            F.max(narrowest_type(col("value"))).alias("widest"),
        )
    )
    columns_df = explode_headers(
        validate_headers(records, headers).filter(col("status") == ACCEPTED)
    )
    return columns_df.join(stats_df, ["file_id", "column_no"], "left").select(
        "file_id",
        "column_no",
        "header_text",
        zeroifnull("n_values").alias("n_values"),
        coalesce(get(lit(list(FIELD_TYPES)), "widest"), lit("string")).alias(
            "inferred_type"
        ),
    )


def _missing_fields(expected: Column) -> Column:
    return sort_array(
        map_keys(map_filter(expected, lambda _, text: ~array_contains("header", text)))
    )


def _resolve_headers(
    headers: WaveHeaders, proposals: Iterable[HeaderProposal]
) -> Column:
    """Return ``expected_headers``, replacing any missing from a row's ``header`` with its leftmost proposed fallback."""
    fallbacks: dict[int, dict[str, list[str]]] = {}
    for wave, text, field in proposals:
        fallbacks.setdefault(wave, {}).setdefault(field, []).append(text)
    if not fallbacks:
        return expected_headers(headers)
    fallback_map = constant(fallbacks, "map<string,map<string,array<string>>>")
    wave_fallbacks = try_element_at(fallback_map, col("wave").cast("string"))

    def resolve_header(field: Column, expected: Column) -> Column:
        candidates = F.filter(
            "header",
            lambda text: array_contains(try_element_at(wave_fallbacks, field), text),
        )
        return when(array_contains("header", expected), expected).otherwise(
            coalesce(get(candidates, 0), expected)
        )

    return transform_values(expected_headers(headers), resolve_header)
