"""Shared expressions for corpus operators, and helpers that isolate input columns from temporary columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
    struct,
)

from wavefold.functions.expressions import projection_barrier

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Replaces null ids so that they sort last and can be used as join keys.
NULL_ID_SENTINEL = 2**63 - 1

PACKED_ROW_COLUMN = "row"


def sanitize_text(column_name: str = "text") -> Column:
    """Prepare text for Python workers by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit(""))).alias(
        column_name
    )


def non_null_doc_id() -> Column:
    """Cast ``doc_id`` to long, replacing null with ``NULL_ID_SENTINEL``."""
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))


def words(text: Column) -> Column:
    """Tokenize text on ASCII whitespace, dropping empty tokens."""
    # Splitting on a single literal character is several times faster than splitting on a regex.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def trimmed(line: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(line, lit(WHITE_SPACE))


def pack(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in the ``PACKED_ROW_COLUMN`` struct to avoid name collisions, and add ``temp_cols``."""
    return df.select(
        struct("*").alias(PACKED_ROW_COLUMN),
        *(value.alias(name) for name, value in temp_cols.items()),
    )


def with_computed_columns(df: DataFrame, **values: Column) -> DataFrame:
    """Add expensive columns and prevent downstream re-evaluation, especially once per array element.

    The columns are computed in a projection, which uses codegen, and are only passed through the
    ``projection_barrier`` generator, which would evaluate them in interpreted mode.
    """
    return df.withColumns(values).select(
        *df.drop(*values).columns, projection_barrier(*values)
    )


def unpack(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the packed columns and append ``result_cols``, replacing any column of the same name in place."""
    columns = {
        name.lower(): col(PACKED_ROW_COLUMN)[name].alias(name)
        for name in df.schema[PACKED_ROW_COLUMN].dataType.names
    }
    columns |= {name: value.alias(name) for name, value in result_cols.items()}
    return df.select(*columns.values())
