"""Strict CSV parsing for a column of records: quotes must enclose whole fields and are escaped by doubling.

Spark's built-in parser silently repairs malformed quoting and requires one schema for all rows. These
expressions detect malformed records and split records with any number of fields. The regexes never
backtrack, so they run in linear time and constant stack space regardless of record length.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

from wavefold.functions.numbers import parse_decimal

# From narrowest to widest: each type can hold the values of those before it.
FIELD_TYPES = ("int", "bigint", "double", "string")

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AND_COMMA = r'\G("?+)((?<=")(?:[^"]++|"")*+|[^",]*+)\1,'


def is_valid_record(record: Column) -> Column:
    """Return false for an unclosed quote, text after a closing quote, or a quote or line break in an unquoted field."""
    no_special_chars = ~(
        record.contains('"') | record.contains("\n") | record.contains("\r")
    )
    return no_special_chars | record.rlike(_RECORD)


def split_record(record: Column) -> Column:
    """Split a valid record into fields, stripping enclosing quotes. Unescape each field with ``field_text``."""
    extracted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA), 2
    )
    return when(record.contains('"'), extracted_fields).otherwise(split(record, ","))


def count_fields(record: Column) -> Column:
    """Count the fields in a valid record without splitting it. An empty record has one field."""
    outside_quotes = when(
        record.contains('"'), regexp_replace(record, '"[^"]*+"', "")
    ).otherwise(record)
    return count_character(outside_quotes, ",") + 1


def count_character(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in ``text``."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by ``split_record``."""
    return replace(field, lit('""'), lit('"'))


def quote_field(text: Column) -> Column:
    """Quote and escape ``text`` as a CSV field, preserving nulls."""
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))


def narrowest_type(text: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of the narrowest type that can represent ``text`` without trimming."""
    return (
        when(text == "NaN", 2)
        .when(isnull(parse_decimal(text)) | text.contains(" "), 3)
        .when(~btrim(text, lit(string.digits)).isin("", "+", "-"), 2)
        .when(isnotnull(text.try_cast("int")), 0)
        .when(isnotnull(text.try_cast("bigint")), 1)
        .otherwise(2)
    )
