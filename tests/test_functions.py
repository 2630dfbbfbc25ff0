"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

from __future__ import annotations

import csv
import math
import re
from datetime import date, datetime, timezone
from math import inf, nan

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from tests.made_up_data import csv_record
from tests.support import settings
from wavefold.cluster import create_local_df
from wavefold.functions.csv import (
    FIELD_TYPES,
    count_fields,
    field_text,
    is_valid_record,
    narrowest_type,
    split_record,
)
from wavefold.functions.dates import parse_day_first, utc_date
from wavefold.functions.numbers import (
    band_start,
    finite,
    log_bucket,
    parse_double,
    threshold_label,
    truncate_to_int,
)
from wavefold.functions.text import (
    plain_words,
    recode_boolean,
    regex_rewrite,
    replace_values,
)

# Each example is a whole column of values, so a few Spark jobs cover thousands of cases.
large_example_settings = hypothesis.settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(hypothesis.HealthCheck),
)


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_maps(spark, column_fn, cases, data_type="string"):
    for ansi in ("true", "false"):
        with settings(spark, {"spark.sql.ansi.enabled": ansi}):
            assert (
                dict(
                    zip(
                        cases, evaluate(spark, column_fn, cases, data_type), strict=True
                    )
                )
                == cases
            )


def test_parse_double_accepts_only_decimal_notation(spark):
    valid = {" 7 ": 7.0, "1e3": 1000.0, ".5": 0.5, "4.": 4.0, "-2E-1": -0.2, "+0": 0.0}
    invalid = [
        None,
        "",
        " ",
        "1,5",
        "5d",
        "5f",
        "0x1p3",
        "1_000",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "٧",
        "7\n",
        "\t7",
    ]
    assert_maps(spark, parse_double, {**valid, **dict.fromkeys(invalid)})


@large_example_settings
@hypothesis.given(
    st.lists(st.text("019.+-eE d\n", max_size=6), min_size=300, max_size=300)
)
def test_parse_double_matches_reference_parser(spark, texts):
    def parse(text):
        valid = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
        )
        return float(text) if valid and math.isfinite(float(text)) else None

    assert evaluate(spark, parse_double, texts) == [parse(text) for text in texts]


def test_finite_nulls_only_non_finite_values(spark):
    finite_values = [0.0, -1.5, 5e-324, 1.7976931348623157e308, -1e300]
    assert_maps(
        spark,
        finite,
        {
            **{value: value for value in finite_values},
            **dict.fromkeys([None, nan, inf, -inf]),
        },
        "double",
    )


def test_truncate_to_int_rounds_toward_zero(spark):
    cases = {
        2.7: 2,
        -2.7: -2,
        2**31 - 0.5: 2**31 - 1,
        -(2**31) - 0.5: -(2**31),
        2.0**31: None,
        1e12: None,
        nan: None,
    }
    assert_maps(spark, truncate_to_int, cases, "double")


def test_threshold_label_is_zero_for_missing_values(spark):
    cases = {69_999.0: 0.0, 70_000.0: 1.0, None: 0.0, nan: 0.0}
    assert_maps(spark, lambda pay: threshold_label(pay, 70_000), cases, "double")


def test_band_start_rounds_down(spark):
    cases = {
        0.0: 0.0,
        9_999.99: 0.0,
        10_000.0: 10_000.0,
        -1e-300: -10_000.0,
        -10_000.0: -10_000.0,
        -1e30: -1e30,
    }
    assert_maps(spark, lambda pay: band_start(pay, 10_000.0), cases, "double")


def test_log_buckets_are_monotonic_and_distinct_for_small_integers(spark):
    buckets = evaluate(
        spark,
        lambda number: log_bucket(number, 256),
        [-1e308, *range(-255, 256), 1e308],
        "double",
    )
    assert buckets == sorted(set(buckets))


def test_parse_day_first_accepts_only_valid_zero_padded_dates(spark):
    valid_dates = {
        "14/12/2018 12:41": date(2018, 12, 14),
        "02.12.2019": date(2019, 12, 2),
        "29.02/2020x": date(2020, 2, 29),
    }
    invalid_dates = ["31/02/2020", "29.02.2019", "11/16/2020", "01/01/0000"]
    unsupported_formats = [None, "", "1/2/2020 9:00", "2020-11-16", " 14/12/2018"]
    assert_maps(
        spark,
        parse_day_first,
        {**valid_dates, **dict.fromkeys(invalid_dates + unsupported_formats)},
    )


def test_utc_date_ignores_session_time_zone(spark):
    cases = {
        datetime(2021, 3, 16, 23, 59, 59, 999_999, timezone.utc): date(2021, 3, 16),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc): date(1969, 12, 31),
    }
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_maps(spark, utc_date, cases, "timestamp")


def test_label_recoding_requires_exact_match(spark):
    genders = {
        "Male": True,
        "M": True,
        "F": False,
        "Diverse": None,
        "y": None,
        "Male ": None,
        None: None,
    }
    assert_maps(
        spark,
        lambda text: recode_boolean(text, ["Male", "M"], ["Female", "F"]),
        genders,
    )
    sizes = {"50-100": "51-100", "50-1000": "50-1000", "": "", None: None}
    assert_maps(spark, lambda text: replace_values(text, {"50-100": "51-100"}), sizes)


def test_regex_rewrites_apply_in_order_to_every_match(spark):
    assert_maps(
        spark,
        lambda text: regex_rewrite(text, [("/", "."), (r"\.+", "-")]),
        {"1/2./3": "1-2-3", None: None},
    )


def test_plain_words_normalizes_case_whitespace_and_accents(spark):
    cases = {
        " DÉV Ops ": "dev ops",
        "Dév-Ops": "dev ops",
        "Разработчик!": "разработчик",
        "🚀": "",
    }
    assert_maps(spark, plain_words, cases)


def test_is_valid_record_detects_malformed_csv(spark):
    valid = [
        "",
        ",",
        "a\\,b",
        '"a ""b"", c",d',
        '"two\r\nlines"',
        '""',
        '"x",' * 50_000,
        '"' + 'a""' * 50_000 + '"',
    ]
    malformed = [
        '"open',
        'a"b',
        '"a"b',
        '"a" ,b',
        ' "a"',
        "a\nb",
        "a\r",
        'a,"""',
        '"a\\"b"',
    ]
    assert_maps(
        spark,
        is_valid_record,
        {**dict.fromkeys(valid, True), **dict.fromkeys(malformed, False)},
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@large_example_settings
@hypothesis.given(
    st.lists(
        st.lists(st.text('a,"\n\r\\ é🚀', max_size=5), min_size=1, max_size=4),
        min_size=100,
    )
)
def test_split_record_round_trips_csv_writer_output(spark, quoting, rows):
    records = [csv_record(fields, quoting) for fields in rows]
    assert (
        evaluate(
            spark, lambda record: transform(split_record(record), field_text), records
        )
        == rows
    )
    assert evaluate(spark, count_fields, records) == [len(fields) for fields in rows]


def test_infers_narrowest_type(spark):
    examples = {
        "int": ["0", "+7", "-2147483648", "0" * 30 + "1"],
        "bigint": ["2147483648", "-9223372036854775808"],
        "double": ["9223372036854775808", "4.", ".5", "1e999", "NaN"],
        "string": [" 7", "7\n", "nan", "-NaN", "true", "1,5", "."],
    }
    cases = {
        text: FIELD_TYPES.index(type_name)
        for type_name, texts in examples.items()
        for text in texts
    }
    assert_maps(spark, narrowest_type, cases)
