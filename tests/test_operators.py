"""Tests for row-level DataFrame operators and small aggregations, using synthetic data."""

from __future__ import annotations

import hashlib
import random
import statistics
from math import nan

import pytest
from pyspark.sql.functions import col, lit

from tests.support import collect_sorted_rows
from wavefold.cluster import create_local_df
from wavefold.operators.audit import find_duplicates, funnel
from wavefold.operators.filters import (
    drop_missing,
    exclude_value,
    list_outliers,
    trim_outliers,
)
from wavefold.operators.missing import (
    fill_categories,
    fill_numbers,
    impute,
    learn_fill_values,
    replace_sentinel,
)
from wavefold.operators.profile import (
    correlations,
    describe,
    missing_number_counts,
    null_counts,
    value_counts,
)
from wavefold.operators.schema import (
    MissingColumnError,
    align_schema,
    rename_columns,
    select_columns,
    union_tables,
)
from wavefold.operators.spelling import (
    MAX_INLINED_STEPS,
    SpellingRule,
    normalize_spellings,
    trace_spelling,
)
from wavefold.operators.split import assign_split, draw
from wavefold.operators.trimming import trim_until_stable

DOTTED_COLUMN_NAME = "Bonus one year ago. Only `if` staying "


def test_missing_column_raises_unless_ignored(spark):
    df = create_local_df(spark, [(1, 2)], "a int, b int")
    with pytest.raises(MissingColumnError, match="'c'"):
        select_columns(df, ["a", "c"])
    with pytest.raises(MissingColumnError, match="'c'"):
        rename_columns(df, {"c": "d"})
    assert select_columns(df, ["b", "c", "a"], missing="ignore").columns == ["b", "a"]


def test_operators_accept_special_characters_in_column_names(spark):
    df = create_local_df(spark, [(1.0,), (nan,), (None,)], "a double").toDF(
        DOTTED_COLUMN_NAME
    )
    assert align_schema(df, {"prev_bonus": DOTTED_COLUMN_NAME}).columns == [
        "prev_bonus"
    ]
    assert (
        collect_sorted_rows(drop_missing(df, [DOTTED_COLUMN_NAME]))
        == collect_sorted_rows(trim_outliers(df, {DOTTED_COLUMN_NAME: 5}))
        == [(1.0,)]
    )
    assert collect_sorted_rows(
        value_counts(fill_numbers(df, [DOTTED_COLUMN_NAME]), DOTTED_COLUMN_NAME)
    ) == [(0.0, 2), (1.0, 1)]
    assert collect_sorted_rows(describe(df, [DOTTED_COLUMN_NAME])) == [
        (DOTTED_COLUMN_NAME, 1, 1.0, None, 1.0, 1.0)
    ]


def test_union_resolves_columns_by_name_and_keeps_duplicates(spark):
    dfs = [
        create_local_df(spark, [(1, "x")], "a int, b string"),
        create_local_df(spark, [("x", 1)], "b string, a int"),
    ]
    assert collect_sorted_rows(
        union_tables([*dfs, create_local_df(spark, [(2,)], "a int")])
    ) == [(1, "x"), (1, "x"), (2, None)]


def test_exclude_value_also_drops_nulls(spark):
    df = create_local_df(spark, [("Diverse",), ("Male",), (None,)], "gender string")
    assert collect_sorted_rows(exclude_value(df, "gender", "Diverse")) == [("Male",)]


def test_boundary_value_is_listed_as_outlier_but_not_trimmed(spark):
    df = create_local_df(
        spark,
        enumerate([499_999.0, 500_000.0, 500_001.0, None, nan]),
        "id int, pay double",
    )
    assert [
        row[0]
        for row in collect_sorted_rows(list_outliers(df, ["id"], {"pay": 500_000}))
    ] == [1, 2]
    assert [
        row[0] for row in collect_sorted_rows(trim_outliers(df, {"pay": 500_000}))
    ] == [0, 1]


def test_fills_modify_only_specified_columns(spark):
    df = create_local_df(
        spark,
        [(0, 0, None, None), (None, None, "", "")],
        "age int, years int, a string, b string",
    )
    filled_df = fill_categories(replace_sentinel(df, ["age"], 0, 31), ["a"])
    assert collect_sorted_rows(filled_df) == [(31, None, "", ""), (31, 0, "None", None)]


@pytest.mark.parametrize(("strategy", "fill"), [("mean", 3.75), ("median", 2.0)])
def test_impute_does_not_truncate_mean_or_interpolate_median(spark, strategy, fill):
    df = create_local_df(
        spark, [(days, None) for days in (1, 2, 4, 8, None)], "days int, unasked int"
    )
    imputed_df = impute(df, learn_fill_values(df, df.columns, strategy))
    assert collect_sorted_rows(imputed_df) == [
        (days, None) for days in sorted([1.0, 2.0, 4.0, 8.0, fill])
    ]


def test_null_and_nan_are_counted_separately(spark):
    df = create_local_df(
        spark, [(0.0,), (-0.0,), (nan,), (None,), (4.0,)], "pay double"
    )
    assert collect_sorted_rows(null_counts(df, ["pay"])) == [("pay", 5, 1)]
    assert collect_sorted_rows(missing_number_counts(df, ["pay"])) == [
        ("pay", 1, 1, 2, 1)
    ]


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(0, 99, 1, 7).select(
        "id", (col("id") * -2).alias("falling"), lit(0.1).alias("flat")
    )
    assert collect_sorted_rows(correlations(df, df.columns)) == [
        ("falling", "flat", 99, None),
        ("id", "falling", 99, pytest.approx(-1)),
        ("id", "flat", 99, None),
    ]


def test_trimming_is_numerically_stable_with_large_mean(spark):
    pay = [1e9 + offset / 128 for offset in (0, 1, 2) * 20] + [1e9 + 1]
    df = create_local_df(
        spark, [(2020, value) for value in pay], "wave int, pay double"
    )
    [stats] = trim_until_stable(df, "pay").collect()
    assert (stats.n_kept, stats.n_passes, stats.std_dev) == (
        60,
        1,
        pytest.approx(statistics.stdev(pay[:-1]), rel=1e-4),
    )


def test_funnel_attributes_dropped_row_to_first_failed_filter(spark):
    df = create_local_df(spark, [(None,), (1,), (5,), (6,), (7,)], "n int")
    funnel_df = funnel(df, {"large": col("n") > 3, "even": col("n") % 2 == 0})
    assert collect_sorted_rows(funnel_df) == [
        (1, "large", 5, 2, 3),
        (2, "even", 3, 2, 1),
    ]


def test_find_duplicates_handles_delimiters_and_nulls(spark):
    pairs = [
        ("a|1", "b"),
        ("a", "1|b"),
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("-1", "a"),
        (None, None),
        (None, None),
    ]
    df = create_local_df(
        spark,
        [(key, *pair) for key, pair in enumerate(pairs)],
        "id int, x string, y string",
    )
    assert collect_sorted_rows(find_duplicates(df, "id")) == [(6, 6, 2), (7, 6, 2)]


def test_split_assignment_is_deterministic_by_key(spark):
    hashes = {
        key: int(hashlib.md5(f"7:{key}".encode()).hexdigest()[:8], 16)
        for key in range(-50, 950)
    }
    expected = [
        (key, "train" if key_hash < 0.3 * 2**32 else "test", key_hash)
        for key, key_hash in hashes.items()
    ]
    for n_partitions in (1, 5):
        keys_df = spark.range(-50, 950).repartition(n_partitions)
        assert (
            collect_sorted_rows(
                assign_split(keys_df, "id", train_share=0.3, seed=7).withColumn(
                    "draw", draw("id", 7)
                )
            )
            == expected
        )
    with pytest.raises(ValueError, match="train_share"):
        assign_split(keys_df, "id", train_share=1.0)


@pytest.mark.parametrize("n_rules", [0, 12, 2 * MAX_INLINED_STEPS, 500])
def test_spelling_rules_apply_sequentially(spark, n_rules):
    rng = random.Random(n_rules)

    def make_token():
        return "".join(rng.choices("ab.$\\", k=rng.randrange(3)))

    rules = [
        SpellingRule(rule_id, rng.random() < 0.8, make_token(), make_token())
        for rule_id in range(n_rules)
    ]
    rules = [
        rule if rule.whole_value else rule._replace(new_text=rule.new_text[:1])
        for rule in rules
    ]

    def apply_rules(text):
        changed_by = []
        for rule_id, whole_value, old, new in rules:
            updated = (
                (new if text == old else text)
                if whole_value
                else (text.replace(old, new) if old else text)
            )
            changed_by += [rule_id] * (updated != text)
            text = updated
        return text, changed_by

    texts = sorted({make_token() + make_token() for _ in range(300)})
    df = create_local_df(spark, [(text,) for text in [None, *texts]], "answer string")
    normalized_df = normalize_spellings(df, "answer", "label", rules).withColumn(
        "trace", trace_spelling(col("answer"), rules)
    )
    assert collect_sorted_rows(normalized_df) == [
        (None, None, (None, [])),
        *((text, apply_rules(text)[0], apply_rules(text)) for text in texts),
    ]
