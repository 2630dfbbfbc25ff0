"""Row filters. Missing values (null or NaN) never pass a filter."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, isnan, isnotnull, lit, struct, when

from wavefold.functions.expressions import all_of, column, quoted


def exclude_value(df: DataFrame, col_name: str, value: object) -> DataFrame:
    """Keep rows where ``col_name`` is non-null and differs from ``value``."""
    return df.filter(column(col_name) != value)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``cols``."""
    return df.dropna(subset=[quoted(name) for name in cols])


def trim_outliers(df: DataFrame, upper_bounds: Mapping[str, float]) -> DataFrame:
    """Keep rows that are at or below every upper bound."""
    return df.filter(
        all_of(column(name) <= bound for name, bound in upper_bounds.items())
    )


def keep_categories(
    df: DataFrame, allowed_labels: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Keep rows where each listed column exactly matches one of its allowed labels."""
    return df.filter(
        all_of(column(name).isin(*labels) for name, labels in allowed_labels.items())
    )


def list_outliers(
    df: DataFrame, keys: Sequence[str], upper_bounds: Mapping[str, float]
) -> DataFrame:
    """Return values at or above their upper bound, as ``keys, column_name, amount, upper_bound``.

    Bounds are checked in order, and a row that fails one is not checked against later ones. A value
    equal to its bound is reported for review even though ``trim_outliers`` keeps it.
    """
    passed_previous, outliers = lit(True), []
    for name, bound in upper_bounds.items():
        amount = column(name).cast("double")
        outlier = struct(
            lit(name).alias("column_name"),
            amount.alias("amount"),
            lit(float(bound)).alias("upper_bound"),
        )
        outliers.append(
            when(passed_previous & (amount >= bound) & ~isnan(amount), outlier)
        )
        passed_previous &= amount <= bound
    return df.select(*keys, inline(array(*outliers))).filter(isnotnull("column_name"))
