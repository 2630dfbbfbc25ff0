"""Impute missing answers with constants or with statistics computed from the training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, lit, when

from wavefold.cluster import collect_at_most
from wavefold.functions.expressions import column, quoted
from wavefold.functions.numbers import finite
from wavefold.operators.profile import unpivot_labels_and_numbers
from wavefold.operators.ranking import exact_quantiles

MISSING_LABEL = "None"


def fill_numbers(df: DataFrame, cols: Sequence[str], value: float = 0) -> DataFrame:
    """Replace null and NaN with ``value`` in the given numeric columns."""
    return df.fillna(value, subset=[quoted(name) for name in cols])


def fill_categories(
    df: DataFrame, cols: Sequence[str], label: str = MISSING_LABEL
) -> DataFrame:
    """Replace null with ``label`` in the given string columns, so missing answers form their own category."""
    return df.fillna(label, subset=[quoted(name) for name in cols])


def replace_sentinel(
    df: DataFrame, cols: Sequence[str], sentinel: float, value: float
) -> DataFrame:
    """Replace null and the 'unknown' ``sentinel`` with ``value``, in the given columns only."""
    return df.withColumns(
        {
            name: when(column(name) != sentinel, column(name)).otherwise(value)
            for name in cols
        }
    )


def learn_fill_values(
    train_df: DataFrame, cols: Sequence[str], strategy: Literal["mean", "median"]
) -> dict[str, float | None]:
    """Compute each column's mean or lower median in one pass. Columns with no values map to ``None``."""
    if strategy == "mean":
        return dict(
            zip(
                cols,
                train_df.agg(*(avg(finite(column(name))) for name in cols)).first(),
                strict=True,
            )
        )
    if strategy != "median":
        raise ValueError(f"The strategy must be 'mean' or 'median', not {strategy!r}.")
    # Use exact quantiles: sketches accurate enough for imputation are large, and one task would merge them all.
    numbers_df = unpivot_labels_and_numbers(train_df, categories=[], numbers=cols)
    medians_df = exact_quantiles(
        numbers_df, "number", {"median": 0.5}, ["column_name"]
    ).select("column_name", "median")
    return dict.fromkeys(cols) | dict(collect_at_most(medians_df, len(cols), "medians"))


def impute(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Fill missing values, casting the columns to double so that a mean is never truncated."""
    return df.withColumns(
        {
            name: coalesce(finite(column(name)), lit(value))
            for name, value in fill_values.items()
        }
    )
