"""Frequency-weighted aggregates, where each row represents ``weight`` responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    greatest,
    lit,
    try_divide,
    when,
    zeroifnull,
)


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has multiple distinct values. Unlike a variance check, this has no rounding error."""
    return F.min(value) < F.max(value)


def weighted_count(weight: Column) -> Column:
    """Return the weighted response count, or 0 if there are no rows."""
    return F.round(zeroifnull(F.sum(weight))).cast("bigint")


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    return try_divide(
        F.sum(value.cast("double") * weight), F.sum(when(value.isNotNull(), weight))
    )


def weighted_variance(value: Column, weight: Column) -> Column:
    """Return the weighted population variance of the non-null values, or exactly 0 if they are all equal."""
    # Equivalent to E[x^2] - E[x]^2, but uses Spark's centred co-moments to avoid catastrophic
    # cancellation when the variance is small relative to the mean.
    numerator = covar_pop(weight * value, value) - weighted_mean(
        value, weight
    ) * covar_pop(weight, value)
    variance = try_divide(
        greatest(numerator, lit(0.0)), avg(when(value.isNotNull(), weight))
    )
    return when(has_multiple_values(value), variance).when(count(value) > 0, 0.0)
