"""Numeric parsing and cleaning for raw answers. Invalid and non-finite values become null instead of raising."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    floor,
    isnan,
    lit,
    log1p,
    nanvl,
    signum,
    when,
    zeroifnull,
)

# The natural logarithm of the largest double is below 710; twice that covers both signs.
LOG_BUCKETS_PER_STEP = 1420

_NUMBER_CHARACTERS = "0123456789.+-eE "


def finite(number: Column) -> Column:
    """Convert ``number`` to a double, replacing NaN and infinities with null."""
    # Modulo infinity preserves finite values and returns NaN otherwise. Unlike a CASE expression, it
    # references its input only once, so an expensive input is not re-evaluated.
    return nanvl(number % math.inf, lit(None))


def parse_decimal(text: Column) -> Column:
    """Parse ASCII decimal or scientific notation, allowing surrounding spaces. ``'1e999'`` parses as infinity.

    A plain cast would also accept ``'5d'``, ``'0x1p3'``, ``'inf'`` and leading or trailing line breaks.
    """
    has_only_numeric_chars = btrim(text, lit(_NUMBER_CHARACTERS)) == ""
    return when(has_only_numeric_chars, text.try_cast("double"))


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a finite double, returning null on failure."""
    return finite(parse_decimal(text))


def truncate_to_int(number: Column) -> Column:
    """Truncate toward zero. NaN and values outside the 32-bit integer range become null."""
    return number.try_cast("int")


def sum_non_null(*columns: Column) -> Column:
    """Sum the columns row-wise, treating null as zero."""
    return reduce(operator.add, (zeroifnull(column) for column in columns))


def total_pay(base_pay: Column, *extra_pay: Column) -> Column:
    """Return base pay plus any non-null extra pay, or null if base pay is null."""
    return base_pay + sum_non_null(*extra_pay) if extra_pay else base_pay


def indicator(condition: Column) -> Column:
    """Encode true as 1.0 and false as 0.0 for model input, preserving nulls."""
    return condition.cast("double")


def threshold_label(number: Column, threshold: Column | float) -> Column:
    """Return 1.0 if ``number`` is at least ``threshold``, otherwise 0.0. Null and NaN map to 0.0."""
    return when((number >= threshold) & ~isnan(number), 1.0).otherwise(0.0)


def band_start(number: Column, width: float) -> Column:
    """Round ``number`` down to the nearest multiple of ``width``."""
    remainder = number % width
    return number - remainder - when(remainder < 0, width).otherwise(0.0)


def log_bucket(number: Column, resolution: int) -> Column:
    """Return a monotonic log-scale bucket index. Each bucket has a relative width of about ``1 / resolution``.

    Boundaries are data-independent, and all finite doubles fit into ``LOG_BUCKETS_PER_STEP * resolution`` buckets.
    """
    return floor(signum(number) * log1p(F.abs(number)) * resolution)
