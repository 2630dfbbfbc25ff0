"""Join helpers that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from wavefold.cluster import checkpoint, create_local_df
from wavefold.functions.expressions import all_of, column
from wavefold.functions.numbers import sum_non_null

BROADCAST_LIMIT_SETTING = "spark.wavefold.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Hot keys are split into salt buckets, sized so that about this many fit in an average shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 4
_WEIGHT = "_weight"
_PIECES = "_pieces"
_SALT = "_salt"


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: Literal["left", "inner"] = "left",
    weight: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key ``on``.

    The lookup is checkpointed and its size estimated. If it fits within ``spark.wavefold.broadcastBytes``,
    it is broadcast to avoid shuffling ``df``. Otherwise the join falls back to ``join_salted``.
    """
    lookup_df = checkpoint(lookup_df)
    broadcast_limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    # A shuffle can leave a small table in many tiny partitions. Coalesce to avoid running a task for each.
    coalesced_df = lookup_df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    if _collect_sum(coalesced_df, _estimate_row_bytes(lookup_df)) <= broadcast_limit:
        return df.join(broadcast(coalesced_df), list(on), how)
    return join_salted(df, lookup_df, on, spread_by, how, weight)


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: Literal["left", "inner"] = "left",
    weight: str | None = None,
) -> DataFrame:
    """Join like ``join_lookup``, using key salting, for a materialized lookup that is known to grow with ``df``.

    Both sides are shuffled, and each hot key is spread over several tasks by a hash of ``spread_by``,
    which should uniquely identify a row. ``weight`` names a lookup column that is proportional to each
    key's row count. If it is omitted, the rows per key are counted first.
    """
    on = list(on)
    if weight is None:
        weights_df = checkpoint(df.groupBy(*on).agg(count("*").alias(_WEIGHT)))
    else:
        weights_df = lookup_df.select(*on, col(weight).alias(_WEIGHT))
    n_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    share = try_divide(col(_WEIGHT), lit(_collect_sum(weights_df, col(_WEIGHT))))
    # Safe to broadcast: fewer than n_buckets keys can each hold more than 1 / n_buckets of the rows.
    hot_keys_df = broadcast(
        weights_df.select(*on, ceil(share * n_buckets).alias(_PIECES)).filter(
            col(_PIECES) > 1
        )
    )

    key_buckets = coalesce(_PIECES, lit(1))
    # Salt null keys too: they match nothing, but would otherwise all land in one partition.
    row_buckets = when(all_of(isnotnull(key) for key in on), key_buckets).otherwise(
        n_buckets
    )
    salted_df = df.join(hot_keys_df, on, "left").withColumn(
        _SALT, pmod(xxhash64(*spread_by), row_buckets)
    )
    replicated_df = lookup_df.join(hot_keys_df, on, "left").withColumn(
        _SALT, explode(sequence(lit(0), key_buckets - 1))
    )
    # Force a sort-merge join, since Spark's size estimate may be far below the measured size.
    return (
        salted_df.drop(_PIECES)
        .join(replicated_df.drop(_PIECES).hint("merge"), [*on, _SALT], how)
        .drop(_SALT)
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with null-safe key equality, matching ``groupBy`` semantics. Only the left key columns are kept."""
    key_aliases = {key: f"_right_{key}" for key in on}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def fill_missing_groups(
    summary_df: DataFrame,
    groups: Iterable[Sequence],
    schema: str,
    count_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row for each of ``groups``. Missing groups get 0 in ``count_cols`` and null in other metrics.

    ``summary_df`` must be aggregated to those groups, which keeps it small enough to broadcast.
    """
    expected_df = create_local_df(summary_df.sparkSession, groups, schema)
    join_keys = [name for name in expected_df.columns if name in summary_df.columns]
    metrics = [
        zeroifnull(name).alias(name) if name in count_cols else name
        for name in summary_df.drop(*join_keys).columns
    ]
    return expected_df.join(broadcast(summary_df), join_keys, "left").select(
        *expected_df.columns, *metrics
    )


def _collect_sum(df: DataFrame, value: Column) -> float:
    return df.agg(F.sum(value)).first()[0] or 0


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a broadcast hash table: a slot per field, overhead, and variable-length data."""
    sizes = [lit(8 * len(df.columns) + 32)]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            sizes.append(octet_length(column(field.name)))
        elif not isinstance(field.dataType, AtomicType):
            sizes.append(4 * octet_length(column(field.name).cast("string")))
    return sum_non_null(*sizes)
