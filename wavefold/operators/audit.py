"""Data quality audits: count the rows dropped during cleaning and detect duplicates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    posexplode,
    sha2,
    unhex,
    when,
)

from wavefold.cluster import checkpoint
from wavefold.functions.expressions import column
from wavefold.operators.joins import join_lookup


def funnel(
    df: DataFrame, checks: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Apply checks in order and count ``rows_in``, ``rows_dropped`` and ``rows_left`` for each, in one pass.

    Steps are named in ``step`` and numbered from 1 in ``step_no``. A check that evaluates to null fails.
    """
    n_passed = lit(len(checks))
    for step_index, check in reversed(list(enumerate(checks.values()))):
        n_passed = when(check, n_passed).otherwise(step_index)
    outcomes_df = df.groupBy(*by, n_passed.alias("n_passed")).agg(
        count("*").alias("n_rows")
    )
    steps_df = outcomes_df.select(
        "*", posexplode(lit(list(checks))).alias("place", "step")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_rows")).otherwise(0))

    checks_passed = col("n_passed")
    step_index = col("place")
    return steps_df.groupBy(*by, (step_index + 1).alias("step_no"), "step").agg(
        count_rows_where(checks_passed >= step_index).alias("rows_in"),
        count_rows_where(checks_passed == step_index).alias("rows_dropped"),
        count_rows_where(checks_passed > step_index).alias("rows_left"),
    )


def find_duplicates(df: DataFrame, key: str, keep: Sequence[str] = ()) -> DataFrame:
    """Return rows duplicated on all columns except ``key``, as ``keep, key, first_<key>, group_size``.

    Rows are compared by SHA-256 digest, so 32 bytes are shuffled regardless of answer length. Duplicate
    groups are counted but never collected, so they can be of any size.
    """
    digest = row_digest(df, [name for name in df.columns if name != key])
    digests_df = checkpoint(df.select(*keep, key, digest.alias("_digest")))
    groups_df = (
        digests_df.groupBy("_digest")
        .agg(F.min(key).alias(f"first_{key}"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    return join_lookup(
        digests_df,
        groups_df,
        ["_digest"],
        spread_by=[key],
        how="inner",
        weight="group_size",
    ).drop("_digest")


def row_digest(df: DataFrame, cols: Sequence[str]) -> Column:
    """Return a null-safe SHA-256 digest of ``cols``. Rows with equal values get the same digest."""
    dtypes, parts = dict(df.dtypes), []
    for name in cols:
        if dtypes[name] == "string":
            # Length-prefix strings so their content cannot be mistaken for a separator or a null.
            parts += [coalesce(octet_length(column(name)), lit(-1)), column(name)]
        else:
            # Add zero to normalize -0.0 to 0.0; they are equal but cast to different strings.
            value = (
                column(name) + 0.0
                if dtypes[name] in ("float", "double")
                else column(name)
            )
            parts.append(coalesce(value.cast("string"), lit("")))
    return unhex(sha2(concat_ws("|", *parts), 256))
