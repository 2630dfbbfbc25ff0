"""Data profiling summaries. Each takes one pass and shuffles only partial aggregates."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    isnotnull,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    row_number,
    spark_partition_id,
    stack,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wavefold.cluster import create_local_df
from wavefold.functions.expressions import column, quoted
from wavefold.functions.moments import has_multiple_values
from wavefold.functions.numbers import finite
from wavefold.operators.joins import fill_missing_groups
from wavefold.operators.schema import union_tables

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
SKETCH_BITS = 14
# A KLL sketch of size k has a rank error within about 3 / k at 99% confidence. This gives a 5x safety margin.
QUANTILE_SKETCH_FACTOR = 16
MAX_QUANTILE_SKETCH_SIZE = 65_535
MERGE_SHARDS = 256


def summarize_columns(
    df: DataFrame,
    cols: Sequence[str],
    build_metrics: Callable[[Column], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and column: ``by``, ``column_name`` and the aggregates from ``build_metrics``."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            *(
                metric.alias(metric_name)
                for metric_name, metric in build_metrics(column(name)).items()
            ),
        )
        for name in cols
    ]
    return (
        df.groupBy(*by)
        .agg(array(*summaries).alias("_summaries"))
        .select(*by, inline("_summaries"))
    )


def null_counts(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and ``n_null`` for each column. NaN does not count as null."""
    n_rows = count("*")
    return summarize_columns(
        df, cols, lambda value: {"n_rows": n_rows, "n_null": n_rows - count(value)}, by
    )


def missing_number_counts(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``n_null``, ``n_nan``, ``n_zero`` and ``n_other`` counts for each numeric column."""

    def build_metrics(value: Column) -> dict[str, Column]:
        n_nan = count_if(isnan(value))
        n_zero = count_if(value == 0)
        n_other = count(value) - n_nan - n_zero
        return {
            "n_null": count_if(isnull(value)),
            "n_nan": n_nan,
            "n_zero": n_zero,
            "n_other": n_other,
        }

    return summarize_columns(df, cols, build_metrics, by)


def describe(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of each column's finite values."""

    def build_metrics(value: Column) -> dict[str, Column]:
        return {
            "n_values": count(value),
            "mean_value": avg(value),
            "std_dev": stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    return summarize_columns(
        df.withColumns({name: finite(column(name)) for name in cols}),
        cols,
        build_metrics,
        by,
    )


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    rank_error: float = 0.01,
) -> DataFrame:
    """Estimate quantiles per group with a KLL sketch, returning ``n_rows`` and a column per ``probabilities`` entry.

    Each result is a value from the group whose rank is within ``rank_error`` of the probability, or null if the
    group has no finite value. The sketch is randomized, so results for large groups may vary between runs.
    """
    min_error = QUANTILE_SKETCH_FACTOR / MAX_QUANTILE_SKETCH_SIZE
    if not min_error < rank_error < 1:
        raise ValueError(
            f"rank_error must lie between {min_error:.6f} and 1. For less, use exact_quantiles."
        )
    value = finite(column(value_col))
    sketch_size = math.ceil(QUANTILE_SKETCH_FACTOR / rank_error)
    sketches_df = (
        _with_shard(df.select(*by, column(value_col)))
        .groupBy(*by, "_shard")
        .agg(
            count(value).alias("n_rows"),
            kll_sketch_agg_double(value, sketch_size).alias("_sketch"),
        )
    )
    merged_df = sketches_df.groupBy(*by).agg(
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        kll_merge_agg_double("_sketch", sketch_size).alias("_sketch"),
    )

    def get_quantile(prob: float) -> Column:
        return when(
            col("n_rows") > 0,
            kll_sketch_get_quantile_double("_sketch", lit(float(prob))),
        )

    return merged_df.select(
        *by,
        "n_rows",
        *(get_quantile(prob).alias(name) for name, prob in probabilities.items()),
    )


def value_counts(df: DataFrame, col_name: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` for each distinct value of a column, including null."""
    return df.groupBy(*by, column(col_name)).agg(count("*").alias("n_rows"))


def value_counts_below(
    df: DataFrame, col_name: str, bound: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``value_counts`` for values strictly below ``bound``."""
    return value_counts(df.filter(column(col_name) < bound), col_name, by)


def value_counts_containing(
    df: DataFrame, col_name: str, substrings: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``value_counts`` with one row per ``search_text`` a value contains (literal, case-sensitive match)."""
    matches = [
        when(column(col_name).contains(substring), substring)
        for substring in substrings
    ]
    return (
        value_counts(df, col_name, by)
        .select(
            *by,
            explode(array(*matches)).alias("search_text"),
            column(col_name),
            "n_rows",
        )
        .filter(isnotnull("search_text"))
    )


def unpivot_answers(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``cols`` to ``keep, column_name, answer`` so that one aggregation can cover many columns."""
    return df.unpivot(
        list(keep), [quoted(name) for name in cols], "column_name", "answer"
    )


def unpivot_labels_and_numbers(
    df: DataFrame,
    categories: Sequence[str],
    numbers: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot like ``unpivot_answers``, with categorical values in ``label`` and finite numbers in ``number``."""
    null = lit(None)
    answers = [(lit(name), column(name), null) for name in categories]
    answers += [(lit(name), null, finite(column(name))) for name in numbers]
    stacked = stack(lit(len(answers)), *(expr for answer in answers for expr in answer))
    return df.select(*keep, stacked.alias("column_name", "label", "number"))


def approx_distinct_counts(df: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """Return ``n_values`` and an estimated ``n_distinct`` per column, for each group and overall (null ``by``)."""

    def build_metrics(value: Column) -> dict[str, Column]:
        # Hash first because the sketch skips empty strings, which are valid answers.
        hashed = when(isnotnull(value), xxhash64(value))
        return {"n_values": count(value), "sketch": hll_sketch_agg(hashed, SKETCH_BITS)}

    sketches_df = summarize_columns(
        _with_shard(df.select(by, *map(quoted, cols))),
        cols,
        build_metrics,
        [by, "_shard"],
    )
    rollup_df = sketches_df.withColumn(by, explode(array(by, lit(None))))
    placeholders_df = create_local_df(
        df.sparkSession, [(name,) for name in cols], "column_name string"
    )
    return (
        union_tables([rollup_df, placeholders_df])
        .groupBy(by, "column_name")
        .agg(
            zeroifnull(F.sum("n_values")).alias("n_values"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
        )
    )


def frequent_values(df: DataFrame, cols: Sequence[str], one_in: int) -> DataFrame:
    """Return answers that make up at least ``1 / one_in`` of their column's ``n_values``, with exact ``n_rows``."""
    counts_df = value_counts(
        unpivot_answers(df, cols).filter(isnotnull("answer")), "answer", ["column_name"]
    )
    totals_df = counts_df.groupBy("column_name").agg(F.sum("n_rows").alias("n_values"))
    # Safe to broadcast: there is only one total per column.
    return counts_df.join(broadcast(totals_df), "column_name").filter(
        col("n_rows") * one_in >= col("n_values")
    )


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` for each column pair, over the ``n_rows`` rows that have both values.

    The correlation is null if either column is constant on those rows.
    """
    pairs = list(combinations(cols, 2))
    numbers_df = df.select(*(finite(column(name)).alias(name) for name in cols))
    stack_args = [
        expr
        for index, (a, b) in enumerate(pairs)
        for expr in (lit(index), column(a), column(b))
    ]
    points_df = numbers_df.select(
        stack(lit(len(pairs)), *stack_args).alias("pair", "x", "y")
    ).dropna()
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    corr_df = points_df.groupBy("pair").agg(
        count("*").alias("n_rows"),
        when(
            has_multiple_values(col("x")) & has_multiple_values(col("y")), pearson
        ).alias("correlation"),
    )
    expected_groups = [(index, a, b) for index, (a, b) in enumerate(pairs)]
    return fill_missing_groups(
        corr_df,
        expected_groups,
        "pair int, column_a string, column_b string",
        ["n_rows"],
    ).drop("pair")


def preview(df: DataFrame, order_by: Sequence[str], n_rows: int = 20) -> DataFrame:
    """Return the first ``n_rows`` by a unique sort key, numbered in ``row_no``. Each task keeps only its top N."""
    top_df = df.orderBy(*order_by).limit(n_rows)
    # An unpartitioned window is safe here because it covers at most n_rows rows.
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def _with_shard(df: DataFrame) -> DataFrame:
    """Add a ``_shard`` column for merging sketches in two stages, so that no single task receives them all."""
    return df.withColumn("_shard", spark_partition_id() % MERGE_SHARDS)
