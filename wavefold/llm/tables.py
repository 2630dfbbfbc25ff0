"""Helpers that adjust a table's partition count to its size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from wavefold.cluster import checkpoint
from wavefold.sources.tables import read_table

# Small enough to keep tasks short even when each row fans out into dozens of rows.
ROWS_PER_TASK = 20_000


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table, repartitioning it across all cores if it is a single file with fewer partitions than cores.

    Processing text costs far more than shuffling it, and a table that small is cheap to shuffle.
    """
    df = read_table(spark, data_dir, table_name)
    n_cores = spark.sparkContext.defaultParallelism
    is_small_file = len(df.inputFiles()) == 1 and df.rdd.getNumPartitions() < n_cores
    return df.repartition(n_cores) if is_small_file else df


def checkpoint_and_rebalance(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of narrow rows and coalesce it to one partition per core, or more for large row counts.

    Tables in an iterative job shrink quickly but would otherwise keep the partition count of the preceding shuffle.
    """
    checkpointed_df = checkpoint(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return checkpointed_df.coalesce(
        max(
            n_cores,
            math.ceil(checkpointed_df.coalesce(n_cores).count() / ROWS_PER_TASK),
        )
    )
