"""Streaming sinks. A job's output directory holds its ``table`` and ``checkpoint``, which must be kept together."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wavefold.cluster import create_local_df
from wavefold.sources.versions import VersionedFolder

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_start_lock = threading.Lock()


def append_to_table(
    stream_df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append the stream's new rows to a Parquet table and return the full table.

    Readers use the sink's metadata log of each micro-batch's files, so a replayed batch adds no duplicates.
    """
    spark = stream_df.sparkSession
    table_path = f"{folder}/table"
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", table_path)
        .partitionBy(*partition_by)
    )
    _start(spark, writer, folder).awaitTermination()
    return spark.read.schema(stream_df.schema).parquet(table_path)


def publish_streaming_summary(
    summary_df: DataFrame,
    folder: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Publish a low-cardinality streaming aggregate in full after each micro-batch and return the latest result.

    ``transform`` is applied to the aggregate before publishing. A replayed batch republishes the same rows.
    """
    spark = summary_df.sparkSession
    table = VersionedFolder(spark, folder, "table")
    for_each_batch(
        summary_df,
        folder,
        lambda batch_df: table.write(transform(batch_df)),
        "complete",
    )
    return (
        table.read()
        if table.exists()
        else transform(create_local_df(spark, [], summary_df.schema.toDDL()))
    )


def for_each_batch(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch. It must be idempotent, as a batch may be replayed after a crash."""
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    _start(stream_df.sparkSession, writer, folder).awaitTermination()


def _start(
    spark: SparkSession, writer: DataStreamWriter, folder: str
) -> StreamingQuery:
    """Start an ``availableNow`` query, applying state store defaults unless the session overrides them."""
    defaults = {
        # State grows with the feed, so keep it on disk in RocksDB and checkpoint only the changelog.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Spark cannot coalesce state partitions like other shuffle partitions, so match their count to the cluster.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    # A query copies the session config at startup, so the defaults can be unset as soon as it has started.
    with _start_lock:
        missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in missing_keys:
            spark.conf.set(key, defaults[key])
        try:
            return (
                writer.option("checkpointLocation", f"{folder}/checkpoint")
                .trigger(availableNow=True)
                .start()
            )
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
