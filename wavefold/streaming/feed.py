"""Streaming source and deduplication for the response feed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wavefold.sources.storage import StoragePath
from wavefold.sources.tables import table_path
from wavefold.study.stages import FEED_TABLE

FEED_SCHEMA = """
    delivery_id bigint, response_id bigint, saved_at timestamp, timestamp_text string, age int, gender string,
    city string, job_position string, total_years_of_experience string, seniority_level string,
    technology string, yearly_salary_eur double, bonus_and_stocks string, prev_annual_salary double,
    prev_bonus_and_stocks string, vacation_days string, work_language string, company_size string,
    company_type string, remarks string
"""

# Cap the micro-batch size per core so that little work is lost if a job stops while processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deliveries from ``response_feed.parquet``, either a single file or a directory receiving new files."""
    path = table_path(data_dir, FEED_TABLE)
    if StoragePath(spark, path).is_file():
        # The file source accepts only directories and globs, so use a glob that matches just this file.
        path = table_path(data_dir, f"{{{FEED_TABLE}}}")
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def deduplicate_deliveries(stream_df: DataFrame) -> DataFrame:
    """Deduplicate by ``delivery_id`` with no watermark, as duplicates can arrive at any time. State holds only IDs."""

    # Nested so that it is serialized with the query and executors need not import it.
    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["delivery_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    # Streaming dropDuplicates shuffles every row before dropping any. A delivery stuck in a retry loop would
    # become a hot key and overload one task, so deduplicate map-side first.
    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        ["delivery_id"]
    )
