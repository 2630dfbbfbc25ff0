"""Incrementally update stored tables with new waves and edited responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from wavefold.cluster import run_concurrently, new_scratch_path
from wavefold.sources.stores import ResponseStore, WaveStore
from wavefold.sources.tables import read_table
from wavefold.study.forms import FEED_FORM, WAVES
from wavefold.study.stages import grouped_rows, read_feed


def add_wave_to_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the latest wave to the stored cleaned table, and summarize the table by wave and day.

    Earlier waves are backfilled only if missing from the store. The latest is loaded twice to simulate a
    scheduler retry, and the summary shows that the load is idempotent.
    """
    store = WaveStore(spark, output or new_scratch_path(spark, "cleaned_waves"))
    cleaned_df = grouped_rows(spark, data_dir)
    *earlier_waves, latest_wave = WAVES
    run_concurrently(
        spark,
        lambda wave: store.load(cleaned_df, wave),
        set(earlier_waves) - set(store.waves()),
    )
    store.load(cleaned_df, latest_wave)
    store.load(cleaned_df, latest_wave)
    daily_groups = store.read().groupBy("wave", "submitted_on")
    return daily_groups.agg(
        count("*").alias("n_rows"), avg("total_comp").alias("mean_total")
    )


def upsert_feed_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert late-arriving and edited responses into a stored copy of their wave, and return the stored table."""
    store = ResponseStore(spark, output or new_scratch_path(spark, "responses"))
    store.initialize(read_table(spark, data_dir, FEED_FORM.table))
    store.merge(read_feed(spark, data_dir))
    store.compact_if_due()
    return store.read()
