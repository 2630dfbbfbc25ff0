"""Streaming jobs that apply the same harmonization, cleaning and models as the batch queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    size,
    stddev_samp,
    when,
)

from wavefold.cluster import new_scratch_path
from wavefold.functions.dates import utc_date
from wavefold.functions.numbers import finite, log_bucket
from wavefold.ml.models import Model, train
from wavefold.operators.filters import drop_missing
from wavefold.operators.joins import join_lookup
from wavefold.sources.stores import ResponseStore
from wavefold.sources.tables import read_table
from wavefold.sources.versions import VersionedFolder
from wavefold.streaming.changes import latest_version_changelog
from wavefold.streaming.feed import deduplicate_deliveries, stream_feed
from wavefold.streaming.sinks import (
    append_to_table,
    for_each_batch,
    publish_streaming_summary,
)
from wavefold.study import cleaning
from wavefold.study.forms import FEED_FORM, VERSION_KEY
from wavefold.study.harmonize import harmonize_feed
from wavefold.study.stages import cleaned_rows, read_rules, split_rows
from wavefold.study.tasks import PAY_ELASTIC_NET_TASK

# Alert on salaries more than this many standard deviations from the city mean, for cities with enough responses.
ALERT_DEVIATIONS = 3
MIN_CITY_RESPONSES = 10


def stream_clean_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean each incoming version and append it to a table exactly once.

    Versions that fail the cleaning checks are quarantined with their ``reasons`` in the
    ``outcome=rejected`` partition. Both partitions are written in a single commit.
    """
    output = output or new_scratch_path(spark, "cleaned_versions")
    versions_df = harmonize_feed(
        deduplicate_deliveries(stream_feed(spark, data_dir).drop("remarks"))
    )
    checked_df = versions_df.withColumn("reasons", cleaning.rejection_reasons())
    recoded_df = cleaning.group_technologies(
        cleaning.recode_answers(checked_df), read_rules(spark, data_dir)
    )
    outcome = when(size("reasons") == 0, "kept").otherwise("rejected")
    output_df = append_to_table(
        recoded_df.withColumn("outcome", outcome), output, partition_by=["outcome"]
    )
    return output_df.filter(col("outcome") == "kept").drop("reasons", "outcome")


def stream_seniority_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running counts and mean pay per seniority level as responses are submitted and edited.

    Only the latest version of each response is counted, and only if it passes the cohort filters.
    """
    versions_df = cleaning.add_stage_flags(harmonize_feed(stream_feed(spark, data_dir)))
    changelog_df = latest_version_changelog(
        versions_df.select(*VERSION_KEY, "in_cohort", "seniority", "total_comp")
    )
    change, pay = col("change"), col("total_comp")
    # Sum pay per magnitude bucket so that retracting an extreme value leaves no residual floating-point error.
    sums = (
        changelog_df.filter("in_cohort")
        .groupBy("seniority", log_bucket(pay, 1).alias("magnitude"))
        .agg(
            F.sum(change).alias("n_rows"),
            F.sum(when(pay >= cleaning.HIGH_PAY_THRESHOLD, change).otherwise(0)).alias(
                "n_high"
            ),
            F.sum(change * pay).alias("total"),
        )
    )
    return publish_streaming_summary(
        sums,
        output or new_scratch_path(spark, "seniority_counts"),
        _merge_magnitude_sums,
    )


def _merge_magnitude_sums(sums: DataFrame) -> DataFrame:
    grouped = sums.filter(col("n_rows") > 0).groupBy("seniority")
    mean_total = F.sum("total") / F.sum("n_rows")
    return grouped.agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_high").alias("n_high"),
        mean_total.alias("mean_total"),
    )


def stream_daily_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track salary null counts, outlier counts and means by ``saved_at`` date. Late data updates its event date."""
    salary = col("salary")
    upper_bound = cleaning.UPPER_BOUNDS["base_salary"]
    versions_df = stream_feed(spark, data_dir).select(
        "delivery_id",
        utc_date(col("saved_at")).alias("saved_on"),
        _base_salary().alias("salary"),
    )
    daily_stats_df = (
        deduplicate_deliveries(versions_df)
        .groupBy("saved_on")
        .agg(
            count("*").alias("n_versions"),
            count_if(isnull(salary)).alias("n_missing"),
            count_if(salary >= upper_bound).alias("n_outliers"),
            avg(when(salary <= upper_bound, salary)).alias("mean_salary"),
        )
    )
    return publish_streaming_summary(
        daily_stats_df, output or new_scratch_path(spark, "daily_profile")
    )


def stream_pay_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert per delivery whose salary is an outlier for its city, relative to the exported wave.

    City statistics are saved on the first run so that later runs use the same baseline.
    """
    output = output or new_scratch_path(spark, "pay_alerts")
    city_stats = VersionedFolder(spark, output, "cities")
    if not city_stats.exists():
        city_stats.write(_city_salary_stats(cleaned_rows(spark, data_dir, [FEED_FORM])))
    feed_df = stream_feed(spark, data_dir)
    salaries_df = feed_df.select(
        "delivery_id", "response_id", "city", _base_salary().alias("base_salary")
    )
    alerts_df = (
        join_lookup(
            salaries_df,
            city_stats.read(),
            ["city"],
            spread_by=["delivery_id"],
            how="inner",
            weight="n_rows",
        )
        .filter(
            F.abs(col("base_salary") - col("city_mean"))
            > ALERT_DEVIATIONS * col("city_std_dev")
        )
        .select(*salaries_df.columns, "city_mean", "city_std_dev")
    )
    # Deduplicate after filtering so that the state store holds only the delivery IDs of alerts.
    return append_to_table(deduplicate_deliveries(alerts_df), output)


def _city_salary_stats(cleaned_df: DataFrame) -> DataFrame:
    return (
        drop_missing(cleaned_df, ["city"])
        .groupBy("city")
        .agg(
            count("*").alias("n_rows"),
            avg("base_salary").alias("city_mean"),
            stddev_samp("base_salary").alias("city_std_dev"),
        )
        .filter(col("n_rows") >= MIN_CITY_RESPONSES)
    )


def stream_score_pay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict pay with the saved linear model for each incoming version that passes the cohort filters.

    The model is trained on the waves during the first run only. Rows with unseen categories get no prediction.
    """
    output = output or new_scratch_path(spark, "predicted_pay")
    model_path = f"{output}/model"
    if not VersionedFolder(spark, model_path).exists():
        train(split_rows(spark, data_dir), PAY_ELASTIC_NET_TASK).save(spark, model_path)
    cohort_df = cleaning.filter_to_cohort(
        cleaning.clean(harmonize_feed(stream_feed(spark, data_dir)))
    )
    output_columns = ["delivery_id", "response_id", "total_comp"]
    versions_df = deduplicate_deliveries(
        cohort_df.select(*output_columns, *PAY_ELASTIC_NET_TASK.features.columns)
    )
    scored_df = Model.load(spark, model_path).score(versions_df, unscorable="keep")
    return append_to_table(
        scored_df.select(*output_columns, col("prediction").alias("predicted_pay")),
        output,
    )


def stream_merge_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored copy of the open wave, reading only deliveries added since the last run."""
    output = output or new_scratch_path(spark, "responses")
    store = ResponseStore(spark, f"{output}/table")
    store.initialize(read_table(spark, data_dir, FEED_FORM.table))
    for_each_batch(stream_feed(spark, data_dir), output, store.merge)
    store.compact_if_due()
    return store.read()


def _base_salary() -> Column:
    return finite(col(FEED_FORM.columns["base_salary"]))
