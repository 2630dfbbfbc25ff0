"""Tests that streaming jobs produce the same result regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, nullif

from tests.made_up_data import (
    add_file,
    make_edge_case_tables,
    make_response,
    version,
    write_tables,
)
from tests.support import (
    assert_same_table,
    compute_expected_result,
    run_sql,
    settings,
    collect_sorted_rows,
)
from wavefold.duckdb_sql import load_sql
from wavefold.streaming import jobs, sinks
from wavefold.streaming.changes import latest_version_changelog
from wavefold.streaming.feed import stream_feed
from wavefold.study.forms import FEED_FORM


def simulate_crash_before_commit(output):
    """Delete the checkpoint's last commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def run_with_interruptions(spark, job, tmp_path):
    """Run ``job`` on the feed in batches, newest versions first, with a crash followed by late duplicates."""
    tables = make_edge_case_tables()
    feed = sorted(
        tables.pop("response_feed"), key=lambda row: row["saved_at"], reverse=True
    )
    data_dir = write_tables(tmp_path / "data", **tables, response_feed=feed[::2])
    output = tmp_path / "output"
    job(spark, data_dir, str(output))
    add_file(data_dir, "response_feed", feed[1::4])
    job(spark, data_dir, str(output))
    simulate_crash_before_commit(output)
    add_file(data_dir, "response_feed", feed[3::4] + feed[:100])
    # A job must keep using the baseline fitted on its first run, even if the wave table changes.
    add_file(
        data_dir,
        FEED_FORM.table,
        [
            make_response(FEED_FORM, -key, base_salary=400_000.0)
            for key in range(100, 400)
        ],
    )
    return job(spark, data_dir, str(output))


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_seniority_counts,
        jobs.stream_daily_profile,
        jobs.stream_pay_alerts,
        jobs.stream_merge_responses,
    ],
)
def test_interrupted_job_matches_reference_sql(spark, awkward_data, tmp_path, job):
    expected = compute_expected_result(job.__name__, awkward_data)
    assert expected.num_rows > 0
    assert_same_table(run_with_interruptions(spark, job, tmp_path), expected)


def test_each_version_is_cleaned_or_rejected_exactly_once(
    spark, awkward_data, tmp_path
):
    cleaned_df = run_with_interruptions(spark, jobs.stream_clean_responses, tmp_path)
    assert_same_table(
        cleaned_df, compute_expected_result("stream_clean_responses", awkward_data)
    )
    rows = (
        spark.read.parquet(str(tmp_path / "output" / "table"))
        .select("delivery_id", "outcome", "reasons")
        .collect()
    )
    expected_ids = run_sql(load_sql("feed_answers"), awkward_data)[
        "delivery_id"
    ].to_pylist()
    assert sorted(row.delivery_id for row in rows) == sorted(expected_ids)
    assert {(row.outcome, bool(row.reasons)) for row in rows} == {
        ("kept", False),
        ("rejected", True),
    }


def test_interrupted_scoring_matches_uninterrupted_run(spark, awkward_data, tmp_path):
    expected = jobs.stream_score_pay(spark, awkward_data).toArrow()
    assert_same_table(
        run_with_interruptions(spark, jobs.stream_score_pay, tmp_path), expected
    )


def test_seniority_counts_reflect_updates(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    output = str(tmp_path / "output")

    def process_batch(*versions):
        add_file(data_dir, "response_feed", list(versions))
        return collect_sorted_rows(
            jobs.stream_seniority_counts(spark, data_dir, output)
        )

    process_batch(
        version(1, 1, hour=1, base_salary=-1e300),
        version(2, 2, hour=1),
        version(3, 3, hour=1, seniority="Head"),
    )
    updated = version(4, 1, hour=5, seniority="Lead", base_salary=70_000.0)
    invalid = version(5, 3, hour=1, seniority="Head", gender=None)
    assert process_batch(updated, invalid) == [
        ("Lead", 1, 1, 70_000.0),
        ("Senior", 1, 0, 60_000.0),
    ]
    stale = version(6, 1, hour=2, seniority="Junior")
    assert process_batch(stale, updated) == [
        ("Lead", 1, 1, 70_000.0),
        ("Senior", 1, 0, 60_000.0),
    ]
    assert spark.read.parquet(f"{output}/table").count() == 2


def test_single_edit_updates_one_state_row(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path / "data",
        response_feed=[version(key, key, hour=1) for key in range(50)],
    )
    jobs.stream_seniority_counts(spark, data_dir, str(tmp_path / "output"))
    add_file(
        data_dir,
        "response_feed",
        [version(99, 7, hour=2, seniority="Lead"), version(8, 8, hour=1)],
    )
    queries, original_start = [], sinks._start
    monkeypatch.setattr(
        sinks,
        "_start",
        lambda *args: queries.append(original_start(*args)) or queries[0],
    )
    jobs.stream_seniority_counts(spark, data_dir, str(tmp_path / "output"))
    [state_metrics] = [
        op
        for op in queries[0].recentProgress[0].stateOperators
        if "Pandas" in op.operatorName
    ]
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (50, 1)


def test_state_updates_are_bounded_for_large_backlog(spark, tmp_path, monkeypatch):
    n_responses = 20_000
    feed = [version(key, key**4, hour=1) for key in range(n_responses)]
    data_dir = write_tables(tmp_path / "data", response_feed=feed)
    queries, original_start = [], sinks._start
    monkeypatch.setattr(
        sinks,
        "_start",
        lambda *args: queries.append(original_start(*args)) or queries[0],
    )
    assert collect_sorted_rows(jobs.stream_seniority_counts(spark, data_dir)) == [
        ("Senior", n_responses, 0, 60_000.0)
    ]
    [state_metrics] = [
        op
        for op in queries[0].recentProgress[0].stateOperators
        if "Pandas" in op.operatorName
    ]
    assert state_metrics.numRowsUpdated <= 2**14 < n_responses


def test_responses_in_same_state_bucket_update_independently(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    large_id = 2**62

    def process_batch(*versions):
        add_file(data_dir, "response_feed", list(versions))
        feed_df = stream_feed(spark, data_dir).select(
            "delivery_id", "response_id", "saved_at", "city"
        )
        feed_df = feed_df.withColumn("response_id", nullif("response_id", lit(0)))
        changelog_df = latest_version_changelog(feed_df, n_slots=1)
        emitted = []
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
            sinks.for_each_batch(
                changelog_df,
                str(tmp_path / "output"),
                lambda df: emitted.extend(collect_sorted_rows(df)),
            )
        return emitted

    latest = version(1, large_id, hour=1, city="a")
    undated = version(9, large_id, hour=1, city="b") | {"saved_at": None}
    others = [
        version(2, large_id + 1, hour=1, city=None),
        version(3, 0, hour=1, city="c"),
        version(4, 7, hour=3, city="d"),
    ]
    assert process_batch(latest, *others, undated) == [
        (None, 1),
        ("a", 1),
        ("c", 1),
        ("d", 1),
    ]
    same_timestamp = version(5, large_id + 1, hour=1, city="e")
    stale = version(6, 7, hour=2, city="f")
    updates = [
        version(7, 0, hour=5, city="g"),
        latest,
        same_timestamp,
        stale,
        version(8, 0, hour=4, city="h"),
    ]
    assert process_batch(*updates) == [(None, -1), ("c", -1), ("e", 1), ("g", 1)]
    assert process_batch(*updates, *others) == []


def test_streaming_job_leaves_session_config_unchanged(spark, empty_data):
    jobs.stream_daily_profile(spark, empty_data)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
