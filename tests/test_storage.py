"""Tests for CSV I/O, versioned outputs and table stores. All edge-case strings are synthetic."""

from __future__ import annotations

import csv
import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, dayofmonth, raise_error, timestamp_seconds, when

from tests.made_up_data import EDGE_CASE_TEXTS
from tests.support import (
    assert_same_table,
    compute_expected_result,
    physical_plan,
    settings,
    collect_sorted_rows,
)
from wavefold.cluster import create_local_df
from wavefold.plans.delivery.exports import export_dashboard_csv
from wavefold.plans.delivery.stored_tables import add_wave_to_store
from wavefold.sources.csv_files import (
    read_csv,
    read_csv_folder,
    read_single_csv,
    write_csv_folder,
    write_single_csv,
)
from wavefold.sources.storage import StoragePath
from wavefold.sources.stores import ResponseStore, WaveStore
from wavefold.sources.tables import read_table
from wavefold.sources.versions import VersionedFolder
from wavefold.study.stages import read_feed

SCHEMA = "id bigint, `Position ` string, `a. b, c` double, day date, yes boolean, last string"
TEXTS = [
    *EDGE_CASE_TEXTS,
    "\r\n",
    '"\r\n"\r\n\r\n',
    "#comment",
    "nul\x00byte",
    '"\x00""',
    "ends\r",
]


def make_edge_case_rows(texts):
    return [
        (key, text, key / 7 * 1e9, date(2020, 2, 29), key % 2 == 0, text)
        for key, text in enumerate(texts)
    ]


def expected_after_round_trip(rows):
    return [tuple(None if value == "" else value for value in row) for row in rows]


def list_data_files(folder):
    """List the files visible to Spark and Hadoop readers, skipping hidden paths."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return sorted(
        path
        for path in files
        if all(part[0] not in "._" for part in path.relative_to(folder).parts)
    )


def read_with_python(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file, strict=True))


def test_read_csv_infers_schema_and_preserves_headers(spark, tmp_path):
    (tmp_path / "wave.csv").write_text(
        'a ,b. c,n\n"he said ""x, y""\nand left\\",1.5,\nplain,2,7\n'
    )
    df = read_csv(spark, tmp_path / "wave.csv")
    assert df.dtypes == [("a ", "string"), ("b. c", "double"), ("n", "int")]
    assert collect_sorted_rows(df) == [
        ('he said "x, y"\nand left\\', 1.5, None),
        ("plain", 2.0, 7),
    ]


@pytest.mark.parametrize("record", ["1", "1,2,3", '1,"2"x'])
def test_read_csv_rejects_malformed_records(spark, tmp_path, record):
    (tmp_path / "wave.csv").write_text(f"a,b\n{record}\n")
    with pytest.raises(
        Exception, match="Record 1 of .*wave.csv is not 2 well-quoted fields"
    ):
        read_csv(spark, tmp_path / "wave.csv", "a int, b string").collect()


def test_csv_folder_round_trip_preserves_values(spark, tmp_path):
    rows = make_edge_case_rows(TEXTS)
    df = create_local_df(spark, rows, SCHEMA)
    write_csv_folder(df, tmp_path)
    assert collect_sorted_rows(
        read_csv_folder(spark, tmp_path, SCHEMA)
    ) == expected_after_round_trip(rows)

    parsed_files = [read_with_python(path) for path in list_data_files(tmp_path)]
    assert all(records[0] == df.columns for records in parsed_files)
    assert sorted(
        record[-1] for records in parsed_files for record in records[1:]
    ) == sorted(text or "" for text in TEXTS)


@pytest.mark.parametrize("header", [True, False])
@pytest.mark.parametrize("line_ends_in_values", [True, False])
def test_single_csv_round_trip_with_multiple_partitions(
    spark, tmp_path, header, line_ends_in_values
):
    texts = [
        text for text in TEXTS if line_ends_in_values or "\r\n" not in (text or "")
    ] * 5
    rows = make_edge_case_rows(
        [*texts, "long\r\n" * 4_000] if line_ends_in_values else texts
    )
    df = create_local_df(spark, rows, SCHEMA)
    write_single_csv(df.repartition(5), tmp_path, header)

    [path] = list_data_files(tmp_path)
    records = read_with_python(path)
    assert (records[0] == df.columns) == header
    assert sorted(record[-1] for record in records[header:]) == sorted(
        row[-1] or "" for row in rows
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        assert collect_sorted_rows(
            read_single_csv(spark, tmp_path, SCHEMA, header)
        ) == expected_after_round_trip(rows)


def test_single_csv_is_read_in_one_scan(spark, tmp_path):
    rows = (
        make_edge_case_rows(
            ["two\nlines", "ends\r", "\nstarts", "\n\r", '"\n",', "", None]
        )
        * 2
        + [(None,) * 6] * 2
    )
    write_single_csv(create_local_df(spark, rows, SCHEMA).repartition(3), tmp_path)

    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        df = read_single_csv(spark, tmp_path, SCHEMA)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_sorted_rows(df) == collect_sorted_rows(
        create_local_df(spark, expected_after_round_trip(rows), SCHEMA)
    )
    assert not sc.statusTracker().getJobIdsForGroup(str(tmp_path))
    plan = physical_plan(df)
    assert (
        plan.count("FileScan") == 1
        and "MapInArrow" not in plan
        and "Exchange" not in plan
    )


@pytest.mark.parametrize("header", [True, False])
@pytest.mark.parametrize("split_bytes", [1, 2, 7, 40])
def test_single_csv_read_is_independent_of_split_boundaries(
    spark, tmp_path, header, split_bytes
):
    # The first value produces a record identical to the header, and a null produces an empty line.
    texts = ["a,b", None, None, "x\ny", "\r", "\n", '"', "é🙂", "a,b", None]
    df = create_local_df(spark, [(text,) for text in texts], "`a,b` string")
    write_single_csv(df, tmp_path, header)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
    }
    with settings(spark, split_conf):
        actual_df = read_single_csv(spark, tmp_path, df.schema, header)
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(df)
        assert collect_sorted_rows(
            actual_df.union(actual_df).coalesce(1)
        ) == collect_sorted_rows(df.union(df))


@pytest.mark.parametrize("header", [True, False])
@pytest.mark.parametrize(
    "query",
    [
        "SELECT 1 AS a WHERE false",
        "SELECT 1 AS `two\r\nlines`",
        "SELECT 1 AS `two\nlines`",
        "SELECT X'610A62' AS unquoted_line_feed",
        "SELECT CAST(X'61E2820AFF' AS string) AS not_utf8",
    ],
)
def test_read_single_csv_matches_read_csv_on_edge_cases(spark, tmp_path, query, header):
    df = spark.sql(query)
    path = write_single_csv(df, tmp_path, header)
    expected = collect_sorted_rows(read_csv(spark, path, df.schema, header))
    assert (
        collect_sorted_rows(read_single_csv(spark, tmp_path, df.schema, header))
        == expected
    )


def test_single_csv_metadata_is_invalidated_by_rerun_or_edit(spark, tmp_path):
    for text in ["a\n\nb", "a\r\nb", "a\n\nb"]:
        write_single_csv(create_local_df(spark, [(text,)], "text string"), tmp_path)
        assert collect_sorted_rows(read_single_csv(spark, tmp_path, "text string")) == [
            (text,)
        ]
    (tmp_path / "export.csv").write_bytes(b'text\n"c\r\nd"\nedited\n')
    assert collect_sorted_rows(read_single_csv(spark, tmp_path, "text string")) == [
        ("c\r\nd",),
        ("edited",),
    ]


def test_read_single_csv_rejects_wider_schema(spark, tmp_path):
    write_single_csv(spark.range(1), tmp_path)
    with pytest.raises(
        Exception, match="Record 1 of .*export.csv is not 2 well-quoted fields"
    ):
        read_single_csv(spark, tmp_path, "a int, b int").collect()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2"}):
        with pytest.raises(
            Exception, match="A record of .*export.csv is not 2 well-quoted fields"
        ):
            read_single_csv(spark, tmp_path, "a int, b int").collect()


def test_explicit_record_delimiter_skips_header_of_every_file(spark, tmp_path):
    for key in range(3):
        (tmp_path / f"{key}.csv").write_bytes(b"id\r\n%d\r\n" % key)
    assert collect_sorted_rows(read_csv(spark, tmp_path, record_end="\r\n")) == [
        (0,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(
    ("write", "read"),
    [(write_csv_folder, read_csv_folder), (write_single_csv, read_single_csv)],
)
def test_rerun_overwrites_export_only_on_success(spark, tmp_path, write, read):
    (tmp_path / "notes.txt").write_text("not the library's file")
    path = Path(write(spark.range(5), tmp_path).removeprefix("file:"))

    def read_without_spark():
        return sorted(
            record
            for file in list_data_files(path) or [path]
            for record in read_with_python(file)[1:]
        )

    write(spark.range(2), tmp_path)
    fail_on_last_row = when(col("id") < 8, col("id")).otherwise(
        raise_error("disk full")
    )
    with pytest.raises(Exception, match="disk full"):
        write(spark.range(9).withColumn("id", fail_on_last_row), tmp_path)
    assert collect_sorted_rows(read(spark, tmp_path, "id bigint")) == [(0,), (1,)]
    assert read_without_spark() == [["0"], ["1"]]
    write(spark.range(1), tmp_path)
    assert collect_sorted_rows(read(spark, tmp_path, "id bigint")) == [(0,)]
    assert read_without_spark() == [["0"]]
    assert (tmp_path / "notes.txt").exists()


def test_recovers_from_interrupted_version_swap(spark, tmp_path, monkeypatch):
    output = VersionedFolder(spark, tmp_path)
    original_take_over = StoragePath.take_over

    def fail_before_publish(target, staged):
        if target.name == "current":
            raise ConnectionError("cluster lost")
        original_take_over(target, staged)

    output.write(spark.range(5), "old")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoragePath, "take_over", fail_before_publish)
        output.write(spark.range(2), "new")
    assert VersionedFolder(spark, tmp_path).note() == "new"
    assert spark.read.parquet(str(tmp_path / "current")).count() == 2


def test_export_does_not_overwrite_unmanaged_file(spark, tmp_path):
    (tmp_path / "export.csv").write_text("mine")
    with pytest.raises(FileExistsError):
        write_single_csv(spark.range(3), tmp_path)
    assert (tmp_path / "export.csv").read_text() == "mine"


def test_export_fails_fast_when_executors_cannot_access_directory(
    spark, tmp_path, monkeypatch
):
    driver_pid = os.getpid()
    monkeypatch.setattr(
        "os.path.isdir", lambda path: os.getpid() == driver_pid and Path(path).is_dir()
    )
    with pytest.raises(ValueError, match="not shared"):
        write_single_csv(
            spark.range(3).select(raise_error("a row was read").cast("string")),
            tmp_path,
        )


def test_export_supports_viewfs_mount_table(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./shared", tmp_path.as_uri()
    )
    write_single_csv(spark.range(3), "viewfs://exports/shared/single")
    assert collect_sorted_rows(
        read_single_csv(spark, "viewfs://exports/shared/single", "id bigint")
    ) == [(0,), (1,), (2,)]
    assert [path.name for path in list_data_files(tmp_path)] == ["export.csv"]


def test_uncommitted_output_cannot_be_read(spark, tmp_path):
    (tmp_path / "_versions/current/v000001/staged").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        VersionedFolder(spark, tmp_path).read()


def test_dashboard_export_quarantines_invalid_records_and_files(
    spark, awkward_data, tmp_path
):
    export_dashboard_csv(spark, awkward_data, str(tmp_path))
    bad_records_df = spark.read.parquet(str(tmp_path / "quarantine/bad_records"))
    assert_same_table(
        bad_records_df, compute_expected_result("bad_csv_records", awkward_data)
    )
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine/refused_files"))
    assert {row.status for row in rejected_df.collect()} == {
        "no_header",
        "bad_header",
        "unknown_wave",
        "missing_columns",
    }


def test_adding_wave_leaves_earlier_partitions_untouched(spark, awkward_data, tmp_path):
    def get_earlier_wave_mtimes():
        return [
            (path, path.stat().st_mtime_ns)
            for path in list_data_files(tmp_path)
            if "wave=2020" not in path.parts
        ]

    add_wave_to_store(spark, awkward_data, str(tmp_path))
    mtimes_before = get_earlier_wave_mtimes()
    uncommitted_path = tmp_path / "_versions/wave=2020/v000009/staged"
    spark.range(3).write.parquet(str(uncommitted_path))
    expected = compute_expected_result("clean_survey", awkward_data)
    assert_same_table(WaveStore(spark, tmp_path).read(), expected)
    assert_same_table(
        spark.read.parquet(str(tmp_path)).select(expected.column_names), expected
    )

    add_wave_to_store(spark, awkward_data, str(tmp_path))
    stored_df = WaveStore(spark, tmp_path).read()
    assert_same_table(stored_df, expected)
    assert_same_table(
        spark.read.parquet(str(tmp_path)).select(expected.column_names), expected
    )
    assert get_earlier_wave_mtimes() == mtimes_before
    assert "PartitionFilters: [isnotnull(wave" in physical_plan(
        stored_df.filter(col("wave") == 2019)
    )


def test_merge_is_order_independent(spark, awkward_data, tmp_path):
    expected = compute_expected_result("upsert_feed_responses", awkward_data)
    wave_df = read_table(spark, awkward_data, "survey_2020")
    feed_df = read_feed(spark, awkward_data)
    store = ResponseStore(spark, str(tmp_path))
    store.initialize(wave_df)
    assert store.read().count() == wave_df.count()

    store.merge(feed_df.filter(dayofmonth("saved_at") >= 19))
    store.compact()
    store.merge(feed_df.filter(col("delivery_id") % 2 == 0))
    store.merge(feed_df.filter(col("delivery_id") % 2 == 1))
    assert_same_table(store.read(), expected)

    store.initialize(wave_df)
    store.merge(feed_df)
    assert_same_table(store.read(), expected)
    store.compact()
    assert_same_table(store.read(), expected)
    assert "Join" not in physical_plan(store.read())


def test_merge_does_not_read_previous_merge_files(spark, tmp_path):
    def merge_updates(*hours):
        df = create_local_df(
            spark,
            [(1, hour, hour) for hour in hours],
            "response_id long, delivery_id long, answer int",
        )
        store.merge(df.withColumn("saved_at", timestamp_seconds(col("answer") * 3600)))

    store = ResponseStore(spark, str(tmp_path))
    store.initialize(
        create_local_df(spark, [(1, -1), (2, -1)], "response_id long, answer int")
    )
    # Temporarily corrupt each merge file so that any later merge that reads it fails.
    original_contents = {}
    for hour in range(20):
        merge_updates(hour)
        for path in set(tmp_path.rglob("merges/*.parquet")) - set(original_contents):
            original_contents[path] = path.read_bytes()
            path.write_bytes(b"unreadable")
    for path, content in original_contents.items():
        path.write_bytes(content)
    store.compact_if_due()
    merge_updates(3)
    assert (
        len(original_contents) == 20
        and sum("merges" in file for file in store.read().inputFiles()) == 1
    )
    assert collect_sorted_rows(store.read().select("response_id", "answer")) == [
        (1, 19),
        (2, -1),
    ]
