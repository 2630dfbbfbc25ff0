"""Tests for parallel CSV record splitting and survey export ingestion. The malformed inputs are synthetic."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, spark_partition_id, substring_index

from tests.made_up_data import csv_record, make_header_rows, write_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_table,
    physical_plan,
    run_sql,
    settings,
    collect_sorted_rows,
)
from wavefold.cluster import create_local_df
from wavefold.duckdb_sql import load_sql
from wavefold.plans.uploads.loading import import_wave
from wavefold.sources import csv_records
from wavefold.sources.csv_records import parse_block_records, read_file_records
from wavefold.sources.tables import read_table, table_path
from wavefold.study.defaults import WAVE_HEADERS
from wavefold.study.forms import FORMS


def brute_force_split_records(text):
    records, record, state = [], "", "start"
    for char in text:
        if char == "\n" and state != "quoted":
            records.append(record.removesuffix("\r"))
            record, state = "", "start"
            continue
        record += char
        if char == '"':
            state = {"start": "quoted", "quoted": "start", "bare": "bare"}[state]
        elif state != "quoted":
            state = "start" if char == "," else "bare"
    return [*records, record] if record else records


def random_texts():
    rng = random.Random(9)
    texts = [
        "".join(rng.choices('",\n\ré', [3, 2, 3, 1, 2], k=rng.randrange(150)))
        for _ in range(25)
    ]
    return ["", "\n", "a\r", '"open\n', '"' + "long\r\n" * 60 + '"\r\nb', *texts]


def expected_numbered_records(texts):
    return [
        (file_id, *record)
        for file_id, text in enumerate(texts)
        for record in enumerate(brute_force_split_records(text))
    ]


def test_parsing_is_independent_of_block_boundaries(spark):
    texts = random_texts()
    blocks = [
        (file_id, 7 * offset, char)
        for file_id, text in enumerate(texts)
        for offset, char in enumerate(text)
    ]
    blocks_df = create_local_df(
        spark, reversed(blocks), "file int, place long, text string"
    )
    small_batch_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with settings(spark, LARGE_DATA_CONF | small_batch_conf):
        assert collect_sorted_rows(
            parse_block_records(blocks_df).withColumn("file", col("file").cast("int"))
        ) == expected_numbered_records(texts)


def test_parsing_is_independent_of_file_split_boundaries(spark, tmp_path):
    texts = random_texts()
    input_dir = tmp_path / "with space"
    input_dir.mkdir()
    for file_id, text in enumerate(texts):
        (input_dir / str(file_id)).write_bytes(text.encode())
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "90",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        records_df = read_file_records(spark, input_dir)
        assert collect_sorted_rows(
            records_df.withColumn("file", substring_index("file", "/", -1).cast("int"))
        ) == expected_numbered_records(texts)


def test_reads_single_file_in_parallel_without_shuffling_records_within_splits(
    spark, tmp_path
):
    # Each record is ten bytes with a quoted line break. Each split ends between that break and the end of the record.
    (tmp_path / "wave.csv").write_bytes(b"head\n" + b'"\r\n",abc\r\n' * 400)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records_df = read_file_records(spark, tmp_path / "wave.csv")
        assert "Exchange" not in physical_plan(records_df)
        partition_counts = collect_sorted_rows(
            records_df.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        assert [n_records for _, n_records in partition_counts] == [101, 100, 100, 100]


def test_record_splitting_peak_memory_is_below_half_of_batch_size():
    record = '"🙂\n",' + "x" * 90 + "\n"
    n_rows = 4_000
    batch = pa.record_batch(
        {
            "file": ["a"] * n_rows,
            "section": [0] * n_rows,
            "text": [record * 40] * n_rows,
        }
    )
    start = csv_records._SectionStart(",", 0, inside_record=False, is_last=True)
    n_records = 0
    tracemalloc.start()
    try:
        for _, texts in csv_records._iter_sections([batch]):
            n_records += sum(
                records.count(record)
                for _, records, _ in csv_records._split_section(texts, start, False)
            )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_records == 40 * n_rows
    assert peak_bytes < batch.nbytes / 2


def test_very_long_records_are_parsed_intact(spark, tmp_path):
    texts = [
        'a\r\n"' + '🙂é""\r\n' * 60_000 + '"\r\nb',
        "x" * 2**18,
        "x" * (2**17 - 1) + "\r\n" + "🙂" * 2**17,
    ]
    for file_id, text in enumerate(texts):
        (tmp_path / str(file_id)).write_bytes(text.encode())
    blocks = [(file_id, 0, text) for file_id, text in enumerate(texts)]
    blocks_df = create_local_df(spark, blocks, "file int, place long, text string")
    for records_df in parse_block_records(blocks_df), read_file_records(
        spark, tmp_path
    ):
        assert collect_sorted_rows(
            records_df.withColumn("file", substring_index("file", "/", -1).cast("int"))
        ) == expected_numbered_records(texts)


def test_sample_exports_import_identically_from_table_and_files(
    spark, small_data, tmp_path
):
    texts = {form.wave: "" for form in FORMS}
    for block in (
        pq.read_table(table_path(small_data, "wave_exports"))
        .sort_by("block_id")
        .to_pylist()
    ):
        texts[block["wave"]] += block["block_text"]
    records = [
        {"file_id": wave, "record_no": record_no, "wave": wave, "csv_text": record}
        for wave, text in texts.items()
        for record_no, record in enumerate(brute_force_split_records(text))
    ]
    upload_dir = write_tables(
        tmp_path / "uploaded", survey_csv=records, wave_headers=make_header_rows()
    )
    harmonize_sql = load_sql("harmonize_waves", answers="load_survey_csv")
    columns = "wave, record_no AS response_id, * EXCLUDE (wave, file_id, record_no)"
    expected = run_sql(f"SELECT {columns} FROM ({harmonize_sql})", upload_dir)

    output_dir = str(tmp_path / "waves")
    assert_same_table(import_wave(spark, small_data, output_dir), expected)
    for wave, text in texts.items():
        (tmp_path / f"{wave}.csv").write_bytes(text.encode())
    csv_paths = {wave: f"{tmp_path}/{wave}.csv" for wave in texts}
    assert_same_table(import_wave(spark, small_data, output_dir, csv_paths), expected)
    assert (
        spark.read.parquet(f"{output_dir}/quarantine/bad_records").count()
        == len(records) - 3 - expected.num_rows
        > 0
    )
    for form in FORMS:
        actual_dtypes, expected_dtypes = (
            dict(read_table(spark, path, form.table).dtypes)
            for path in (output_dir, small_data)
        )
        assert actual_dtypes == expected_dtypes


def test_long_block_is_fully_imported_and_sent_to_python_in_small_chunks(
    spark, tmp_path, monkeypatch
):
    headers = WAVE_HEADERS[2018]
    cities = [f"🙂\r\n{i}" for i in range(2_000)]
    rows = [
        list(headers.values()),
        *([city if field == "city" else "" for field in headers] for city in cities),
    ]
    block = {
        "block_id": 1,
        "wave": 2018,
        "block_text": "\n".join(map(csv_record, rows)),
    }
    data_dir = write_tables(
        tmp_path / "data", wave_exports=[block], wave_headers=make_header_rows()
    )
    captured_dfs = []
    find_starts = csv_records._find_starts
    monkeypatch.setattr(
        csv_records,
        "_find_starts",
        lambda chunks_df: captured_dfs.append(chunks_df) or find_starts(chunks_df),
    )
    assert collect_sorted_rows(
        import_wave(spark, data_dir).select("response_id", "city")
    ) == list(enumerate(cities, 1))
    assert captured_dfs[0].agg(F.max(length("text"))).first()[0] <= 512


def test_rejected_and_missing_exports_produce_no_rows(spark, tmp_path):
    texts = {
        2018: "Timestamp\n1\n",
        2031: csv_record(list(WAVE_HEADERS[2018].values())) + "\n" + "," * 11,
    }
    blocks = [
        {"block_id": wave, "wave": wave, "block_text": text}
        for wave, text in texts.items()
    ]
    data_dir = write_tables(
        tmp_path / "data", wave_exports=blocks, wave_headers=make_header_rows()
    )
    assert import_wave(spark, data_dir, str(tmp_path / "waves")).count() == 0
    rejected_df = spark.read.parquet(
        f"{tmp_path}/waves/quarantine/refused_exports"
    ).select("wave", "status", "n_records")
    assert collect_sorted_rows(rejected_df) == [
        (2018, "missing_columns", 1),
        (2031, "unknown_wave", 1),
    ]
