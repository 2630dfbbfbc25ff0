"""Split CSV text of any size into numbered records, using multiple tasks per file.

Whether a line break terminates a record depends on all preceding text, which reduces to one of three parser states.
The first pass computes the end state and completed record count for each section (input split) of a file and each
possible start state. Chaining these summaries gives every section its actual start state and first record number.
The second pass splits the text into records. Only records that span a section boundary are shuffled.

A record ends at LF or CRLF outside a quoted field, or at EOF. A quote opens a quoted field only at the start of
a field, so a stray quote elsewhere corrupts only its own record.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from wavefold.cluster import (
    checkpoint,
    run_concurrently,
    create_local_df,
    distribute_package,
)
from wavefold.sources.storage import StoragePath

# Each parser state is encoded as a prefix that produces it. A closing quote maps to _AT_FIELD_START, since another
# quote would reopen the field.
_STATES = _AT_FIELD_START, _IN_BARE_FIELD, _IN_QUOTES = ",", "x", ',"'

# Group 1 matches a record with its line feed, or the remaining text. Group 2 matches any unclosed quoted field in it.
_RECORD = re.compile(
    r'((?:[^"\n]++|(?<=[,\n])(?:"[^"]*+")++(?!")|(?<![,\n])")*+(?:\n|(".*)?\Z))',
    re.DOTALL,
)

_SECTION = ["file", "section"]

# Spark sends Python thousands of rows per batch, so blocks are split into fragments of at most this many characters.
_FRAGMENT_LENGTH = 512
# Parsing uses many times the input size in memory, so text is parsed in chunks of at most this many characters.
_CHUNK_LENGTH = 2**17


class _SectionStart(NamedTuple):
    """Context needed to parse a section independently of the others."""

    state: str
    record_no: int
    inside_record: bool
    is_last: bool


def read_file_records(
    spark: SparkSession, path: str, record_end: str | None = None
) -> DataFrame:
    """Read a UTF-8 file, or each file in a folder, as ``file, record_no, csv_text`` rows numbered from 0.

    ``record_end`` is a line terminator known to follow every record and never occur inside one. It allows a single
    file to be read in one pass. The counting pass is then skipped, so ``record_no`` is null after the first section.
    """
    is_line_delimited = record_end is not None and StoragePath(spark, path).is_file()
    lines_df = spark.read.text(
        str(path), lineSep=record_end if is_line_delimited else "\n"
    ).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("section"),
        make_valid_utf8("value").alias("text"),
    )
    if is_line_delimited:
        # A file's first section is at the start of the first partition, where generated IDs begin at 0.
        record_no = when(col("section") == 0, monotonically_increasing_id())
        return lines_df.select(
            "file", record_no.alias("record_no"), col("text").alias("csv_text")
        )

    fragments_df = lines_df.withColumn("text", concat("text", lit("\n")))
    starts = _find_starts(fragments_df)
    files = list({file for file, _ in starts})
    # Spark's text source does not report whether a file ends with a line feed.
    last_bytes = run_concurrently(
        spark, lambda file: StoragePath.from_uri(spark, file).last_byte(), files
    )
    return _split_records(
        fragments_df,
        starts,
        {file for file, byte in zip(files, last_bytes, strict=True) if byte != b"\n"},
    )


def parse_block_records(blocks_df: DataFrame) -> DataFrame:
    """Parse records like ``read_file_records``, from ``file, place, text`` blocks concatenated in ``place`` order."""
    normalized_df = blocks_df.select(
        col("file").cast("string"), "place", make_valid_utf8("text").alias("text")
    )
    sorted_df = (
        normalized_df.filter(col("text") != "")
        .repartitionByRange("file", "place")
        .sortWithinPartitions("file", "place")
    )
    fragment = explode(
        regexp_extract_all("text", lit(f"(?s).{{1,{_FRAGMENT_LENGTH}}}+"), 0)
    ).alias("text")
    # Range partition boundaries are sampled. Checkpoint to keep sections stable across both passes and any retries.
    fragments_df = checkpoint(
        sorted_df.select(
            "file", spark_partition_id().cast("long").alias("section"), fragment
        )
    )
    return _split_records(fragments_df, _find_starts(fragments_df), set())


def _find_starts(pieces: DataFrame) -> dict[tuple[str, int], _SectionStart]:
    """Compute each section's start context (first pass). Collects one small summary per section, roughly one per task."""

    def summarize_sections(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file, section), chunks in _iter_sections(batches):
            outcomes = [(state, 0, False) for state in _STATES]
            for chunk in chunks:
                parsed = {
                    state: _split_text(chunk, state)
                    for state in {state for state, _, _ in outcomes}
                }
                outcomes = [
                    (
                        parsed[state][2],
                        n + len(parsed[state][0]),
                        bool(parsed[state][1]),
                    )
                    for state, n, _ in outcomes
                ]
            end_states, counts, remainder_flags = zip(*outcomes, strict=True)
            yield pa.record_batch(
                [[file], [section], [end_states], [counts], [remainder_flags]],
                [*_SECTION, "states", "n", "rests"],
            )

    distribute_package(pieces.sparkSession)
    schema = "file string, section long, states array<string>, n array<long>, rests array<boolean>"
    starts = {}
    for file, group in groupby(
        sorted(pieces.mapInArrow(summarize_sections, schema).collect()),
        key=lambda row: row.file,
    ):
        summaries, state, record_no, inside_record = (
            list(group),
            _AT_FIELD_START,
            0,
            False,
        )
        for summary in summaries:
            starts[file, summary.section] = _SectionStart(
                state, record_no, inside_record, summary is summaries[-1]
            )
            state_index = _STATES.index(state)
            state, record_no, inside_record = (
                summary.states[state_index],
                record_no + summary.n[state_index],
                summary.rests[state_index],
            )
    return starts


def _split_records(
    pieces: DataFrame,
    starts: Mapping[tuple[str, int], _SectionStart],
    padded_files: set[str],
) -> DataFrame:
    """Split sections into records (second pass). The text of each file in ``padded_files`` ends with a synthetic line feed."""
    spark = pieces.sparkSession
    metadata_broadcast = spark.sparkContext.broadcast((starts, padded_files))

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        section_starts, padded_paths = metadata_broadcast.value
        for (file, section), chunks in _iter_sections(batches):
            start = section_starts[file, section]
            for first_record_no, records, is_terminated in _split_section(
                chunks, start, start.is_last and file in padded_paths
            ):
                record_numbers = np.arange(
                    first_record_no, first_record_no + len(records)
                )
                columns = {
                    "file": pa.repeat(file, len(records)),
                    "section": pa.repeat(section, len(records)),
                    "record_no": record_numbers,
                    "text": pa.array(records, pa.string()),
                    "whole": is_terminated
                    & ((record_numbers > start.record_no) | (not start.inside_record)),
                }
                yield pa.record_batch(columns)

    schema = "file string, section long, record_no long, text string, whole boolean"
    records_df = (
        pieces.mapInArrow(split_partition, schema)
        .filter("whole")
        .select("file", "record_no", "text")
    )
    # Sections are sorted, and a file's first section never starts mid-record.
    if boundary_sections := {
        key
        for pair in pairwise(starts)
        if starts[pair[1]].inside_record
        for key in pair
    }:
        sections_df = broadcast(
            create_local_df(spark, boundary_sections, "file string, section long")
        )
        partial_records_df = (
            pieces.join(sections_df, _SECTION, "left_semi")
            .mapInArrow(split_partition, schema)
            .filter(~col("whole"))
        )
        merged_text = array_join(
            sort_array(collect_list(struct("section", "text")))["text"], ""
        )
        records_df = records_df.unionByName(
            partial_records_df.groupBy("file", "record_no").agg(
                merged_text.alias("text")
            )
        )

    text = col("text")
    terminator_length = (
        when(text.endswith("\r\n"), 2).when(text.endswith("\n"), 1).otherwise(0)
    )
    return records_df.select(
        "file",
        "record_no",
        left(text, length(text) - terminator_length).alias("csv_text"),
    )


def _split_section(
    chunks: Iterator[str], start: _SectionStart, is_padded: bool
) -> Iterator[tuple[int, list[str], bool]]:
    """Yield batches of records as (first record number, record texts, whether they end in this section)."""
    state = start.state
    record_no = start.record_no
    pending_parts = []
    chunk = next(chunks)
    while chunk is not None:
        next_chunk = next(chunks, None)
        records, remainder, state = _split_text(
            chunk[:-1] if is_padded and next_chunk is None else chunk, state
        )
        if records:
            records[0], pending_parts = "".join(pending_parts) + records[0], []
            yield record_no, records, True
        pending_parts.append(remainder)
        chunk = next_chunk
        record_no = record_no + len(records)
    if any(pending_parts):
        # Append a terminator at EOF so that stripping terminators later does not remove record content.
        yield record_no, [
            "".join(pending_parts) + ("\r\n" if start.is_last else "")
        ], start.is_last


def _split_text(text: str, state: str) -> tuple[list[str], str, str]:
    """Return the segments of ``text`` that complete a record, the remainder and the final parser state."""
    # A sentinel quote reveals the final state: it opens a field only at a field start, and closes one already open.
    *matches, (remainder, open_after_sentinel), _ = _RECORD.findall(f'{state}{text}"')
    segments = [*(record for record, _ in matches), remainder[:-1]]
    open_before_sentinel = _RECORD.match(_AT_FIELD_START + segments[-1])[2]
    segments[0] = segments[0][len(state) :]
    return (
        segments[:-1],
        segments[-1],
        (
            _IN_QUOTES
            if open_before_sentinel
            else _AT_FIELD_START if open_after_sentinel else _IN_BARE_FIELD
        ),
    )


def _iter_sections(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """Yield each ``(file, section)`` key in a partition with an iterator over its non-empty text chunks."""

    def iter_keyed_chunks() -> Iterator[tuple[tuple[str, int], str]]:
        for batch in filter(len, batches):
            files, sections = batch["file"], batch["section"]
            key_changes = pc.or_(
                pc.not_equal(files[1:], files[:-1]),
                pc.not_equal(sections[1:], sections[:-1]),
            )
            boundaries = [
                0,
                *(index + 1 for index in pc.indices_nonzero(key_changes).to_pylist()),
                len(batch),
            ]
            for start, stop in pairwise(boundaries):
                key = files[start].as_py(), sections[start].as_py()
                for chunk in _iter_chunks(batch["text"][start:stop]):
                    yield key, chunk

    for key, group in groupby(iter_keyed_chunks(), key=lambda item: item[0]):
        yield key, (chunk for _, chunk in group)


def _iter_chunks(fragments: pa.Array) -> Iterator[str]:
    """Yield the concatenated fragments in chunks of at most ``_CHUNK_LENGTH`` characters."""
    chunk_ids = np.cumsum(pc.binary_length(fragments).to_numpy()) // _CHUNK_LENGTH
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(fragments)]
    ):
        text = "".join(fragments[start:stop].to_numpy(zero_copy_only=False))
        for offset in range(0, len(text), _CHUNK_LENGTH):
            yield text[offset : offset + _CHUNK_LENGTH]
