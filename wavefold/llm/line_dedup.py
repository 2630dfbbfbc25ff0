"""Deduplicate runs of lines across a corpus by winnowing over line hashes.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the smallest hash of every window as a fingerprint, so
two copies of a window always share one. Each fingerprint is joined only to its first occurrence, avoiding an
all-pairs join, and the match is extended in both directions. Only hashes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    get,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wavefold.cluster import checkpoint
from wavefold.functions.expressions import projection_barrier, constant
from wavefold.llm.columns import (
    PACKED_ROW_COLUMN,
    pack,
    non_null_doc_id,
    trimmed,
    unpack,
)
from wavefold.operators.joins import join_lookup, join_salted

_DOCUMENT_KEY = ["id", "text_hash"]
_POSITION_KEY = [*_DOCUMENT_KEY, "line_no"]
# Hashes and line numbers of a fingerprint's line and its neighbours on both sides.
_CONTEXT_COLUMNS = ["hashes", "line_nos"]


def dedup_lines(docs: DataFrame, min_lines: int = 3, min_words: int = 50) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, and add ``n_deleted_lines`` and ``deleted_lines``.

    A run is deleted if it has at least ``min_lines`` lines or ``min_words`` words, and the same run starts
    in a document with a smaller ``doc_id`` or earlier in the same document. All such runs are found, and the
    first occurrence of every line is kept. Lines are trimmed and compared by a 64-bit hash. Blank lines neither
    count towards nor interrupt a run, and are removed if they fall inside a deleted one. ``deleted_lines``
    holds zero-based line numbers.

    Every row is returned. Null and empty texts are unchanged, and texts of any length are searched in full.
    Null ids sort last, and texts that share an id are ordered by hash. Rows with the same id and text are treated
    as one document and get the same result. Output columns overwrite input columns of the same name.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run needs at least one line and one word.")
    text = col("text").cast("string")
    rows = pack(docs, id=non_null_doc_id(), text_hash=xxhash64(text), text=text)
    radius = max(min_lines - 1, 1)

    fingerprints = checkpoint(_select_fingerprints(rows, radius, min_lines, min_words))
    matches = checkpoint(_extend_matches(fingerprints, radius))

    def is_matched(window: Column) -> Column:
        return (window["back"] <= col("back")) & (window["ahead"] <= col("ahead"))

    # A common line may first occur in a different context, leaving every copy of the window around it
    # unmatched. A second pass matches those copies using the hash of the whole window as the join key.
    unmatched = matches.withColumn(
        "window", explode(F.filter("windows", lambda window: ~is_matched(window)))
    )
    window_hash = xxhash64(_slice_window(col("window"), "hashes", radius))
    rematched = _extend_matches(
        unmatched.select(
            *_POSITION_KEY, *_CONTEXT_COLUMNS, window_hash.alias("fingerprint")
        ),
        radius,
    )

    runs = (
        matches.filter(exists("windows", is_matched))
        .drop("windows")
        .unionByName(rematched)
    )
    first_line, last_line = (
        get("line_nos", radius + offset) for offset in (-col("back"), col("ahead"))
    )
    deletions = (
        runs.select(
            *_DOCUMENT_KEY, explode(sequence(first_line, last_line)).alias("line_no")
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            sort_array(collect_set("line_no")).alias("deleted"), lit(1).alias("n_rows")
        )
    )
    return _remove_deleted_lines(
        join_lookup(rows, deletions, _DOCUMENT_KEY, _DOCUMENT_KEY, weight="n_rows")
    )


def _select_fingerprints(
    rows: DataFrame, radius: int, min_lines: int, min_words: int
) -> DataFrame:
    """Return the lines that have the minimum hash in a window, with those ``windows`` and the surrounding context.

    A window is a run that is long enough to be deleted and has at most ``radius + 1`` lines. Longer runs are
    chains of windows, so matches never need to extend beyond the context, regardless of document length.
    """
    lines = col("lines")

    def hash_line(line: Column, line_no: Column) -> Column:
        n_words = size(split(line, r"\s+", min_words))
        line_struct = struct(
            line_no.alias("line_no"),
            xxhash64(line).alias("hash"),
            n_words.alias("n_words"),
        )
        return when(line != "", line_struct)

    def get_context(_: Column, index: Column) -> Column:
        return array(
            *(get(lines, index + offset) for offset in range(-radius, radius + 1))
        )

    def is_centre_fingerprint(window: Column) -> Column:
        window_lines = _slice_window(window, "context", radius)
        # Null if the window extends past either end of the document.
        n_words = aggregate(
            window_lines["n_words"], lit(0), lambda total, count: total + count
        )
        required_words = when(
            window["back"] + window["ahead"] + 1 >= min_lines, 1
        ).otherwise(min_words)
        leftmost_min_index = (
            array_position(window_lines["hash"], array_min(window_lines["hash"])) - 1
        )
        return (leftmost_min_index == window["back"]) & (n_words >= required_words)

    window_bounds = [
        {"back": back, "ahead": ahead}
        for back in range(radius + 1)
        for ahead in range(radius + 1 - back)
    ]
    windows = F.filter(
        constant(window_bounds, "array<struct<back: int, ahead: int>>"),
        is_centre_fingerprint,
    )
    hashed_lines = array_compact(
        transform(transform(split("text", "\n"), trimmed), hash_line)
    )
    centre = col("context")[radius]
    return (
        rows.select(*_DOCUMENT_KEY, projection_barrier(hashed_lines.alias("lines")))
        .select(*_DOCUMENT_KEY, explode(transform(lines, get_context)).alias("context"))
        .select(*_DOCUMENT_KEY, "context", projection_barrier(windows.alias("windows")))
        .filter(size("windows") > 0)
        .withColumns({"line_no": centre["line_no"], "fingerprint": centre["hash"]})
        .withColumns(
            {"line_nos": col("context.line_no"), "hashes": col("context.hash")}
        )
        .drop("context")
    )


def _slice_window(window: Column, context_col: str, radius: int) -> Column:
    return F.slice(
        context_col, radius + 1 - window["back"], window["back"] + window["ahead"] + 1
    )


def _extend_matches(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return each fingerprint's later occurrences, with how many lines ``back`` and ``ahead`` match the first one."""
    position = struct(*_POSITION_KEY)
    hashes = col("hashes")
    first = F.min(struct(position.alias("position"), hashes)).alias("first")
    first_occurrences = checkpoint(
        fingerprints.groupBy("fingerprint")
        .agg(first, F.count("*").alias("n"))
        .filter(col("n") > 1)
    )

    def count_matching_lines(direction: int) -> Column:
        count = lit(radius)
        for offset in range(radius, 0, -1):
            index = radius + direction * offset
            count = when(hashes[index] == col("first.hashes")[index], count).otherwise(
                offset - 1
            )
        return count

    return (
        join_salted(
            fingerprints,
            first_occurrences,
            ["fingerprint"],
            _POSITION_KEY,
            "inner",
            "n",
        )
        .filter(position != col("first.position"))
        .select(
            *fingerprints.drop("fingerprint").columns,
            count_matching_lines(-1).alias("back"),
            count_matching_lines(1).alias("ahead"),
        )
    )


def _remove_deleted_lines(rows: DataFrame) -> DataFrame:
    deleted, lines = col("deleted"), col("lines")
    split_lines = when(deleted.isNotNull(), split("text", "\n"))
    retained_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), deleted),
        lambda line_no: lines[line_no],
    )
    deleted_line_nos = coalesce(deleted, array().cast("array<int>"))
    return unpack(
        rows.select(
            PACKED_ROW_COLUMN,
            "text",
            deleted,
            projection_barrier(split_lines.alias("lines")),
        ),
        text=when(deleted.isNull(), col("text")).otherwise(
            array_join(retained_lines, "\n")
        ),
        n_deleted_lines=size(deleted_line_nos).cast("long"),
        deleted_lines=deleted_line_nos,
    )
