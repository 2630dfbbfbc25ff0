from __future__ import annotations

import random

import pytest

from tests.llm.corpora import (
    INTERNAL_COLUMN_NAMES,
    documents,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, settings
from wavefold.llm.line_dedup import dedup_lines


def brute_force_line_dedup(texts, min_lines, min_words):
    seen_spans, result = set(), []
    for text in texts:
        lines = [
            (line_number, line.strip())
            for line_number, line in enumerate(text.split("\n"))
            if line.strip()
        ]
        deleted_lines = set()
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                line_numbers, span = zip(*lines[start:stop])
                if span in seen_spans and (
                    len(span) >= min_lines or len(" ".join(span).split()) >= min_words
                ):
                    deleted_lines.update(range(line_numbers[0], line_numbers[-1] + 1))
                seen_spans.add(span)
        result.append(sorted(deleted_lines))
    return result


@pytest.mark.parametrize(
    ("min_lines", "min_words", "options"),
    [(3, 6, {}), (5, 9, LARGE_DATA_CONF), (1, 50, {})],
)
def test_matches_brute_force(spark, min_lines, min_words, options):
    rng = random.Random(min_lines)
    lines = ["", " ", "a", " a\r", "b", "c", "d", "e f", "g h i", "j k l m n o"]
    texts = [
        "\n".join(rng.choices([*lines, f"own{n}"], k=rng.randrange(14)))
        for n in range(300)
    ]
    with settings(spark, options):
        rows = (
            dedup_lines(documents(spark, enumerate(texts)), min_lines, min_words)
            .orderBy("doc_id")
            .collect()
        )
    assert [row.deleted_lines for row in rows] == brute_force_line_dedup(
        texts, min_lines, min_words
    )
    for row, text in zip(rows, texts, strict=True):
        assert row.text == "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if n not in row.deleted_lines
        )


def test_handles_edge_case_rows_and_long_texts(spark):
    passage = random_sentence("passage", 51)
    short_text = random_sentence("short", 49)
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    cases = [
        (None, passage, ""),
        (1, None, None),
        (2, "", ""),
        (3, f"{passage}\nx\n{short_text}", f"{passage}\nx\n{short_text}"),
        (3, f"{passage}\nx\n{short_text}", f"{passage}\nx\n{short_text}"),
        (4, f"{short_text}\n{passage}\ny", f"{short_text}\ny"),
        (5, long_text, long_text),
        (6, f"top\n{long_text}\nend", "top\nend"),
        (7, "\n".join(["same"] * 100), "same"),
    ]
    docs = with_conflicting_columns(
        documents(spark, (case[:2] for case in cases)), "deleted_lines"
    )
    rows = dedup_lines(docs).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [case[2] for case in cases]
    assert rows[0].deleted_lines == [0] and all(
        rows[0][name] == "mine" for name in INTERNAL_COLUMN_NAMES
    )


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
