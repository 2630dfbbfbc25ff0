from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql.functions import avg, col

from tests.llm.corpora import (
    INTERNAL_COLUMN_NAMES,
    documents,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import assert_same_table, physical_plan, run_sql
from wavefold.llm.quality import QualityRules, apply_quality_rules
from wavefold.llm.queries import QUALITY_METRICS_SQL, quality_verdicts
from wavefold.sources.tables import read_table

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    ]


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "é😀",
        "#",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\xa0",
    ]
    texts = [
        None,
        "",
        " \n",
        "a",
        "a a a",
        "a a a a",
        random_sentence(0, 60_000) + " x y z" * 20_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(150)]
    for row in apply_quality_rules(documents(spark, enumerate(texts))).collect():
        assert [row[name] for name in METRIC_COLUMNS] == brute_force_quality_metrics(
            row.text
        )


def test_each_rule_removes_matching_lines(spark):
    valid_lines = [
        random_sentence(1, 80),
        "",
        random_sentence(2, 40) + " and an open end",
        "We read the privacy policy. " + random_sentence(3, 40),
        "终。",
    ]
    navigation_lines = ["Home | News | Sport.", "« Back to top"]
    boilerplate_lines = ["ALL RIGHTS RESERVED."]
    punctuation_lines = ["no sentence ends here", "WIN!! NOW!! FREE!!"]
    text = "\n".join(
        [
            *navigation_lines,
            *valid_lines[:2],
            *punctuation_lines,
            *valid_lines[2:],
            *boilerplate_lines,
        ]
    )
    row = apply_quality_rules(documents(spark, [(1, text)])).first()
    assert row.clean_text == "\n".join(valid_lines) and row.kept
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 2)


def test_drops_document_only_if_removed_fraction_exceeds_threshold(spark):
    docs = documents(
        spark,
        [
            (n_removed_chars, "x" * 59 + ".\n" + "y" * n_removed_chars)
            for n_removed_chars in (40, 41)
        ],
    )
    quality_df = apply_quality_rules(
        docs, QualityRules(min_words=1, navigation_lines=(), boilerplate_phrases=())
    )
    assert {row.doc_id: row.kept for row in quality_df.collect()} == {
        40: True,
        41: False,
    }


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, random_sentence(1, 60))] * 2 + [(3, None)]), "KEPT"
    )
    first_row, second_row, null_row = (
        apply_quality_rules(docs).orderBy("doc_id").collect()
    )
    assert first_row == second_row and first_row.kept is True
    assert all(first_row[name] == "mine" for name in INTERNAL_COLUMN_NAMES)
    assert (null_row.text, null_row.clean_text, null_row.lost_share, null_row.kept) == (
        None,
        "",
        0,
        False,
    )
    assert apply_quality_rules(docs.limit(0)).count() == 0


def test_query_matches_reference_sql_and_labels(spark, medium_data):
    quality_df = quality_verdicts(spark, medium_data)
    assert not re.search("Python|Arrow", physical_plan(quality_df))
    assert "Exchange" not in physical_plan(
        apply_quality_rules(read_table(spark, medium_data, "documents"))
    )
    assert_same_table(
        quality_df.select("doc_id", *METRIC_COLUMNS),
        run_sql(QUALITY_METRICS_SQL, medium_data),
    )
    labelled_df = quality_df.filter("n_words >= 50").join(
        read_table(spark, medium_data, "labels"), "doc_id"
    )
    assert (
        labelled_df.agg(
            avg((col("kept") == (col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.99
    )
