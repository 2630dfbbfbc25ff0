from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    INTERNAL_COLUMN_NAMES,
    documents,
    random_sentence,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, settings, collect_sorted_rows
from wavefold.cluster import create_local_df
from wavefold.llm import jaccard_join
from wavefold.llm.chosen_path import ChosenPathSearch
from wavefold.llm.components import connected_components
from wavefold.llm.jaccard_join import drop_near_duplicates, similarity_classes
from wavefold.llm.queries import near_duplicate_classes
from wavefold.sources.tables import read_table


def brute_force_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_similarity_classes(rows):
    words_by_doc = {doc_id: text.lower().split() for doc_id, text in rows}
    shingles = {
        doc_id: {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        for doc_id, words in words_by_doc.items()
    }
    intersection_sizes = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    edges = [
        (a, b)
        for (a, b), n in intersection_sizes.items()
        if 5 * n >= 4 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    roots = brute_force_component_roots(shingles, edges)
    return sorted(
        (doc_id, roots[doc_id], sum(doc_id in edge for edge in edges))
        for doc_id in shingles
    )


def edited(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_query_matches_brute_force(spark, small_data):
    rows = collect_sorted_rows(
        read_table(spark, small_data, "documents").select("doc_id", "text")
    )
    assert collect_sorted_rows(
        near_duplicate_classes(spark, small_data)
    ) == brute_force_similarity_classes(rows)


def test_large_groups_and_common_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 40)
    texts = [edited(random_sentence("hot", 150), n, n % 4) for n in range(200)]
    texts += [
        random_sentence("passage", 40) + " " + random_sentence(n, 40)
        for n in range(100)
    ]
    texts += [
        texts[250] + " one more",
        *(
            " ".join(random_sentence("chain", 400).split()[n : n + 100])
            for n in range(0, 300, 6)
        ),
    ]
    rows = list(enumerate(texts))
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "3"}):
        actual = collect_sorted_rows(
            similarity_classes(
                documents(spark, rows), ChosenPathSearch(bucket_limit=30)
            )
        )
    assert actual == brute_force_similarity_classes(rows)
    deduplicated_rows = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        {class_id for _, class_id, _ in actual}
    )


def test_finds_pairs_at_similarity_threshold_but_not_below(spark):
    rows = []
    for n in range(1000):
        words = random_sentence(n, 104).split()
        rows += [
            (2 * n, " ".join(words)),
            (2 * n + 1, " ".join(words[: 84 if n < 800 else 83])),
        ]
    n_links = [
        row[2]
        for row in collect_sorted_rows(similarity_classes(documents(spark, rows)))
    ]
    assert sum(n_links[:1600]) >= 0.995 * 1600 and not any(n_links[1600:])


def test_handles_edge_case_rows(spark):
    long_text = random_sentence("long", 100_000)
    rows = [
        (None, "Too short"),
        (1, None),
        (2, ""),
        (3, " "),
        (4, "too  short"),
        (5, "twice"),
        (5, "twice"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (6, long_text), (7, edited(long_text, 1, 500))]),
        "class_id",
    )
    expected_singletons = [(n, n, 0) for n in (1, 2, 3)]
    expected_duplicates = [(4, 4, 1), (5, 5, 1), (5, 5, 1), (6, 6, 1), (7, 6, 1)]
    assert collect_sorted_rows(similarity_classes(docs)) == [
        (None, 4, 1),
        *expected_singletons,
        *expected_duplicates,
    ]
    deduplicated_rows = drop_near_duplicates(docs).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [1, 2, 3, 4, 5, 6]
    assert all(
        deduplicated_rows[0][name] == "mine"
        for name in (*INTERNAL_COLUMN_NAMES, "class_id")
    )


def test_handles_empty_input(spark):
    assert similarity_classes(documents(spark, [])).count() == 0


def test_merges_connected_components_across_chunks(spark):
    rng = random.Random(3)
    edges = [tuple(rng.sample(range(900), 2)) for _ in range(500)] + [
        (1000, n) for n in range(1001, 1300)
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "node long, other long"), chunk_edges=200
    )
    assert dict(collect_sorted_rows(components_df)) == brute_force_component_roots(
        {node for edge in edges for node in edge}, edges
    )


def test_higher_recall_requires_more_runs():
    assert (
        ChosenPathSearch(threshold=1).n_runs
        == 1
        < ChosenPathSearch(recall=0.9).n_runs
        < ChosenPathSearch().n_runs
    )
    with pytest.raises(ValueError, match="recall"):
        ChosenPathSearch(recall=1)
