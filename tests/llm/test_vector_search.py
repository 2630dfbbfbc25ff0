from __future__ import annotations

import math

import numpy as np
from pyspark.sql.functions import col

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_table, run_sql, collect_sorted_rows
from wavefold.cluster import create_local_df
from wavefold.llm.ball_tree import MIN_SCORE, BallTree, TopKSearch
from wavefold.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from wavefold.llm.vector_search import quantize, top_inner_products

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_ids, k):
    hits = []
    for query_id in query_ids:
        candidate_ids = vectors.keys() - {query_id}
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in candidate_ids
        }
        top_k_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return hits


def test_sharded_search_with_ties_matches_brute_force(spark):
    points = np.random.default_rng(1).integers(-3, 4, (600, 4))
    points[::3] = 3
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_local_df(spark, vectors.items(), SCHEMA)
    neighbors_df = top_inner_products(
        vectors_df,
        vectors_df.filter("vec_id < 50"),
        7,
        shard_size=60,
        block_size=20,
        leaf_size=4,
    )
    assert collect_sorted_rows(neighbors_df) == brute_force_top_k(vectors, range(50), 7)


def test_bounds_and_shared_score_thresholds_prune_search():
    rng = np.random.default_rng(2)
    points = rng.integers(-999, 999, (4096, 3))
    queries = rng.integers(-999, 999, (50, 3))
    tree = BallTree.build(np.arange(4096), points, leaf_size=16)
    baseline_search = TopKSearch(tree, queries, np.full(50, MIN_SCORE), k=5)
    sorted_scores = np.sort(queries @ points.T)[:, ::-1]
    assert (
        baseline_search.results()[2].tolist() == sorted_scores[:, :5].ravel().tolist()
    )
    assert (
        TopKSearch(tree, queries, sorted_scores[:, 0], k=5).n_scored
        < baseline_search.n_scored
        < 0.2 * sorted_scores.size
    )


def test_handles_edge_case_rows(spark):
    valid_vectors = {
        1: [2_000_000_001, 1],
        2: [2_000_000_001, 2],
        3: [],
        4: [-5],
        5: [1, 1, 1],
    }
    rows = [
        *valid_vectors.items(),
        (5, [1, 1, 1]),
        (5, [2]),
        (None, [1]),
        (6, None),
        (7, [1, None]),
        (8, [2**40]),
    ]
    vectors_df = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "score", "shard"
    )
    assert collect_sorted_rows(
        top_inner_products(vectors_df, vectors_df, 20)
    ) == brute_force_top_k(valid_vectors, valid_vectors, 20)
    assert top_inner_products(vectors_df.limit(0), vectors_df, 3).count() == 0
    assert top_inner_products(vectors_df, vectors_df.limit(0), 3).count() == 0


def test_quantize_floors_values_and_returns_null_for_non_finite_or_overflow(spark):
    vectors_df = create_local_df(
        spark,
        [([0.26, -0.01, None, math.nan, -math.inf, 1e30],)],
        "vector array<float>",
    )
    assert vectors_df.select(quantize(col("vector"), 4)).first()[0] == [
        1,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, medium_data):
    assert_same_table(
        nearest_embeddings(spark, medium_data),
        run_sql(NEAREST_EMBEDDINGS_SQL, medium_data),
    )
