"""Exact top-k maximum inner product search, using one ball tree per candidate shard.

Each task processes one tree and one block of queries, so its memory use is independent of either table's size.
Shards are searched in rounds of increasing size. After each round, every query's current k-th best score is
passed to the remaining shards as a lower bound, so they can prune starting at the root.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from wavefold.cluster import checkpoint, distribute_package
from wavefold.llm.arrays import concat_ranges
from wavefold.llm.ball_tree import MIN_SCORE, BallTree, TopKSearch
from wavefold.llm.batches import flatten

# Within this squared norm, the inner product of two vectors cannot overflow a long.
MAX_SQUARED_NORM = 9e18

_WAVE_GROWTH = 8


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if ``x`` is null, non-finite or too large for a long."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_size: int = 16_384,
    block_size: int = 1_024,
    leaf_size: int = 256,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector``, an integer array; other columns are ignored. Ties are
    broken by ascending ``vec_id``. Shorter vectors are zero-padded.

    A row is dropped if its id, its vector or any component is null, or if its squared norm exceeds
    ``MAX_SQUARED_NORM``. Rows are deduplicated by id, keeping the vector that sorts first. If either input
    is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    distribute_package(candidates.sparkSession)
    n_shards = max(1, math.ceil(candidates.count() / shard_size))
    queries = checkpoint(
        _clean_vectors(queries).withColumnRenamed("vec_id", "query_id")
    )
    n_blocks = max(1, math.ceil(queries.count() / block_size))

    def build_tree(shard_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        tree = BallTree.build(
            rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"]), leaf_size
        )
        return pa.table({"shard": [shard_key[0].as_py()], "tree": [tree.to_bytes()]})

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = block["query_id"].to_numpy()
        hits = np.empty((3, 0), np.int64)
        if shard.num_rows and block.num_rows:
            tree = BallTree.from_bytes(shard["tree"][0].as_py())
            vectors = _to_padded_matrix(block["vector"], tree.points.shape[1])
            lower_bounds = block["floor"].fill_null(MIN_SCORE)
            hits = TopKSearch(
                tree,
                vectors,
                lower_bounds.to_numpy(),
                k,
                query_ids if exclude_self else None,
            ).results()
        return pa.table(
            {"query_id": query_ids[hits[0]], "vec_id": hits[1], "score": hits[2]}
        )

    shards = _clean_vectors(candidates).withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(n_shards))
    )
    trees = checkpoint(
        shards.groupBy("shard").applyInArrow(build_tree, "shard long, tree binary")
    )

    def search_shard_range(
        start: int, stop: int, queries_with_bounds: DataFrame
    ) -> DataFrame:
        blocks = queries_with_bounds.withColumn(
            "block", pmod(xxhash64("query_id"), lit(n_blocks))
        )
        cogroup_inputs = (
            trees.filter(col("shard").between(start, stop - 1)).withColumn(
                "block", _explode_range(0, n_blocks)
            ),
            blocks.withColumn("shard", _explode_range(start, stop)),
        )
        left, right = (df.groupBy("shard", "block") for df in cogroup_inputs)
        return left.cogroup(right).applyInArrow(
            search_shard, "query_id long, vec_id long, score long"
        )

    top_k = _top_k_per_query(
        search_shard_range(0, 1, queries.withColumn("floor", lit(None).cast("long"))), k
    )
    n_searched = 1
    while n_searched < n_shards:
        top_k, stop = checkpoint(top_k), min(n_searched * _WAVE_GROWTH, n_shards)
        lower_bounds = top_k.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        hits = search_shard_range(
            n_searched,
            stop,
            queries.join(lower_bounds.hint("merge"), "query_id", "left"),
        )
        top_k = _top_k_per_query(top_k.drop("rank").unionByName(hits), k)
        n_searched = stop
    return top_k


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        typed.filter(col("vec_id").isNotNull() & (squared_norm <= MAX_SQUARED_NORM))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _explode_range(start: int, stop: int) -> Column:
    return explode(sequence(lit(start).cast("long"), lit(stop - 1)))


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` hits per query. Spark also applies this limit within each task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as zero-padded rows. Components beyond ``width`` would be multiplied by zero, so are dropped."""
    values, offsets = flatten(vectors.combine_chunks())
    lengths = np.diff(offsets)
    width = lengths.max() if width is None else width
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values.to_numpy()[
        concat_ranges(offsets[:-1], np.minimum(lengths, width))
    ]
    return matrix
