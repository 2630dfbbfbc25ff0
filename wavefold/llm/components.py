"""Connected components by repeated local contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode

from wavefold.cluster import distribute_package
from wavefold.llm.tables import checkpoint_and_rebalance
from wavefold.operators.joins import join_lookup

CHUNK_EDGES = 250_000


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Label each ``node`` in the edge list ``(node, other)`` with its component's minimum node id as ``root``.

    Tasks contract edges in size-bounded chunks, regardless of degree skew. A node that appears in multiple
    chunks links their local roots, producing a smaller graph that is solved recursively.
    Recursion stays shallow if node id order is independent of the graph structure.
    """
    distribute_package(edges.sparkSession)
    edges = checkpoint_and_rebalance(
        edges.filter(col("node") != col("other")).select("node", "other").distinct()
    )
    n_chunks = math.ceil(edges.count() / chunk_edges)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches, chunk_edges):
            nodes, roots = find_local_roots(
                chunk["node"].to_numpy(), chunk["other"].to_numpy()
            )
            yield pa.record_batch({"node": nodes, "root": roots})

    contracted = edges.coalesce(max(n_chunks, 1)).mapInArrow(
        contract_partition, "node long, root long"
    )
    if n_chunks <= 1:
        return contracted

    node_roots = checkpoint_and_rebalance(
        contracted.groupBy("node").agg(
            F.min("root").alias("root"), collect_set("root").alias("roots")
        )
    )
    root_edges = node_roots.select(
        explode("roots").alias("node"), col("root").alias("other")
    )
    root_mapping = connected_components(root_edges, chunk_edges).toDF("root", "top")
    resolved = join_lookup(node_roots.drop("roots"), root_mapping, ["root"], ["node"])
    return resolved.select("node", coalesce("top", "root").alias("root"))


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the minimum node id in each node's component."""
    nodes, node_idx = np.unique(np.concatenate([src, dst]), return_inverse=True)
    u = node_idx[: len(src)]
    v = node_idx[len(src) :]
    parents = np.arange(len(nodes))
    while len(u):
        np.minimum.at(parents, np.maximum(u, v), np.minimum(u, v))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        u, v = parents[u], parents[v]
        u, v = u[u != v], v[u != v]
    return nodes, nodes[parents]


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while buffer.num_rows > chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer:
        yield buffer
