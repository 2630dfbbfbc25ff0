"""A ball tree over one shard of integer vectors, searched by branch and bound (Ram and Gray, 2012)."""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

MIN_SCORE = np.iinfo(np.int64).min

# Pad each radius well beyond any rounding error so that upper bounds are never underestimated.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BallTree:
    """A complete binary tree. Node ``i`` has children ``2i + 1`` and ``2i + 2`` and covers points in ``spans[i]``."""

    ids: np.ndarray
    """Unique point ids in ascending order."""
    order: np.ndarray
    """The index into ``ids`` for each row of ``points``."""
    points: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> BallTree:
        """Build the tree by repeated median splits along the axis between two distant pivot points."""
        id_order = np.argsort(ids)
        ids, points, order = ids[id_order], points[id_order], np.arange(len(ids))
        n_leaves = 1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        spans, centres, radii = [(0, len(ids))], [], []
        for node in range(2 * n_leaves - 1):
            start, stop = spans[node]
            node_points = points[order[start:stop]].astype(np.float64)
            centre = node_points.mean(axis=0)
            distances = np.linalg.norm(node_points - centre, axis=1)
            centres.append(centre)
            radii.append(
                distances.max()
                + _BOUND_TOLERANCE * (distances.max() + np.linalg.norm(centre))
            )
            if node < n_leaves - 1:
                pivot = node_points[distances.argmax()]
                axis = (
                    node_points[np.linalg.norm(node_points - pivot, axis=1).argmax()]
                    - pivot
                )
                order[start:stop] = order[start:stop][
                    np.argsort(node_points @ axis, kind="stable")
                ]
                spans += [(start, (start + stop) // 2), ((start + stop) // 2, stop)]
        min_dtype = np.min_scalar_type(-int(np.abs(points).max(initial=0)) - 1)
        return cls(
            ids,
            order,
            points[order].astype(min_dtype),
            np.array(spans),
            np.array(centres),
            np.array(radii),
        )

    def to_bytes(self) -> bytes:
        """Serialize the tree as an ``.npz`` archive."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        """Deserialize a tree written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))


class TopKSearch:
    """Top-``k`` maximum inner product search for a batch of queries, each with its own minimum score.

    Each query visits the child with the higher upper bound first and prunes any node whose bound is below
    its current ``k``-th best score. Queries that follow the same branch are vectorised as one matrix.
    """

    def __init__(
        self,
        tree: BallTree,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None = None,
    ) -> None:
        self._tree = tree
        self._k = k
        self._excluded_ids = excluded_ids
        self._queries = queries.astype(np.float64)
        self._norms = np.linalg.norm(self._queries, axis=1)
        # Multiplication is much faster in float64 than in int64, and is exact for integers up to 2**53.
        max_abs_score = self._norms.max(initial=0) * (
            np.linalg.norm(tree.centres[0]) + tree.radii[0]
        )
        self._exact_type = np.float64 if max_abs_score < 2**53 else np.int64
        # Fill empty slots with the minimum score and an out-of-range sentinel index, so real hits win ties.
        self._scores = np.repeat(min_scores[:, None], k, axis=1)
        self._places = np.full((len(queries), k), len(tree.ids))
        self.n_scored = 0
        """The number of query-point inner products computed."""

        query_idx = np.arange(len(queries))
        self._visit(0, query_idx, self._bounds(0, query_idx))

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, point id and score of every hit."""
        query_idx, slots = np.nonzero(self._places < len(self._tree.ids))
        return (
            query_idx,
            self._tree.ids[self._places[query_idx, slots]],
            self._scores[query_idx, slots],
        )

    def _bounds(self, node: int, query_idx: np.ndarray) -> np.ndarray:
        return (
            self._queries[query_idx] @ self._tree.centres[node]
            + self._norms[query_idx] * self._tree.radii[node]
        )

    def _visit(self, node: int, query_idx: np.ndarray, bounds: np.ndarray) -> None:
        query_idx = query_idx[bounds >= self._scores[query_idx, -1]]
        if not len(query_idx):
            return
        left, right = 2 * node + 1, 2 * node + 2
        if left >= len(self._tree.radii):
            self._scan(node, query_idx)
            return
        left_bounds = self._bounds(left, query_idx)
        right_bounds = self._bounds(right, query_idx)
        left_first = left_bounds >= right_bounds
        self._visit(left, query_idx[left_first], left_bounds[left_first])
        self._visit(right, query_idx, right_bounds)
        self._visit(left, query_idx[~left_first], left_bounds[~left_first])

    def _scan(self, leaf: int, query_idx: np.ndarray) -> None:
        span = slice(*self._tree.spans[leaf])
        points = self._tree.points[span].astype(self._exact_type)
        point_idx = self._tree.order[span]
        scores = (self._queries[query_idx].astype(self._exact_type) @ points.T).astype(
            np.int64
        )
        self.n_scored += scores.size
        is_candidate = scores >= self._scores[query_idx, -1:]
        if self._excluded_ids is not None:
            is_candidate &= (
                self._excluded_ids[query_idx, None] != self._tree.ids[point_idx]
            )
        rows, columns = np.nonzero(is_candidate)
        self._keep_best(query_idx[rows], point_idx[columns], scores[rows, columns])

    def _keep_best(
        self, query_idx: np.ndarray, point_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        unique_query_idx = np.unique(query_idx)
        query_idx = np.concatenate([query_idx, np.repeat(unique_query_idx, self._k)])
        point_idx = np.concatenate([point_idx, self._places[unique_query_idx].ravel()])
        scores = np.concatenate([scores, self._scores[unique_query_idx].ravel()])
        order = np.lexsort((point_idx, ~scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], unique_query_idx)[:, None]
            + np.arange(self._k)
        ]
        self._places[unique_query_idx], self._scores[unique_query_idx] = (
            point_idx[top_k],
            scores[top_k],
        )
