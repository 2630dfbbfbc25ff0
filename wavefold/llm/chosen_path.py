"""Candidate generation for set similarity joins using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

All sets start in one bucket. Each bucket samples ``1 / threshold`` signature positions on average and is split
by the token at each position, so a pair at the threshold collides in one child bucket in expectation, while
less similar pairs are quickly separated. Splitting continues until a bucket is small enough for an all-pairs
comparison. A single run misses some similar pairs, so independent runs are repeated to reach the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from wavefold.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges
from wavefold.llm.batches import flatten, map_slices
from wavefold.llm.components import find_local_roots
from wavefold.llm.shingles import SIGNATURE_LENGTH
from wavefold.llm.tables import checkpoint_and_rebalance
from wavefold.operators.joins import join_lookup

# Each set's paths can be computed independently, so bucket sizes are only aggregated after this many splits.
LEVELS_PER_STEP = 4
# Oversized buckets are split again in this many independent runs, so that recall does not degrade with depth.
RUNS_PER_DENSE_BUCKET = 2

_DENSITY_SAMPLE_SIZE = 5


@dataclass(frozen=True)
class ChosenPathSearch:
    """Approximate search for pairs with a Jaccard similarity of at least ``threshold``."""

    threshold: float = 0.8
    recall: float = 0.999
    """The probability of finding a pair exactly at the threshold. Recall is higher for more similar pairs."""
    bucket_limit: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_limit >= 2
        ):
            raise ValueError(
                "Needs 0 < threshold <= 1, 0 < recall < 1 and a bucket limit of at least 2."
            )

    @cached_property
    def min_agreement(self) -> int:
        """The minimum signature matches for a candidate pair. Uses up to 10% of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) / 10, "right"
            )
        )

    @cached_property
    def n_runs(self) -> int:
        """The minimum number of runs needed to reach ``recall`` at any splitting depth."""
        match_rate = np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
        n_children, p_extra_child = divmod(1 / self.threshold, 1)
        p_survive = np.ones_like(match_rate)
        for _ in range(100):
            p_survive = 1 - (1 - p_survive) ** RUNS_PER_DENSE_BUCKET
            for _ in range(LEVELS_PER_STEP):
                p_survive = 1 - (1 - match_rate * p_survive) ** n_children * (
                    1 - p_extra_child * match_rate * p_survive
                )
        match_pmf = self._agreement_chances()[self.min_agreement :]
        p_survive = p_survive[self.min_agreement :]
        for n_runs in range(1, 1000):
            if match_pmf @ (1 - (1 - p_survive) ** n_runs) >= self.recall:
                return n_runs
        raise ValueError(
            f"A recall of {self.recall} is out of reach at a threshold of {self.threshold}."
        )

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching signature positions for a pair at the threshold."""
        n, p = SIGNATURE_LENGTH, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )

    def candidate_edges(self, signatures: DataFrame) -> DataFrame:
        """Return candidate edges ``(node, other)`` from ``signatures``, a materialized ``node, signature`` table.

        Each bucket emits a spanning forest of its candidate pairs rather than every pair. Splitting would not
        shrink an oversized bucket with high average similarity, so all its members are treated as candidates.
        """
        assignments = self._descend(
            signatures.withColumn("bucket", xxhash64(lit(self.seed))), self.n_runs
        )
        small_bucket_dfs, edge_dfs = [], []
        while True:
            bucket_sizes = assignments.groupBy("bucket").agg(count("*").alias("size"))
            oversized_buckets = checkpoint_and_rebalance(
                bucket_sizes.filter(col("size") > self.bucket_limit)
            )
            if oversized_buckets.isEmpty():
                small_bucket_dfs.append(assignments)
                break
            with_size = join_lookup(
                assignments, oversized_buckets, ["bucket"], ["node"], weight="size"
            )
            small_bucket_dfs.append(with_size.filter(col("size").isNull()).drop("size"))
            members = checkpoint_and_rebalance(
                _with_signatures(with_size.filter(col("size").isNotNull()), signatures)
            )
            with_density = join_lookup(
                members, self._densities(members), ["bucket"], ["node"], "inner", "size"
            )
            edge_dfs.append(with_density.filter("is_dense").select("node", "other"))
            assignments = self._descend(
                with_density.filter(~col("is_dense")), RUNS_PER_DENSE_BUCKET
            )
        edge_dfs.append(
            self._compare_all_pairs(
                reduce(DataFrame.unionByName, small_bucket_dfs), signatures
            )
        )
        return reduce(DataFrame.unionByName, edge_dfs)

    def _descend(self, members: DataFrame, n_runs: int) -> DataFrame:
        """Assign members to buckets ``LEVELS_PER_STEP`` levels below their own, in ``n_runs`` independent runs."""
        branching_factor = 1 / self.threshold

        def assign_buckets(batch: pa.RecordBatch) -> list[np.ndarray]:
            tokens = _signature_matrix(batch["signature"])
            row_idx = np.arange(len(tokens))
            buckets = batch["bucket"].to_numpy().view(np.uint64)
            row_idx, buckets = _branch(row_idx, buckets, np.full(len(row_idx), n_runs))
            for _ in range(LEVELS_PER_STEP):
                # The bucket id is the only source of randomness, so all members sample the same positions.
                row_idx, seeds = _branch(
                    row_idx,
                    buckets,
                    (branching_factor + buckets / 2.0**64).astype(np.int64),
                )
                buckets = mix64(
                    seeds ^ tokens[row_idx, (seeds % SIGNATURE_LENGTH).astype(np.intp)]
                )
            return [batch["node"].to_numpy()[row_idx], buckets.view(np.int64)]

        n_paths = lit(math.ceil(n_runs * branching_factor**LEVELS_PER_STEP))
        input_df = members.select("node", "bucket", "signature")
        return map_slices(
            input_df, assign_buckets, "node long, bucket long", 16 * n_paths
        )

    def _densities(self, members: DataFrame) -> DataFrame:
        """Return each bucket's size, minimum node and sampled density flag. A wrong flag costs time, not recall."""
        sample = [
            min_by("signature", xxhash64("bucket", "node", lit(i)))
            for i in range(_DENSITY_SAMPLE_SIZE)
        ]
        match_counts = [
            _count_signature_matches(a, b) for a, b in combinations(sample, 2)
        ]
        return members.groupBy("bucket").agg(
            count("*").alias("size"),
            F.min("node").alias("other"),
            (sum(match_counts) >= len(match_counts) * self.min_agreement).alias(
                "is_dense"
            ),
        )

    def _compare_all_pairs(
        self, assignments: DataFrame, signatures: DataFrame
    ) -> DataFrame:
        """Compare all signature pairs in each small bucket, after deduplicating buckets with identical members."""
        min_agreement = self.min_agreement

        def compare_signatures(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            members, offsets = flatten(batch["members"])
            nodes = members.field("node").to_numpy()
            tokens = _signature_matrix(members.field("signature"))
            pairs = []
            for start, stop in pairwise(offsets):
                match_counts = (tokens[start:stop, None] == tokens[start:stop]).sum(
                    axis=2, dtype=np.uint8
                )
                pairs.append(start + np.argwhere(match_counts >= min_agreement))
            edges = nodes[np.concatenate(pairs)]
            return find_local_roots(*edges[edges[:, 0] < edges[:, 1]].T)

        groups = assignments.groupBy("bucket").agg(
            sort_array(collect_list("node")).alias("nodes")
        )
        unique_groups = (
            groups.filter(size("nodes") > 1)
            .groupBy("nodes")
            .agg(F.min("bucket").alias("bucket"))
        )
        buckets = (
            _with_signatures(
                unique_groups.select("bucket", explode("nodes").alias("node")),
                signatures,
            )
            .groupBy("bucket")
            .agg(collect_list(struct("node", "signature")).alias("members"))
        )
        return map_slices(
            buckets,
            compare_signatures,
            "node long, other long",
            4 * size("members") * size("members"),
        )


def _with_signatures(assignments: DataFrame, signatures: DataFrame) -> DataFrame:
    return assignments.select("node", "bucket").join(signatures.hint("merge"), "node")


def _branch(
    row_idx: np.ndarray, bucket_ids: np.ndarray, n_children: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each row index ``n_children`` times and derive a pseudorandom id for each child."""
    child_numbers = concat_ranges(np.ones_like(row_idx), n_children).astype(np.uint64)
    return np.repeat(row_idx, n_children), mix64(
        np.repeat(bucket_ids, n_children) + child_numbers * GOLDEN_GAMMA
    )


def _signature_matrix(signatures: pa.ListArray) -> np.ndarray:
    return signatures.flatten().to_numpy().view(np.uint16).reshape(-1, SIGNATURE_LENGTH)


def _count_signature_matches(left: Column, right: Column) -> Column:
    return size(array_remove(zip_with(left, right, lambda a, b: a == b), False))
