"""Cluster near-duplicate documents with a Jaccard similarity join on word shingles.

Exact duplicates are first collapsed into one node. Chosen Path search then connects candidate nodes, and
every pair within a connected group is verified exactly, in tiles of bounded size. Tiles return link counts and
a spanning forest, so the pairs of a large group are never materialized. When only cluster membership is needed,
pairs within a cluster are skipped, so the cost of a large group of near-duplicates is linear in its size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    sequence,
    signum,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from wavefold.llm.batches import flatten, list_array, map_slices
from wavefold.llm.chosen_path import ChosenPathSearch
from wavefold.llm.columns import (
    NULL_ID_SENTINEL,
    pack,
    non_null_doc_id,
    unpack,
    sanitize_text,
)
from wavefold.llm.components import connected_components, find_local_roots
from wavefold.llm.shingles import (
    SIGNATURE_LENGTH,
    jaccard_matrix,
    shingle_hashes,
    minhash_signatures,
)
from wavefold.llm.tables import checkpoint_and_rebalance
from wavefold.operators.joins import join_lookup

SHINGLE_WORDS = 5

# Approximate limits on texts and shingles per block. Each tile compares two blocks.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 500_000


def similarity_classes(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Cluster similar documents and return ``doc_id``, ``class_id`` and ``n_links`` for every row.

    Two rows are linked if the shingles of their full lowercased ``text`` have a Jaccard similarity of at least
    ``search.threshold``. There are no false positives, and each link is found with probability at least
    ``search.recall``. A cluster is a connected component, and ``class_id`` is its smallest id. ``n_links``
    counts a row's direct links.

    A text shorter than one shingle links only to texts with exactly the same words. Null texts and texts without
    words have no links. Duplicate rows are linked like any other copies. ``class_id`` is null only if every id
    in the cluster is null. Other columns are ignored, and empty input produces empty output.
    """
    signatures = _compute_signatures(docs, shingle_words)
    join = _CandidateJoin.of(docs, signatures, search, shingle_words)
    linked = join.linked_texts(join.all_links()).select(
        "digest", "n_copies", "class_id", "n_links"
    )
    return join_lookup(
        signatures.select("id", "digest"), linked, ["digest"], ["id"], weight="n_copies"
    ).select(
        nullif("id", lit(NULL_ID_SENTINEL)).alias("doc_id"),
        nullif(coalesce("class_id", "id"), lit(NULL_ID_SENTINEL)).alias("class_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the smallest id in each ``similarity_classes`` cluster, preserving all columns.

    If several rows in a cluster share that id, only one is kept.
    """
    join = _CandidateJoin.of(
        docs, _compute_signatures(docs, shingle_words), search, shingle_words
    )
    linked = join.linked_texts(join.connecting_links())
    dedup_lookup = linked.select(
        "digest", "n_copies", when(col("is_first"), col("class_id")).alias("kept_id")
    )
    rows = join_lookup(
        pack(docs, id=non_null_doc_id(), digest=_digest()),
        dedup_lookup,
        ["digest"],
        ["id"],
        weight="n_copies",
    )
    representatives = rows.filter(col("id") == col("kept_id")).dropDuplicates(
        ["digest"]
    )
    return unpack(rows.filter(col("n_copies").isNull()).unionByName(representatives))


def _digest() -> Column:
    return unhex(md5(sanitize_text())).alias("digest")


def _compute_signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    def minhash_batch(batch: pa.RecordBatch) -> list:
        hashes, offsets = shingle_hashes(batch["text"], shingle_words)
        signatures = list_array(
            minhash_signatures(hashes, offsets).ravel(),
            SIGNATURE_LENGTH * np.arange(len(offsets)),
        )
        return [batch["id"], batch["digest"], np.diff(offsets), signatures]

    rows = docs.select(non_null_doc_id().alias("id"), _digest(), sanitize_text())
    schema = "id long, digest binary, n_shingles long, signature array<short>"
    return checkpoint_and_rebalance(
        map_slices(rows, minhash_batch, schema, octet_length("text"))
    )


@dataclass(frozen=True)
class _CandidateJoin:
    """Similarity join state: distinct ``texts`` keyed by ``node``, and the ``candidates`` assigned to a ``group``."""

    docs: DataFrame
    texts: DataFrame
    candidates: DataFrame
    threshold: float
    shingle_words: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        signatures: DataFrame,
        search: ChosenPathSearch,
        shingle_words: int,
    ) -> _CandidateJoin:
        texts = checkpoint_and_rebalance(
            signatures.filter(col("n_shingles") > 0)
            .groupBy("digest", "n_shingles", "signature")
            .agg(F.min("id").alias("id"), count("*").alias("n_copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        groups = connected_components(
            search.candidate_edges(texts.select("node", "signature"))
        ).toDF("node", "group")
        texts = texts.drop("signature")
        return cls(
            docs,
            texts,
            checkpoint_and_rebalance(texts.join(groups.hint("merge"), "node")),
            search.threshold,
            shingle_words,
        )

    def all_links(self) -> DataFrame:
        """Verify all pairs within each candidate group and return the per-tile results."""
        return self._compare(self.candidates, leads=lit(True))

    def connecting_links(self) -> DataFrame:
        """Return enough links to connect every cluster.

        A large group is first compared against a block-sized sample of its members. The result is still exact:
        any member left outside the group's largest cluster is then compared against the whole group.
        """
        group_sizes = self.candidates.groupBy("group").agg(
            _n_blocks(lit(True)).alias("one_in"), count("*").alias("n")
        )
        with_sizes = join_lookup(
            self.candidates, group_sizes, ["group"], ["node"], "inner", "n"
        ).drop("n")
        links = self._compare(
            with_sizes, leads=pmod(xxhash64("digest"), col("one_in")) == 0
        )
        large_groups = with_sizes.filter(col("one_in") > 1)
        if large_groups.isEmpty():
            return links

        clustered = checkpoint_and_rebalance(_with_roots(large_groups, links))
        cluster_sizes = clustered.groupBy("group", "root").agg(count("*").alias("n"))
        largest_clusters = cluster_sizes.groupBy("group").agg(
            max_by("root", "n").alias("largest"), F.sum("n").alias("n")
        )
        with_largest = join_lookup(
            clustered, largest_clusters, ["group"], ["node"], "inner", "n"
        )
        return links.unionByName(
            self._compare(with_largest, leads=col("root") != col("largest"))
        )

    def linked_texts(self, links: DataFrame) -> DataFrame:
        """Return ``digest, n_copies, n_links, class_id, is_first`` for texts with exact duplicates or ``links``."""
        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        with_counts = self.texts.join(link_counts.hint("merge"), "node", "left")
        with_counts = with_counts.withColumn(
            "n_links", zeroifnull("n_links") + col("n_copies") - 1
        )
        linked = checkpoint_and_rebalance(
            _with_roots(with_counts.filter(col("n_links") > 0), links)
        )
        clusters = linked.groupBy("root").agg(
            F.min("id").alias("class_id"),
            min_by("digest", struct("id", "digest")).alias("first"),
            count("*").alias("n"),
        )
        return join_lookup(linked, clusters, ["root"], ["node"], "inner", "n").select(
            "digest",
            "n_copies",
            "n_links",
            "class_id",
            (col("digest") == col("first")).alias("is_first"),
        )

    def _compare(self, candidates: DataFrame, leads: Column) -> DataFrame:
        """Verify the pairs in each group that include at least one leader, a member for which ``leads`` is true."""
        flagged = candidates.select(*self.candidates.columns, leads.alias("leads"))
        return checkpoint_and_rebalance(
            _verify_tiles(
                _build_tiles(self.docs, flagged), self.threshold, self.shingle_words
            )
        )


def _with_roots(nodes: DataFrame, links: DataFrame) -> DataFrame:
    roots = connected_components(links.select("node", "other"))
    return nodes.join(roots.hint("merge"), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _n_blocks(condition: Column) -> Column:
    """Return the number of blocks needed for the group members that satisfy ``condition``."""
    n_shingles = F.sum(when(condition, col("n_shingles")))
    return ceil(
        greatest(count_if(condition) / BLOCK_TEXTS, n_shingles / BLOCK_SHINGLES)
    )


def _build_tiles(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair each leader block with every block in its group, including itself, as one ``members`` row per pair."""
    is_leader = col("leads")
    n_leader_blocks = col("n_leading")
    n_follower_blocks = col("n_following")
    groups = candidates.groupBy("group").agg(
        _n_blocks(is_leader).alias("n_leading"),
        _n_blocks(~is_leader).alias("n_following"),
        count("*").alias("n"),
    )
    with_block_counts = join_lookup(
        candidates,
        groups.filter(n_leader_blocks > 0),
        ["group"],
        ["node"],
        "inner",
        "n",
    )

    rows = docs.select(non_null_doc_id().alias("id"), _digest(), sanitize_text())
    candidate_lookup = with_block_counts.drop("n_shingles").withColumn("n", lit(1))
    members = join_lookup(
        rows, candidate_lookup, ["id", "digest"], ["id"], "inner", "n"
    ).dropDuplicates(["node"])
    node_hash = xxhash64("node")
    partner = col("partner")
    block = when(is_leader, pmod(node_hash, n_leader_blocks)).otherwise(
        n_leader_blocks + pmod(node_hash, n_follower_blocks)
    )
    n_partners = n_leader_blocks + when(is_leader, n_follower_blocks).otherwise(0)
    # Side -1 is compared with side 1. When a block is paired with itself, all members get side 0, meaning both.
    member = struct("node", "n_copies", signum(block - partner).alias("side"), "text")
    return (
        members.withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .groupBy("group", least(block, partner), greatest(block, partner))
        .agg(
            collect_list(member).alias("members"),
            F.sum(octet_length("text")).alias("n_bytes"),
        )
        .select("members", "n_bytes")
    )


def _verify_tiles(tiles: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    """Return each linked ``node`` per tile, with its local root (``other``) and matched row count (``n_links``)."""

    def verify_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        members, tile_offsets = flatten(batch["members"])
        nodes, n_copies, sides = (
            members.field(name).to_numpy() for name in ("node", "n_copies", "side")
        )
        hashes, offsets = shingle_hashes(members.field("text"), shingle_words)
        n_links = np.zeros_like(nodes)
        root_nodes = nodes.copy()
        for start, stop in pairwise(tile_offsets):
            side = sides[start:stop]
            local_offsets = offsets[start : stop + 1] - offsets[start]
            rows = np.flatnonzero(side <= 0)
            columns = np.flatnonzero(side >= 0)
            similarity = jaccard_matrix(
                hashes[offsets[start] : offsets[stop]], local_offsets, rows, columns
            )
            row_hits, column_hits = np.nonzero(
                (similarity >= threshold) & (side.any() | (rows[:, None] < columns))
            )
            left = start + rows[row_hits]
            right = start + columns[column_hits]
            np.add.at(n_links, left, n_copies[right])
            np.add.at(n_links, right, n_copies[left])
            linked, roots = find_local_roots(left, right)
            root_nodes[linked] = nodes[roots]
        return [values[n_links > 0] for values in (nodes, root_nodes, n_links)]

    return map_slices(
        tiles, verify_batch, "node long, other long, n_links long", col("n_bytes")
    )
