"""Sample a corpus to target weights by allocating a token budget across a domain/language/source hierarchy."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    size,
    when,
    xxhash64,
)

from wavefold.cluster import checkpoint
from wavefold.functions.expressions import projection_barrier, constant
from wavefold.llm.columns import PACKED_ROW_COLUMN, pack, unpack, sanitize_text, words
from wavefold.operators.joins import join_lookup
from wavefold.operators.ranking import running_totals, running_totals_in_small_groups


@dataclass(frozen=True)
class Weights:
    """Relative weights of sibling nodes. ``other`` is the default for each unlisted name, including null."""

    named: Mapping[str, float] = field(default_factory=dict)
    other: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf") for weight in (self.other, *self.named.values())
        ):
            raise ValueError("Weights must be finite and not negative.")

    def of(self, name: Column) -> Column:
        """Return the weight for ``name``, falling back to ``other``."""
        return coalesce(
            constant(dict(self.named), "map<string, double>")[name],
            lit(float(self.other)),
        )


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and sampling settings for a data mixture."""

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "other"
    domains: Weights = field(default_factory=Weights)
    languages: Weights = field(default_factory=Weights)
    sources: Weights = field(default_factory=Weights)
    total_tokens: int | None = None
    """Total token budget. Defaults to the token count of the corpus."""
    max_epochs: float = 2.0
    """Maximum number of passes over a source, which caps the tokens it can supply."""
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.max_epochs < float("inf") or (self.total_tokens or 0) < 0:
            raise ValueError(
                "max_epochs must be positive and finite, and total_tokens not negative."
            )


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, with ``domain``, ``epoch``, ``n_tokens`` and ``draw``.

    Each leaf of the hierarchy is a (``lang``, ``source``) pair. Its documents are repeated over epochs, each
    ordered by the seeded hash ``draw``. The leaf contributes the shortest prefix of whole documents that meets its
    budget, which is returned as ``leaf_budget``. ``n_tokens`` is the document size and defaults to the word count.

    A null language or source forms its own group. Documents without tokens, such as null and empty texts, are
    never sampled, and long documents are never truncated. Rows with the same ``doc_id`` (which may be null) and
    ``text`` tie in every epoch and are sampled together. The sample is independent of partitioning. Empty input
    produces empty output. Output columns overwrite input columns of the same name.
    """
    source = col("source").cast("string")
    domain_lookup = constant(dict(config.domain_of_source), "map<string, string>")
    domain = coalesce(domain_lookup[source], lit(config.other_domain))
    packed_df = pack(
        docs,
        path=array(domain, col("lang").cast("string"), source),
        identity=xxhash64("doc_id", "text"),
        n_tokens=(size(words(sanitize_text())) if n_tokens is None else n_tokens).cast(
            "long"
        ),
    )
    packed_df = packed_df.select(
        PACKED_ROW_COLUMN, "path", "identity", projection_barrier("n_tokens")
    ).filter(col("n_tokens") > 0)

    def sampling_key(epoch_col: str) -> Column:
        return xxhash64(lit(config.seed), col(epoch_col).cast("long"), "identity")

    sizes_df = checkpoint(packed_df.drop(PACKED_ROW_COLUMN))
    leaves_df = allocate_leaf_budgets(
        checkpoint(sizes_df.groupBy("path").agg(F.sum("n_tokens").alias("supply"))),
        config,
    )
    epoch_columns = {
        "n_epochs": expr("budget div supply"),
        "rest": expr("budget % supply"),
    }
    leaves_df = checkpoint(leaves_df.withColumns(epoch_columns))

    # Only the final, partial epoch needs sorting, and that requires just the document sizes, not the full rows.
    partial_epoch_df = (
        join_lookup(
            sizes_df,
            leaves_df.filter(col("rest") > 0),
            ["path"],
            ["identity"],
            "inner",
            "supply",
        )
        .groupBy("path", "rest", sampling_key("n_epochs").alias("draw"))
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    cutoffs_df = (
        running_totals(partial_epoch_df, ["path"], ["draw"], ["n_tokens"])
        .filter(col("running_n_tokens") - col("n_tokens") < col("rest"))
        .groupBy("path")
        .agg(F.max("draw").alias("last_draw"))
    )

    budgeted_df = join_lookup(
        packed_df,
        leaves_df.join(cutoffs_df, "path", "left"),
        ["path"],
        ["identity"],
        "inner",
        "supply",
    )
    n_copies = col("n_epochs") + when(
        sampling_key("n_epochs") <= col("last_draw"), 1
    ).otherwise(0)
    sampled_df = budgeted_df.withColumn(
        "epoch", explode(when(n_copies > 0, sequence(lit(0), n_copies.cast("int") - 1)))
    )
    return unpack(
        sampled_df,
        domain=col("path")[0],
        epoch=col("epoch"),
        n_tokens=col("n_tokens"),
        draw=sampling_key("epoch"),
        leaf_budget=col("budget"),
    )


def allocate_leaf_budgets(leaves_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a ``budget`` to each leaf, given its ``path`` (domain, language, source) and ``supply`` (token count).

    A node's capacity is the maximum number of tokens its subtree can supply. Budgets are allocated top-down and
    capped at capacity. A node's shortfall is redistributed to its siblings, and to its parent's siblings only once
    its own are exhausted. Leaves are excluded if they or any ancestor have a weight of 0.
    """
    nodes_df = leaves_df.withColumn(
        "capacity", floor(col("supply") * config.max_epochs)
    )
    levels = []
    for depth, weights in reversed(
        list(enumerate((config.domains, config.languages, config.sources)))
    ):
        level_df = nodes_df.withColumns(
            {
                "parent": F.slice("path", 1, depth),
                "weight": weights.of(col("path")[depth]),
            }
        )
        is_eligible = (col("weight") > 0) & (col("capacity") > 0)
        levels.append(level_df.filter(is_eligible))
        nodes_df = level_df.groupBy(col("parent").alias("path")).agg(
            F.sum("supply").alias("supply"),
            F.sum(when(is_eligible, col("capacity"))).alias("capacity"),
        )

    nodes_df = nodes_df.withColumn(
        "budget",
        col("supply") if config.total_tokens is None else lit(config.total_tokens),
    )
    for level_df in reversed(levels):
        parents_df = nodes_df.select(
            col("path").alias("parent"), col("budget").alias("to_share")
        )
        nodes_df = _allocate_sibling_budgets(level_df, parents_df)
    return nodes_df.select(
        "path", "supply", F.round("budget").cast("long").alias("budget")
    )


def _allocate_sibling_budgets(
    siblings_df: DataFrame, parents_df: DataFrame
) -> DataFrame:
    """Allocate ``min(capacity, rate * weight)`` per node, at the water-filling rate that exhausts ``to_share``.

    Siblings with equal capacity and weight are aggregated before sorting. Positive integers that sum to n have fewer
    than ``sqrt(2 * n)`` distinct values, which bounds the rows per parent regardless of the number of sources.
    """
    capacity = col("capacity")
    weight = col("weight")
    n = count("*")
    grouped_df = siblings_df.groupBy("parent", "capacity", "weight").agg(
        n.alias("n"), (n * capacity).alias("capacities"), (n * weight).alias("weights")
    )
    sort_keys = [desc(capacity / weight), "capacity", "weight"]
    totals_df = running_totals_in_small_groups(
        grouped_df, ["parent"], sort_keys, ["capacities", "weights"]
    )
    # Each row's candidate rate assumes only the siblings after it are saturated. The true rate is the maximum.
    saturated_capacity = col("total_capacities") - col("running_capacities")
    rate = F.max((col("to_share") - saturated_capacity) / col("running_weights"))
    rates_df = (
        totals_df.join(parents_df, "parent")
        .groupBy("parent")
        .agg(rate.alias("rate"), F.sum("n").alias("n"))
    )
    joined_df = join_lookup(siblings_df, rates_df, ["parent"], ["path"], "inner", "n")
    return joined_df.withColumn("budget", least(capacity, col("rate") * weight))
