"""Decision trees trained with MLlib, stored as a table of nodes, and evaluated as a column expression."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, get, lit, struct, to_json, when
from pyspark.sql.types import ArrayType

from wavefold.cluster import get_shared_dir
from wavefold.functions.expressions import projection_barrier, constant
from wavefold.ml.binning import BinEdges, apply_bins
from wavefold.ml.cells import get_row_weight
from wavefold.ml.encoding import INPUTS_COLUMN, Encoding
from wavefold.sources.storage import StoragePath

_NODE_INDEX_COL = "_node_place"

# The subset of columns read from a saved MLlib tree model.
_MLLIB_NODE_SCHEMA = """
    id int, prediction double, impurityStats array<double>, leftChild int, rightChild int,
    split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>
"""


class Node(NamedTuple):
    """A tree node. Node n routes rows to child 2n if the unscaled feature is <= ``threshold``, else to 2n + 1.

    ``n_rows`` and ``mean`` describe the training rows that reach the node. A leaf has no feature.
    """

    node_id: int
    n_rows: int
    mean: float
    feature_no: int | None = None
    threshold: float | None = None

    @property
    def depth(self) -> int:
        """The number of splits above the node."""
        return self.node_id.bit_length() - 1


@dataclass(frozen=True)
class FittedTree:
    """A trained tree, stored as nodes in ascending ID order. The root is node 1."""

    nodes: Sequence[Node]

    @property
    def depth(self) -> int:
        """The depth of the deepest leaf."""
        return self.nodes[-1].depth

    def gains(self) -> dict[int, float]:
        """Return the reduction in squared error from each internal node's split."""
        means = {node.node_id: node.mean for node in self.nodes}
        gains = {
            node.node_id: 0.0 for node in self.nodes if node.feature_no is not None
        }
        for child in self.nodes[1:]:
            gains[child.node_id // 2] += (
                child.n_rows * (child.mean - means[child.node_id // 2]) ** 2
            )
        return gains

    def predict(
        self, encoded_df: DataFrame, encoding: Encoding, output_col: str
    ) -> DataFrame:
        """Add each row's leaf mean as ``output_col``. Expects the output of ``Encoding.with_inputs``."""
        return (
            self.route(encoded_df, encoding)
            .withColumn(output_col, self.mean_at(self.depth))
            .drop(_NODE_INDEX_COL)
        )

    def route(self, encoded_df: DataFrame, encoding: Encoding) -> DataFrame:
        """Add the index of each row's leaf node, for use by ``mean_at``.

        Every level uses the same few lookups in a node table. Nested conditions would double the
        generated code with each level.
        """
        input_indices, lower, upper, left_children = zip(
            *self._tests(encoding), strict=True
        )
        value = get(INPUTS_COLUMN, _lookup_node_value(input_indices, "int"))
        goes_right = (value > _lookup_node_value(lower, "double")) & (
            value <= _lookup_node_value(upper, "double")
        )
        child_index = _lookup_node_value(left_children, "int") + goes_right.cast("int")

        routed_df = encoded_df.withColumn(_NODE_INDEX_COL, lit(0))
        for _ in range(self.depth):
            routed_df = routed_df.withColumn(_NODE_INDEX_COL, child_index)
        return routed_df

    def mean_at(self, depth: int) -> Column:
        """Return the prediction for routed rows with the tree truncated to ``depth``."""
        means = {node.node_id: node.mean for node in self.nodes}
        return _lookup_node_value(
            [means[node.node_id >> max(node.depth - depth, 0)] for node in self.nodes],
            "double",
        )

    def _tests(self, encoding: Encoding) -> Iterator[tuple[int, float, float, int]]:
        """Yield each node's input index, the (lower, upper] bounds that route right, and its left child index.

        The right child follows the left in ``nodes``. A leaf has an empty range and is its own left child.
        """
        columns = encoding.columns
        index_by_id = {node.node_id: index for index, node in enumerate(self.nodes)}
        for index, node in enumerate(self.nodes):
            if node.feature_no is None:
                yield 0, 0, 0, index
                continue
            name, label, _ = encoding.features[node.feature_no]
            upper = math.inf if label is None else encoding.labels[name].index(label)
            lower = node.threshold if label is None else upper - 1
            yield columns.index(name), lower, upper, index_by_id[2 * node.node_id]


@dataclass(frozen=True)
class Tree:
    """Hyperparameters for a binary regression tree whose leaves predict their mean label.

    It also handles binary classification. The Gini impurity of a 0/1 label is twice its variance, so both
    choose the same splits, and a leaf's mean is its probability. MLlib's classifier would also merge sibling
    leaves that predict the same class, which discards most of the ranking when classes are imbalanced.
    """

    max_depth: int = 5
    max_bins: int = 32

    def fit(
        self, train_df: DataFrame, label_col: str, encoding: Encoding, edges: BinEdges
    ) -> FittedTree:
        """Train on rows or cells with categories known to ``encoding``. Numeric features split only at ``edges``."""
        spark = train_df.sparkSession
        terms = encoding.sparse_terms().alias("terms")
        edges = _drop_redundant_splits(train_df, encoding, edges)
        examples_df = (
            encoding.with_ranks(apply_bins(train_df, edges))
            .select(
                col(label_col).alias("label"),
                get_row_weight(train_df).alias("weight"),
                projection_barrier(terms),
            )
            .select(
                "label",
                "weight",
                _sparse_vector(col("terms"), len(encoding.features)).alias("features"),
            )
        )
        # Binned features have at most max_bins distinct values, so a high maxBins adds no bins. It only stops
        # MLlib from choosing split candidates from a random sample.
        estimator = DecisionTreeRegressor(
            maxDepth=self.max_depth, maxBins=10_000, weightCol="weight", seed=1
        )
        with StoragePath(spark, get_shared_dir(spark)).staging_folder() as staging_dir:
            estimator.fit(examples_df).save(str(staging_dir / "tree"))
            mllib_nodes = (
                spark.read.schema(_MLLIB_NODE_SCHEMA)
                .parquet(str(staging_dir / "tree/data"))
                .collect()
            )
        return FittedTree(
            sorted(
                _read_nodes(
                    {node.id: node for node in mllib_nodes}, 0, 1, encoding, edges
                )
            )
        )


def _drop_redundant_splits(
    train_df: DataFrame, encoding: Encoding, edges: BinEdges
) -> BinEdges:
    """Return ``edges`` with a single bin for each two-valued numeric feature equivalent to a one-hot indicator.

    Both give the same split, so floating-point error, which varies with partitioning, would break the tie.
    """
    pruned_edges = dict(edges)
    indicators = [feature for feature in encoding.features if feature.label is not None]
    for name, label, scale in encoding.features:
        if label is None and len(edges[name]) == 2:
            low, high = edges[name]
            # An equivalent indicator must have a matching scale, so checking that first usually avoids a scan.
            categories = {
                other.column
                for other in indicators
                if math.isclose(other.scale, scale * (high - low))
            }
            if any(
                _matches_indicator(train_df, encoding, category, col(name) > low)
                for category in categories
            ):
                pruned_edges[name] = [high]
    return pruned_edges


def _matches_indicator(
    train_df: DataFrame, encoding: Encoding, category: str, condition: Column
) -> bool:
    """Check whether ``condition`` or its negation selects the same rows as one of the category's indicators."""
    by_label = encoding.with_ranks(train_df).groupBy(
        encoding.label_rank(category).alias("rank")
    )
    sides_df = by_label.agg(
        when(F.min(condition) == F.max(condition), F.min(condition)).alias("side")
    )
    ranges = sides_df.groupBy("side").agg(F.min("rank"), F.max("rank")).collect()
    n_indicators = len(encoding.labels[category]) - 1
    return all(row.side is not None for row in ranges) and any(
        low == high < n_indicators for _, low, high in ranges
    )


def _sparse_vector(terms: Column, size: int) -> Column:
    """Build a sparse MLlib vector from ``terms``. A JSON round trip is the only way to do so without a UDF."""
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": terms["place"],
        "values": terms["value"],
    }
    struct_array = array(struct(*(field.alias(name) for name, field in fields.items())))
    return from_json(to_json(struct_array), ArrayType(VectorUDT()))[0]


def _lookup_node_value(values: Sequence[float], data_type: str) -> Column:
    """Look up the value for a row's current node, given one value per node."""
    return get(constant(values, f"array<{data_type}>"), _NODE_INDEX_COL)


def _read_nodes(
    mllib_nodes: Mapping[int, Row],
    mllib_id: int,
    node_id: int,
    encoding: Encoding,
    edges: BinEdges,
) -> list[Node]:
    """Convert an MLlib subtree to a list of nodes in preorder."""
    mllib_node = mllib_nodes[mllib_id]
    node = Node(node_id, round(mllib_node.impurityStats[0]), mllib_node.prediction)
    if mllib_node.leftChild < 0:
        return [node]
    descendants = _read_nodes(
        mllib_nodes, mllib_node.leftChild, 2 * node_id, encoding, edges
    )
    descendants += _read_nodes(
        mllib_nodes, mllib_node.rightChild, 2 * node_id + 1, encoding, edges
    )
    # Prune zero-gain splits (equal means), which MLlib can produce through floating-point error.
    if math.isclose(descendants[0].mean, node.mean, rel_tol=1e-14):
        return [node]
    feature_no, (mllib_threshold,) = mllib_node.split
    name, label, _ = encoding.features[feature_no]
    # MLlib splits halfway between two bin edges. Use the lower edge, since all values up to it go left.
    threshold = (
        edges[name][bisect_right(edges[name], mllib_threshold) - 1]
        if label is None
        else 0.5
    )
    return [node._replace(feature_no=feature_no, threshold=threshold), *descendants]
