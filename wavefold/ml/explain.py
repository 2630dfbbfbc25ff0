"""Describe fitted models as DataFrames, using the names and units of the survey answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavefold.cluster import create_local_df
from wavefold.ml.models import Model


def linear_terms(spark: SparkSession, model: Model) -> DataFrame:
    """Return ``term, feature_no, coefficient`` for the intercept and each feature (label units per scaled unit)."""
    terms = []
    if linear_model := model.predictor:
        terms.append(("intercept", None, linear_model.intercept))
        terms += [
            (name, index, linear_model.coefficients[index])
            for index, name in enumerate(model.encoding.names)
        ]
    return create_local_df(
        spark, terms, "term string, feature_no int, coefficient double"
    )


def tree_rules(spark: SparkSession, model: Model) -> DataFrame:
    """Return ``node_id, term, threshold, n_rows, mean_label, gain`` per node; see ``wavefold.ml.trees.Node``."""
    rules = []
    if tree := model.predictor:
        names = dict(enumerate(model.encoding.names))
        gains = tree.gains()
        for node_id, n_rows, mean, feature_no, threshold in tree.nodes:
            rules.append(
                (
                    node_id,
                    names.get(feature_no),
                    threshold,
                    n_rows,
                    mean,
                    gains.get(node_id),
                )
            )
    schema = "node_id int, term string, threshold double, n_rows bigint, mean_label double, gain double"
    return create_local_df(spark, rules, schema)


def feature_importances(spark: SparkSession, model: Model) -> DataFrame:
    """Return ``term, importance``: each feature's share of a tree's total reduction in squared error."""
    importances = [0.0] * len(model.encoding.features)
    if tree := model.predictor:
        gains = tree.gains()
        total_gain = sum(gains.values())
        for node in tree.nodes:
            if node.node_id in gains:
                importances[node.feature_no] += gains[node.node_id] / total_gain
    return create_local_df(
        spark,
        zip(model.encoding.names, importances, strict=True),
        "term string, importance double",
    )
