"""Baselines that models must outperform: group means and single-feature splits (decision stumps)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    stack,
    struct,
)

from wavefold.cluster import checkpoint
from wavefold.functions.expressions import column
from wavefold.functions.moments import weighted_mean
from wavefold.functions.numbers import finite
from wavefold.ml.cells import WEIGHT_COLUMN, collapse_to_moment_cells
from wavefold.ml.metrics import regression_metrics
from wavefold.operators.joins import join_lookup
from wavefold.operators.profile import unpivot_answers
from wavefold.operators.ranking import running_totals
from wavefold.operators.split import SPLIT, training_rows

# Gains within this relative tolerance of the best differ only by rounding error and are treated as ties.
GAIN_TOLERANCE = 1e-9


def group_mean_metrics(
    df: DataFrame, label_col: str, level: str, peer: str
) -> DataFrame:
    """Compute ``regression_metrics`` by ``baseline`` and ``split`` for two baselines that predict training means.

    '<level>_mean' predicts the ``level`` group mean, falling back to the global training mean. 'peer_mean'
    predicts the (``level``, ``peer``) group mean, falling back to '<level>_mean'.
    """
    cells = checkpoint(collapse_to_moment_cells(df, [SPLIT, level, peer], label_col))
    train_cells = training_rows(cells)
    mean = weighted_mean(col(label_col), col(WEIGHT_COLUMN))
    level_means = train_cells.groupBy(level).agg(mean.alias("level_mean"))
    peer_means = (
        train_cells.filter(isnotnull(peer))
        .groupBy(level, peer)
        .agg(mean.alias("peer_mean"))
    )
    # A peer group has at most four cells, so only the join on the level can have skewed keys.
    with_means = join_lookup(cells, level_means, [level], spread_by=[peer]).join(
        peer_means, [level, peer], "left"
    )

    level_prediction = coalesce("level_mean", train_cells.agg(mean).scalar())
    peer_prediction = coalesce("peer_mean", level_prediction)
    predictions = stack(
        lit(2),
        lit(f"{level}_mean"),
        level_prediction,
        lit("peer_mean"),
        peer_prediction,
    )
    scored = with_means.select(
        SPLIT, label_col, WEIGHT_COLUMN, predictions.alias("baseline", "prediction")
    )
    return regression_metrics(scored, label_col, ["baseline", SPLIT]).filter(
        col("n_rows") > 0
    )


def find_best_splits(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Find the exact split ``threshold`` for each feature that maximizes the reduction in squared error.

    Every distinct value is a candidate. Rows at or below the threshold go left; ties go to the smallest threshold.
    """
    numeric_df = df.select(
        col(label_col).alias("_label"),
        *(finite(column(name)).alias(name) for name in feature_cols),
    )
    sums = (
        unpivot_answers(numeric_df, feature_cols, ["_label"])
        .dropna()
        .groupBy(col("column_name").alias("feature"), col("answer").alias("threshold"))
        .agg(count("*").alias("n"), F.sum("_label").alias("sum"))
    )
    n_left = col("running_n")
    n_right = col("total_n") - col("running_n")
    mean_left = col("running_sum") / n_left
    mean_right = (col("total_sum") - col("running_sum")) / n_right
    gain = n_left / col("total_n") * n_right * F.pow(mean_left - mean_right, 2)
    split_stats = {
        "n_left": n_left,
        "n_right": n_right,
        "mean_left": mean_left,
        "mean_right": mean_right,
        "gain": gain,
    }
    splits = running_totals(sums, ["feature"], ["threshold"], ["n", "sum"]).filter(
        n_right > 0
    )
    splits = checkpoint(
        splits.withColumns(split_stats).select("feature", "threshold", *split_stats)
    )

    # Safe to broadcast: one row per feature.
    best_gains = broadcast(
        splits.groupBy("feature").agg(F.max("gain").alias("best_gain"))
    )
    return (
        splits.join(best_gains, "feature")
        .filter(col("gain") >= col("best_gain") * (1 - GAIN_TOLERANCE))
        .groupBy("feature")
        .agg(F.min(struct("threshold", *split_stats)).alias("cut"))
        .select("feature", "cut.*")
    )
