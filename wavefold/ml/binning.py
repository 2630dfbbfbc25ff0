"""Discretize numeric features into roughly equal-frequency bins, used as split candidates for tree models.

MLlib derives split candidates from a random sample, so its trees depend on the partitioning. These bins
are computed from counts over all training rows, so they are deterministic across clusters.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get

from wavefold.functions.expressions import constant
from wavefold.ml.features import Bucket, FeatureSummary

BinEdges = Mapping[str, Sequence[float]]


def learn_bin_edges(summary: FeatureSummary, max_bins: int) -> BinEdges:
    """Return ascending bin edges for each numeric feature. Each edge is the maximum training value in its bin.

    A feature with at most ``max_bins`` well-separated values gets one bin per value.
    """
    return {
        name: _equal_frequency_edges(buckets, max_bins)
        for name, buckets in summary.buckets.items()
    }


def apply_bins(df: DataFrame, edges: BinEdges) -> DataFrame:
    """Replace each value with the upper edge of its bin. Values above the last edge are clipped to it."""
    input_cols = [name for name in edges if edges[name]]
    if not input_cols:
        return df
    bin_cols = [f"_bin_{name}" for name in input_cols]
    # Bucketizer's upper bounds are exclusive, so place each split just above its edge.
    splits = [
        [-math.inf, *(math.nextafter(edge, math.inf) for edge in edges[name]), math.inf]
        for name in input_cols
    ]
    bucketed = Bucketizer(
        splitsArray=splits, inputCols=input_cols, outputCols=bin_cols
    ).transform(df)
    upper_edges = {
        name: get(
            constant([*edges[name], edges[name][-1]], "array<double>"),
            col(bin_col).cast("int"),
        )
        for name, bin_col in zip(input_cols, bin_cols, strict=True)
    }
    return bucketed.withColumns(upper_edges).drop(*bin_cols)


def _equal_frequency_edges(buckets: Sequence[Bucket], max_bins: int) -> list[float]:
    """Compute bin edges by assigning each bucket to the bin that contains its median row."""
    if len(buckets) <= max_bins:
        return [bucket.highest for bucket in buckets]
    cumulative_counts = list(accumulate(bucket.n_rows for bucket in buckets))
    edge_by_bin = {
        int(
            max_bins * (cumulative_count - bucket.n_rows / 2) / cumulative_counts[-1]
        ): bucket.highest
        for bucket, cumulative_count in zip(buckets, cumulative_counts, strict=True)
    }
    return list(edge_by_bin.values())
