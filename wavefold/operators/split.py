"""Assign rows to training and test data by a hash of their key, or of their content if they have none.

Unlike ``randomSplit``, the assignment does not depend on partitioning, row order or other rows. It is
deterministic across clusters and retries, and stays stable when more responses arrive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    isnull,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from wavefold.functions.expressions import column

SPLIT, TRAIN, TEST = "split", "train", "test"


def draw(key_col: str, seed: int = 1) -> Column:
    """Hash the key to an integer in [0, 2**32), using the first four bytes of the MD5 digest of ``'<seed>:<key>'``."""
    return conv(substring(_digest(key_col, seed), 1, 8), 16, 10).cast("bigint")


def assign_split(
    df: DataFrame, key_col: str, train_share: float = 0.8, seed: int = 1
) -> DataFrame:
    """Add ``split``: 'train' if the key's hash (``draw``) is in the lowest ``train_share`` of its range, else 'test'."""
    # Hex strings sort in numeric order, so the digest can be compared without converting it.
    return df.withColumn(
        SPLIT,
        when(
            _digest(key_col, seed) < f"{_split_threshold(train_share):08x}", TRAIN
        ).otherwise(TEST),
    )


def assign_split_by_content(
    df: DataFrame, train_share: float = 0.8, seed: int = 1
) -> DataFrame:
    """Add ``split`` to a table without a key by hashing all columns, so duplicate rows get the same split."""
    # Spark's hash skips nulls, so include a null indicator for each column.
    hash_inputs = (
        expr for name in df.columns for expr in (isnull(column(name)), column(name))
    )
    row_hash = shiftrightunsigned(xxhash64(lit(seed), *hash_inputs), 32)
    return df.withColumn(
        SPLIT, when(row_hash < _split_threshold(train_share), TRAIN).otherwise(TEST)
    )


def training_rows(df: DataFrame) -> DataFrame:
    """Return the training split, used to fit models and encoders."""
    return filter_split(df, TRAIN)


def held_out_rows(df: DataFrame) -> DataFrame:
    """Return the test split, used to evaluate models."""
    return filter_split(df, TEST)


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows of the given split."""
    # Overwrite the column with a literal, or Spark would hash each key for both the filter and the projection.
    return df.filter(col(SPLIT) == split).withColumn(SPLIT, lit(split))


def _split_threshold(train_share: float) -> int:
    threshold = math.ceil(train_share * 2**32)
    if not 0 < threshold < 2**32:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}.")
    return threshold


def _digest(key_col: str, seed: int) -> Column:
    return md5(concat(lit(f"{seed}:"), column(key_col).cast("string")))
