"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wavefold.cluster import create_local_df

# Names of intermediate columns that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row",
    "id",
    "lines",
    "words",
    "path",
    "digest",
    "node",
    "value",
    "n",
    "n_rows",
    "_size",
    "a.b",
)


def random_sentence(seed: object, n_words: int) -> str:
    """Generate a sentence of random words, distinct for each seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.getrandbits(24):x}" for _ in range(n_words)) + "."


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_local_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a string column for each internal column name and each of ``extra_names`` to test name collisions."""
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)),
    )
