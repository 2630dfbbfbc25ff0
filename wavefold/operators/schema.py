"""Align tables to a common schema. None of these operations shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wavefold.functions.expressions import column, quoted


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def require_columns(
    df: DataFrame, col_names: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise ``MissingColumnError`` if ``df`` lacks any of ``col_names``, listing all missing columns."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in col_names if name not in existing_cols]
    if missing_cols:
        raise MissingColumnError(
            f"{table_name} lacks the column(s) {', '.join(map(repr, missing_cols))}."
        )


def select_columns(
    df: DataFrame,
    col_names: Sequence[str],
    missing: Literal["error", "ignore"] = "error",
) -> DataFrame:
    """Select ``col_names`` in the given order. Missing columns raise an error unless ``missing='ignore'``."""
    if missing == "ignore":
        col_names = [name for name in col_names if name in df.columns]
    require_columns(df, col_names)
    return df.selectExpr(*map(quoted, col_names))


def align_schema(
    df: DataFrame, column_mapping: Mapping[str, str], table_name: str = "The table"
) -> DataFrame:
    """Select and alias one column for each ``target: source`` entry, in the mapping's order."""
    require_columns(df, column_mapping.values(), table_name)
    return df.selectExpr(
        *(
            f"{quoted(source)} AS {quoted(target)}"
            for target, source in column_mapping.items()
        )
    )


def pad_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add a typed null column for each ``name: type`` entry that ``df`` does not have."""
    null_cols = {
        name: lit(None).cast(data_type)
        for name, data_type in column_types.items()
        if name not in df.columns
    }
    return df.withColumns(null_cols) if null_cols else df


def copy_column(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Add ``target_col`` as a working copy of ``source_col``."""
    return df.withColumn(target_col, column(source_col))


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns using an ``old: new`` mapping. Unlike Spark's renaming, an unknown old name raises an error."""
    require_columns(df, new_names)
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
