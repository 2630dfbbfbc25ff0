"""Input tables in a data directory, each stored as a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its stored schema. An explicit schema would silently fill missing columns with nulls."""
    return spark.read.parquet(table_path(data_dir, name))
