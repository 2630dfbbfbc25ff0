"""Helpers to run DuckDB SQL, compare results and temporarily override Spark configuration."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wavefold.catalog import all_queries
from wavefold.duckdb_sql import load_sql

# Force the large-data code paths on small test tables: many partitions, and salted joins instead of broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.wavefold.broadcastBytes": "-1",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_queries(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future[pa.Table]]:
    """Run queries concurrently (much faster on small tables) and return a future with each one's rows or exception."""
    queries = all_queries()
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda name: queries[name](spark, data_dir).toArrow(), name
            )
            for name in names
        }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def compute_expected_result(name: str, data_dir: str) -> pa.Table:
    """Run the library's SQL file ``name`` in DuckDB and return the result."""
    return run_sql(load_sql(name), data_dir)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _normalize_schema(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, _normalize_type(field.type)) for field in table.schema]


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_list(data_type):
        return pa.list_(data_type.value_type)
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _sorted_rows(table: pa.Table) -> list[tuple]:
    # Sort by non-double columns first so that floating-point rounding does not change the row order.
    columns = sorted(table.columns, key=lambda column: "double" in str(column.type))
    return sorted(
        zip(
            *(
                column.cast(_normalize_type(column.type)).to_pylist()
                for column in columns
            )
        ),
        key=_sort_key,
    )


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple | list):
        return (2, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.9g}"))
    return (0, 0) if value is None else (2, value)


def _is_close(got: object, want: object) -> bool:
    if isinstance(got, tuple | list) and isinstance(want, tuple | list):
        return len(got) == len(want) and all(map(_is_close, got, want))
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want
