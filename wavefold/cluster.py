"""Cluster utilities: shared storage, reliable checkpoints and bounded transfers to and from the driver."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wavefold.sources.storage import StoragePath

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12

_setup_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
        if shared_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="wavefold-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for jobs without an explicit output path."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it can be reused even after executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it, regardless of its path on the driver."""
    package_dir = Path(__file__).parent
    with _setup_lock:
        # A package imported from an archive was already distributed via ``--py-files``.
        if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        archive_path = StoragePath(
            spark, new_scratch_path(spark, package_dir.name) + ".zip"
        )
        archive_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(str(archive_path))
        _contexts_with_package.add(spark.sparkContext)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table of settings or model parameters to the driver; raise if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but there are more.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan and avoids starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job(item)`` for each item in a thread pool so that short Spark jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
