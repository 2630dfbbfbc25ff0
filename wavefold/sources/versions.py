"""Versioned outputs that are published at a stable path and replaced on rerun.

Overwriting a directory deletes it first, so a job that fails mid-write leaves readers with no data. Instead, each
version is staged under ``<folder>/_versions``, which Spark and Hadoop readers ignore, marked complete, and then
swapped in with two renames. If a job fails between the renames, the next access completes the swap.

Nothing is deleted. Replaced data is retained next to the new version's completion marker, and cleanup is left to
the owner. Only one job may use an output at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wavefold.sources.storage import StoragePath

COMPLETION_MARKER = "_COMPLETE"
VERSIONS_DIR = "_versions"

_STAGED, _REPLACED = "staged", "replaced"
_VERSION_PATTERN = re.compile(r"v([0-9]{6,})")


class VersionedFolder:
    """A versioned file or directory at ``<folder>/<name>``. Other contents of ``folder`` are left unchanged."""

    def __init__(self, spark: SparkSession, folder: str, name: str = "current") -> None:
        self.spark = spark
        self._published = StoragePath(spark, f"{folder}/{name}")
        self._versions = StoragePath(spark, f"{folder}/{VERSIONS_DIR}/{name}")

    @contextmanager
    def new_version(self, note: str = "") -> Iterator[StoragePath]:
        """Yield an unused staging path for the next version, and publish it only if the block succeeds.

        ``note`` is stored with the version to record its lineage. Raises ``FileExistsError`` if the output path
        contains data that was not published by this class.
        """
        if self.version() is None and self._published.exists():
            raise FileExistsError(
                f"{self._published} was not written by this job, which will not replace it."
            )
        version_dir = self._version(max(self._numbers(), default=0) + 1)
        version_dir.make_folder()
        yield version_dir / _STAGED
        (version_dir / COMPLETION_MARKER).write_text(note)
        self._swap_in(version_dir)

    def version(self) -> StoragePath | None:
        """Return the published version's uniquely named metadata directory, or ``None`` if nothing is published."""
        for number in sorted(self._numbers(), reverse=True):
            version_dir = self._version(number)
            if (version_dir / COMPLETION_MARKER).exists():
                self._swap_in(version_dir)
                return version_dir if self._published.exists() else None
        return None

    def exists(self) -> bool:
        """Return whether a published version exists."""
        return self.version() is not None

    def current(self) -> StoragePath:
        """Return the published path, which is stable across versions."""
        if not self.exists():
            raise FileNotFoundError(f"{self._published} has no complete version.")
        return self._published

    def note(self) -> str | None:
        """Return the published version's note, or ``None`` if nothing is published."""
        version_dir = self.version()
        return (
            None
            if version_dir is None
            else (version_dir / COMPLETION_MARKER).read_text()
        )

    def write(self, df: DataFrame, note: str = "") -> None:
        """Publish ``df`` as a new version in Parquet format."""
        with self.new_version(note) as staging_path:
            df.write.parquet(str(staging_path))

    def read(self, schema: str | None = None) -> DataFrame:
        """Read the output as Parquet. Consume the DataFrame before the next version replaces its files."""
        return self.spark.read.load(
            str(self.current()), format="parquet", schema=schema
        )

    def _swap_in(self, version_dir: StoragePath) -> None:
        if (version_dir / _STAGED).exists():
            if self._published.exists():
                (version_dir / _REPLACED).take_over(self._published)
            self._published.parent.make_folder()
            self._published.take_over(version_dir / _STAGED)

    def _numbers(self) -> list[int]:
        return [
            int(match[1])
            for name in self._versions.names()
            if (match := _VERSION_PATTERN.fullmatch(name))
        ]

    def _version(self, number: int) -> StoragePath:
        return self._versions / f"v{number:06d}"
