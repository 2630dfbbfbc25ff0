"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory path. Use ``path / name`` for a child path and ``str(path)`` to pass it to Spark."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(hadoop_path)
        self._text = self._path.toString()

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> StoragePath:
        """Create a path from a percent-encoded URI, such as those Spark reports for input files."""
        return cls(spark, unquote(uri))

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        """The parent directory."""
        return StoragePath(self.spark, self._path.getParent().toString())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self.exists() and self._file_system.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def sizes(self) -> dict[str, int]:
        """Return each file's size in bytes, keyed and sorted by name, using a single directory listing."""
        entries = self._file_system.listStatus(self._path)
        return dict(
            sorted((entry.getPath().getName(), entry.getLen()) for entry in entries)
        )

    def usage(self) -> tuple[int, int]:
        """Return the file count and total size in bytes under this path."""
        summary = self._file_system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def signature(self) -> str:
        """Return a fingerprint that changes when files at this path are replaced, appended to or added."""
        n_files, n_bytes = self.usage()
        modified_at = self._file_system.getFileStatus(self._path).getModificationTime()
        return f"{self} files={n_files} bytes={n_bytes} modified={modified_at}"

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def last_byte(self) -> bytes:
        """Read the last byte of a non-empty file."""
        stream = self._file_system.open(self._path)
        try:
            stream.seek(self._file_system.getFileStatus(self._path).getLen() - 1)
            return bytes([stream.read()])
        finally:
            stream.close()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    @contextmanager
    def staging_folder(self) -> Iterator[StoragePath]:
        """Yield a new hidden staging subdirectory and delete it on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        staging_dir.make_folder()
        try:
            yield staging_dir
        finally:
            self._file_system.delete(staging_dir._path, True)

    def take_over(self, source: StoragePath) -> None:
        """Move the file or directory ``source`` to this path, which must not already exist."""
        if self.exists() or not self._file_system.rename(source._path, self._path):
            raise OSError(f"Could not move {source} to {self}.")

    def resolved(self) -> StoragePath:
        """Resolve this path through any mount table to its underlying file system. The path must exist."""
        return StoragePath(
            self.spark, self._file_system.resolvePath(self._path).toString()
        )

    def require_assembly(self) -> None:
        """Raise unless this new directory supports ``assemble``. A mounted directory must be visible to executors."""
        if self._is_mounted():
            sc = self.spark.sparkContext
            probes = sc.parallelize(
                [self._local_path()] * sc.defaultParallelism, sc.defaultParallelism
            )
            if not all(probes.map(os.path.isdir).collect()):
                raise ValueError(
                    f"{self.parent} is not shared with the executors; export to shared storage."
                )
        elif not self._file_system.hasPathCapability(
            self._path, "fs.capability.paths.concat"
        ):
            raise ValueError(
                f"The store at {self.parent} cannot join files; export a folder of files instead."
            )

    def assemble(self, parts_dir: StoragePath, part_sizes: Mapping[str, int]) -> None:
        """Concatenate the named part files in ``parts_dir`` into this file without routing them through one process.

        On a mounted directory, one task per part copies that part to its offset. Otherwise the file system's
        native concat is used, which HDFS implements by relinking blocks.
        """
        part_sizes = {name: size for name, size in part_sizes.items() if size}
        if not part_sizes:
            self.write_text("")
        elif self._is_mounted():
            self._copy_to_offsets(parts_dir._local_path(), part_sizes)
        else:
            self._concatenate([parts_dir / name for name in part_sizes])

    def _is_mounted(self) -> bool:
        return self._text.startswith("file:")

    def _local_path(self) -> str:
        return self._path.toUri().getPath()

    def _copy_to_offsets(self, parts_dir: str, part_sizes: Mapping[str, int]) -> None:
        target_path = self._local_path()
        *offsets, total_size = accumulate(part_sizes.values(), initial=0)
        with open(target_path, "xb") as file:
            file.truncate(total_size)

        def copy_part(part_offset: tuple[str, int]) -> None:
            name, offset = part_offset
            with open(f"{parts_dir}/{name}", "rb") as source, open(
                target_path, "r+b"
            ) as destination:
                destination.seek(offset)
                shutil.copyfileobj(source, destination)

        part_offsets = list(zip(part_sizes, offsets, strict=True))
        self.spark.sparkContext.parallelize(part_offsets, len(part_offsets)).foreach(
            copy_part
        )

    def _concatenate(self, parts: Sequence[StoragePath]) -> None:
        first, *rest = parts
        if rest:
            paths = self.spark.sparkContext._gateway.new_array(
                self.spark._jvm.org.apache.hadoop.fs.Path, len(rest)
            )
            for index, part in enumerate(rest):
                paths[index] = part._path
            self._file_system.concat(first._path, paths)
        self.take_over(first)
