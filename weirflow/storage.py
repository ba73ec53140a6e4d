"""File utilities for any Hadoop-compatible file system, and scratch space shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class HadoopFileSystem:
    """File operations that use the session's Hadoop configuration, so any supported URI scheme works."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def absolute(self, path: str) -> str:
        """Return the path as a normalized, fully qualified URI."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the fully qualified URIs that match ``pattern``, sorted by name."""
        fs, hadoop_path = self._resolve(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def rename(self, path: str, target: str) -> None:
        fs, hadoop_path = self._resolve(path)
        destination = self._path_class(target)
        fs.mkdirs(destination.getParent())
        if not fs.rename(hadoop_path, destination):
            raise OSError(f"could not rename {path} to {target}")

    def set_modified(self, path: str, epoch_millis: int) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.setTimes(hadoop_path, epoch_millis, -1)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def new_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Create a uniquely named directory under ``parent``."""
        fs, hadoop_path = self._resolve(f"{parent}/{prefix}-{uuid.uuid4().hex[:16]}")
        fs.mkdirs(hadoop_path)
        return ManagedFolder(fs, hadoop_path)

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


class ManagedFolder:
    """A directory created by ``HadoopFileSystem.new_folder`` in this process. This module can delete no other path."""

    def __init__(self, fs, hadoop_path) -> None:
        self._system = fs
        self._location = hadoop_path
        self.path: str = fs.makeQualified(hadoop_path).toString()

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._location)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="weirflow-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    directory = HadoopFileSystem(spark).new_folder(get_shared_root(spark), label)
    directory.remove_on_exit()
    return directory.path


@contextmanager
def temporary_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a new, empty directory and delete it when the block exits. ``parent`` defaults to the shared root."""
    directory = HadoopFileSystem(spark).new_folder(
        parent or get_shared_root(spark), label
    )
    try:
        yield directory.path
    finally:
        directory.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back.

    Subsequent actions see the same rows without recomputing them, even if an executor is lost.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the block exits. Partitions cached on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
