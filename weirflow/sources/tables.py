"""Batch and streaming readers for Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from weirflow.schemas import SOURCE_TABLE_SCHEMAS, SchemaSpec, as_struct
from weirflow.storage import HadoopFileSystem


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``, which may be a Parquet file or folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from ``data_dir`` using its schema in ``SOURCE_TABLE_SCHEMAS``."""
    return spark.read.schema(SOURCE_TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def read_parquet(spark: SparkSession, path: str, schema: SchemaSpec) -> DataFrame:
    """Read exactly the columns in ``schema``, which may include partition columns. The folder may be empty."""
    struct = as_struct(schema)
    return spark.read.schema(struct).parquet(path).select(*struct.names)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: SchemaSpec,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Stream a Parquet folder, glob pattern or single file in place."""
    fs = HadoopFileSystem(spark)
    if fs.is_file(path):
        # The streaming file source rejects a file path, but accepts a glob that matches only that file.
        folder, _, file_name = fs.absolute(path).rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    return (
        spark.readStream.schema(as_struct(schema))
        .options(**(options or {}))
        .parquet(path)
    )
