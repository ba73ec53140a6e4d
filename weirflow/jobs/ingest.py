"""Ingestion jobs for simple sources: a directory of CSV files and a counter stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirflow.functions.numbers import is_multiple
from weirflow.operators.csv_lines import infer_schema
from weirflow.schemas import load_schema, save_schema
from weirflow.session import create_literal_df, run_concurrently
from weirflow.sources.csv_folder import CsvFolder
from weirflow.streaming.runs import StreamRun
from weirflow.streaming.sinks import to_parquet


def ingest_csv(
    spark: SparkSession, folder: CsvFolder, output: str, run: StreamRun
) -> StreamingQuery:
    """Append the parsed rows of each incoming CSV file to a Parquet directory, with the source ``file_name``."""
    return to_parquet(
        folder.read_stream(spark, origin=True).drop("landed_at", "block_start"),
        output,
        run,
    )


def flag_jubilees(ticks_df: DataFrame) -> DataFrame:
    """Filter to even ticks and add ``is_jubilee``: 'true' for multiples of ten, 'false' otherwise."""
    even_df = ticks_df.filter(is_multiple("tick_value", 2))
    return even_df.withColumn(
        "is_jubilee", is_multiple("tick_value", 10).cast("string")
    )


def publish_feed_schemas(
    lines_df: DataFrame, feeds: Sequence[str], schema_dir: str
) -> DataFrame:
    """Infer each feed's schema, save it as ``<feed>.json`` for streaming jobs, and return a row per saved column."""
    spark = lines_df.sparkSession

    def publish_schema(feed: str) -> list[tuple]:
        path = f"{schema_dir}/{feed}.json"
        save_schema(spark, infer_schema(lines_df.filter(F.col("feed") == feed)), path)
        saved_fields = enumerate(load_schema(spark, path), start=1)
        return [
            (feed, position, field.name or None, field.dataType.simpleString())
            for position, field in saved_fields
        ]

    rows = [
        row
        for feed_rows in run_concurrently(spark, publish_schema, feeds)
        for row in feed_rows
    ]
    return create_literal_df(
        spark, rows, "feed string, column_no int, column_name string, data_type string"
    )
