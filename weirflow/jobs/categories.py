"""Jobs that load product category translations from CSV files.

The loads write Parquet tables partitioned by ``p_date``, a UTC timestamp formatted as yyyyMMddHHmmss. Each load
strategy needs its own table, because they track their files differently.
"""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirflow.functions.times import (
    format_date_stamp,
    format_load_timestamp,
    format_load_datetime,
    to_utc_date,
)
from weirflow.schemas import CATEGORY_SCHEMA
from weirflow.session import UNSORTED_WRITE_SETTINGS, temporary_settings
from weirflow.sources.csv_folder import CsvFolder
from weirflow.stores.keyed import KeyedTable, TableSpec
from weirflow.streaming.runs import StreamRun, check_not_streaming_output
from weirflow.streaming.sinks import to_batch_folders, to_keyed_table, to_parquet

log = logging.getLogger(__name__)

LOADED_CATEGORY_SCHEMA = f"{CATEGORY_SCHEMA}, p_date string"
TRANSLATIONS_SPEC = TableSpec(
    f"{CATEGORY_SCHEMA}, file_name string, landed_at timestamp, line_place struct<block bigint, line bigint>",
    key=("product_category_name",),
    newest_by=("landed_at", "file_name", "line_place"),
)


def load_batch(
    spark: SparkSession,
    folder: CsvFolder,
    table: str,
    load_time: datetime | None = None,
) -> None:
    """Append all files to the partition for ``load_time`` (default: now), leaving other partitions unchanged."""
    check_not_streaming_output(spark, table)
    partition_path = f"{table}/p_date={format_load_datetime(load_time)}"
    folder.read(spark).write.mode("append").parquet(partition_path)
    log.info("loaded %s into %s", folder.path, partition_path)


def load_incremental(
    spark: SparkSession,
    folder: CsvFolder,
    table: str,
    run: StreamRun,
    load_time: datetime | None = None,
) -> StreamingQuery:
    """Stream files not loaded by a previous run into the partition for this run's load time."""
    categories_df = folder.read_stream(spark).withColumn(
        "p_date", F.lit(format_load_datetime(load_time))
    )
    return to_parquet(categories_df, table, run, partition_by=["p_date"])


def load_per_batch(
    spark: SparkSession, folder: CsvFolder, table: str, run: StreamRun
) -> StreamingQuery:
    """Stream the files into ``p_date=<load time>/batch_id=<id>``, one directory per micro-batch.

    The load time is the timestamp Spark records for the micro-batch, so a replay resolves to the same directory.
    """
    categories_df = folder.read_stream(spark).withColumn(
        "p_date", format_load_timestamp(F.current_timestamp())
    )
    return to_batch_folders(categories_df, table, run, partition_by=["p_date"])


def backfill_days(
    categories_df: DataFrame, table: str, only_day: date | None = None
) -> None:
    """Write rows partitioned by the UTC date of ``landed_at``, overwriting only the affected partitions."""
    spark = categories_df.sparkSession
    check_not_streaming_output(spark, table)
    if only_day:
        day_start, day_end = (
            datetime.combine(only_day, time_of_day, UTC)
            for time_of_day in (time.min, time.max)
        )
        categories_df = categories_df.filter(
            F.col("landed_at").between(day_start, day_end)
        )
    output_df = categories_df.select(
        "product_category_name",
        "product_category_name_english",
        format_date_stamp(to_utc_date("landed_at")).alias("p_date"),
    )
    with temporary_settings(spark, UNSORTED_WRITE_SETTINGS):
        output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            table, mode="overwrite", partitionBy="p_date"
        )


def summarize_partitions(categories_df: DataFrame) -> DataFrame:
    """Count the rows, distinct categories and untranslated rows in each partition of a loaded table."""
    return categories_df.groupBy("p_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("product_category_name").alias("category_count"),
        F.count_if(F.col("product_category_name_english").isNull()).alias(
            "untranslated_count"
        ),
    )


def upsert_translations(
    spark: SparkSession, folder: CsvFolder, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert each category's latest record into a ``TRANSLATIONS_SPEC`` table, regardless of file read order."""
    return to_keyed_table(
        folder.read_stream(spark, origin=True),
        table,
        run,
        per_batch=_with_line_position,
    )


def _with_line_position(lines: DataFrame) -> DataFrame:
    """Add each line's position in its file, using ``line_no`` if present, or else block offset and read order."""
    if "line_no" in lines.columns:
        return lines.withColumn("line_place", F.struct(F.lit(0), "line_no"))
    return lines.withColumn(
        "line_place", F.struct("block_start", F.monotonically_increasing_id())
    )
