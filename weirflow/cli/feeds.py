"""Commands for CSV feeds and the rate source."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirflow.cli.arguments import (
    CHECKPOINT_OPTIONS,
    CSV_OPTIONS,
    OUTPUT_OPTION,
    STREAM_OPTIONS,
    TABLE_OPTION,
    CommandGroup,
    csv_folder_from_args,
    keyed_table,
    optional,
    required,
    stream_run_from_args,
    schema_from_args,
    schema_option,
    boolean_flag,
)
from weirflow.jobs import categories
from weirflow.jobs.ingest import flag_jubilees, ingest_csv
from weirflow.schemas import CATEGORY_SCHEMA, save_schema
from weirflow.sources.csv_folder import read_csv_inferred
from weirflow.sources.ticks import read_rate_stream
from weirflow.streaming.runs import StreamRun
from weirflow.streaming.sinks import to_console, to_parquet

group = CommandGroup("feeds", "take in CSV files and the counter")


@group.command(
    optional("--rows-per-second", "speed of the counter", type=int, default=10)
    | optional("--output", "a Parquet folder to write instead of printing")
    | STREAM_OPTIONS
)
def ticks(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Filter a rate stream to even values and flag multiples of ten."""
    flagged_df = flag_jubilees(read_rate_stream(spark, args.rows_per_second))
    return (
        to_parquet(flagged_df, args.output, stream_run_from_args(args))
        if args.output
        else to_console(flagged_df, stream_run_from_args(args))
    )


@group.command(
    CSV_OPTIONS
    | schema_option("pairs")
    | boolean_flag("--header", "each file has a header")
    | OUTPUT_OPTION
    | STREAM_OPTIONS
)
def ingest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Watch a folder for new CSV files and append their parsed rows to a Parquet folder."""
    return ingest_csv(
        spark,
        csv_folder_from_args(args, schema_from_args(spark, args), args.header),
        args.output,
        stream_run_from_args(args),
    )


@group.command(
    required("--input", "CSV files with a header")
    | required("--schema", "the file to write")
)
def infer_schema(spark: SparkSession, args: Namespace) -> None:
    """Infer a schema from all rows of the CSV files and save it as JSON for streaming jobs."""
    df = read_csv_inferred(spark, args.input)
    save_schema(spark, df.schema, args.schema)
    df.printSchema()


@group.command(CSV_OPTIONS | OUTPUT_OPTION)
def load_categories(spark: SparkSession, args: Namespace) -> None:
    """Batch-load all category files into the partition for the current load time."""
    categories.load_batch(
        spark, csv_folder_from_args(args, CATEGORY_SCHEMA), args.output
    )


@group.command(CSV_OPTIONS | OUTPUT_OPTION | CHECKPOINT_OPTIONS)
def load_new_categories(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally load unprocessed category files into the partition for the current load time, then exit."""
    runner = StreamRun(args.checkpoint, explain=args.explain)
    return categories.load_incremental(
        spark, csv_folder_from_args(args, CATEGORY_SCHEMA), args.output, runner
    )


@group.command(CSV_OPTIONS | OUTPUT_OPTION | STREAM_OPTIONS)
def stream_categories(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream category files as they arrive, partitioned by each micro-batch's load time."""
    return categories.load_per_batch(
        spark,
        csv_folder_from_args(args, CATEGORY_SCHEMA),
        args.output,
        stream_run_from_args(args),
    )


@group.command(
    CSV_OPTIONS
    | OUTPUT_OPTION
    | optional("--day", "only this UTC day, as yyyy-mm-dd", type=date.fromisoformat)
)
def backfill_categories(spark: SparkSession, args: Namespace) -> None:
    """Backfill category files into one partition per arrival date, overwriting the affected partitions."""
    categories.backfill_days(
        csv_folder_from_args(args, CATEGORY_SCHEMA).read(spark, origin=True),
        args.output,
        args.day,
    )


@group.command(CSV_OPTIONS | TABLE_OPTION | STREAM_OPTIONS)
def keep_translations(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Upsert the latest English name for each category into a keyed table."""
    table = keyed_table(spark, args.table, categories.TRANSLATIONS_SPEC)
    return categories.upsert_translations(
        spark,
        csv_folder_from_args(args, CATEGORY_SCHEMA),
        table,
        stream_run_from_args(args),
    )
