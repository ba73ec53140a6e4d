"""Commands that label, deduplicate and count order messages by time window."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirflow.cli.arguments import (
    OUTPUT_OPTION,
    STATEFUL_STREAM_OPTIONS,
    STREAM_OPTIONS,
    TABLE_OPTION,
    TOPIC_OPTIONS,
    CommandGroup,
    Options,
    keyed_table,
    optional,
    stream_run_from_args,
    topic_from_args,
)
from weirflow.jobs import windowed as jobs
from weirflow.operators.windows import Windows

group = CommandGroup(
    "windows", "label, deduplicate and count order messages by time window"
)


def _window_size_options(length: str | None) -> Options:
    slide_option = optional(
        "--slide", "time between the starts of windows that overlap"
    )
    return optional("--length", "length of a window", default=length) | slide_option


def _watermark_delay_option(delay: str) -> Options:
    return optional(
        "--delay", "how far the watermark trails the greatest time seen", default=delay
    )


def _window_options(length: str, delay: str) -> Options:
    time_column_option = optional(
        "--time",
        "the clock to use",
        choices=("received_at", "sent_at"),
        default="received_at",
    )
    return (
        time_column_option
        | _window_size_options(length)
        | _watermark_delay_option(delay)
    )


def _windows_from_args(args: Namespace) -> Windows:
    return Windows(args.time, args.length, args.slide, args.delay)


@group.command(
    TOPIC_OPTIONS | _window_size_options("2 minutes") | OUTPUT_OPTION | STREAM_OPTIONS
)
def label(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Assign messages to windows by receive time and write one row per message and window."""
    return jobs.assign_arrival_windows(
        spark,
        topic_from_args(args),
        args.output,
        stream_run_from_args(args),
        args.length,
        args.slide,
    )


@group.command(
    TOPIC_OPTIONS
    | _window_size_options(None)
    | _watermark_delay_option("1 hour")
    | OUTPUT_OPTION
    | STATEFUL_STREAM_OPTIONS
)
def dedup_by_instant(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Deduplicate messages by status and receive time. With a window length, label each with one of its windows."""
    topic = topic_from_args(args)
    runner = stream_run_from_args(args)
    return jobs.deduplicate_statuses_by_receive_time(
        spark, topic, args.output, runner, args.delay, args.length, args.slide
    )


@group.command(
    TOPIC_OPTIONS
    | _window_options("2 minutes", "1 minute")
    | OUTPUT_OPTION
    | STATEFUL_STREAM_OPTIONS
)
def dedup_by_window(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Deduplicate statuses within each window."""
    return jobs.deduplicate_statuses_by_window(
        spark,
        topic_from_args(args),
        _windows_from_args(args),
        args.output,
        stream_run_from_args(args),
    )


@group.command(
    TOPIC_OPTIONS
    | _window_options("1 minute", "1 minute")
    | optional(
        "--mode",
        "write the changed counts, or all",
        choices=("update", "complete"),
        default="update",
    )
    | TABLE_OPTION
    | STATEFUL_STREAM_OPTIONS
)
def keep_counts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain message counts per window in a keyed table."""
    table = keyed_table(spark, args.table, jobs.WINDOW_COUNTS_SPEC)
    return jobs.maintain_window_counts(
        spark,
        topic_from_args(args),
        _windows_from_args(args),
        table,
        stream_run_from_args(args),
        args.mode,
    )


@group.command(
    TOPIC_OPTIONS
    | _window_options("1 minute", "1 minute")
    | OUTPUT_OPTION
    | STATEFUL_STREAM_OPTIONS
)
def append_counts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append each window's final count once the window closes."""
    return jobs.append_closed_window_counts(
        spark,
        topic_from_args(args),
        _windows_from_args(args),
        args.output,
        stream_run_from_args(args),
    )


@group.command(
    TOPIC_OPTIONS
    | _window_options("1 hour", "1 hour")
    | OUTPUT_OPTION
    | STATEFUL_STREAM_OPTIONS
)
def log_counts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append a row for every update to a window's count."""
    return jobs.append_count_updates(
        spark,
        topic_from_args(args),
        _windows_from_args(args),
        args.output,
        stream_run_from_args(args),
    )


@group.command(
    TOPIC_OPTIONS
    | _window_options("10 minutes", "10 minutes")
    | TABLE_OPTION
    | STATEFUL_STREAM_OPTIONS
)
def keep_status_counts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain message counts per status and window in a keyed table."""
    table = keyed_table(spark, args.table, jobs.STATUS_COUNTS_SPEC)
    return jobs.keep_status_counts(
        spark,
        topic_from_args(args),
        _windows_from_args(args),
        table,
        stream_run_from_args(args),
    )


@group.command(
    TOPIC_OPTIONS
    | _window_options("1 hour", "1 hour")
    | TABLE_OPTION
    | STATEFUL_STREAM_OPTIONS
)
def estimate_distinct(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain approximate distinct order and customer counts per window in a keyed table."""
    table = keyed_table(spark, args.table, jobs.DISTINCT_ESTIMATES_SPEC)
    return jobs.maintain_distinct_estimates(
        spark,
        topic_from_args(args),
        _windows_from_args(args),
        table,
        stream_run_from_args(args),
    )
