"""Commands that publish to, read and inspect a topic."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from weirflow.cli.arguments import (
    REPORT_OPTIONS,
    TOPIC_OPTIONS,
    CommandGroup,
    read_topic_messages,
    optional,
    required,
    topic_from_args,
)
from weirflow.operators.lateness import (
    DEFAULT_DELAY_MINUTES,
    compute_lag_quantiles,
    count_late_messages,
    find_late_messages,
)
from weirflow.operators.messages import to_messages, with_decoded_text
from weirflow.operators.offsets import (
    find_offset_gaps,
    get_partition_offsets,
    simulate_retention,
    get_topic_sizes,
)
from weirflow.schemas import POSITION_COLUMNS

group = CommandGroup("topics", "fill, read and inspect a message topic")


@group.command(required("--input", "text files") | TOPIC_OPTIONS)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish each line of the input text files as a message without a key."""
    topic_from_args(args).publish(to_messages(spark.read.text(args.input), "value"))


@group.command(TOPIC_OPTIONS | REPORT_OPTIONS)
def dump(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a topic from the earliest offsets, decoding keys and values as text."""
    return with_decoded_text(read_topic_messages(spark, args)).select(
        "topic", *POSITION_COLUMNS, "sent_at", "key_text", "value_text"
    )


@group.command(TOPIC_OPTIONS | REPORT_OPTIONS)
def offsets(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the earliest offset and the next offset of each partition."""
    return get_partition_offsets(read_topic_messages(spark, args))


@group.command(TOPIC_OPTIONS | REPORT_OPTIONS)
def size(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the topic size implied by the latest offsets with the actual message count."""
    return get_topic_sizes(read_topic_messages(spark, args))


@group.command(TOPIC_OPTIONS | REPORT_OPTIONS)
def gaps(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the missing offset ranges within each partition."""
    return find_offset_gaps(read_topic_messages(spark, args))


@group.command(
    TOPIC_OPTIONS
    | optional(
        "--percent", "percent points", type=int, nargs="+", default=[50, 90, 95, 99]
    )
    | REPORT_OPTIONS
)
def lag(spark: SparkSession, args: Namespace) -> DataFrame:
    """Estimate quantiles of send-to-receive latency."""
    return compute_lag_quantiles(read_topic_messages(spark, args), args.percent)


@group.command(
    TOPIC_OPTIONS
    | optional(
        "--delay-minutes", "how far the watermark trails", type=float, default=60
    )
    | REPORT_OPTIONS
)
def late(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the messages that would be late under the given watermark delay."""
    timestamps_df = read_topic_messages(spark, args).select(
        *POSITION_COLUMNS, "sent_at", "received_at"
    )
    return find_late_messages(timestamps_df, timedelta(minutes=args.delay_minutes))


@group.command(
    TOPIC_OPTIONS
    | optional(
        "--minutes", "the delays", type=int, nargs="+", default=DEFAULT_DELAY_MINUTES
    )
    | REPORT_OPTIONS
)
def delays(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count late messages for each candidate watermark delay."""
    return count_late_messages(read_topic_messages(spark, args), args.minutes)


@group.command(
    TOPIC_OPTIONS
    | required("--hours", "the retention time to try", type=float)
    | REPORT_OPTIONS
)
def retention(spark: SparkSession, args: Namespace) -> DataFrame:
    """Simulate a retention period, showing what each partition would retain and expire. Nothing is deleted."""
    return simulate_retention(
        read_topic_messages(spark, args), timedelta(hours=args.hours)
    )
