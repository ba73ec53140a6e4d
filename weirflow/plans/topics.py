"""Plans that consume, publish to and inspect topics."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from weirflow.jobs.audits import get_top_order_groups
from weirflow.jobs.orders import read_order_stream
from weirflow.jobs.windowed import append_closed_window_counts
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
from weirflow.operators.windows import Windows
from weirflow.plans import sql_parts as sql
from weirflow.plans.workspace import ITEM_TOPIC, ORDER_TOPIC, OrderReplay, Workspace
from weirflow.schemas import POSITION_COLUMNS
from weirflow.sources.replay import create_rate_limited_topic
from weirflow.sources.tables import read_table
from weirflow.sources.topics import FolderTopic
from weirflow.storage import temporary_folder
from weirflow.streaming.control import monitor_queries, stop_streams
from weirflow.streaming.progress import recording_progress
from weirflow.streaming.sinks import to_batch_folders

_BOTH_TOPICS = (
    "(SELECT * FROM order_messages UNION ALL SELECT * FROM order_item_messages)"
)


def _both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDER_TOPIC).unionByName(
        read_table(spark, data_dir, ITEM_TOPIC)
    )


def _quarter_message_count(work: OrderReplay) -> int:
    return max(1, math.ceil(work.message_count / 4))


def topic_dump_from_beginning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message in the order topic with its key and value decoded as text."""
    messages = with_decoded_text(read_table(spark, data_dir, ORDER_TOPIC))
    return messages.select(
        "topic", *POSITION_COLUMNS, "sent_at", "key_text", "value_text"
    )


TOPIC_DUMP_SQL = f"""
    SELECT topic, msg_partition, msg_offset, sent_at, decode(msg_key) AS key_text, decode(msg_value) AS value_text
    FROM {sql.messages()}"""


def topic_publish_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every line of the pair files to a new topic with three partitions, and read it from the beginning."""
    work = Workspace(spark, data_dir)
    topic = FolderTopic(work.path("lines"), partitions=3)
    topic.publish(to_messages(work.table("pair_lines"), "line_text"))
    return with_decoded_text(topic.read(spark)).select(
        *POSITION_COLUMNS, "key_text", "value_text"
    )


def topic_partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest offset and log end offset for each partition of the order and item topics."""
    return get_partition_offsets(_both_topics(spark, data_dir)).drop("message_count")


PARTITION_OFFSETS_SQL = f"""
    SELECT topic, msg_partition, min(msg_offset) AS earliest_offset, max(msg_offset) + 1 AS latest_offset
    FROM {_BOTH_TOPICS} GROUP BY topic, msg_partition"""


def topic_message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of each topic's latest offsets alongside its actual message count."""
    return get_topic_sizes(_both_topics(spark, data_dir))


TOPIC_SIZES_SQL = f"""
    SELECT topic, count(*) AS partition_count, sum(latest_offset)::bigint AS latest_offset_sum,
           sum(earliest_offset)::bigint AS expired_count,
           (SELECT count(*) FROM {_BOTH_TOPICS} AS held WHERE held.topic = offsets.topic) AS message_count
    FROM ({PARTITION_OFFSETS_SQL}) AS offsets GROUP BY topic"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges within each partition of the order topic."""
    return find_offset_gaps(read_table(spark, data_dir, ORDER_TOPIC))


OFFSET_GAPS_SQL = """
    SELECT msg_partition, lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) + 1 AS first_missing,
           msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count
    FROM order_messages QUALIFY missing_count > 0"""


def topic_retention_preview(
    spark: SparkSession, data_dir: str, retention: timedelta = timedelta(days=1)
) -> DataFrame:
    """Simulate a retention period (one day by default) on each partition of the order and item topics."""
    return simulate_retention(_both_topics(spark, data_dir), retention)


RETENTION_EFFECT_SQL = f"""
    WITH judged AS (
        SELECT *, max(epoch_us(sent_at)) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset)
                  < max(epoch_us(received_at)) OVER () - epoch_us(INTERVAL 24 HOURS) AS goes
        FROM {_BOTH_TOPICS})
    SELECT topic, msg_partition, coalesce(min(msg_offset) FILTER (NOT goes), max(msg_offset) + 1) AS earliest_offset,
           count(*) FILTER (NOT goes) AS kept_count, count(*) FILTER (goes) AS expired_count,
           coalesce(sum(octet_length(msg_value)) FILTER (goes), 0)::bigint AS expired_value_bytes
    FROM judged GROUP BY topic, msg_partition"""


def topic_busiest_orders(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the orders with the most messages in either topic within a single window of the item join."""
    return get_top_order_groups(_both_topics(spark, data_dir), count)


BUSIEST_ORDERS_SQL = f"""
    SELECT topic, order_id, window_start, count(*) AS message_count
    FROM {sql.windowed(sql.decode_orders(_BOTH_TOPICS), "received_at", 600)} WHERE order_id IS NOT NULL
    GROUP BY ALL ORDER BY message_count DESC, topic, order_id, window_start LIMIT 20"""


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order messages that arrive late under a one-hour event-time watermark delay."""
    message_timestamps = read_table(spark, data_dir, ORDER_TOPIC).select(
        *POSITION_COLUMNS, "sent_at", "received_at"
    )
    return find_late_messages(message_timestamps, timedelta(hours=1))


_MAX_SEEN_SENT_AT = "max(sent_at) OVER (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
LATE_MESSAGES_SQL = f"""
    SELECT msg_partition, msg_offset, sent_at, received_at, {_MAX_SEEN_SENT_AT} - INTERVAL 1 HOUR AS watermark_at
    FROM {sql.messages()} QUALIFY sent_at < watermark_at"""


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order messages that would be late under each of the default watermark delays."""
    return count_late_messages(
        read_table(spark, data_dir, ORDER_TOPIC), DEFAULT_DELAY_MINUTES
    )


LATE_COUNTS_SQL = f"""
    WITH seen AS (SELECT sent_at, {_MAX_SEEN_SENT_AT} AS newest FROM {sql.messages()})
    SELECT delay_minutes, (SELECT count(*) FROM seen) AS message_count,
           (SELECT count(*) FROM seen WHERE sent_at < newest - to_minutes(delay_minutes)) AS late_count
    FROM (SELECT unnest({list(DEFAULT_DELAY_MINUTES)}) AS delay_minutes)"""


def message_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90, p95 and p99 message lag for each topic."""
    return compute_lag_quantiles(_both_topics(spark, data_dir), (50, 90, 95, 99))


def orders_rate_limited_read(
    spark: SparkSession, data_dir: str, messages_per_trigger: int | None = None
) -> DataFrame:
    """Consume the backlog in offset order, by default 25% per trigger, and return each message's micro-batch ID."""
    replay = OrderReplay(spark, data_dir)
    backlog = replay.messages().select(*POSITION_COLUMNS, "msg_value")
    with temporary_folder(spark, "replay") as replay_dir:
        topic = create_rate_limited_topic(
            backlog,
            POSITION_COLUMNS,
            replay_dir,
            messages_per_trigger or _quarter_message_count(replay),
            replay.tasks,
        )
        orders = read_order_stream(spark, topic, ["order_id"]).select(
            *POSITION_COLUMNS, "order_id"
        )
        monitor_queries(to_batch_folders(orders, replay.path("orders"), replay.run()))
    return replay.read(
        "orders",
        "msg_partition int, msg_offset bigint, order_id string, batch_id bigint",
    )


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per event-time minute, 25% of the topic per trigger, and report the active query's progress."""
    replay = OrderReplay(spark, data_dir)
    message_timestamps = replay.messages().select(
        "received_at", *POSITION_COLUMNS, "sent_at"
    )
    minute_windows = Windows("sent_at", "1 minute", delay="1 hour")
    with temporary_folder(spark, "replay") as replay_dir, recording_progress(
        spark, replay.path("progress")
    ) as progress:
        topic = create_rate_limited_topic(
            message_timestamps,
            ["received_at", *POSITION_COLUMNS],
            replay_dir,
            _quarter_message_count(replay),
            replay.tasks,
        )
        query = append_closed_window_counts(
            spark,
            topic,
            minute_windows,
            replay.path("counts"),
            replay.stateful_run(trigger_seconds=0),
        )
        try:
            query.processAllAvailable()
            return progress.report(query)
        finally:
            stop_streams([query])
