"""Streaming jobs that label, deduplicate and count order messages by time window."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirflow.functions.times import to_utc_date
from weirflow.jobs.orders import read_order_stream
from weirflow.operators.dedup import deduplicate_stream
from weirflow.operators.windows import Windows, flatten_window
from weirflow.sources.topics import Topic
from weirflow.stores.keyed import KeyedTable, TableSpec
from weirflow.streaming.runs import StreamRun
from weirflow.streaming.sinks import (
    aggregate_to_keyed_table,
    to_batch_folders,
    to_parquet,
)

WINDOW_SCHEMA = "window_start timestamp, window_end timestamp"
ARRIVAL_SCHEMA = "order_id string, order_status string, order_receive_time timestamp"

WINDOW_COUNTS_SPEC = TableSpec(
    f"{WINDOW_SCHEMA}, message_count bigint", key=("window_start",)
)
STATUS_COUNTS_SPEC = TableSpec(
    f"order_status string, {WINDOW_COUNTS_SPEC.schema}",
    key=("window_start", "order_status"),
    nullable_key=("order_status",),
)
DISTINCT_ESTIMATES_SPEC = TableSpec(
    f"{WINDOW_COUNTS_SPEC.schema}, approx_orders bigint, approx_customers bigint",
    key=("window_start",),
)

# A HyperLogLog sketch with 2**14 registers uses at most 16 KB and has a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def assign_arrival_windows(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    length: str,
    slide: str | None = None,
) -> StreamingQuery:
    """Append each message's order ID, status and receive time, with one row per window it falls in."""
    return to_parquet(
        Windows("order_receive_time", length, slide).label(
            _read_arrivals(spark, topic)
        ),
        output,
        run,
    )


def deduplicate_statuses_by_receive_time(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    delay: str = "1 hour",
    length: str | None = None,
    slide: str | None = None,
) -> StreamingQuery:
    """Append one message per status and receive time. If ``length`` is set, label it with one of its windows."""
    arrivals_df = _read_arrivals(spark, topic)
    if length:
        arrivals_df = Windows("order_receive_time", length, slide).label(arrivals_df)
    watermarked_df = arrivals_df.withWatermark("order_receive_time", delay)
    deduplicated_df = deduplicate_stream(
        watermarked_df, ["order_status", "order_receive_time"]
    )
    return to_batch_folders(deduplicated_df, output, run, mode="update")


def deduplicate_statuses_by_window(
    spark: SparkSession, topic: Topic, windows: Windows, output: str, run: StreamRun
) -> StreamingQuery:
    """Append the first occurrence of each status per window, without waiting for the window to close."""
    statuses_df = windows.assign(
        read_order_stream(spark, topic, ["order_status"]), "order_status"
    )
    deduplicated_df = deduplicate_stream(statuses_df, ["order_status", "window"])
    return to_batch_folders(
        flatten_window(deduplicated_df),
        output,
        _pin_window_config(run, windows),
        mode="update",
    )


def maintain_window_counts(
    spark: SparkSession,
    topic: Topic,
    windows: Windows,
    table: KeyedTable,
    run: StreamRun,
    mode: str = "update",
) -> StreamingQuery:
    """Maintain message counts per window, including open windows, in a ``WINDOW_COUNTS_SPEC`` table.

    ``update`` mode writes only changed windows and evicts closed ones from state. ``complete`` mode writes all windows
    on every trigger, so it never evicts state or drops late messages.
    """
    return aggregate_to_keyed_table(
        windows.count(topic.read_stream(spark)),
        table,
        _pin_window_config(run, windows),
        mode,
    )


def append_closed_window_counts(
    spark: SparkSession, topic: Topic, windows: Windows, output: str, run: StreamRun
) -> StreamingQuery:
    """Append each window's final count once the watermark passes its end. Messages arriving after that are dropped."""
    return to_parquet(
        windows.count(topic.read_stream(spark)),
        output,
        _pin_window_config(run, windows),
    )


def append_count_updates(
    spark: SparkSession, topic: Topic, windows: Windows, output: str, run: StreamRun
) -> StreamingQuery:
    """Append a window's running count whenever it changes, with the latest UTC receive date of its messages."""
    messages_df = topic.read_stream(spark).withColumn(
        "received_day", to_utc_date("received_at")
    )
    updates_df = windows.count(
        messages_df, also=[F.max("received_day").alias("received_day")]
    )
    return to_batch_folders(
        updates_df, output, _pin_window_config(run, windows), mode="update"
    )


def keep_status_counts(
    spark: SparkSession,
    topic: Topic,
    windows: Windows,
    table: KeyedTable,
    run: StreamRun,
    after_write: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Maintain message counts per window and status (including null) in a ``STATUS_COUNTS_SPEC`` table."""
    counts_df = windows.count(
        read_order_stream(spark, topic, ["order_status"]), by=["order_status"]
    )
    return aggregate_to_keyed_table(
        counts_df, table, _pin_window_config(run, windows), after_write=after_write
    )


def maintain_distinct_estimates(
    spark: SparkSession,
    topic: Topic,
    windows: Windows,
    table: KeyedTable,
    run: StreamRun,
) -> StreamingQuery:
    """Maintain approximate distinct order and customer counts per window in a ``DISTINCT_ESTIMATES_SPEC`` table."""
    estimates = [
        _estimate_distinct_count("order_id").alias("approx_orders"),
        _estimate_distinct_count("customer_id").alias("approx_customers"),
    ]
    counts_df = windows.count(
        read_order_stream(spark, topic, ["order_id", "customer_id"]), also=estimates
    )
    return aggregate_to_keyed_table(counts_df, table, _pin_window_config(run, windows))


def _pin_window_config(run: StreamRun, windows: Windows) -> StreamRun:
    """Pin the window definition so a restart cannot mix incompatible windows in state. Only the delay may change."""
    return run.fixing(
        time_column=windows.time_column, length=windows.length, slide=windows.slide
    )


def _read_arrivals(spark: SparkSession, topic: Topic) -> DataFrame:
    orders_df = read_order_stream(spark, topic, ["order_id", "order_status"])
    return orders_df.select(
        "order_id", "order_status", F.col("received_at").alias("order_receive_time")
    )


def _estimate_distinct_count(column: str) -> Column:
    # Hash the values first: the HLL sketch ignores empty strings, which are valid IDs here.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _HLL_PRECISION_BITS))
