"""Streaming jobs that archive, validate, route and republish messages from the order topic."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirflow.functions.codec import json_text, may_contain_text, row_text, decode_utf8
from weirflow.operators.dedup import deduplicate_stream
from weirflow.operators.messages import decode_json
from weirflow.schemas import ORDER_SCHEMA, ORDER_FIELDS, POSITION_COLUMNS
from weirflow.sources.topics import Topic
from weirflow.stores.keyed import KeyedTable, TableSpec
from weirflow.streaming.runs import StreamRun
from weirflow.streaming.sinks import (
    aggregate_to_keyed_table,
    to_batch_folders,
    to_keyed_table,
    to_catalog_table,
    to_parquet,
)

STATUS_CHANGE_SCHEMA = "order_id string, order_status string, sent_at timestamp"
QUARANTINE_SCHEMA = (
    "msg_partition int, msg_offset bigint, reason string, value_text string"
)

ROUTES = ("delivered", "not_delivered", "unknown")
ENCODINGS = {"json": json_text, "row-text": row_text}

# Sort columns that determine the latest message for an order.
MESSAGE_ORDERING_COLUMNS = ("sent_at", "received_at", *POSITION_COLUMNS)

ROUTE_COUNTS_SPEC = TableSpec("route string, message_count bigint", key=("route",))
ORDER_STATES_SPEC = TableSpec(
    f"{ORDER_SCHEMA}, sent_at timestamp, received_at timestamp, msg_partition int, msg_offset bigint",
    key=("order_id",),
    newest_by=MESSAGE_ORDERING_COLUMNS,
)


def read_order_stream(
    spark: SparkSession, topic: Topic, fields: Sequence[str] = ORDER_FIELDS
) -> DataFrame:
    """Stream the topic from its earliest offsets and decode the given order ``fields``."""
    return decode_json(topic.read_stream(spark), fields)


def archive_orders(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    status: str | None = None,
) -> StreamingQuery:
    """Append decoded messages and their offsets to a Parquet directory, optionally filtered by ``status``."""
    orders_df = read_order_stream(spark, topic)
    if status is not None:
        # Spark filters on the raw value before decoding, so most messages with other statuses are never parsed.
        orders_df = orders_df.filter(
            may_contain_text(F.col("msg_value"), status)
            & (F.col("order_status") == status)
        )
    return to_parquet(orders_df.select(*ORDER_FIELDS, "msg_offset"), output, run)


def append_to_live_table(
    spark: SparkSession, topic: Topic, table_name: str, output: str, run: StreamRun
) -> StreamingQuery:
    """Append decoded messages to a catalog table. The table is file-backed, so memory does not limit its size."""
    return to_catalog_table(
        read_order_stream(spark, topic).select(*ORDER_FIELDS, "msg_offset"),
        table_name,
        output,
        run,
    )


def query_live_table(
    spark: SparkSession, table_name: str, status: str = "delivered"
) -> DataFrame:
    """Return the live table's current rows for ``status``, with the query timestamp as ``ts_column``."""
    spark.catalog.refreshTable(table_name)
    return spark.sql(
        "SELECT *, current_timestamp() AS ts_column FROM IDENTIFIER(:name) WHERE order_status = :status",
        {"name": table_name, "status": status},
    )


def republish_orders(
    spark: SparkSession, source: Topic, target: Topic, encoding: str, run: StreamRun
) -> StreamingQuery:
    """Publish each message's order fields and source offset with a null key, using one of the ``ENCODINGS``."""
    value = ENCODINGS[encoding](
        [*map(F.col, ORDER_FIELDS), F.col("msg_offset").alias("offset")]
    )
    messages_df = read_order_stream(spark, source).select(
        *POSITION_COLUMNS, F.lit(None).alias("msg_key"), value.alias("msg_value")
    )
    return target.publish_stream(messages_df, run)


def route() -> Column:
    """Map the order status to one of the ``ROUTES``. A null status cannot be compared, so it maps to 'unknown'."""
    status = F.col("order_status")
    return (
        F.when(status == "delivered", "delivered")
        .when(status.isNull(), "unknown")
        .otherwise("not_delivered")
    )


def route_statuses(
    spark: SparkSession, topic: Topic, output: str, run: StreamRun
) -> StreamingQuery:
    """Append each message's order ID and status to ``output/route=<route>``."""
    fields = ("order_id", "order_status")
    return _write_by_route(
        read_order_stream(spark, topic, fields).select(*fields), output, run
    )


def route_stamped_orders(
    spark: SparkSession, topic: Topic, output: str, run: StreamRun
) -> StreamingQuery:
    """Append each order to ``output/route=<route>``, with a random whole number (0-100) and the batch timestamp."""
    extra_columns = F.rint(F.rand() * 100).alias(
        "random_digit_column"
    ), F.current_timestamp().alias("ts_column")
    return _write_by_route(
        read_order_stream(spark, topic).select(
            *ORDER_FIELDS, "msg_offset", *extra_columns
        ),
        output,
        run,
    )


def _write_by_route(
    orders_df: DataFrame, output: str, run: StreamRun
) -> StreamingQuery:
    """Write all route partitions atomically in one pass, and report row counts per route in the query progress."""
    metrics = (F.count_if(F.col("route") == name).alias(name) for name in ROUTES)
    return to_parquet(
        orders_df.withColumn("route", route()).observe("routes", *metrics),
        output,
        run,
        ["route"],
    )


def count_routes(
    spark: SparkSession, topic: Topic, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Maintain message counts per route in a ``ROUTE_COUNTS_SPEC`` table."""
    grouped_by_route = read_order_stream(spark, topic, ["order_status"]).groupBy(
        route().alias("route")
    )
    # Each task emits at most three partial counts, so one state partition is enough to merge them.
    counts_df = grouped_by_route.agg(F.count("*").alias("message_count"))
    return aggregate_to_keyed_table(counts_df, table, replace(run, state_partitions=1))


def validate_orders(
    spark: SparkSession, topic: Topic, output: str, run: StreamRun
) -> StreamingQuery:
    """Write decoded orders to ``output/outcome=accepted`` and raw invalid messages to ``output/outcome=quarantine``.

    The quarantine ``reason`` is 'null_value', 'corrupt' or 'no_order_id'. Both partitions are committed atomically,
    so they always add up to the input. Read them through ``output``, whose commit log excludes files from failed
    attempts.
    """
    reason = (
        F.when(F.col("msg_value").isNull(), "null_value")
        .when(~F.col("is_readable"), "corrupt")
        .when(F.col("order_id").isNull(), "no_order_id")
    )
    is_invalid = F.col("reason").isNotNull()
    validated_df = (
        read_order_stream(spark, topic)
        .withColumn("reason", reason)
        .select(
            F.when(is_invalid, "quarantine").otherwise("accepted").alias("outcome"),
            *POSITION_COLUMNS,
            *ORDER_FIELDS,
            "reason",
            F.when(is_invalid, decode_utf8(F.col("msg_value"))).alias("value_text"),
        )
    )
    return to_parquet(validated_df, output, run, ["outcome"])


def drop_resent_changes(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    horizon: str | None = None,
) -> StreamingQuery:
    """Deduplicate status changes by order ID, status and send time, and append them to a Parquet table.

    Duplicates can arrive arbitrarily late, so state is unbounded by default; run the job with ``state_on_disk``.
    A ``horizon`` such as '7 days' sets a watermark: older changes are evicted from state, and dropped on arrival.
    """
    dedup_key = ["order_id", "order_status", "sent_at"]
    changes_df = (
        read_order_stream(spark, topic, dedup_key[:2])
        .filter(F.col("order_id").isNotNull())
        .select(*dedup_key)
    )
    if horizon:
        changes_df = changes_df.withWatermark("sent_at", horizon)
    return to_batch_folders(
        deduplicate_stream(changes_df, dedup_key, unbounded=not horizon),
        output,
        run,
        mode="update",
    )


def keep_order_states(
    spark: SparkSession, topic: Topic, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert each order's latest message into an ``ORDER_STATES_SPEC`` table; late data never overwrites newer rows."""
    return to_keyed_table(
        read_order_stream(spark, topic).select(
            *ORDER_FIELDS, *MESSAGE_ORDERING_COLUMNS
        ),
        table,
        run,
    )
