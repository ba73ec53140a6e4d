"""Batch jobs that reconcile the order topic, its archive and the customer table.

To avoid join skew, messages are reduced to one row per order or customer before any join. Even a customer with a
third of all messages contributes a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.jobs.enrichment import ITEM_WINDOWS
from weirflow.jobs.orders import MESSAGE_ORDERING_COLUMNS, ROUTES, route
from weirflow.operators.dedup import count_duplicates, get_latest_per_key
from weirflow.operators.messages import decode_json


def get_latest_order_states(messages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``order_id`` and the requested ``fields`` from each order's latest message."""
    orders_df = decode_json(messages_df, ["order_id", *fields]).filter(
        F.col("order_id").isNotNull()
    )
    latest_df = get_latest_per_key(
        orders_df.select("order_id", *fields, *MESSAGE_ORDERING_COLUMNS),
        ["order_id"],
        MESSAGE_ORDERING_COLUMNS,
    )
    return latest_df.drop(*MESSAGE_ORDERING_COLUMNS)


def find_unknown_customers(messages_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Return customers missing from ``names_df``, with message count, distinct order count and first receive time."""
    orders_df = decode_json(messages_df, ["order_id", "customer_id"]).filter(
        F.col("customer_id").isNotNull()
    )
    customers_df = orders_df.groupBy("customer_id").agg(
        F.count("*").alias("message_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.min("received_at").alias("first_received_at"),
    )
    return customers_df.join(
        names_df.select(F.col("cid").alias("customer_id")), "customer_id", "left_anti"
    )


def delivery_totals(messages_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Count each known customer's orders by route, using the latest state of each order."""
    states_df = get_latest_order_states(
        messages_df, ["customer_id", "order_status"]
    ).withColumnRenamed("customer_id", "cid")
    totals_df = states_df.groupBy("cid").agg(
        *(F.count_if(route() == name).alias(f"{name}_orders") for name in ROUTES)
    )
    return names_df.select("cid", "full_name").join(totals_df, "cid")


def reconcile_statuses(messages_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Count orders by latest archived status, latest topic status and presence in either or both sources."""
    topic_states_df = get_latest_order_states(messages_df, ["order_status"]).toDF(
        "stream_id", "stream_status"
    )
    history_df = archive_df.filter(F.col("order_id").isNotNull()).select(
        "order_id", "order_status", "msg_offset"
    )
    archived_states_df = get_latest_per_key(
        history_df, ["order_id"], ["msg_offset", "order_status"]
    )
    archived_states_df = archived_states_df.drop("msg_offset").toDF(
        "archived_id", "archived_status"
    )
    presence = (
        F.when(F.col("archived_id").isNull(), "stream_only")
        .when(F.col("stream_id").isNull(), "archive_only")
        .otherwise("both")
    )
    return (
        topic_states_df.join(
            archived_states_df, F.col("stream_id") == F.col("archived_id"), "full"
        )
        .groupBy(presence.alias("presence"), "archived_status", "stream_status")
        .agg(F.count("*").alias("order_count"))
    )


def get_top_order_groups(messages_df: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` (topic, order, window) groups by message count, using the item join's windows."""
    orders_df = decode_json(messages_df, ["order_id"]).filter(
        F.col("order_id").isNotNull()
    )
    counts_df = ITEM_WINDOWS.count(orders_df, by=["topic", "order_id"]).drop(
        "window_end"
    )
    return counts_df.orderBy(
        F.desc("message_count"), "topic", "order_id", "window_start"
    ).limit(limit)


def deduplicate_archive(archive_df: DataFrame, output: str) -> None:
    """Write the distinct archive rows with their ``copy_count``. The output directory must not already exist."""
    count_duplicates(archive_df).write.parquet(output)
