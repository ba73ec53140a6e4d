"""Streaming jobs that join the order topic with lookup tables and with the item topic.

The lookup tables can grow large, and a single wholesale customer or repeatedly resent order can heavily skew the
join keys. The joins in ``operators.joins`` handle both cases.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirflow.jobs.orders import read_order_stream
from weirflow.operators.joins import WindowJoin, hot_keys, join_table
from weirflow.operators.windows import Windows
from weirflow.schemas import CUSTOMER_SCHEMA, POSITION_COLUMNS
from weirflow.session import fits_broadcast
from weirflow.sources.topics import Topic
from weirflow.stores.keyed import KeyedTable, TableSpec
from weirflow.streaming.runs import StreamRun
from weirflow.streaming.sinks import to_batch_folders, to_keyed_table

# Returns the current customer names. Called for every micro-batch to pick up new customers.
NameReader = Callable[[], DataFrame]

ENRICHED_ORDER_SCHEMA = "oid string, cid string, full_name string"
CUSTOMER_NAMES_SPEC = TableSpec(CUSTOMER_SCHEMA, key=("cid",))
CUSTOMER_BY_ORDER_SPEC = TableSpec(
    f"{ENRICHED_ORDER_SCHEMA}, received_at timestamp, msg_partition int, msg_offset bigint",
    key=("oid",),
    newest_by=("received_at", *POSITION_COLUMNS),
)
# Last-write-wins variant without ordering columns: a later micro-batch overwrites a row even if its message is older.
PLAIN_CUSTOMER_BY_ORDER_SPEC = TableSpec(ENRICHED_ORDER_SCHEMA, key=("oid",))
ITEM_WINDOWS = Windows("received_at", "10 minutes", delay="10 minutes")


def enrich_orders_with_names(
    spark: SparkSession,
    topic: Topic,
    read_names: NameReader,
    output: str,
    run: StreamRun,
) -> StreamingQuery:
    """Append the order ID, customer ID and name to a Parquet table for each message from a known customer."""
    orders_df = _read_order_customers(spark, topic, *POSITION_COLUMNS)
    return to_batch_folders(
        orders_df,
        output,
        run,
        per_batch=lambda batch_df: _join_customer_names(batch_df, read_names).drop(
            *POSITION_COLUMNS
        ),
    )


def keep_customer_by_order(
    spark: SparkSession,
    topic: Topic,
    read_names: NameReader,
    table: KeyedTable,
    run: StreamRun,
) -> StreamingQuery:
    """Upsert each order's latest known customer into a ``CUSTOMER_BY_ORDER_SPEC`` table or its plain variant."""
    ordering_columns = CUSTOMER_BY_ORDER_SPEC.newest_by
    orders_df = _read_order_customers(spark, topic, *ordering_columns)
    return to_keyed_table(
        orders_df,
        table,
        run,
        per_batch=lambda batch_df: _join_customer_names(batch_df, read_names),
        last_by=ordering_columns,
    )


def join_archive(
    spark: SparkSession, topic: Topic, archive: DataFrame, output: str, run: StreamRun
) -> StreamingQuery:
    """Join each message to all archived statuses of its order and append them with the message's receive time."""
    orders_df = read_order_stream(spark, topic, ["order_id"])
    arrivals_df = orders_df.select(
        "order_id", F.col("received_at").alias("order_receive_time"), *POSITION_COLUMNS
    )
    statuses_df = archive.select("order_id", "order_status")
    hot_order_ids = (
        () if fits_broadcast(statuses_df) else hot_keys(statuses_df, "order_id")
    )

    def join_archived_statuses(batch_df: DataFrame) -> DataFrame:
        return join_table(
            batch_df,
            statuses_df,
            "order_id",
            POSITION_COLUMNS,
            hot_in_table=hot_order_ids,
            cache=True,
        ).drop(*POSITION_COLUMNS)

    return to_batch_folders(arrivals_df, output, run, per_batch=join_archived_statuses)


def join_items(
    spark: SparkSession,
    orders: Topic,
    items: Topic,
    output: str,
    run: StreamRun,
    how: str = "inner",
) -> StreamingQuery:
    """Join order and item messages on order ID and ten-minute window, appending one row per matching pair.

    With ``how="left"``, an order message whose window closes without a match is emitted with ``has_item`` set to false.
    """
    orders_df, items_df = (
        read_order_stream(spark, topic, ["order_id"]) for topic in (orders, items)
    )
    window_join = WindowJoin("order_id", ITEM_WINDOWS, how)
    match_counts_df = window_join.match(orders_df, items_df).withColumnRenamed(
        "has_partner", "has_item"
    )
    return to_batch_folders(
        match_counts_df, output, run.fixing(how=how), per_batch=window_join.expand
    )


def _read_order_customers(spark: SparkSession, topic: Topic, *keep: str) -> DataFrame:
    orders_df = read_order_stream(spark, topic, ["order_id", "customer_id"])
    return orders_df.select(
        F.col("order_id").alias("oid"), F.col("customer_id").alias("cid"), *keep
    )


def _join_customer_names(batch_df: DataFrame, read_names: NameReader) -> DataFrame:
    return join_table(
        batch_df,
        read_names().select("cid", "full_name"),
        "cid",
        POSITION_COLUMNS,
        cache=True,
    )
