"""Plans that join the order topic with the customer names, the archive and the item topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirflow.jobs import enrichment as jobs
from weirflow.jobs.windowed import ARRIVAL_SCHEMA, WINDOW_SCHEMA
from weirflow.plans import sql_parts as sql
from weirflow.plans.workspace import ITEM_TOPIC, ORDER_TOPIC, OrderReplay
from weirflow.schemas import POSITION_COLUMNS
from weirflow.streaming.control import monitor_queries


def orders_with_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order message from a known customer with that customer's name."""
    replay = OrderReplay(spark, data_dir)
    monitor_queries(
        jobs.enrich_orders_with_names(
            spark,
            replay.topic(),
            lambda: replay.table("customer_names"),
            replay.path("named"),
            replay.run(),
        )
    )
    return replay.read("named", jobs.ENRICHED_ORDER_SCHEMA)


ENRICHED_ORDERS_SQL = f"""
    SELECT order_id AS oid, cid, full_name FROM {sql.decode_orders()} JOIN customer_names ON customer_id = cid"""


def customer_by_order_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each order's customer into a keyed table. The job is stopped partway and restarted."""
    replay = OrderReplay(spark, data_dir)
    customers = replay.table("customer_names")
    table = replay.keyed_table("customer_by_order", jobs.CUSTOMER_BY_ORDER_SPEC)
    replay.play_with_restart(
        lambda topic, run: jobs.keep_customer_by_order(
            spark, topic, lambda: customers, table, run
        ),
        [*POSITION_COLUMNS, "msg_value"],
        replay.receive_order(),
    )
    return table.read().select("oid", "cid", "full_name")


CUSTOMER_BY_ORDER_SQL = f"""
    {ENRICHED_ORDERS_SQL} WHERE oid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY oid ORDER BY received_at DESC, msg_partition DESC, msg_offset DESC) = 1"""


def orders_join_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all archived statuses for each incoming order."""
    replay = OrderReplay(spark, data_dir)
    monitor_queries(
        jobs.join_archive(
            spark,
            replay.topic(),
            replay.table("order_archive"),
            replay.path("matches"),
            replay.run(),
        )
    )
    return replay.read("matches", ARRIVAL_SCHEMA)


ARCHIVED_STATUSES_SQL = f"""
    SELECT order_id, order_archive.order_status, received_at AS order_receive_time
    FROM {sql.decode_orders()} JOIN order_archive USING (order_id)"""


def orders_join_item_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the order and item streams on order ID and ten-minute tumbling window."""
    return _join_items(spark, data_dir, "inner").drop("has_item")


def orders_left_join_item_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the order and item streams, emitting unmatched order messages once their ten-minute window closes."""
    return _join_items(spark, data_dir, "left")


_JOIN_INPUT_CTES = f"""
    WITH placed AS {sql.windowed(sql.decode_orders(), "received_at", 600)},
    items AS (
        SELECT * FROM {sql.windowed(sql.decode_orders("order_item_messages"), "received_at", 600)}
        WHERE order_id IS NOT NULL)"""
ITEM_MATCHES_SQL = f"""{_JOIN_INPUT_CTES}
    SELECT order_id, window_start, window_end FROM placed JOIN items USING (order_id, window_start, window_end)"""
ITEM_MATCHES_AND_MISSES_SQL = f"""{_JOIN_INPUT_CTES}
    SELECT placed.order_id, window_start, window_end, items.order_id IS NOT NULL AS has_item
    FROM placed LEFT JOIN items USING (order_id, window_start, window_end)
    WHERE has_item OR (window_end + INTERVAL 10 MINUTES <= (SELECT max(received_at) FROM placed)
                       AND window_end + INTERVAL 10 MINUTES <= (SELECT max(received_at) FROM items))"""


def _join_items(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    """Replay both topics through the join in sync, split into batches at the same receive times."""
    replay = OrderReplay(spark, data_dir)
    replay.play(
        lambda orders, items, run: jobs.join_items(
            spark, orders, items, replay.path("matches"), run, how
        ),
        ["msg_value"],
        [ORDER_TOPIC, ITEM_TOPIC],
        idle_batches=how == "left",
    )
    return replay.read("matches", f"order_id string, {WINDOW_SCHEMA}, has_item boolean")
