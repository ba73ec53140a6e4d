"""Plans that archive, validate, route and republish messages from the order topic."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.jobs import orders as jobs
from weirflow.jobs.enrichment import CUSTOMER_BY_ORDER_SPEC
from weirflow.jobs.fan_out import FanOut
from weirflow.operators.messages import with_decoded_text
from weirflow.plans import sql_parts as sql
from weirflow.plans.workspace import OrderReplay
from weirflow.schemas import ARCHIVED_ORDER_SCHEMA, ORDER_FIELDS, POSITION_COLUMNS
from weirflow.sources.topics import FolderTopic
from weirflow.streaming.control import (
    get_active_stream_statuses,
    drain_queries,
    monitor_queries,
)

log = logging.getLogger(__name__)

_ORDERS = sql.decode_orders()


def orders_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every decoded message to Parquet, stopping and restarting the job mid-stream."""
    replay = OrderReplay(spark, data_dir)
    replay.play_with_restart(
        lambda topic, run: jobs.archive_orders(
            spark, topic, replay.path("archive"), run
        ),
        ["msg_offset", "msg_value"],
        replay.any_order(),
    )
    return replay.read("archive", ARCHIVED_ORDER_SCHEMA)


ARCHIVED_ORDERS_SQL = f"SELECT {sql.ORDER_COLUMNS}, msg_offset FROM {_ORDERS}"


def orders_live_table_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every order into a catalog table, then query it with SQL for delivered orders."""
    replay = OrderReplay(spark, data_dir)
    table_name = f"live_orders_{uuid.uuid4().hex}"
    try:
        monitor_queries(
            jobs.append_to_live_table(
                spark,
                replay.topic(),
                table_name,
                replay.path("live_orders"),
                replay.run(),
            )
        )
        return jobs.query_live_table(spark, table_name)
    finally:
        # Remove the scratch table from the catalog. Its data files remain, so the result is still readable.
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": table_name})


def orders_republish_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish every order as compact JSON with its source offset, and read the target topic."""
    return _republish_orders(spark, data_dir, "json")


_JSON_MEMBERS = ", ".join(
    f"""if({name} IS NULL, NULL, '"{name}":' || to_json({name}))"""
    for name in ORDER_FIELDS
)
ORDERS_AS_JSON_SQL = f"""
    SELECT NULL::varchar AS key_text,
           '{{' || concat_ws(',', {_JSON_MEMBERS}, '"offset":' || msg_offset) || '}}' AS value_text
    FROM {_ORDERS}"""


def orders_republish_row_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish every order as comma-separated values in braces, and read the target topic."""
    return _republish_orders(spark, data_dir, "row-text")


_TEXT_FIELDS = ", ".join(f"coalesce({name}, 'null')" for name in ORDER_FIELDS)
ORDERS_AS_ROW_TEXT_SQL = f"""
    SELECT NULL::varchar AS key_text, '{{' || concat_ws(', ', {_TEXT_FIELDS}, msg_offset) || '}}' AS value_text
    FROM {_ORDERS}"""


def _republish_orders(spark: SparkSession, data_dir: str, encoding: str) -> DataFrame:
    replay = OrderReplay(spark, data_dir)
    target_topic = FolderTopic(replay.path("republished_orders"))
    monitor_queries(
        jobs.republish_orders(
            spark, replay.topic(), target_topic, encoding, replay.run()
        )
    )
    return with_decoded_text(target_topic.read(spark)).select("key_text", "value_text")


def orders_route_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each message's order ID and status to its route's folder: delivered, not delivered or unknown."""
    replay = OrderReplay(spark, data_dir)
    monitor_queries(
        jobs.route_statuses(spark, replay.topic(), replay.path("routes"), replay.run())
    )
    return replay.read("routes", "route string, order_id string, order_status string")


ROUTED_STATUSES_SQL = (
    f"SELECT {sql.ROUTE} AS route, order_id, order_status FROM {_ORDERS}"
)


def orders_route_to_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route orders to folders with a random digit and timestamp added, logging counts per route and micro-batch."""
    replay = OrderReplay(spark, data_dir)
    monitor_queries(
        jobs.route_stamped_orders(
            spark, replay.topic(), replay.path("routes"), replay.run()
        )
    )
    return replay.read(
        "routes",
        f"route string, {ARCHIVED_ORDER_SCHEMA}, random_digit_column double, ts_column timestamp",
    )


# Excludes the nondeterministic random digit and timestamp columns.
ROUTED_ORDERS_SQL = (
    f"SELECT {sql.ROUTE} AS route, {sql.ORDER_COLUMNS}, msg_offset FROM {_ORDERS}"
)


def orders_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running message count per route."""
    replay = OrderReplay(spark, data_dir)
    table = replay.keyed_table("route_counts", jobs.ROUTE_COUNTS_SPEC)
    monitor_queries(jobs.count_routes(spark, replay.topic(), table, replay.run()))
    return table.read()


ROUTE_COUNTS_SQL = f"SELECT {sql.ROUTE} AS route, count(*) AS message_count FROM {_ORDERS} GROUP BY route"


def orders_validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate messages and return the quarantined ones with their rejection reason and raw text."""
    replay = OrderReplay(spark, data_dir)
    monitor_queries(
        jobs.validate_orders(
            spark, replay.topic(), replay.path("checked"), replay.run()
        )
    )
    validation_results = replay.read(
        "checked", f"outcome string, {jobs.QUARANTINE_SCHEMA}"
    )
    return validation_results.filter(F.col("outcome") == "quarantine").drop("outcome")


QUARANTINE_SQL = f"""
    SELECT msg_partition, msg_offset,
           CASE WHEN msg_value IS NULL THEN 'null_value' WHEN readable IS NULL THEN 'corrupt'
                ELSE 'no_order_id' END AS reason,
           decode(msg_value) AS value_text
    FROM {_ORDERS} WHERE order_id IS NULL"""


def orders_drop_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate status changes, regardless of how late the duplicates arrive."""
    replay = OrderReplay(spark, data_dir)
    monitor_queries(
        jobs.drop_resent_changes(
            spark, replay.topic(), replay.path("changes"), replay.stateful_run()
        )
    )
    return replay.read("changes", jobs.STATUS_CHANGE_SCHEMA)


STATUS_CHANGES_SQL = f"SELECT DISTINCT order_id, order_status, sent_at FROM {_ORDERS} WHERE order_id IS NOT NULL"


def order_latest_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert several micro-batches into a keyed table that holds the latest state of each order."""
    replay = OrderReplay(spark, data_dir)
    table = replay.keyed_table("order_states", jobs.ORDER_STATES_SPEC)
    replay.play_with_restart(
        lambda topic, run: jobs.keep_order_states(spark, topic, table, run),
        [*POSITION_COLUMNS, "sent_at", "msg_value"],
        replay.receive_order(),
    )
    return table.read().select(*ORDER_FIELDS, "sent_at")


LATEST_STATES_SQL = f"""
    SELECT {sql.ORDER_COLUMNS}, sent_at FROM {_ORDERS} WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {sql.LATEST_FIRST}) = 1"""


def orders_fan_out_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out to four sinks concurrently, stop all queries once the topic is drained, and return counts per sink."""
    replay = OrderReplay(spark, data_dir)
    sinks = FanOut(
        archive=replay.path("archive"),
        json_topic=FolderTopic(replay.path("json_topic")),
        delivered=replay.path("delivered"),
        customer_by_order=replay.keyed_table(
            "customer_by_order", CUSTOMER_BY_ORDER_SPEC
        ),
    )
    queries = sinks.start(
        spark,
        replay.topic(),
        lambda: replay.table("customer_names"),
        replay.run(trigger_seconds=0),
    )
    log.info("active streams: %s", get_active_stream_statuses(spark))
    drain_queries(*queries)
    return sinks.tally(spark)


FAN_OUT_COUNTS_SQL = f"""
    WITH decoded AS {_ORDERS}
    SELECT 'archive' AS sink_name, count(*) AS row_count, count(DISTINCT order_id) AS order_count FROM decoded
    UNION ALL SELECT 'json_topic', count(*), count(DISTINCT order_id) FROM decoded
    UNION ALL SELECT 'delivered', count(*), count(DISTINCT order_id) FROM decoded WHERE order_status = 'delivered'
    UNION ALL SELECT 'customer_by_order', count(DISTINCT order_id), count(DISTINCT order_id)
              FROM decoded JOIN customer_names ON customer_id = cid"""
