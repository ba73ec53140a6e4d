"""Plans that reconcile the order topic, its archive and the customer names table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirflow.jobs import audits as jobs
from weirflow.plans import sql_parts as sql
from weirflow.plans.orders import LATEST_STATES_SQL
from weirflow.plans.workspace import ORDER_TOPIC, Workspace
from weirflow.schemas import ARCHIVED_ORDER_SCHEMA
from weirflow.sources.tables import read_table


def orders_unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers missing from the names table, whose orders are dropped by the name join."""
    messages = read_table(spark, data_dir, ORDER_TOPIC)
    return jobs.find_unknown_customers(
        messages, read_table(spark, data_dir, "customer_names")
    )


UNKNOWN_CUSTOMERS_SQL = f"""
    SELECT customer_id, count(*) AS message_count, count(DISTINCT order_id) AS order_count,
           min(received_at) AS first_received_at
    FROM {sql.decode_orders()} ANTI JOIN customer_names ON customer_id = cid
    WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def customer_delivery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each known customer's orders by latest status: delivered, not delivered or unknown."""
    messages = read_table(spark, data_dir, ORDER_TOPIC)
    return jobs.delivery_totals(messages, read_table(spark, data_dir, "customer_names"))


DELIVERY_TOTALS_SQL = f"""
    SELECT cid, full_name,
           count(*) FILTER (order_status = 'delivered') AS delivered_orders,
           count(*) FILTER (order_status <> 'delivered') AS not_delivered_orders,
           count(*) FILTER (order_status IS NULL) AS unknown_orders
    FROM ({LATEST_STATES_SQL}) JOIN customer_names ON customer_id = cid GROUP BY cid, full_name"""


def archive_status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by archived status and latest topic status, including orders present on only one side."""
    messages = read_table(spark, data_dir, ORDER_TOPIC)
    return jobs.reconcile_statuses(
        messages, read_table(spark, data_dir, "order_archive")
    )


STATUS_RECONCILIATION_SQL = f"""
    WITH archived AS (
        SELECT * FROM order_archive WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY msg_offset DESC, order_status DESC NULLS LAST) = 1)
    SELECT CASE WHEN archived.order_id IS NULL THEN 'stream_only' WHEN newest.order_id IS NULL THEN 'archive_only'
                ELSE 'both' END AS presence,
           archived.order_status AS archived_status, newest.order_status AS stream_status, count(*) AS order_count
    FROM ({LATEST_STATES_SQL}) AS newest FULL JOIN archived ON newest.order_id = archived.order_id GROUP BY ALL"""


def archive_remove_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the archive, deduplicating rows that were written more than once because of restarts."""
    workspace = Workspace(spark, data_dir)
    jobs.deduplicate_archive(
        workspace.table("order_archive"), workspace.path("cleaned")
    )
    return workspace.read("cleaned", f"{ARCHIVED_ORDER_SCHEMA}, copy_count bigint")


DEDUPLICATED_ARCHIVE_SQL = f"SELECT {sql.ORDER_COLUMNS}, msg_offset, count(*) AS copy_count FROM order_archive GROUP BY ALL"
