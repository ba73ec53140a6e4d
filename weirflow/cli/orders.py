"""Commands that store, route, join and audit the order topic."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirflow.cli.arguments import (
    NAMES_OPTION,
    OUTPUT_OPTION,
    REPORT_OPTIONS,
    STATEFUL_STREAM_OPTIONS,
    STREAM_OPTIONS,
    TABLE_OPTION,
    TOPIC_OPTIONS,
    TOPIC_HELP,
    CommandGroup,
    open_existing_table,
    keyed_table,
    read_topic_messages,
    optional,
    required,
    stream_run_from_args,
    source_topic,
    boolean_flag,
    target_topic,
    topic_from_args,
)
from weirflow.jobs import audits, enrichment, orders
from weirflow.jobs.fan_out import FanOut
from weirflow.schemas import ARCHIVED_ORDER_SCHEMA, ORDER_FIELDS
from weirflow.sources.tables import read_parquet
from weirflow.stores.keyed import KeyedTable
from weirflow.streaming.sinks import to_console

group = CommandGroup("orders", "store, route, join and audit the order topic")

_ARCHIVE_OPTION = required("--archive", "the Parquet folder of archived orders")
_TARGET_OPTION = required("--target", f"the topic to publish to: {TOPIC_HELP}")


@group.command(TOPIC_OPTIONS | STREAM_OPTIONS)
def watch(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Print the first decoded orders of each micro-batch. Limit the messages per trigger on a large topic."""
    return to_console(
        orders.read_order_stream(spark, topic_from_args(args)).select(
            *ORDER_FIELDS, "msg_offset"
        ),
        stream_run_from_args(args),
    )


@group.command(
    TOPIC_OPTIONS
    | OUTPUT_OPTION
    | optional("--status", "only orders with exactly this status")
    | STREAM_OPTIONS
)
def archive(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Archive decoded orders to a Parquet directory with exactly-once semantics."""
    return orders.archive_orders(
        spark,
        topic_from_args(args),
        args.output,
        stream_run_from_args(args),
        args.status,
    )


@group.command(
    TOPIC_OPTIONS
    | required("--name", "the table's name in the catalog")
    | OUTPUT_OPTION
    | STREAM_OPTIONS
)
def live_table(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append decoded orders to a catalog table that can be queried with SQL while the stream runs."""
    return orders.append_to_live_table(
        spark, topic_from_args(args), args.name, args.output, stream_run_from_args(args)
    )


@group.command(
    TOPIC_OPTIONS
    | _TARGET_OPTION
    | optional(
        "--encoding", "form of the values", choices=orders.ENCODINGS, default="json"
    )
    | STREAM_OPTIONS
)
def republish(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish the decoded orders, with their source offsets, to another topic."""
    target = target_topic(args, args.target)
    return orders.republish_orders(
        spark, topic_from_args(args), target, args.encoding, stream_run_from_args(args)
    )


@group.command(
    TOPIC_OPTIONS
    | OUTPUT_OPTION
    | boolean_flag("--statuses-only", "store only each order's id and status")
    | STREAM_OPTIONS
)
def route(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Route orders to separate directories by status: delivered, other or missing."""
    job = orders.route_statuses if args.statuses_only else orders.route_stamped_orders
    return job(spark, topic_from_args(args), args.output, stream_run_from_args(args))


@group.command(TOPIC_OPTIONS | TABLE_OPTION | STREAM_OPTIONS)
def count_routes(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain message counts per route in a keyed table."""
    table = keyed_table(spark, args.table, orders.ROUTE_COUNTS_SPEC)
    return orders.count_routes(
        spark, topic_from_args(args), table, stream_run_from_args(args)
    )


@group.command(TOPIC_OPTIONS | OUTPUT_OPTION | STREAM_OPTIONS)
def validate(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Decode and write valid messages, and quarantine invalid ones with their raw text."""
    return orders.validate_orders(
        spark, topic_from_args(args), args.output, stream_run_from_args(args)
    )


@group.command(
    TOPIC_OPTIONS
    | OUTPUT_OPTION
    | optional("--horizon", "forget changes after, say, '7 days'")
    | STATEFUL_STREAM_OPTIONS
)
def drop_resent(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Deduplicate resent status changes so that each is written once."""
    return orders.drop_resent_changes(
        spark,
        topic_from_args(args),
        args.output,
        stream_run_from_args(args),
        args.horizon,
    )


@group.command(TOPIC_OPTIONS | TABLE_OPTION | STREAM_OPTIONS)
def keep_states(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Upsert the latest state of each order into a keyed table."""
    table = keyed_table(spark, args.table, orders.ORDER_STATES_SPEC)
    return orders.keep_order_states(
        spark, topic_from_args(args), table, stream_run_from_args(args)
    )


@group.command(TOPIC_OPTIONS | NAMES_OPTION | OUTPUT_OPTION | STREAM_OPTIONS)
def join_names(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Write messages enriched with customer names, dropping those from unknown customers."""
    return enrichment.enrich_orders_with_names(
        spark,
        topic_from_args(args),
        _open_names_table(spark, args).read,
        args.output,
        stream_run_from_args(args),
    )


@group.command(
    TOPIC_OPTIONS
    | NAMES_OPTION
    | TABLE_OPTION
    | boolean_flag("--plain", "store only oid, cid and full_name; last write wins")
    | STREAM_OPTIONS
)
def keep_customers(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain the order-to-customer mapping in a keyed table."""
    spec = (
        enrichment.PLAIN_CUSTOMER_BY_ORDER_SPEC
        if args.plain
        else enrichment.CUSTOMER_BY_ORDER_SPEC
    )
    table = keyed_table(spark, args.table, spec)
    return enrichment.keep_customer_by_order(
        spark,
        topic_from_args(args),
        _open_names_table(spark, args).read,
        table,
        stream_run_from_args(args),
    )


@group.command(TOPIC_OPTIONS | _ARCHIVE_OPTION | OUTPUT_OPTION | STREAM_OPTIONS)
def join_archive(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Join incoming orders to their archived statuses and write the result."""
    return enrichment.join_archive(
        spark,
        topic_from_args(args),
        _archive(spark, args),
        args.output,
        stream_run_from_args(args),
    )


@group.command(
    TOPIC_OPTIONS
    | required("--items", f"the item topic: {TOPIC_HELP}")
    | optional(
        "--how",
        "'left' also gives the orders without items",
        choices=("inner", "left"),
        default="inner",
    )
    | optional(
        "--items-per-trigger", "the item topic's own --messages-per-trigger", type=int
    )
    | optional("--items-per-file", "the item topic's own --messages-per-file", type=int)
    | OUTPUT_OPTION
    | STATEFUL_STREAM_OPTIONS
)
def join_items(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Join order and item messages on order ID within the same ten-minute window."""
    item_limits = (
        args.items_per_trigger or args.messages_per_trigger,
        args.items_per_file or args.messages_per_file,
    )
    topics = topic_from_args(args), source_topic(args, args.items, *item_limits)
    return enrichment.join_items(
        spark, *topics, args.output, stream_run_from_args(args), args.how
    )


@group.command(
    TOPIC_OPTIONS
    | NAMES_OPTION
    | _ARCHIVE_OPTION
    | _TARGET_OPTION
    | required("--delivered", "the folder for delivered orders")
    | TABLE_OPTION
    | STREAM_OPTIONS
)
def fan_out(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Stream concurrently to the archive, a JSON topic, a delivered-orders directory and the customer-by-order table."""
    table = keyed_table(spark, args.table, enrichment.CUSTOMER_BY_ORDER_SPEC)
    sinks = FanOut(args.archive, target_topic(args, args.target), args.delivered, table)
    return sinks.start(
        spark,
        topic_from_args(args),
        _open_names_table(spark, args).read,
        stream_run_from_args(args),
    )


@group.command(TOPIC_OPTIONS | NAMES_OPTION | REPORT_OPTIONS)
def unknown_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """List customers that appear on the topic but are missing from the customer names table."""
    return audits.find_unknown_customers(
        read_topic_messages(spark, args), _open_names_table(spark, args).read()
    )


@group.command(TOPIC_OPTIONS | NAMES_OPTION | REPORT_OPTIONS)
def delivery_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count delivered and other orders for each known customer."""
    return audits.delivery_totals(
        read_topic_messages(spark, args), _open_names_table(spark, args).read()
    )


@group.command(TOPIC_OPTIONS | _ARCHIVE_OPTION | REPORT_OPTIONS)
def reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count orders by their archived status and their latest status on the topic."""
    return audits.reconcile_statuses(
        read_topic_messages(spark, args), _archive(spark, args)
    )


@group.command(TOPIC_OPTIONS | REPORT_OPTIONS)
def busiest(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the orders with the most messages in a ten-minute window."""
    return audits.get_top_order_groups(read_topic_messages(spark, args), args.show)


@group.command(_ARCHIVE_OPTION | OUTPUT_OPTION)
def remove_replays(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of the archive."""
    audits.deduplicate_archive(_archive(spark, args), args.output)


def _open_names_table(spark: SparkSession, args: Namespace) -> KeyedTable:
    return open_existing_table(spark, args.names, enrichment.CUSTOMER_NAMES_SPEC)


def _archive(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet(spark, args.archive, ARCHIVED_ORDER_SCHEMA)
