"""Commands that write to, query and compact keyed tables."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.cli.arguments import (
    REPORT_OPTIONS,
    TABLE_OPTION,
    CommandGroup,
    open_existing_table,
    keyed_table,
    optional,
    required,
    boolean_flag,
)
from weirflow.jobs import categories, enrichment, orders, scoring, windowed
from weirflow.operators import lookups
from weirflow.schemas import USER_SCHEMA
from weirflow.session import create_literal_df
from weirflow.stores.keyed import KeyedTable, ParquetKeyedTable, TableSpec

group = CommandGroup("tables", "write to, read from and tidy up keyed tables")

TABLE_SPECS = {
    "customer-names": enrichment.CUSTOMER_NAMES_SPEC,
    "customer-by-order": enrichment.CUSTOMER_BY_ORDER_SPEC,
    "plain-customer-by-order": enrichment.PLAIN_CUSTOMER_BY_ORDER_SPEC,
    "users": TableSpec(USER_SCHEMA, key=("user_id",)),
    "order-states": orders.ORDER_STATES_SPEC,
    "route-counts": orders.ROUTE_COUNTS_SPEC,
    "translations": categories.TRANSLATIONS_SPEC,
    "window-counts": windowed.WINDOW_COUNTS_SPEC,
    "status-counts": windowed.STATUS_COUNTS_SPEC,
    "distinct-estimates": windowed.DISTINCT_ESTIMATES_SPEC,
    "predictions": scoring.POTABILITY_PREDICTIONS_SPEC,
}

_KIND_OPTION = optional(
    "--kind", "what the table holds", choices=TABLE_SPECS, default="customer-names"
)
_INPUT_OPTIONS = required("--input", "a Parquet folder of rows") | optional(
    "--last-by", "columns that order several rows of one key", nargs="+", default=()
)


@group.command(TABLE_OPTION | _KIND_OPTION | _INPUT_OPTIONS)
def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert rows into a table by key."""
    _open_table(spark, args).upsert(spark.read.parquet(args.input), args.last_by)


@group.command(
    TABLE_OPTION
    | _KIND_OPTION
    | _INPUT_OPTIONS
    | boolean_flag("--confirm-truncate", "confirm that the present rows are to go")
)
def overwrite(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the entire contents of a table."""
    _open_table(spark, args).overwrite(
        spark.read.parquet(args.input),
        args.last_by,
        confirm_truncate=args.confirm_truncate,
    )


@group.command(
    TABLE_OPTION
    | required("--cid", "the customer's id")
    | required("--full-name", "the customer's name")
)
def set_name(spark: SparkSession, args: Namespace) -> None:
    """Add or rename one customer."""
    table = keyed_table(spark, args.table, enrichment.CUSTOMER_NAMES_SPEC)
    table.upsert(
        create_literal_df(spark, [(args.cid, args.full_name)], table.schema),
        distinct_keys=True,
    )


@group.command(
    TABLE_OPTION
    | _KIND_OPTION
    | optional("--column", "the column to look in; by default the key")
    | optional("--among", "the values to look for", nargs="+")
    | optional(
        "--between",
        "the ends of a range, both included",
        nargs=2,
        metavar=("LOW", "HIGH"),
    )
    | REPORT_OPTIONS
)
def find(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find and count rows matching the given values or range, or all rows if no filter is given."""
    table = open_existing_table(spark, args.table, TABLE_SPECS[args.kind])
    column = args.column or table.spec.key[0]

    def cast_to_column_type(values: list[str]) -> list[Column]:
        return [F.lit(value).cast(table.schema[column].dataType) for value in values]

    df = table.read()
    if args.among:
        df = lookups.filter_in(df, column, cast_to_column_type(args.among))
    if args.between:
        df = lookups.filter_between(df, column, *cast_to_column_type(args.between))
    return lookups.log_match_count(df, f"{table.location} by {column}")


@group.command(TABLE_OPTION | _KIND_OPTION | REPORT_OPTIONS)
def preview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the first rows in key order."""
    table = open_existing_table(spark, args.table, TABLE_SPECS[args.kind])
    return lookups.preview(table.read(), table.spec.key[0], args.show)


@group.command(required("--table", "the table's folder") | _KIND_OPTION)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table into one directory and list the obsolete directories. The table must have no active writers."""
    table = ParquetKeyedTable(spark, args.table, TABLE_SPECS[args.kind])
    table.compact()
    print(*table.versions.replaced(), sep="\n")


def _open_table(spark: SparkSession, args: Namespace) -> KeyedTable:
    return keyed_table(spark, args.table, TABLE_SPECS[args.kind])
