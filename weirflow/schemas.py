"""Feed schemas and helpers to parse, save and load schemas."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from weirflow.storage import HadoopFileSystem

SchemaSpec = StructType | str

# A consumed message. sent_at is the producer timestamp and received_at is the consumer timestamp.
MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_partition int, topic string, msg_key binary, msg_value binary, "
    "sent_at timestamp, timestamp_type int, received_at timestamp"
)
POSITION_COLUMNS = ("msg_partition", "msg_offset")

# The fields of an order message, all strings, in the order they are published.
ORDER_FIELDS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
ORDER_SCHEMA = ", ".join(f"{name} string" for name in ORDER_FIELDS)
ARCHIVED_ORDER_SCHEMA = f"{ORDER_SCHEMA}, msg_offset bigint"

CUSTOMER_SCHEMA = "cid string, full_name string"
USER_SCHEMA = "user_id bigint, display_name string, created_at timestamp"
TICK_SCHEMA = "tick_value bigint, tick_at timestamp"

# CSV feed schemas. Fields are matched by position.
PAIR_SCHEMA = "pair_key int, pair_value string"
CATEGORY_SCHEMA = "product_category_name string, product_category_name_english string"
HOUSE_SCHEMA = (
    "sale_date timestamp, price double, bedrooms double, bathrooms double, sqft_living int, sqft_lot int, "
    "floors double, waterfront int, view_rating int, condition_rating int, sqft_above int, sqft_basement int, "
    "yr_built int, yr_renovated int, street string, city string, statezip string, country string"
)
WATER_SCHEMA = (
    "ph double, hardness double, solids double, chloramines double, sulfate double, conductivity double, "
    "organic_carbon double, trihalomethanes double, turbidity double, potability int"
)

# A landing folder captured as a table, one row per line. line_no is 1-based within each file.
LINE_SCHEMA = "line_id bigint, file_name string, landed_at timestamp, line_no int, line_text string"

# Schemas of the captured source tables, keyed by table name.
SOURCE_TABLE_SCHEMAS = {
    "order_messages": MESSAGE_SCHEMA,
    "order_item_messages": MESSAGE_SCHEMA,
    "order_archive": ARCHIVED_ORDER_SCHEMA,
    "customer_names": CUSTOMER_SCHEMA,
    "customer_name_writes": f"write_id bigint, {CUSTOMER_SCHEMA}",
    "users_many": USER_SCHEMA,
    "rate_ticks": TICK_SCHEMA,
    "pair_lines": LINE_SCHEMA,
    "category_lines": LINE_SCHEMA,
    "scoring_lines": f"feed string, {LINE_SCHEMA}",
    "house_prices": f"row_id bigint, {HOUSE_SCHEMA}",
    "water_samples": f"row_id bigint, {WATER_SCHEMA}",
}


def as_struct(schema: SchemaSpec) -> StructType:
    """Parse a DDL or Spark JSON schema string, or return a ``StructType`` unchanged."""
    if isinstance(schema, StructType):
        return schema
    if schema.lstrip().startswith("{"):
        return StructType.fromJson(json.loads(schema))
    return StructType.fromDDL(schema)


def build_string_schema(column_names: Iterable[str]) -> StructType:
    """Build a schema of string columns with the given names."""
    return StructType([StructField(name, StringType()) for name in column_names])


def save_schema(spark: SparkSession, schema: SchemaSpec, path: str) -> None:
    """Save a schema to a single JSON file."""
    HadoopFileSystem(spark).write_text(path, as_struct(schema).json())


def load_schema(spark: SparkSession, path: str) -> StructType:
    """Load a schema from a JSON or DDL file."""
    return as_struct(HadoopFileSystem(spark).read_text(path))
