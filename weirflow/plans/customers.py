"""Plans that read from and write to the keyed customer and user tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.jobs.enrichment import CUSTOMER_NAMES_SPEC
from weirflow.operators.lookups import (
    filter_equal,
    filter_between,
    filter_in,
    preview,
    log_match_count,
)
from weirflow.plans import sql_parts as sql
from weirflow.plans.workspace import Workspace
from weirflow.session import create_literal_df
from weirflow.sources.tables import read_table
from weirflow.stores.keyed import KeyedTable

# Default keys and names for the lookup and write plans.
CUSTOMER_ID = "21d7f04c9be35a68c4e1907d5fa2b3c8"
OTHER_CUSTOMER_ID = "b6f3a81e05c74d92e8b05c1a7d39f4e6"
CUSTOMER_NAME = "Velmira Tosquane"
NEW_CUSTOMER_NAME = "Isketh Dovarune"
USER_IDS = (4164237664, 4164237665)


def customer_lookup_by_id(
    spark: SparkSession, data_dir: str, cid: str = CUSTOMER_ID
) -> DataFrame:
    """Return the customer with the given ID, if any."""
    return log_match_count(
        filter_equal(read_table(spark, data_dir, "customer_names"), "cid", cid),
        "customer by id",
    )


CUSTOMER_BY_ID_SQL = (
    f"SELECT cid, full_name FROM customer_names WHERE cid = '{CUSTOMER_ID}'"
)


def customer_lookup_by_name(
    spark: SparkSession, data_dir: str, full_name: str = CUSTOMER_NAME
) -> DataFrame:
    """Return all customers whose name exactly matches ``full_name``."""
    customers = read_table(spark, data_dir, "customer_names")
    return log_match_count(
        filter_equal(customers, "full_name", full_name), "customers by name"
    )


CUSTOMERS_BY_NAME_SQL = (
    f"SELECT cid, full_name FROM customer_names WHERE full_name = '{CUSTOMER_NAME}'"
)


def customer_id_range_scan(
    spark: SparkSession,
    data_dir: str,
    low: str = CUSTOMER_ID,
    high: str = OTHER_CUSTOMER_ID,
) -> DataFrame:
    """Return the customers whose IDs are lexicographically between ``low`` and ``high``, inclusive."""
    customers = read_table(spark, data_dir, "customer_names")
    return log_match_count(
        filter_between(customers, "cid", low, high), "customers by id range"
    )


CUSTOMERS_IN_RANGE_SQL = f"""
    SELECT cid, full_name FROM customer_names WHERE cid BETWEEN '{CUSTOMER_ID}' AND '{OTHER_CUSTOMER_ID}'"""


def customer_id_list_lookup(
    spark: SparkSession,
    data_dir: str,
    cids: Sequence[str] = (CUSTOMER_ID, OTHER_CUSTOMER_ID),
) -> DataFrame:
    """Return the customers with the given IDs."""
    return log_match_count(
        filter_in(read_table(spark, data_dir, "customer_names"), "cid", cids),
        "customers by id list",
    )


CUSTOMERS_IN_LIST_SQL = f"SELECT cid, full_name FROM customer_names WHERE cid IN {CUSTOMER_ID, OTHER_CUSTOMER_ID}"


def user_id_lookups(
    spark: SparkSession, data_dir: str, user_ids: Sequence[int] = USER_IDS
) -> DataFrame:
    """Look up users by 64-bit ID with both a min-to-max range scan and an IN list, and union the results."""
    users = read_table(spark, data_dir, "users_many")
    by_range = filter_between(
        users, "user_id", min(user_ids), max(user_ids)
    ).withColumn("lookup_kind", F.lit("range"))
    by_list = filter_in(users, "user_id", user_ids).withColumn(
        "lookup_kind", F.lit("list")
    )
    return by_range.unionByName(by_list).select(
        "lookup_kind", "user_id", "display_name", "created_at"
    )


USER_LOOKUPS_SQL = f"""
    WITH users AS (SELECT user_id, display_name, {sql.utc("created_at")} AS created_at FROM users_many)
    SELECT 'range' AS lookup_kind, * FROM users WHERE user_id BETWEEN {min(USER_IDS)} AND {max(USER_IDS)}
    UNION ALL SELECT 'list', * FROM users WHERE user_id IN {USER_IDS}"""


def customer_names_preview(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the first ``count`` customers ordered by ID."""
    return preview(read_table(spark, data_dir, "customer_names"), "cid", count)


CUSTOMER_PREVIEW_SQL = """
    SELECT (row_number() OVER (ORDER BY cid))::int AS row_no, cid, full_name FROM customer_names QUALIFY row_no <= 20"""


def customer_names_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending name writes into a copy of the customer table, keeping the latest write per key."""
    workspace = Workspace(spark, data_dir)
    table = _copy_customer_table(workspace)
    table.upsert(workspace.table("customer_name_writes"), last_by=["write_id"])
    return table.read()


LATEST_NAME_WRITES_SQL = """
    SELECT cid, full_name FROM customer_name_writes WHERE cid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cid ORDER BY write_id DESC) = 1"""
UPSERTED_NAMES_SQL = f"""
    SELECT cid, full_name FROM customer_names ANTI JOIN customer_name_writes USING (cid)
    UNION ALL ({LATEST_NAME_WRITES_SQL})"""


def customer_lookup_after_writes(
    spark: SparkSession,
    data_dir: str,
    cids: Sequence[str] = (CUSTOMER_ID, OTHER_CUSTOMER_ID),
) -> DataFrame:
    """Load the customers into a keyed table, upsert the pending name writes, and look up the given IDs."""
    workspace = Workspace(spark, data_dir)
    table = workspace.keyed_table("customer_names", CUSTOMER_NAMES_SPEC)
    table.load(workspace.table("customer_names"))
    table.upsert(workspace.table("customer_name_writes"), last_by=["write_id"])
    return log_match_count(
        filter_in(table.read(), "cid", cids), "stored customers by id list"
    )


UPSERTED_IN_LIST_SQL = f"SELECT * FROM ({UPSERTED_NAMES_SQL}) WHERE cid IN {CUSTOMER_ID, OTHER_CUSTOMER_ID}"


def customer_names_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the customer table with the pending name writes, confirming the truncation."""
    workspace = Workspace(spark, data_dir)
    table = _copy_customer_table(workspace)
    table.overwrite(
        workspace.table("customer_name_writes"),
        last_by=["write_id"],
        confirm_truncate=True,
    )
    return table.read()


def customer_single_row_write(
    spark: SparkSession,
    data_dir: str,
    cid: str = CUSTOMER_ID,
    full_name: str = NEW_CUSTOMER_NAME,
) -> DataFrame:
    """Upsert one row into a copy of the customer table without rewriting the table's other files."""
    table = _copy_customer_table(Workspace(spark, data_dir))
    table.upsert(
        create_literal_df(spark, [(cid, full_name)], table.schema), distinct_keys=True
    )
    return table.read()


NAMES_WITH_ONE_WRITE_SQL = f"""
    SELECT cid, full_name FROM customer_names WHERE cid <> '{CUSTOMER_ID}'
    UNION ALL SELECT '{CUSTOMER_ID}', '{NEW_CUSTOMER_NAME}'"""


def _copy_customer_table(work: Workspace) -> KeyedTable:
    table = work.keyed_table("customer_names", CUSTOMER_NAMES_SPEC)
    table.upsert(work.table("customer_names"), distinct_keys=True)
    return table
