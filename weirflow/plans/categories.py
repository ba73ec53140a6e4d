"""Plans that load the category files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.functions.times import to_utc_date
from weirflow.jobs import categories as jobs
from weirflow.operators.csv_lines import parse_lines
from weirflow.plans import sql_parts as sql
from weirflow.plans.workspace import Workspace
from weirflow.schemas import CATEGORY_SCHEMA
from weirflow.sources.replay import assign_balanced_time_slices, write_landing_folder
from weirflow.streaming.control import monitor_queries

_LINES = sql.csv_fields("category_lines")

# Expected output of each of the three loads, excluding the load timestamp.
CATEGORIES_SQL = f"SELECT field[1] AS product_category_name, field[2] AS product_category_name_english FROM {_LINES}"


def category_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all category files in one batch with a single load timestamp."""
    workspace = Workspace(spark, data_dir)
    landing_dir = write_landing_folder(
        workspace.table("category_lines"), workspace.path("landing"), CATEGORY_SCHEMA
    )
    jobs.load_batch(spark, landing_dir, workspace.path("categories"))
    return workspace.read("categories", jobs.LOADED_CATEGORY_SCHEMA)


def category_finite_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all category files with a single load timestamp, and stop once the last file is committed."""
    workspace = Workspace(spark, data_dir)
    landing_dir = write_landing_folder(
        workspace.table("category_lines"), workspace.path("landing"), CATEGORY_SCHEMA
    )
    monitor_queries(
        jobs.load_incremental(
            spark, landing_dir, workspace.path("categories"), workspace.run()
        )
    )
    return workspace.read("categories", jobs.LOADED_CATEGORY_SCHEMA)


def category_endless_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each micro-batch with its own load timestamp. The job is stopped halfway and restarted for the rest."""
    workspace = Workspace(spark, data_dir)
    lines = workspace.table("category_lines")
    time_slice = assign_balanced_time_slices(lines, "landed_at", 2)
    for slice_filter in (time_slice == 0, time_slice > 0):
        landing_dir = write_landing_folder(
            lines.filter(slice_filter), workspace.path("landing"), CATEGORY_SCHEMA
        )
        monitor_queries(
            jobs.load_per_batch(
                spark, landing_dir, workspace.path("categories"), workspace.run()
            )
        )
    return workspace.read("categories", jobs.LOADED_CATEGORY_SCHEMA)


def category_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one partition per landing day, reload the latest day, and summarize the table."""
    workspace = Workspace(spark, data_dir)
    lines = workspace.table("category_lines")
    categories = parse_lines(lines, CATEGORY_SCHEMA)
    jobs.backfill_days(categories, workspace.path("categories"))
    latest_day = lines.agg(to_utc_date(F.max("landed_at"))).first()[0]
    jobs.backfill_days(categories, workspace.path("categories"), only_day=latest_day)
    return jobs.summarize_partitions(
        workspace.read("categories", jobs.LOADED_CATEGORY_SCHEMA)
    )


DAILY_LOAD_SUMMARY_SQL = f"""
    SELECT strftime({sql.utc("landed_at")}, '%Y%m%d000000') AS p_date, count(*) AS row_count,
           count(DISTINCT field[1]) AS category_count, count(*) - count(field[2]) AS untranslated_count
    FROM {_LINES} GROUP BY p_date"""


def category_translation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the files and upsert each category's latest English name into a keyed table."""
    workspace = Workspace(spark, data_dir)
    lineage_columns = ["file_name", "landed_at", "line_no"]
    landing_dir = write_landing_folder(
        workspace.table("category_lines"),
        workspace.path("landing"),
        CATEGORY_SCHEMA,
        carry=lineage_columns,
    )
    table = workspace.keyed_table("translations", jobs.TRANSLATIONS_SPEC)
    monitor_queries(
        jobs.upsert_translations(spark, landing_dir, table, workspace.run())
    )
    return table.read().select(
        "product_category_name", "product_category_name_english", "file_name"
    )


LATEST_TRANSLATIONS_SQL = f"""
    SELECT field[1] AS product_category_name, field[2] AS product_category_name_english, file_name
    FROM {_LINES} WHERE field[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY field[1] ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1"""
