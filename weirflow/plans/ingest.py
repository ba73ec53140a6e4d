"""Ingestion plans for the pair, tick and scoring feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.jobs.ingest import flag_jubilees, ingest_csv, publish_feed_schemas
from weirflow.operators.csv_lines import count_field_defects
from weirflow.plans import sql_parts as sql
from weirflow.plans.workspace import Workspace
from weirflow.schemas import HOUSE_SCHEMA, PAIR_SCHEMA, TICK_SCHEMA, WATER_SCHEMA
from weirflow.sources.replay import write_landing_folder
from weirflow.sources.tables import read_table, stream_parquet, table_path
from weirflow.streaming.control import drain_queries, monitor_queries
from weirflow.streaming.sinks import to_parquet

_SCORING_FEEDS = {"houses": HOUSE_SCHEMA, "water": WATER_SCHEMA}


def pair_csv_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the headerless pair files with an explicit schema. Keys that are not 32-bit integers become null."""
    work = Workspace(spark, data_dir)
    landing_folder = write_landing_folder(
        work.table("pair_lines"), work.path("landing"), PAIR_SCHEMA, header=False
    )
    monitor_queries(ingest_csv(spark, landing_folder, work.path("pairs"), work.run()))
    return work.read("pairs", PAIR_SCHEMA)


PAIRS_SQL = f"""
    SELECT {sql.try_cast("field[1]", "int")} AS pair_key, field[2] AS pair_value
    FROM {sql.csv_fields("pair_lines", header=False)}"""


def tick_jubilee_stream(
    spark: SparkSession, data_dir: str, trigger_seconds: float = 0
) -> DataFrame:
    """Filter the tick stream to even values and flag multiples of ten, then drain and stop the query."""
    work = Workspace(spark, data_dir)
    ticks = stream_parquet(spark, table_path(data_dir, "rate_ticks"), TICK_SCHEMA)
    drain_queries(
        to_parquet(flag_jubilees(ticks), work.path("ticks"), work.run(trigger_seconds))
    )
    return work.read("ticks", f"{TICK_SCHEMA}, is_jubilee string")


JUBILEE_TICKS_SQL = f"""
    SELECT tick_value, {sql.utc("tick_at")} AS tick_at, if(tick_value % 10 = 0, 'true', 'false') AS is_jubilee
    FROM rate_ticks WHERE tick_value % 2 = 0"""


def house_csv_typed_stream(
    spark: SparkSession, data_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the house files with a schema loaded from JSON. Malformed fields become null and the row is kept."""
    work = Workspace(spark, data_dir)
    landing_folder = work.scoring_feed(
        "houses", HOUSE_SCHEMA, ["file_name"], files_per_trigger
    )
    monitor_queries(ingest_csv(spark, landing_folder, work.path("houses"), work.run()))
    return work.read("houses", landing_folder.schema)


TYPED_HOUSES_SQL = f"SELECT file_name, {sql.scoring_fields('houses', HOUSE_SCHEMA)}"


def scoring_field_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the empty and malformed values per field in the house and water files."""
    lines = read_table(spark, data_dir, "scoring_lines")
    reports = (
        count_field_defects(lines.filter(F.col("feed") == feed), schema).select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed, schema in _SCORING_FEEDS.items()
    )
    return reduce(DataFrame.unionByName, reports)


FIELD_DEFECTS_SQL = f"WITH lines AS {sql.csv_fields('scoring_lines')} " + " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, '{name}' AS column_name, count(*) AS line_count,
               count(*) FILTER ({expr} IS NULL) AS empty_count,
               count({expr}) FILTER ({sql.try_cast(expr, data_type)} IS NULL) AS misfit_count
        FROM lines WHERE lines.feed = '{feed}'"""
    for feed, schema in _SCORING_FEEDS.items()
    for expr, name, data_type in sql.declared_fields(schema)
)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and save the schemas of the house and water feeds, scanning every line."""
    work = Workspace(spark, data_dir)
    return publish_feed_schemas(
        work.table("scoring_lines"), list(_SCORING_FEEDS), work.path("schemas")
    )


_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN count({sql.try_cast('value', data_type)}) = count(value) THEN '{data_type}'"
    for data_type in ("int", "bigint", "double", "timestamp")
)
INFERRED_SCHEMAS_SQL = f"""
    WITH headers AS (
        SELECT feed, arg_min(field, line_id) AS titles FROM {sql.csv_fields("scoring_lines", header=False)}
        WHERE line_no = 1 AND feed IN ('houses', 'water') GROUP BY feed),
    named AS (
        SELECT feed, generate_subscripts(titles, 1)::int AS column_no, unnest(titles) AS column_name FROM headers),
    cells AS (
        SELECT feed, generate_subscripts(field, 1) AS column_no, unnest(field) AS value
        FROM {sql.csv_fields("scoring_lines")})
    SELECT feed, named.column_no, column_name,
           CASE WHEN count(value) = 0 THEN 'string' {_TYPE_INFERENCE_CASES} ELSE 'string' END AS data_type
    FROM named LEFT JOIN cells USING (feed, column_no) GROUP BY ALL"""
