"""Tests for the CSV ingestion jobs."""

from dataclasses import replace
from datetime import UTC
from functools import partial

import pytest

from tests.support.inputs import DAY, timestamp_at, delete_last_commit
from tests.support.results import get_data_file_mtimes, rows, read_parquet_rows
from weirflow.jobs import categories
from weirflow.jobs.ingest import ingest_csv
from weirflow.schemas import CATEGORY_SCHEMA, PAIR_SCHEMA
from weirflow.sources.csv_folder import CsvFolder
from weirflow.stores.keyed import ParquetKeyedTable
from weirflow.streaming.control import drain_queries, monitor_queries
from weirflow.streaming.runs import OwnershipConflictError

CSV_HEADER = "name,english"
CATEGORY_NAME_COLUMN = "product_category_name"
MONDAY = timestamp_at(5).replace(tzinfo=UTC)
TUESDAY = timestamp_at(DAY + 5).replace(tzinfo=UTC)


@pytest.fixture
def folder(landing):
    return CsvFolder(landing.path, CATEGORY_SCHEMA)


def test_files_arriving_mid_stream_are_ingested_exactly_once(
    spark, landing, output, run
):
    query = ingest_csv(
        spark,
        CsvFolder(landing.path, PAIR_SCHEMA, header=False),
        output,
        replace(run, trigger_seconds=0),
    )
    landing.add("a.csv", "1,one")
    query.processAllAvailable()
    landing.add("b+é %.csv", "1,one", "two,2")
    drain_queries(query)
    assert read_parquet_rows(spark, output) == [
        (None, "2", "b+é %.csv"),
        (1, "one", "a.csv"),
        (1, "one", "b+é %.csv"),
    ]


def test_batch_load_preserves_existing_partitions(spark, landing, folder, output):
    landing.add("a.csv", CSV_HEADER, "toys,x")
    categories.load_batch(spark, folder, output, MONDAY)
    mtimes_before = get_data_file_mtimes(output)
    categories.load_batch(spark, folder, output, TUESDAY)
    assert read_parquet_rows(spark, output, "p_date", CATEGORY_NAME_COLUMN) == [
        (20250310000005, "toys"),
        (20250311000005, "toys"),
    ]
    assert mtimes_before.items() < get_data_file_mtimes(output).items()


def test_incremental_load_ingests_only_new_files_on_restart(
    spark, landing, folder, output, run
):
    landing.add("a.csv", CSV_HEADER, "toys,x")
    monitor_queries(categories.load_incremental(spark, folder, output, run, MONDAY))
    landing.add("b.csv", CSV_HEADER, "tools,y")
    monitor_queries(categories.load_incremental(spark, folder, output, run, TUESDAY))
    assert read_parquet_rows(spark, output, "p_date", CATEGORY_NAME_COLUMN) == [
        (20250310000005, "toys"),
        (20250311000005, "tools"),
    ]
    with pytest.raises(OwnershipConflictError):
        categories.load_batch(spark, folder, output)


def test_streaming_load_writes_one_partition_per_micro_batch_even_on_replay(
    spark, landing, folder, output, run
):
    start_query = partial(
        categories.load_per_batch,
        spark,
        replace(folder, files_per_trigger=1),
        output,
        run,
    )
    landing.add("b.csv", CSV_HEADER, "toys,x")
    landing.add("a.csv", CSV_HEADER, "tools,y")
    monitor_queries(start_query())
    mtimes_before = get_data_file_mtimes(output)
    delete_last_commit(run)
    monitor_queries(start_query())
    assert read_parquet_rows(spark, output, "batch_id", CATEGORY_NAME_COLUMN) == [
        (0, "toys"),
        (1, "tools"),
    ]
    assert get_data_file_mtimes(output) == mtimes_before


def test_backfill_overwrites_only_target_date_partition(spark, landing, folder, output):
    landing.add("a.csv", CSV_HEADER, "toys,x", landed=MONDAY.timestamp())
    landing.add("b.csv", CSV_HEADER, "wrong,y", landed=TUESDAY.timestamp())
    categories.backfill_days(folder.read(spark, origin=True), output)
    monday_mtimes = get_data_file_mtimes(f"{output}/p_date=20250310000000")
    landing.add("b.csv", CSV_HEADER, "right,y", landed=TUESDAY.timestamp())
    categories.backfill_days(folder.read(spark, origin=True), output, TUESDAY.date())
    assert read_parquet_rows(spark, output, "p_date", CATEGORY_NAME_COLUMN) == [
        (20250310000000, "toys"),
        (20250311000000, "right"),
    ]
    assert get_data_file_mtimes(f"{output}/p_date=20250310000000") == monday_mtimes


def test_upsert_keeps_last_row_of_latest_file_regardless_of_read_order(
    spark, setting, landing, output, run
):
    setting("spark.sql.files.maxPartitionBytes", 500)
    landing.add(
        "z.csv", CSV_HEADER, "toys,oldest", "tools,kept", "games,replaced by null"
    )
    landing.add(
        "a.csv",
        CSV_HEADER,
        *(f"toys,take {i}" for i in range(100)),
        "toys,last",
        "games,",
        ",keyless",
    )
    latest_first_source = CsvFolder(
        landing.path,
        CATEGORY_SCHEMA,
        files_per_trigger=1,
        options={"latestFirst": True},
    )
    table = ParquetKeyedTable(spark, output, categories.TRANSLATIONS_SPEC)
    monitor_queries(
        categories.upsert_translations(spark, latest_first_source, table, run)
    )
    translations = rows(
        table.read(), CATEGORY_NAME_COLUMN, "product_category_name_english", "file_name"
    )
    assert translations == [
        ("games", None, "a.csv"),
        ("tools", "kept", "z.csv"),
        ("toys", "last", "a.csv"),
    ]
