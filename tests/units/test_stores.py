"""Tests for keyed tables, versioned folders, batch folders and temporary storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from tests.support.results import (
    get_data_file_mtimes,
    query_plan,
    rows,
    is_scan_shuffled,
    read_parquet_rows,
)
from weirflow.session import create_literal_df, temporary_settings
from weirflow.storage import materialize, get_shared_root
from weirflow.stores import versions
from weirflow.stores.batches import write_batch_once
from weirflow.stores.keyed import (
    CassandraTable,
    ParquetKeyedTable,
    TableSpec,
    TruncationNotConfirmedError,
)

SCHEMA = "key string, version int, text string"
LAST_WRITE_WINS = TableSpec(SCHEMA, key=("key",))
LATEST_VERSION_WINS = TableSpec(SCHEMA, key=("key",), newest_by=("version",))


@pytest.fixture
def frame(spark):
    return lambda *data: create_literal_df(spark, data, SCHEMA)


@pytest.fixture
def table(spark, output, frame):
    seeded_table = ParquetKeyedTable(spark, output, LAST_WRITE_WINS)
    seeded_table.upsert(frame(("a", 5, "old"), ("b", 5, "old")))
    return seeded_table


def test_upsert_replaces_by_key_and_counts_null_keys(table, frame):
    updates_df = frame(
        ("a", 1, "x"), ("a", 2, None), ("A", 1, ""), (None, 1, "x"), (None, 1, "x")
    )
    for _ in range(2):
        assert table.upsert(updates_df, last_by=["version"]) == 2
        assert rows(table.read()) == [("A", 1, ""), ("a", 2, None), ("b", 5, "old")]


def test_upsert_does_not_rewrite_existing_files(table, frame, output):
    mtimes_before = get_data_file_mtimes(output)
    table.upsert(frame(("a", 6, "new")))
    assert mtimes_before.items() < get_data_file_mtimes(output).items()


def test_overwrite_requires_confirmation(table, frame):
    with pytest.raises(TruncationNotConfirmedError):
        table.overwrite(frame(("c", 1, "new")))
    assert rows(table.read(), "key") == [("a",), ("b",)]
    table.overwrite(frame(("c", 1, "new")), confirm_truncate=True)
    assert rows(table.read()) == [("c", 1, "new")]
    table.overwrite(frame(), confirm_truncate=True)
    assert rows(table.read()) == []


def test_failed_write_leaves_previous_version_readable(spark, table, frame):
    failing_df = spark.range(9).selectExpr(
        "'a' AS key", "id AS version", "if(id = 8, raise_error('boom'), '') AS text"
    )
    with pytest.raises(Exception, match="boom"):
        table.overwrite(failing_df, distinct_keys=True, confirm_truncate=True)
    assert rows(table.read()) == [("a", 5, "old"), ("b", 5, "old")]
    table.upsert(frame(("a", 6, "new")))
    assert rows(table.read(), "text") == [("new",), ("old",)]


def test_snapshot_is_isolated_from_later_writes(table, frame):
    snapshot_df = table.read()
    table.overwrite(frame(("c", 1, "new")), confirm_truncate=True)
    assert rows(snapshot_df, "key") == [("a",), ("b",)]


@pytest.mark.parametrize("spec", [LAST_WRITE_WINS, LATEST_VERSION_WINS])
@pytest.mark.parametrize("base_size", [3, 3000])
def test_repeated_upserts_and_compactions_match_reference_dict(
    spark, output, frame, spec, base_size
):
    rng = random.Random(base_size)
    key_batches = [range(base_size), *(rng.sample(range(8), 4) for _ in range(7))]
    expected = {}
    for version, keys in zip(rng.sample(range(8), 8), key_batches, strict=True):
        batch = [(str(key), version, rng.randbytes(20).hex()) for key in keys]
        table = ParquetKeyedTable(spark, output, spec, max_changes=2)
        table.upsert(frame(*batch))
        expected |= {
            row[0]: row
            for row in batch
            if not spec.newest_by or expected.get(row[0], row)[1] <= version
        }
        assert len(table.versions.current()) <= 3
    assert rows(table.read()) == sorted(expected.values())


@pytest.mark.parametrize("spec", [LAST_WRITE_WINS, LATEST_VERSION_WINS])
def test_key_filter_is_pushed_down_to_every_scan(spark, output, frame, spec):
    table = ParquetKeyedTable(spark, output, spec)
    for version in range(3):
        table.upsert(frame(("a", version, ""), ("b", version, "")))
    scans = [
        line
        for line in query_plan(table.read().filter("key = 'a'")).splitlines()
        if "FileScan" in line
    ]
    assert scans
    assert all("EqualTo(key,a)" in scan for scan in scans)


@pytest.mark.parametrize("spec", [LAST_WRITE_WINS, LATEST_VERSION_WINS])
def test_read_after_small_upsert_does_not_shuffle_base(
    spark, setting, output, frame, spec
):
    setting("spark.sql.maxMetadataStringLength", 1000)
    table = ParquetKeyedTable(spark, output, spec)
    table.load(
        spark.range(5000).selectExpr(
            "string(id) AS key", "1 AS version", "'old' AS text"
        )
    )
    table.upsert(frame(("7", 2, "new")))
    assert not is_scan_shuffled(
        table.read(), Path(table.versions.current()[0].path).name
    )
    assert rows(table.read().groupBy("text").count()) == [("new", 1), ("old", 4999)]


def test_compacted_files_have_disjoint_key_ranges(spark, setting, table, frame):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    table.upsert(
        spark.range(5000).selectExpr("string(id) AS key", "1 AS version", "'' AS text")
    )
    table.compact()
    key_ranges_df = (
        table.read()
        .groupBy(F.input_file_name())
        .agg(F.min("key").alias("low"), F.max("key").alias("high"))
    )
    bounds = [
        bound for key_range in rows(key_ranges_df, "low", "high") for bound in key_range
    ]
    assert len(bounds) == 16
    assert bounds == sorted(bounds)
    with pytest.raises(TruncationNotConfirmedError):
        table.load(frame())


def test_writer_deletes_only_its_own_superseded_versions(spark, output, monkeypatch):
    monkeypatch.setattr(versions, "GRACE_WRITES", 1)
    folders = []
    for writer in [
        versions.VersionStore(spark, output),
        *[versions.VersionStore(spark, output)] * 3,
    ]:
        with writer.write(replacing_from=0) as folder:
            folders.append(folder)
    assert [version.path for version in writer.current()] == [folders[3]]
    assert writer.replaced() == [folders[0], folders[2]]


def test_cassandra_upsert_skips_null_keys_and_stale_rows(spark, frame, monkeypatch):
    existing_df = frame(("a", 5, "old"), ("b", 5, "old"))
    save_calls = []
    monkeypatch.setattr(DataFrameReader, "load", lambda _, **options: existing_df)
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: save_calls.append((rows(writer._df), options)),
    )
    table = CassandraTable(
        spark, "shop", "states", LATEST_VERSION_WINS, {"pushdown": "true"}
    )
    assert (
        table.upsert(
            frame(("a", 4, "late"), ("b", 6, "new"), ("c", 1, "new"), (None, 9, ""))
        )
        == 1
    )
    expected_options = {
        "format": "org.apache.spark.sql.cassandra",
        "keyspace": "shop",
        "table": "states",
        "pushdown": "true",
    }
    assert save_calls == [([("b", 6, "new"), ("c", 1, "new")], expected_options)]


def test_retried_batch_writes_only_missing_partitions(spark, output, frame):
    write_batch_once(frame(("a", 1, "first try")), output, 3, ["key"])
    write_batch_once(
        frame(("a", 1, "second try"), ("b", 1, "second try")), output, 3, ["key"]
    )
    assert read_parquet_rows(spark, output, "key", "batch_id", "text") == [
        ("a", 3, "first try"),
        ("b", 3, "second try"),
    ]
    assert sorted(path.name for path in Path(output).iterdir()) == ["key=a", "key=b"]


def test_materialize_writes_stable_rows_to_checkpoint_dir(spark, setting, output):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    setting("spark.checkpoint.dir", output)
    timestamps_df = materialize(
        spark.range(5).select(F.current_timestamp().alias("now")), "times"
    )
    assert rows(timestamps_df, "now") == rows(timestamps_df, "now")
    assert all(output in file for file in timestamps_df.inputFiles())


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_temporary_settings_respect_user_config_and_revert_on_exit(spark, setting):
    setting("spark.weirflow.chosen", "by the user")
    with temporary_settings(
        spark, {"spark.weirflow.chosen": "default", "spark.weirflow.open": "default"}
    ):
        assert spark.conf.get("spark.weirflow.chosen") == "by the user"
        assert spark.conf.get("spark.weirflow.open") == "default"
    assert spark.conf.get("spark.weirflow.open", None) is None
