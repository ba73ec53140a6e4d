"""Tests for the order topic's enrichment joins and the fan-out job that uses one of them."""

import random
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support.inputs import (
    HOUR,
    MINUTE,
    AppendableTopic,
    timestamp_at,
    delete_last_commit,
    message,
    order_json,
)
from tests.support.results import rows, is_scan_shuffled, state_rows, read_parquet_rows
from weirflow.jobs import enrichment
from weirflow.jobs.fan_out import FanOut
from weirflow.operators import dedup, joins
from weirflow.operators.joins import WindowJoin
from weirflow.operators.windows import Windows
from weirflow.session import create_literal_df
from weirflow.sources.topics import FolderTopic
from weirflow.stores.keyed import ParquetKeyedTable
from weirflow.streaming.control import monitor_queries
from weirflow.streaming.runs import OwnershipConflictError, StreamRun

JOIN_RESULT_COLUMNS = ("order_id", "window_start", "has_item")


@pytest.fixture
def items(spark, tmp_path):
    return AppendableTopic(tmp_path / "items")


@pytest.fixture
def names(spark, tmp_path):
    table = ParquetKeyedTable(
        spark, str(tmp_path / "names"), enrichment.CUSTOMER_NAMES_SPEC
    )
    table.upsert(create_literal_df(spark, [("c1", "First")], table.schema))
    return table


@pytest.fixture
def large_tables(setting, monkeypatch):
    """Simulate large tables: disable auto-broadcast and partition coalescing, and use a 100-row hot key threshold."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(joins, "HOT_ROWS", 100)
    monkeypatch.setattr(joins, "GLIMPSE", 0.5)


def count_rows_per_file(spark, path):
    return [
        count
        for _, count in rows(
            spark.read.parquet(path).groupBy(F.input_file_name()).count()
        )
    ]


@pytest.mark.parametrize("broadcast_limit", ["10MB", -1])
def test_each_micro_batch_reads_latest_customer_names(
    spark, setting, feed, names, output, run, broadcast_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    query = enrichment.enrich_orders_with_names(
        spark, feed.topic, names.read, output, replace(run, trigger_seconds=0)
    )
    try:
        feed.send(
            message(order_json("a", customer="c1")),
            message(order_json("b", customer="c2")),
        )
        query.processAllAvailable()
        names.upsert(create_literal_df(spark, [("c2", None)], names.schema))
        feed.send(message(order_json("c", customer="c2")))
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_parquet_rows(spark, output, "oid", "cid", "full_name") == [
        ("a", "c1", "First"),
        ("c", "c2", None),
    ]


def test_hot_customer_key_is_distributed_across_tasks(
    spark, large_tables, feed, names, output, run
):
    feed.send(
        *[message(order_json("a", customer="c1"))] * 600,
        message(order_json("b", customer="c2")),
        message(None),
    )
    monitor_queries(
        enrichment.enrich_orders_with_names(
            spark, feed.topic, names.read, output, StreamRun(run.checkpoint)
        )
    )
    assert (
        read_parquet_rows(spark, output, "oid", "cid", "full_name")
        == [("a", "c1", "First")] * 600
    )
    assert max(count_rows_per_file(spark, output)) < 200
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_archive_join_handles_skew_on_either_or_both_sides(
    spark, large_tables, feed, output, run
):
    row_counts = {
        "topic": (300, 2),
        "archive": (2, 300),
        "both": (150, 150),
        "cold": (2, 3),
        "new": (5, 0),
        None: (3, 3),
    }
    feed.send(
        *(
            message(order_json(key))
            for key, (n_sent, _) in row_counts.items()
            for _ in range(n_sent)
        )
    )
    archive_rows = [
        (key, "shipped")
        for key, (_, n_archived) in row_counts.items()
        for _ in range(n_archived)
    ]
    create_literal_df(
        spark, archive_rows, "order_id string, order_status string"
    ).write.parquet(f"{output}-archive")
    archive_df = spark.read.parquet(f"{output}-archive")
    monitor_queries(
        enrichment.join_archive(
            spark, feed.topic, archive_df, output, StreamRun(run.checkpoint)
        )
    )
    match_counts = dict(rows(spark.read.parquet(output).groupBy("order_id").count()))
    assert match_counts == {"topic": 600, "archive": 600, "both": 22_500, "cold": 6}
    assert max(count_rows_per_file(spark, output)) < 5_000


def test_unknown_customer_does_not_overwrite_known_customer(
    spark, feed, names, output, run
):
    table = ParquetKeyedTable(spark, output, enrichment.CUSTOMER_BY_ORDER_SPEC)
    start_query = partial(
        enrichment.keep_customer_by_order, spark, feed.topic, names.read, table, run
    )
    feed.send(
        message(order_json("a", customer="c1")),
        message(order_json(None, customer="c1")),
    )
    monitor_queries(start_query())
    delete_last_commit(run)
    feed.send(message(order_json("a", customer="C1"), received=9))
    monitor_queries(start_query())
    assert rows(table.read(), "oid", "cid", "full_name") == [("a", "c1", "First")]


@pytest.mark.parametrize("on_disk", [False, True])
def test_join_matches_across_restarts_and_emits_unmatched_after_both_watermarks(
    spark, feed, items, output, run, on_disk
):
    run = replace(run, state_on_disk=on_disk)
    start_query = partial(
        enrichment.join_items, spark, feed.topic, items.topic, output, run, "left"
    )
    feed.send(message(order_json("a")), message(order_json("lonely")), message(None))
    items.send(message(order_json("b")), message(None, received=9 * HOUR))
    monitor_queries(start_query())
    feed.send(
        message(order_json("b"), 1),
        message(order_json("a"), 10 * MINUTE),
        message(order_json("z"), HOUR),
    )
    items.send(message(order_json("a"), 1), message(order_json("a"), 10 * MINUTE - 1))
    monitor_queries(start_query())
    matched = [
        ("a", timestamp_at(0), True),
        ("a", timestamp_at(0), True),
        ("b", timestamp_at(0), True),
    ]
    assert read_parquet_rows(spark, output, *JOIN_RESULT_COLUMNS) == matched

    feed.send(message(order_json("z"), HOUR))
    items.send(message(order_json("y"), 20 * MINUTE))
    query = start_query()
    monitor_queries(query)
    assert read_parquet_rows(spark, output, *JOIN_RESULT_COLUMNS) == [
        (None, timestamp_at(0), False),
        *matched,
        ("lonely", timestamp_at(0), False),
    ]
    assert state_rows(query) == 4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_pre_aggregating_duplicate_orders_preserves_join_results(
    spark, feed, items, output, run, how
):
    rng = random.Random(5)
    order_events, item_events = [], []
    for _ in range(2):
        order_events += [
            (rng.choice(["a", "b", "c", "d", "lonely", "alone"]), rng.choice([0, 600]))
            for _ in range(30)
        ]
        item_events += [
            (rng.choice("abcd"), rng.choice([0, 0, 0, 600])) for _ in range(6)
        ]
        feed.send(
            *(
                message(order_json(order_id), time)
                for order_id, time in order_events[-30:]
            )
        )
        items.send(
            *(
                message(order_json(order_id), time)
                for order_id, time in item_events[-6:]
            )
        )
        monitor_queries(
            enrichment.join_items(spark, feed.topic, items.topic, output, run, how)
        )
    for topic in (feed, items):
        topic.send(message(order_json("z"), HOUR))
    monitor_queries(
        enrichment.join_items(spark, feed.topic, items.topic, output, run, how)
    )

    matched = [
        (order_id, timestamp_at(time), True)
        for order_id, time in order_events
        for _ in range(item_events.count((order_id, time)))
    ]
    unmatched = [
        (order_id, timestamp_at(time), False)
        for order_id, time in order_events
        if (order_id, time) not in item_events
    ]
    expected = [
        *matched,
        ("z", timestamp_at(HOUR), True),
        *(unmatched if how == "left" else []),
    ]
    assert read_parquet_rows(spark, output, *JOIN_RESULT_COLUMNS) == sorted(expected)


@pytest.mark.parametrize("side", ["left", "right"])
def test_new_hot_key_is_aggregated_in_state_and_distributed_in_output(
    spark, monkeypatch, feed, items, output, run, side
):
    monkeypatch.setattr(dedup, "COPIES_PER_PIECE", 30)
    skewed_topic, other_topic = (feed, items) if side == "left" else (items, feed)
    start_query = partial(
        enrichment.join_items,
        spark,
        feed.topic,
        items.topic,
        output,
        replace(run, state_partitions=4),
    )
    other_topic.send(message(order_json("hot")))
    monitor_queries(start_query())
    skewed_topic.send(*(message(order_json("hot"), time) for time in range(400)))
    query = start_query()
    monitor_queries(query)
    assert state_rows(query) == 2
    assert sum(count_rows_per_file(spark, output)) == 400
    assert max(count_rows_per_file(spark, output)) < 200


def test_inner_join_cannot_resume_as_left_join(spark, feed, items, output, run):
    monitor_queries(enrichment.join_items(spark, feed.topic, items.topic, output, run))
    with pytest.raises(OwnershipConflictError):
        enrichment.join_items(spark, feed.topic, items.topic, output, run, "left")


def test_hot_keys_detects_all_skewed_keys(spark, large_tables):
    keys_df = spark.range(40_000).selectExpr(
        "if(id < 20000, id % 10, if(id < 35000, 100 + id % 50, NULL)) AS key"
    )
    assert sorted(joins.hot_keys(keys_df, "key")) == list(range(10))


def test_large_table_is_prefiltered_by_batch_keys_before_shuffle(spark, large_tables):
    large_df = spark.range(100_000).toDF("key")
    batch_df = spark.range(0, 300, 3).toDF("key")
    filtered_df = joins.prefilter_by_keys(large_df, batch_df, "key")
    assert set(rows(batch_df)) <= set(rows(filtered_df))
    assert filtered_df.count() < 105
    assert not is_scan_shuffled(filtered_df, "Range (0, 100000")


def test_large_archive_is_scanned_for_hot_keys_only_once(
    spark, large_tables, monkeypatch, feed, output, run
):
    scanned_columns = []
    original_hot_keys = joins.hot_keys
    for module in (joins, enrichment):
        monkeypatch.setattr(
            module,
            "hot_keys",
            lambda df, key: scanned_columns.append(df.columns)
            or original_hot_keys(df, key),
        )
    for order_id in "abc":
        feed.send(message(order_json(order_id)))
    archive_df = create_literal_df(
        spark, [("a", "shipped"), ("c", None)], "order_id string, order_status string"
    )
    rate_limited_topic = replace(
        feed.topic, messages_per_trigger=1, messages_per_file=1
    )
    monitor_queries(
        enrichment.join_archive(spark, rate_limited_topic, archive_df, output, run)
    )
    assert read_parquet_rows(spark, output, "order_id", "batch_id") == [
        ("a", 0),
        ("c", 2),
    ]
    assert scanned_columns.count(archive_df.columns) == 1


def test_stream_stream_join_requires_watermark():
    with pytest.raises(ValueError, match="watermark"):
        WindowJoin("order_id", Windows("received_at", "10 minutes"))


def test_fan_out_starts_all_streams_or_none(spark, feed, names, output, run):
    table = ParquetKeyedTable(
        spark, f"{output}/table", enrichment.CUSTOMER_BY_ORDER_SPEC
    )
    conflicting_fan_out = FanOut(
        f"{output}/same", FolderTopic(f"{output}/topic"), f"{output}/same", table
    )
    with pytest.raises(OwnershipConflictError):
        conflicting_fan_out.start(
            spark, feed.topic, names.read, replace(run, trigger_seconds=1)
        )
    assert not spark.streams.active
