"""Tests for the order jobs, including restarts and micro-batch replays."""

import logging
from dataclasses import replace
from functools import partial

import pytest

from tests.support.inputs import (
    DAY,
    timestamp_at,
    delete_last_commit,
    message,
    order_json,
)
from tests.support.results import sum_plan_metric, rows, state_rows, read_parquet_rows
from weirflow.jobs import orders
from weirflow.operators.messages import decode_json
from weirflow.schemas import ORDER_FIELDS
from weirflow.sources.topics import FolderTopic
from weirflow.stores.keyed import ParquetKeyedTable
from weirflow.streaming.control import monitor_queries, stop_streams


def republish_as_json(spark, topic, output, run):
    return orders.republish_orders(spark, topic, FolderTopic(output), "json", run)


@pytest.mark.parametrize(
    "job",
    [
        orders.archive_orders,
        orders.route_statuses,
        orders.route_stamped_orders,
        orders.validate_orders,
        orders.drop_resent_changes,
        republish_as_json,
    ],
)
def test_output_is_exactly_once_after_crash_between_write_and_commit(
    spark, feed, output, run, job
):
    start_query = partial(job, spark, feed.topic, output, run)
    feed.send(message(order_json("a")), message(order_json("b", "delivered")))
    monitor_queries(start_query())
    feed.send(message(order_json("c", None)))
    monitor_queries(start_query())
    delete_last_commit(run)
    feed.send(message(order_json("d")))
    monitor_queries(start_query())
    output_rows = read_parquet_rows(spark, output)
    assert len(output_rows) == len(set(output_rows)) == 4


def test_archive_prefilters_by_status_before_parsing(spark, feed, output, run):
    shipped_message = message(
        order_json("a", "shipped", order_delivered_carrier_date="2025-03-10")
    )
    feed.send(*[shipped_message] * 20, *[message(order_json("b", "delivered"))] * 2)
    query = orders.archive_orders(spark, feed.topic, output, run, "delivered")
    monitor_queries(query)
    assert read_parquet_rows(spark, output, "order_id", "msg_offset") == [
        ("b", 20),
        ("b", 21),
    ]
    assert (
        sum_plan_metric(
            query._jsq.streamingQuery().lastExecution().executedPlan(),
            "Generate",
            "numOutputRows",
        )
        == 2
    )


@pytest.mark.parametrize(
    "status", ["delivered", "livré", "on hold", "", "true", "1.5", '["a",1]', "d\ufffd"]
)
def test_archive_status_filter_matches_any_json_encoding(
    spark, feed, output, run, status
):
    # Synthetic messages, some deliberately malformed.
    encodings = [
        b'"delivered"',
        rb'"deliv\u0065red"',
        b'"Delivered"',
        '"livré"'.encode(),
        rb'"livr\u00e9"',
    ]
    encodings += [
        b'"on hold"',
        b'""',
        b"true",
        b'"true"',
        b"15e-1",
        b'[ "a", 1 ]',
        b'"d\xff"',
        b"null",
    ]
    payloads = [
        b'{"order_id": "a", "order_status" : %s }' % encoding for encoding in encodings
    ]
    payloads += [
        order_json(None, "delivered"),
        order_json("delivered", before={"order_status": "delivered"}),
    ]
    payloads += [
        b'{"order_id": "\xe2", "order_status": "delivered"}',
        order_json(status="delivered")[:-1],
        "{}",
        "",
        None,
    ]
    feed.send(*map(message, payloads * 2))
    monitor_queries(orders.archive_orders(spark, feed.topic, output, run, status))
    columns = "order_status", "order_id", "msg_offset"
    decoded = rows(decode_json(feed.topic.read(spark), ORDER_FIELDS), *columns)
    expected = [row for row in decoded if row[0] == status]
    assert expected
    assert read_parquet_rows(spark, output, *columns) == expected


def test_live_table_is_queryable_while_stream_runs(spark, feed, output, run):
    query = orders.append_to_live_table(
        spark, feed.topic, "orders_so_far", output, replace(run, trigger_seconds=0)
    )
    try:
        for expected_count in (1, 2):
            feed.send(
                message(order_json(status="delivered")),
                message(order_json(status="Delivered")),
            )
            query.processAllAvailable()
            assert (
                orders.query_live_table(spark, "orders_so_far").count()
                == expected_count
            )
        assert spark.table("orders_so_far").count() == 4
    finally:
        stop_streams([query])


def test_routing_logs_row_counts_per_route_for_each_micro_batch(
    spark, feed, output, run, caplog
):
    caplog.set_level(logging.INFO, "weirflow")
    feed.send(
        *(
            message(order_json(status=status))
            for status in ["delivered", "", "delivered ", None]
        )
    )
    monitor_queries(orders.route_stamped_orders(spark, feed.topic, output, run))
    assert (
        "batch 0: 4 input rows, routes {'delivered': 1, 'not_delivered': 2, 'unknown': 1}"
        in caplog.text
    )


def test_every_message_is_either_accepted_or_quarantined(spark, feed, output, run):
    # The malformed payloads are synthetic test data.
    feed.send(
        message(order_json("")),
        message(None),
        message(b"{\xff"),
        message('{"Order_Id":"a"}'),
    )
    monitor_queries(orders.validate_orders(spark, feed.topic, output, run))
    assert read_parquet_rows(
        spark, output, "msg_offset", "outcome", "order_id", "reason", "value_text"
    ) == [
        (0, "accepted", "", None, None),
        (1, "quarantine", None, "null_value", None),
        (2, "quarantine", None, "corrupt", "{\ufffd"),
        (3, "quarantine", None, "no_order_id", '{"Order_Id":"a"}'),
    ]


@pytest.mark.parametrize("state_on_disk", [False, True])
def test_dedup_drops_duplicates_and_keeps_originals_regardless_of_lateness(
    spark, feed, output, run, state_on_disk
):
    start_query = partial(
        orders.drop_resent_changes,
        spark,
        feed.topic,
        output,
        replace(run, state_on_disk=state_on_disk),
    )
    feed.send(
        message(order_json("a", None)),
        message(order_json("a", None)),
        message(order_json("b"), received=90 * DAY),
    )
    monitor_queries(start_query())
    feed.send(
        message(order_json("a", None), 91 * DAY, sent=0),
        message(order_json("a"), 91 * DAY, sent=0),
    )
    monitor_queries(start_query())
    changes = read_parquet_rows(spark, output, "order_id", "order_status", "sent_at")
    assert changes == [
        ("a", None, timestamp_at(0)),
        ("a", "created", timestamp_at(0)),
        ("b", "created", timestamp_at(90 * DAY)),
    ]


def test_dedup_horizon_bounds_state_size(spark, feed, output, run):
    feed.send(message(order_json("a")), message(order_json("b"), received=90 * DAY))
    query = orders.drop_resent_changes(spark, feed.topic, output, run, horizon="7 days")
    monitor_queries(query)
    assert read_parquet_rows(spark, output, "order_id") == [("a",), ("b",)]
    assert state_rows(query) == 1


def test_late_message_does_not_overwrite_newer_order_state(
    spark, feed, output, run, caplog
):
    caplog.set_level(logging.INFO, "weirflow")
    table = ParquetKeyedTable(spark, output, orders.ORDER_STATES_SPEC)
    start_query = partial(orders.keep_order_states, spark, feed.topic, table, run)
    feed.send(
        message(order_json("a", "delivered"), 10),
        message(order_json("b"), 10),
        message(None),
        message(None),
    )
    monitor_queries(start_query())
    feed.send(
        message(order_json("a", "shipped"), 20, sent=5),
        message(order_json("b", None), 20, sent=10),
    )
    monitor_queries(start_query())
    delete_last_commit(run)
    monitor_queries(start_query())
    assert rows(table.read(), "order_id", "order_status") == [
        ("a", "delivered"),
        ("b", None),
    ]
    assert "rejected 2 rows without a key" in caplog.text
