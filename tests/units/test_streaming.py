"""Tests for starting, resuming and stopping streaming queries."""

import threading
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.inputs import message
from tests.support.results import rows, read_parquet_rows
from weirflow.jobs.orders import ROUTE_COUNTS_SPEC, count_routes
from weirflow.sources.ticks import read_rate_stream
from weirflow.stores.keyed import ParquetKeyedTable
from weirflow.streaming.control import (
    get_active_stream_statuses,
    monitor_queries,
    stop_streams,
)
from weirflow.streaming.progress import recording_progress
from weirflow.streaming.runs import OwnershipConflictError
from weirflow.streaming.sinks import to_batch_folders, to_console, to_parquet


def test_checkpoint_and_output_must_map_one_to_one(spark, feed, output, run):
    feed.send(message())
    messages_df = feed.topic.read_stream(spark)
    monitor_queries(to_parquet(messages_df, output, run))
    with pytest.raises(OwnershipConflictError):
        to_parquet(messages_df, f"{output}-other", run)
    with pytest.raises(OwnershipConflictError):
        to_parquet(messages_df, output, run.branch("other"))
    with pytest.raises(OwnershipConflictError):
        to_parquet(messages_df, output, replace(run, reset=True))
    monitor_queries(to_parquet(messages_df, f"file://{output}/", run))
    assert len(read_parquet_rows(spark, output)) == 1


def test_topic_is_reprocessed_only_on_reset(spark, feed, output, run):
    feed.send(message(), message())
    table = ParquetKeyedTable(spark, output, ROUTE_COUNTS_SPEC)
    input_row_counts = []
    for reset in (False, False, True, False):
        query = count_routes(spark, feed.topic, table, replace(run, reset=reset))
        monitor_queries(query)
        input_row_counts.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
    assert input_row_counts == [2, 0, 2, 0]
    assert rows(table.read()) == [("unknown", 2)]


def test_progress_report_includes_batches_evicted_from_recent_progress(
    spark, setting, feed, output, run
):
    setting("spark.sql.streaming.numRecentProgressUpdates", 2)
    for _ in range(5):
        feed.send(message(), message())
    rate_limited_topic = replace(
        feed.topic, messages_per_trigger=5, messages_per_file=2
    )
    with recording_progress(spark, f"{output}-progress") as recorder:
        query = to_batch_folders(rate_limited_topic.read_stream(spark), output, run)
        monitor_queries(query)
        assert rows(recorder.report(query), "batch_id", "input_rows") == [
            (0, 4),
            (1, 4),
            (2, 2),
        ]
    assert len(query.recentProgress) < 3


def test_file_exceeding_message_limit_fails_query(spark, feed, output, run):
    feed.send(message(), message(), message())
    rate_limited_topic = replace(
        feed.topic, messages_per_trigger=2, messages_per_file=2
    )
    with pytest.raises(
        StreamingQueryException, match="from-0.parquet holds more than 2 messages"
    ):
        monitor_queries(to_parquet(rate_limited_topic.read_stream(spark), output, run))


def test_console_sink_prints_batch_row_count_and_first_rows(spark, capsys, feed, run):
    feed.send(*(message() for _ in range(30)))
    monitor_queries(
        to_console(
            feed.topic.read_stream(spark).selectExpr(
                "concat('offset ', msg_offset) AS line"
            ),
            run,
        )
    )
    stdout = capsys.readouterr().out
    assert "Batch 0: 30 rows" in stdout
    assert stdout.count("|offset ") == 20


def test_lists_and_stops_all_active_streams(spark, feed, output, run):
    periodic_runner = replace(run, trigger_seconds=1)
    queries = [
        to_parquet(
            feed.topic.read_stream(spark),
            f"{output}/{name}",
            periodic_runner.branch(name),
        )
        for name in "ab"
    ]
    names = {query.name for query in queries}
    assert set(get_active_stream_statuses(spark)) == names
    assert set(stop_streams(spark.streams.active)) == names
    assert get_active_stream_statuses(spark) == {}


def test_stop_request_terminates_unbounded_stream_cleanly(spark, output, run):
    stop_request = threading.Event()
    query = to_parquet(
        read_rate_stream(spark), output, replace(run, trigger_seconds=0.2)
    )
    threading.Timer(1, stop_request.set).start()
    monitor_queries(query, stop_request=stop_request)
    assert not query.isActive
    assert query.exception() is None


def test_query_failure_stops_other_monitored_queries(spark, feed, output, run):
    feed.send(message())
    messages_df = feed.topic.read_stream(spark)
    periodic_runner = replace(run, trigger_seconds=1)
    healthy_query = to_parquet(messages_df, f"{output}/a", periodic_runner.branch("a"))
    failing_query = to_parquet(
        messages_df.filter("raise_error(topic) IS NULL"),
        f"{output}/b",
        periodic_runner.branch("b"),
    )
    with pytest.raises(StreamingQueryException):
        monitor_queries(healthy_query, failing_query)
    assert not healthy_query.isActive


def test_starting_stream_preserves_session_config(spark, feed, output, run):
    conf_before = spark.conf.getAll
    monitor_queries(
        to_parquet(
            feed.topic.read_stream(spark), output, replace(run, state_on_disk=True)
        )
    )
    assert spark.conf.getAll == conf_before
