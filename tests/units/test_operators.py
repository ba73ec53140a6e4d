"""Tests for the generic operators against plain Python results, including skewed keys."""

import itertools
import math
import random
import statistics
from datetime import timedelta

import pytest

from tests.support.inputs import HOUR, timestamp_at, message, make_messages_df
from tests.support.results import query_plan, rows
from weirflow.operators import lookups
from weirflow.operators.csv_lines import infer_schema
from weirflow.operators.dedup import deduplicate_stream, get_latest_per_key, anti_join
from weirflow.operators.lateness import find_late_messages
from weirflow.operators.medians import exact_medians, fill_missing
from weirflow.operators.offsets import find_offset_gaps
from weirflow.operators.running import number_rows, running_max, running_sums
from weirflow.operators.windows import Windows
from weirflow.session import create_literal_df
from weirflow.sources.tables import read_table


@pytest.fixture
def many_tasks(setting):
    """Disable AQE partition coalescing so work is split across tasks as it would be on a large table."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_running_aggregates_span_partitions(spark, many_tasks):
    rng = random.Random(1)
    data = [
        (index, rng.choice(["hot", "hot", "cold", None]), rng.randrange(-9, index + 1))
        for index in range(300)
    ]
    df = create_literal_df(spark, data, "place int, team string, value bigint")
    preceding = [
        [value for _, row_team, value in data[:index] if row_team == team]
        for index, team, _ in data
    ]
    totals = [
        sum(value for _, row_team, value in data if row_team == team)
        for _, team, _ in data
    ]

    sums_df = running_sums(df, ["value"], ["place"], within=["team"])
    expected = zip(range(300), map(sum, preceding), totals, strict=True)
    assert rows(sums_df, "place", "value_before", "value_total") == list(expected)
    max_df = running_max(df, "value", ["place"], within=["team"])
    assert rows(max_df, "place", "value_before") == list(
        enumerate(max(values, default=None) for values in preceding)
    )


def test_row_numbers_are_contiguous_across_uneven_partitions(spark):
    numbered_df = number_rows(
        spark.range(0, 100, 1, 7).filter("id < 9 OR id > 60"), "number"
    )
    assert rows(numbered_df, "number") == [(number,) for number in range(48)]


def test_latest_per_key_keeps_entire_row_and_uses_partial_aggregation(spark):
    data = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "undated"),
        (None, 1, "x"),
        (None, 1, "y"),
    ]
    df = create_literal_df(spark, data, "key string, version int, text string")
    latest_df = get_latest_per_key(df, ["key"], ["version"], count_as="copies")
    assert rows(latest_df) == [(None, 1, "y", 2), ("a", 2, None, 3)]
    assert "partial_max" in query_plan(latest_df)


def test_anti_join_is_null_safe(spark):
    df = create_literal_df(
        spark, [("a", None), ("a", 1), (None, None)], "x string, y int"
    )
    assert rows(
        anti_join(df, df.filter("y IS NULL"), ["x", "y"], nullable=["x", "y"])
    ) == [("a", 1)]


def test_deduplication_with_unbounded_state_requires_opt_in(spark, feed):
    watermarked_df = feed.topic.read_stream(spark).withWatermark(
        "received_at", "1 hour"
    )
    with pytest.raises(ValueError, match="watermark"):
        deduplicate_stream(watermarked_df, ["topic"])
    assert deduplicate_stream(watermarked_df, ["topic"], unbounded=True).isStreaming


def test_windows_include_their_start_and_exclude_their_end(spark):
    messages_df = make_messages_df(
        spark, [message(received=seconds) for seconds in (0, 29.999999, 30, 60)]
    )
    assert rows(Windows("received_at", "1 minute").count(messages_df)) == [
        (timestamp_at(0), timestamp_at(60), 3),
        (timestamp_at(60), timestamp_at(120), 1),
    ]
    sliding_df = Windows("received_at", "1 minute", "30 seconds").count(messages_df)
    assert rows(sliding_df, "window_start", "message_count") == [
        (timestamp_at(-30), 2),
        (timestamp_at(0), 3),
        (timestamp_at(30), 2),
        (timestamp_at(60), 1),
    ]


def test_finds_offset_gaps_within_and_between_blocks(spark):
    rng = random.Random(2)
    boundary_offsets = [
        boundary + delta
        for boundary in (64, 2**14, 2**15, 2**39, 2**62)
        for delta in range(-64, 70)
    ]
    offsets_by_partition = {
        0: sorted(rng.sample(boundary_offsets, 600)),
        1: list(range(5, 300)),
        2: [63, 128],
        3: [9],
    }
    positions = [
        (partition, offset)
        for partition, offsets in offsets_by_partition.items()
        for offset in offsets
    ]
    assert rows(
        find_offset_gaps(
            create_literal_df(spark, positions, "msg_partition int, msg_offset bigint")
        )
    ) == [
        (partition, low + 1, high - 1, high - low - 1)
        for partition, offsets in offsets_by_partition.items()
        for low, high in itertools.pairwise(offsets)
        if high - low > 1
    ]


def test_lateness_watermark_uses_only_strictly_earlier_polls(spark, many_tasks):
    first_poll = [message(received=0, sent=5 * HOUR), message(received=0, sent=0)]
    second_poll = [
        message(received=1, sent=4 * HOUR),
        message(received=1, sent=4 * HOUR - 1),
    ]
    late_df = find_late_messages(
        make_messages_df(spark, first_poll + second_poll), timedelta(hours=1)
    )
    assert rows(late_df, "msg_offset", "watermark_at") == [(3, timestamp_at(4 * HOUR))]


@pytest.mark.parametrize("count", [1, 2, 101, 200])
def test_exact_medians_ignore_null_and_non_finite_values(spark, many_tasks, count):
    rng = random.Random(count)
    data = [
        (rng.random(), rng.choice([5.0, rng.uniform(0, 9)]), None) for _ in range(count)
    ]
    non_finite_rows = [(math.inf, math.nan, math.nan), (None, math.inf, -math.inf)]
    df = create_literal_df(
        spark, data + non_finite_rows, "plain double, tied double, void double"
    )
    plain, tied, _ = zip(*data, strict=True)
    expected = {
        "plain": statistics.median(plain),
        "tied": statistics.median(tied),
        "void": None,
    }
    assert exact_medians(df, df.columns) == expected


def test_fill_missing_preserves_infinity_and_returns_null_without_fill_value(spark):
    df = create_literal_df(
        spark,
        [(value, value) for value in (None, math.nan, math.inf)],
        "a double, b double",
    )
    assert rows(fill_missing(df, {"a": 7.0, "b": None})) == [
        (7, None),
        (7, None),
        (math.inf, math.inf),
    ]


def test_single_incompatible_value_widens_inferred_type(spark):
    lines = [
        'Small,"Big, whole",Huge,Mixed,When,Never,Word,Void',
        "1,1,1,1,2025-03-10 00:00:00,2025-03-10 00:00:00,1,",
        "   ",
        f'-2,{2**31},{2**63},2.5e1,,2025-02-30 00:00:00,n/a,"",surplus',
    ]
    numbered_lines = [
        (line_no, line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    schema = infer_schema(
        create_literal_df(
            spark, numbered_lines, "line_id bigint, line_no int, line_text string"
        )
    )
    assert {field.name: field.dataType.simpleString() for field in schema} == {
        "Small": "int",
        "Big, whole": "bigint",
        "Huge": "double",
        "Mixed": "double",
        "When": "timestamp",
        "Never": "string",
        "Word": "string",
        "Void": "string",
    }


def test_lookups_push_down_filters_and_preview_avoids_shuffle(spark, sample_tables):
    names_df = read_table(spark, sample_tables, "customer_names")
    assert "EqualTo(cid,a)" in query_plan(lookups.filter_equal(names_df, "cid", "a"))
    assert "In(cid, [a,b])" in query_plan(
        lookups.filter_in(names_df, "cid", ["a", "b"])
    )
    assert "GreaterThanOrEqual(cid,a), LessThanOrEqual(cid,b)" in query_plan(
        lookups.filter_between(names_df, "cid", "a", "b")
    )
    assert "Exchange" not in query_plan(lookups.preview(names_df, "cid"))
