"""Tests for plans with time-dependent, random or approximate columns.

Deterministic columns are compared against reference SQL; the rest are checked against their invariants.
"""

import bisect
import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from tests.support.results import assert_matches_sql, rows, sql_rows
from weirflow.ml.water import MEASUREMENTS
from weirflow.plans import (
    categories,
    houses,
    orders,
    sql_parts,
    topics,
    water,
    windowed,
)


@pytest.fixture(params=["larger_tables", "odd_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_recent(timestamp: datetime) -> bool:
    return abs(datetime.now(UTC) - timestamp.replace(tzinfo=UTC)) < timedelta(
        minutes=10
    )


def is_approx_quantile(value, sorted_values: list, quantile: float) -> bool:
    """Return whether ``value`` occurs within ``len(sorted_values) / 1000 + 1`` ranks of the given ``quantile``."""
    min_rank = bisect.bisect_left(sorted_values, value) + 1
    max_rank = bisect.bisect_right(sorted_values, value)
    tolerance = len(sorted_values) / 1000 + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


@pytest.mark.parametrize(
    ("plan", "most_load_times"),
    [
        (categories.category_batch_load, 1),
        (categories.category_finite_stream_load, 1),
        (categories.category_endless_stream_load, 2),
    ],
)
def test_category_loads_write_every_line_with_current_timestamp(
    spark, data_dir, plan, most_load_times
):
    loaded_df = plan(spark, data_dir)
    assert_matches_sql(loaded_df.drop("p_date"), data_dir, categories.CATEGORIES_SQL)
    timestamps = {timestamp for (timestamp,) in rows(loaded_df, "p_date")}
    assert len(timestamps) <= most_load_times
    assert all(
        len(timestamp) == 14 and is_recent(datetime.strptime(timestamp, "%Y%m%d%H%M%S"))
        for timestamp in timestamps
    )


def test_published_lines_fill_three_partitions_without_offset_gaps(spark, data_dir):
    published_df = topics.topic_publish_lines(spark, data_dir)
    assert rows(published_df, "key_text", "value_text") == sql_rows(
        data_dir, "SELECT NULL, line_text FROM pair_lines"
    )
    partition_offsets = rows(published_df, "msg_partition", "msg_offset")
    assert partition_offsets == sorted(
        (i % 3, i // 3) for i in range(len(partition_offsets))
    )


def test_live_table_returns_delivered_orders_with_single_query_timestamp(
    spark, data_dir
):
    delivered_df = orders.orders_live_table_delivered(spark, data_dir)
    reference_sql = f"{orders.ARCHIVED_ORDERS_SQL} WHERE order_status = 'delivered'"
    assert_matches_sql(delivered_df.drop("ts_column"), data_dir, reference_sql)
    timestamps = set(rows(delivered_df, "ts_column"))
    assert len(timestamps) <= 1
    assert all(is_recent(timestamp) for (timestamp,) in timestamps)


def test_routed_orders_are_complete_with_random_value_and_timestamp(spark, data_dir):
    routed_df = orders.orders_route_to_folders(spark, data_dir)
    assert_matches_sql(
        routed_df.drop("random_digit_column", "ts_column"),
        data_dir,
        orders.ROUTED_ORDERS_SQL,
    )
    generated_values = rows(routed_df, "random_digit_column", "ts_column")
    assert all(
        number in range(101) and is_recent(timestamp)
        for number, timestamp in generated_values
    )
    assert len({number for number, _ in generated_values}) >= min(
        len(generated_values), 80
    )


def test_rate_limited_read_respects_limit_and_offset_order(spark, data_dir):
    consumed_df = topics.orders_rate_limited_read(spark, data_dir)
    reference_sql = (
        f"SELECT msg_partition, msg_offset, order_id FROM {sql_parts.decode_orders()}"
    )
    assert_matches_sql(consumed_df.drop("batch_id"), data_dir, reference_sql)

    actual = rows(consumed_df, "msg_partition", "msg_offset", "batch_id")
    batch_sizes = Counter(batch_id for *_, batch_id in actual)
    assert sorted(batch_sizes) == list(range(len(batch_sizes)))
    assert len(batch_sizes) <= 8
    assert all(size <= math.ceil(len(actual) / 4) for size in batch_sizes.values())
    in_offset_order = [(partition, batch_id) for partition, _, batch_id in actual]
    assert in_offset_order == sorted(in_offset_order)


def test_progress_report_accounts_for_every_message(spark, larger_tables):
    report = (
        topics.stream_progress_report(spark, larger_tables)
        .orderBy("batch_id")
        .toPandas()
    )
    assert [(report.input_rows.sum(),)] == sql_rows(
        larger_tables, "SELECT count(*) FROM order_messages"
    )
    assert list(report.batch_id) == list(range(len(report)))
    assert report.is_active.all()
    assert report.watermark.is_monotonic_increasing
    assert (
        report[["state_rows", "state_bytes", "forgotten_rows", "dropped_rows"]].sum()
        > 0
    ).all()
    assert not spark.streams.active


def test_lag_quantiles_are_within_rank_tolerance(spark, data_dir):
    lags = defaultdict(list)
    for table in ("order_messages", "order_item_messages"):
        for topic, lag in sql_rows(
            data_dir,
            f"SELECT topic, epoch_us(received_at) - epoch_us(sent_at) FROM {table}",
        ):
            lags[topic].append(lag)
    actual = rows(topics.message_lag_quantiles_approx(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (topic, percentile) for topic in sorted(lags) for percentile in (50, 90, 95, 99)
    ]
    for topic, percentile, count, lag in actual:
        assert count == len(lags[topic])
        assert is_approx_quantile(lag, lags[topic], percentile / 100)


def test_hourly_estimates_are_close_to_exact_distinct_counts(spark, data_dir):
    actual = rows(windowed.hourly_distinct_orders_approx(spark, data_dir))
    for estimated, expected in zip(
        actual, sql_rows(data_dir, windowed.HOURLY_DISTINCT_SQL), strict=True
    ):
        assert estimated[:2] == expected[:2]
        assert estimated[2:] == pytest.approx(expected[2:], rel=0.05)


def test_approximate_medians_are_within_rank_tolerance(spark, data_dir):
    actual = rows(water.water_medians_approx(spark, data_dir))
    assert [name for name, *_ in actual] == sorted(MEASUREMENTS)
    for name, value_count, missing_count, median in actual:
        values = [
            value
            for (value,) in sql_rows(
                data_dir, f"SELECT {name} FROM water_samples WHERE isfinite({name})"
            )
        ]
        assert value_count == len(values)
        assert [(value_count + missing_count,)] == sql_rows(
            data_dir, "SELECT count(*) FROM water_samples"
        )
        assert is_approx_quantile(median, values, 0.5) if values else median is None


def test_random_split_holds_out_about_20_percent_of_each_large_city(spark, data_dir):
    split_by_id = dict(rows(houses.house_train_test_split(spark, data_dir)))
    sales = sql_rows(data_dir, "SELECT row_id, city FROM house_prices")
    assert list(split_by_id) == [row_id for row_id, _ in sales]
    splits_by_city = defaultdict(list)
    for row_id, city in sales:
        splits_by_city[city].append(split_by_id[row_id])
    for group in [list(split_by_id.values()), *splits_by_city.values()]:
        if len(group) >= 100:
            assert group.count("test") / len(group) == pytest.approx(
                0.2, abs=2 / math.sqrt(len(group))
            )
