"""Tests for report plans on small synthetic inputs with hand-computed expected results."""

import math

import pytest

from tests.support.inputs import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_at,
    message,
    order_json,
    write_table,
)
from tests.support.results import rows
from weirflow.ml.houses import NUMERIC_FEATURES
from weirflow.ml.water import MEASUREMENTS
from weirflow.plans import audits, houses, ingest, topics, water
from weirflow.schemas import SOURCE_TABLE_SCHEMAS


@pytest.fixture
def report(spark, tmp_path):
    """Run a plan over the given tables, with offsets and line ids filled in. All other tables are empty."""

    def run_plan(plan, **tables):
        for name, schema in SOURCE_TABLE_SCHEMAS.items():
            numbered_rows = [
                {"msg_offset": n, "line_id": n, **row}
                for n, row in enumerate(tables.get(name, []))
            ]
            write_table(tmp_path / f"{name}.parquet", numbered_rows, schema)
        return plan(spark, str(tmp_path))

    return run_plan


def make_sale(row_id, price, city, country="Norland"):
    return dict.fromkeys(NUMERIC_FEATURES, 1) | {
        "row_id": row_id,
        "price": price,
        "city": city,
        "country": country,
    }


def make_feed_lines(feed, *texts):
    return [
        {"feed": feed, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(["header", *texts], 1)
    ]


def test_unknown_customers(report):
    events = [
        ("a", "known", 0),
        ("b", "new", 9),
        ("b", "new", 5),
        (None, "new", 7),
        ("c", "KNOWN", 1),
        ("d", None, 2),
    ]
    messages = [
        message(order_json(order_id, customer=customer), time)
        for order_id, customer, time in events
    ]
    result_df = report(
        audits.orders_unknown_customers,
        order_messages=messages,
        customer_names=[{"cid": "known"}],
    )
    assert rows(result_df) == [
        ("KNOWN", 1, 1, timestamp_at(1)),
        ("new", 3, 1, timestamp_at(5)),
    ]


def test_delivery_totals_use_latest_status_by_event_time(report):
    messages = [
        message(order_json("a", "delivered"), received=1, sent=9),
        message(order_json("a", "shipped"), received=2, sent=8),
        message(order_json("b", "created"), 1),
        message(order_json("b", None), 2),
        message(order_json("moved", "created"), 1),
        message(order_json("moved", "approved", customer="c2"), 2),
    ]
    names = [{"cid": "c1", "full_name": "One"}, {"cid": "c2"}, {"cid": "idle"}]
    result_df = report(
        audits.customer_delivery_totals, order_messages=messages, customer_names=names
    )
    assert rows(result_df) == [("c1", "One", 1, 0, 1), ("c2", None, 0, 1, 0)]


def test_status_reconciliation(report):
    messages = [
        message(order_json(order_id, "delivered"))
        for order_id in ("a", "b", "fresh", None)
    ]
    archived_statuses = [
        ("a", "created"),
        ("a", "shipped"),
        ("b", "shipped"),
        ("old", None),
        (None, "lost"),
    ]
    archive = [
        {"order_id": order_id, "order_status": status}
        for order_id, status in archived_statuses
    ]
    assert rows(
        report(
            audits.archive_status_reconciliation,
            order_messages=messages,
            order_archive=archive,
        )
    ) == [
        ("archive_only", None, None, 1),
        ("both", "shipped", "delivered", 2),
        ("stream_only", None, "delivered", 1),
    ]


def test_retention_keeps_expired_message_that_follows_unexpired_one(report):
    times = [0, DAY, 0, 2 * DAY]
    messages = [
        *(message("12345", time) for time in times),
        message("123", DAY - 1, msg_partition=1),
    ]
    result_df = report(topics.topic_retention_preview, order_messages=messages)
    assert rows(result_df) == [("orders", 0, 1, 3, 1, 5), ("orders", 1, 5, 0, 1, 3)]


def test_busiest_orders_are_counted_per_window(report):
    events = [
        ("a", 0),
        ("a", 599),
        ("a", 600),
        ("b", 700),
        ("b", 701),
        ("b", 702),
        *[(None, 0)] * 4,
    ]
    result_df = report(
        topics.topic_busiest_orders,
        order_messages=[
            message(order_json(order_id), time) for order_id, time in events
        ],
    )
    assert [(row.order_id, row.message_count) for row in result_df.collect()] == [
        ("b", 3),
        ("a", 2),
        ("a", 1),
    ]


def test_message_is_late_only_when_lag_exceeds_watermark_delay(report):
    lags = [MINUTE, MINUTE + 1, 11 * MINUTE, 7 * HOUR]
    messages = [
        message(sent=DAY),
        message(sent=0),
        *(message(received=1, sent=DAY - lag) for lag in lags),
    ]
    result_df = report(topics.watermark_delay_tradeoff, order_messages=messages)
    assert rows(result_df) == [
        (1, 6, 3),
        (2, 6, 2),
        (10, 6, 2),
        (60, 6, 1),
        (360, 6, 1),
        (1440, 6, 0),
    ]


def test_field_defects_distinguish_empty_from_malformed(report):
    lines = make_feed_lines(
        "water", "7.0,1,1,1,1,1,1,1,1,1", "n/a,,1,1,1,1,1,1,1,0.5", ",2", "  "
    )
    actual = {
        row[1]: row[2:]
        for row in rows(report(ingest.scoring_field_defects, scoring_lines=lines))
    }
    assert [actual[name] for name in ("ph", "hardness", "potability")] == [
        (3, 1, 1),
        (3, 1, 0),
        (3, 1, 1),
    ]
    assert actual["city"] == (0, 0, 0)


def test_drift_is_kolmogorov_smirnov_statistic(report):
    sample = dict.fromkeys(MEASUREMENTS, 1.0) | {"potability": 1}
    samples = [
        sample | {"row_id": row_id, "ph": float(row_id)} for row_id in range(1, 6)
    ]
    lines = make_feed_lines("water", "3,1,2", "9,1,2", ",1,2")
    drift_df = report(
        water.water_measurement_drift, water_samples=samples, scoring_lines=lines
    )
    actual = {row[0]: row[1:] for row in rows(drift_df)}
    assert [actual[name] for name in ("ph", "hardness", "solids")] == [
        (4, 2, 0.5),
        (4, 3, 0),
        (4, 3, 1),
    ]


def test_baseline_rmse(report):
    # The mean training price is 300 overall and 150 for Birch.
    sales = [
        make_sale(1, 100, "Birch"),
        make_sale(2, 200, "Birch"),
        make_sale(3, 600, "Elm"),
    ]
    sales += [make_sale(5, 180, "Birch"), make_sale(10, 340, None)]
    assert rows(report(houses.house_price_baseline_rmse, house_prices=sales)) == [
        ("city_mean", 2, pytest.approx(math.sqrt((30**2 + 40**2) / 2))),
        ("overall_mean", 2, pytest.approx(math.sqrt((120**2 + 40**2) / 2))),
    ]


def test_city_only_in_test_or_invalid_rows_is_unseen(report):
    sales = [
        make_sale(1, 1, "Birch"),
        make_sale(5, 1, "Elm"),
        make_sale(2, None, "Fir"),
    ]
    locations = [
        "Birch,,Norland",
        "Elm,,Norland",
        "Elm,,",
        "Fir,,Sudland",
        "birch,,Norland",
        ",,Norland",
    ]
    lines = make_feed_lines("houses", *("," * 15 + location for location in locations))
    result_df = report(
        houses.house_unseen_categories, house_prices=sales, scoring_lines=lines
    )
    assert rows(result_df) == [
        ("city", "Elm", 2),
        ("city", "Fir", 1),
        ("city", "birch", 1),
        ("country", "Sudland", 1),
    ]
