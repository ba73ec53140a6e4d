"""Tests for column expressions: payload encoding and decoding, field parsing, numeric checks and timestamps."""

import json
import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, TimestampType

from tests.support.inputs import DAY, timestamp_at, message, make_messages_df
from tests.support.results import query_plan, rows
from weirflow.functions.codec import json_text, row_text, decode_utf8
from weirflow.functions.fields import parse_field
from weirflow.functions.numbers import is_finite, is_multiple
from weirflow.functions.times import (
    format_date_stamp,
    format_load_timestamp,
    format_load_datetime,
    to_utc_date,
)
from weirflow.operators.messages import decode_json
from weirflow.session import create_literal_df

# Synthetic payloads that are not a single valid JSON object.
MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"a":"1"}]',
    '{"a":"1"',
    '{"a":"1","b":',
    '{"a":"1",}',
    "{'a':'1'}",
    '{"a":NaN}',
    '{"a":"1"} rubbish',
    '{"a":"1"}{"a":"2"}',
    '{"a":"1"},{"a":"2"}',
    '{"a":"1"}}',
    '{"a":"1"}]}',
    '{"a":"1"},null]}',
    '{"a":"1"},null],"more":[0',
    '{"a":"line\nbreak"}',
]


def evaluate_expression(spark, expression, values, data_type):
    """Evaluate an expression over a ``value`` column built from ``values``, returning results in input order."""
    df = create_literal_df(spark, enumerate(values), f"place int, value {data_type}")
    return [result for _, result in rows(df.select("place", expression))]


def decode_values(spark, values):
    decoded_df = decode_json(
        make_messages_df(spark, [message(value) for value in values]), ["a", "b"]
    )
    return [row[1:] for row in rows(decoded_df, "msg_offset", "a", "b", "is_readable")]


def test_malformed_payloads_are_flagged_unreadable(spark):
    actual = dict(
        zip(MALFORMED_PAYLOADS, decode_values(spark, MALFORMED_PAYLOADS), strict=True)
    )
    assert actual == dict.fromkeys(MALFORMED_PAYLOADS, (None, None, False))


def test_extracts_exact_top_level_keys_as_strings(spark):
    expected = {
        "{}": (None, None),
        " {\t}\r\n": (None, None),
        '{"a":"}","b":"é"}\n': ("}", "é"),
        ' {\n"b": "", "a": " x "} ': (" x ", ""),
        '{"A":"1","other":{"a":"2"},"b":null}': (None, None),
        '{"a": 7, "b": true}': ("7", "true"),
        '{"a": {"x": [1, null]}, "b": [ ]}': ('{"x":[1,null]}', "[]"),
        r'{"a":"é\n\"", "_broken":"1"}': ('é\n"', None),
    }
    assert decode_values(spark, expected) == [
        (*fields, True) for fields in expected.values()
    ]


def test_integers_keep_precision_and_decimals_parse_as_doubles(spark):
    values = [
        '{"a":123456789012345678901234567890,"b":1.50}',
        '{"a":12345678.5,"b":[2e0]}',
    ]
    assert decode_values(spark, values) == [
        ("123456789012345678901234567890", "1.5", True),
        ("1.23456785E7", "[2.0]", True),
    ]


def test_decoding_fuzzed_payloads_matches_python_json_parser(spark):
    rng = random.Random(6)

    def generate_fuzzed_payload() -> str:
        """Build a synthetic payload with a few characters inserted, replaced or deleted."""
        chars = list('{"a":"x","c":{"a":[1,null]},"b":"y"}')
        for _ in range(rng.randrange(1, 4)):
            start = rng.randrange(len(chars) + 1)
            chars[start : start + rng.choice([0, 0, 1, 5])] = rng.choice(
                ["", *'{}[]",: \n\\é1']
            )
        return "".join(chars)

    def decode_with_stdlib(text: str) -> tuple:
        try:
            parsed = json.loads(text)
        except ValueError:
            return None, None, False
        fields = parsed.get("a"), parsed.get("b")
        return (
            *(
                (
                    field
                    if isinstance(field, str | None)
                    else json.dumps(field, separators=",:")
                )
                for field in fields
            ),
            True,
        )

    values = [generate_fuzzed_payload() for _ in range(5000)]
    assert dict(zip(values, decode_values(spark, values), strict=True)) == {
        value: decode_with_stdlib(value) for value in values
    }


def test_filter_on_decoded_field_does_not_reparse_json(spark, feed):
    feed.send(message())
    filtered_df = decode_json(feed.topic.read(spark), ["a", "b"]).filter(
        "a = 'x' AND b IS NOT NULL"
    )
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )
    assert "Exchange" not in query_plan(filtered_df)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.none() | st.text(), st.none() | st.text()),
        min_size=20,
        max_size=40,
    )
)
def test_json_round_trip_preserves_fields(spark, pairs):
    payloads = evaluate_expression(
        spark,
        json_text([F.col("value.a"), F.col("value.b")]),
        pairs,
        "struct<a string, b string>",
    )
    assert [tuple(map(json.loads(payload).get, "ab")) for payload in payloads] == pairs
    assert decode_values(spark, payloads) == [(*pair, True) for pair in pairs]


def test_row_text_is_unaffected_by_legacy_cast_config(spark, setting):
    setting("spark.sql.legacy.castComplexTypesToString.enabled", True)
    actual = evaluate_expression(
        spark, row_text([F.col("value"), F.lit(7)]), ['a, "b"', "", None], "string"
    )
    assert actual == ['{a, "b", 7}', "{, 7}", "{null, 7}"]


def test_invalid_bytes_become_replacement_characters(spark):
    decoded = evaluate_expression(
        spark,
        decode_utf8(F.col("value")),
        [b"a\xffb", b"", None, "é".encode()],
        "binary",
    )
    assert decoded == ["a�b", "", None, "é"]


@pytest.mark.parametrize(
    ("kind", "fitting", "misfits"),
    [
        (
            IntegerType(),
            {"+5": 5, "-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", " 5", "5\n", "5.0", "٥", "-"],
        ),
        (
            DoubleType(),
            {"1.5": 1.5, "-.5": -0.5, "5.": 5, "1E+3": 1000},
            ["1d", "0x1p3", "NaN", "1e", ".", "n/a"],
        ),
        (
            TimestampType(),
            {
                "2025-03-10 00:00:01": timestamp_at(1),
                "2025-03-10T01:00:00.5+01:00": timestamp_at(0.5),
            },
            ["2025", "2025-02-30 00:00:00", "10/03/2025"],
        ),
    ],
)
def test_parse_field_is_strict_and_returns_null_for_invalid_values(
    spark, kind, fitting, misfits
):
    parsed = evaluate_expression(
        spark, parse_field(F.col("value"), kind), [*fitting, *misfits], "string"
    )
    assert parsed == [*fitting.values(), *[None] * len(misfits)]


def test_is_finite_rejects_null_nan_and_infinity(spark):
    values = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    assert evaluate_expression(spark, is_finite("value"), values, "double") == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_is_multiple_handles_zero_and_negative_numbers(spark):
    assert evaluate_expression(
        spark, is_multiple("value", 10), [0, -20, -5, 5], "bigint"
    ) == [True, True, False, False]


def test_timestamps_format_in_utc_regardless_of_session_time_zone(spark, setting):
    setting("spark.sql.session.timeZone", "Asia/Kathmandu")
    timestamps = [
        timestamp_at(DAY - 0.001),
        timestamp_at(3661),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    formatted = evaluate_expression(
        spark,
        F.array(
            format_load_timestamp("value"), format_date_stamp(to_utc_date("value"))
        ),
        timestamps,
        "timestamp",
    )
    assert formatted == [
        [f"{ts:%Y%m%d%H%M%S}", f"{ts:%Y%m%d}000000"] for ts in timestamps
    ]
    assert (
        format_load_datetime(
            timestamp_at(0).replace(tzinfo=timezone(timedelta(hours=2)))
        )
        == "20250309220000"
    )
