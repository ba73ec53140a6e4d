"""Deserialize messages into fields or text, and serialize text into messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.functions.codec import (
    is_empty_object,
    has_valid_sentinel,
    parse_json_with_sentinel,
    decode_utf8,
)


def decode_json(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse the top-level ``fields`` of each JSON ``msg_value`` into string columns, and add ``is_readable``.

    No message is dropped: a value that is not exactly one JSON object yields null fields. A field that is neither a
    string nor null is returned as compact JSON. Integers keep full precision; a number with a fraction or an exponent
    is formatted as the nearest double, so 12345678.5 becomes ``1.23456785E7``. Request only the fields you need; the
    parser skips the rest.
    """
    value = F.col("msg_value")
    parsed = F.col("_parsed")
    # Spark inlines a projected expression into every filter on it. Generator output is not inlined, so exploding
    # a one-element array ensures each message is parsed only once.
    return (
        messages.withColumn(
            "_parsed", F.explode(F.array(parse_json_with_sentinel(value, fields)))
        )
        .withColumn("_members", F.when(has_valid_sentinel(parsed), parsed))
        .withColumn(
            "is_readable", F.col("_members").isNotNull() | is_empty_object(value)
        )
        .select(
            *messages.columns, *(f"_members.{name}" for name in fields), "is_readable"
        )
    )


def to_messages(df: DataFrame, column: str) -> DataFrame:
    """Convert each row to a publishable message with a null key and the string ``column`` as its value."""
    return df.select(
        F.lit(None).cast("binary").alias("msg_key"),
        F.col(column).cast("binary").alias("msg_value"),
    )


def with_decoded_text(messages: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``value_text``: the key and the full value decoded as UTF-8."""
    return messages.withColumns(
        {
            "key_text": decode_utf8(F.col("msg_key")),
            "value_text": decode_utf8(F.col("msg_value")),
        }
    )
