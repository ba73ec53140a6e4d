"""Strict parsing of string fields into typed values.

Spark's casts are lenient: they accept ``1d`` and ``0x1p3`` as doubles and ``2024`` as a timestamp. This module
accepts only standard formats and returns null for anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampType,
)

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?\z"
NAIVE_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)

# The CSV parser fails on lines with more than maxColumns fields, including any beyond the schema. The default is 20,480.
WIDE_CSV_OPTIONS = {"maxColumns": "1000000"}


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if invalid. Timestamps without a time zone are treated as UTC."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, TimestampType):
        with_utc_suffix = F.when(
            text.rlike(NAIVE_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z"))
        )
        return with_utc_suffix.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text).try_cast(
            data_type
        )
    return text.try_cast(data_type)


def is_blank(line: Column | str) -> Column:
    """Return whether the line is empty or contains only spaces."""
    return F.ltrim(line) == ""
