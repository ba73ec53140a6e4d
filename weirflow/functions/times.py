"""UTC dates and load timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def format_date_stamp(date: Column) -> Column:
    """Format a date as yyyyMMddHHmmss, with the time set to midnight."""
    return F.concat(_format_compact_date(date), F.lit("000000"))


def format_load_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyyMMddHHmmss in UTC."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(_SECONDS_PER_DAY))
    hhmmss = (
        F.floor(second_of_day / 3600) * 10_000
        + F.floor(second_of_day % 3600 / 60) * 100
        + second_of_day % 60
    )
    return F.concat(
        _format_compact_date(to_utc_date(timestamp)),
        F.lpad(hhmmss.cast("string"), 6, "0"),
    )


def format_load_datetime(load_time: datetime | None = None) -> str:
    """Format a Python datetime as yyyyMMddHHmmss in UTC, defaulting to the current time."""
    return f"{(load_time or datetime.now(UTC)).astimezone(UTC):%Y%m%d%H%M%S}"


def _format_compact_date(date: Column) -> Column:
    return F.replace(date.cast("string"), F.lit("-"))
