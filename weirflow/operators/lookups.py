"""Table lookups. The predicates are simple comparisons, so Spark can push them down to the data source."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def filter_equal(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return the rows where ``column`` equals ``value``."""
    return df.filter(F.col(column) == value)


def filter_in(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return the rows where ``column`` is in ``values``."""
    return df.filter(F.col(column).isin(*values))


def filter_between(df: DataFrame, column: str, low: object, high: object) -> DataFrame:
    """Return the rows where ``column`` is between ``low`` and ``high``, inclusive. Strings compare by code point."""
    return df.filter(F.col(column).between(low, high))


def log_match_count(matches: DataFrame, description: str) -> DataFrame:
    """Log the row count of a lookup result and return the result unchanged."""
    log.info("%s: %d matches", description, matches.count())
    return matches


def preview(df: DataFrame, key: str, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` rows by ``key``, numbered from 1 as ``row_no``. Each task emits only its top N."""
    top_rows = df.orderBy(key).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(key)).alias("row_no"), "*"
    )
