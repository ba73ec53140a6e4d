"""Tumbling and sliding time windows for streaming and batch DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WATERMARK_METADATA_KEY = "spark.watermarkDelayMs"


@dataclass(frozen=True)
class Windows:
    """Windows over ``time_column``, aligned to the Unix epoch, with an inclusive start and an exclusive end.

    Windows are tumbling unless ``slide`` is set. ``delay`` is how far the watermark trails the maximum event time;
    without it a stream never closes a window.
    """

    time_column: str
    length: str
    slide: str | None = None
    delay: str | None = None

    def assign(self, rows: DataFrame, *keep: Column | str) -> DataFrame:
        """Select the ``keep`` columns and a ``window`` struct, once for each window that contains the row.

        The watermark is set on the timestamp before windowing. Spark also accepts a watermark on the window struct,
        but derives a meaningless time from it and then never closes any window.
        """
        watermarked = (
            rows.withWatermark(self.time_column, self.delay) if self.delay else rows
        )
        return watermarked.select(
            *keep, F.window(self.time_column, self.length, self.slide)
        )

    def label(self, rows: DataFrame) -> DataFrame:
        """Add ``window_start`` and ``window_end``, emitting each row once for each window that contains it."""
        return flatten_window(self.assign(rows, *rows.columns))

    def count(
        self, rows: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
    ) -> DataFrame:
        """Compute ``message_count`` and the extra aggregates in ``also``, grouped by window and the ``by`` columns."""
        windowed = self.assign(
            rows, *(name for name in rows.columns if name != self.time_column)
        )
        return flatten_window(
            windowed.groupBy(*by, "window").agg(
                F.count("*").alias("message_count"), *also
            )
        )


def flatten_window(rows: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end`` at the same position."""
    columns = rows.columns
    window_index = columns.index("window")
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return rows.select(*columns[:window_index], *bounds, *columns[window_index + 1 :])


def has_watermark(rows: DataFrame, columns: Sequence[str]) -> bool:
    """Return whether any of the columns is a watermarked timestamp, or a window over one."""
    return any(
        _WATERMARK_METADATA_KEY in rows.schema[name].metadata for name in columns
    )
