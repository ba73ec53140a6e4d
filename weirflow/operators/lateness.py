"""Message lateness metrics for choosing a watermark delay."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.operators.joins import join_table
from weirflow.operators.medians import SKETCH_ACCURACY
from weirflow.operators.running import running_max
from weirflow.schemas import POSITION_COLUMNS
from weirflow.session import coalesce_for_aggregation
from weirflow.storage import materialize

# The jobs' default watermark delays, plus two longer ones for comparison.
DEFAULT_DELAY_MINUTES = (1, 2, 10, 60, 360, 1440)

_MICROSECOND = timedelta(microseconds=1)


def summarize_polls(messages: DataFrame) -> DataFrame:
    """Return each poll's minimum ``sent_at`` (``oldest``) and the maximum over all earlier polls (``newest_seen``).

    A poll is identified by ``received_at``. The running maximum reads one row per poll, regardless of poll size.
    """
    bounds = messages.groupBy("received_at").agg(
        F.min("sent_at").alias("oldest"), F.max("sent_at").alias("newest")
    )
    with_running_max = running_max(bounds, "newest", ["received_at"])
    return with_running_max.select(
        "received_at", "oldest", F.col("newest_before").alias("newest_seen")
    )


def find_late_messages(messages: DataFrame, delay: timedelta) -> DataFrame:
    """Return messages sent before ``watermark_at``, the maximum ``sent_at`` of earlier polls minus ``delay``."""
    watermark = F.timestamp_micros(
        F.unix_micros("newest_seen") - delay // _MICROSECOND
    ).alias("watermark_at")
    late_polls = (
        summarize_polls(messages)
        .filter(F.col("oldest") < watermark)
        .select("received_at", watermark)
    )
    # Materialize the late polls so their size is known. Messages are only shuffled if it is too large to broadcast.
    joined = join_table(
        messages, materialize(late_polls, "late-polls"), "received_at", POSITION_COLUMNS
    )
    return joined.filter(F.col("sent_at") < F.col("watermark_at")).select(
        *messages.columns, "watermark_at"
    )


def count_late_messages(messages: DataFrame, delay_minutes: Sequence[int]) -> DataFrame:
    """Count the messages that would be late under each watermark delay."""
    min_delay = min(delay_minutes)
    lateness_micros = F.unix_micros("watermark_at") - F.unix_micros("sent_at")
    message_count = F.lit(messages.count()).cast("bigint").alias("message_count")

    def summarize_delay(minutes: int) -> Column:
        late_count = F.count_if(
            lateness_micros > timedelta(minutes=minutes - min_delay) // _MICROSECOND
        )
        return F.struct(
            F.lit(minutes).alias("delay_minutes"),
            message_count,
            late_count.alias("late_count"),
        )

    candidates = find_late_messages(
        messages.select(*POSITION_COLUMNS, "sent_at", "received_at"),
        timedelta(minutes=min_delay),
    )
    return candidates.agg(
        F.array(*map(summarize_delay, delay_minutes)).alias("outcomes")
    ).select(F.inline("outcomes"))


def compute_lag_quantiles(messages: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles of the send-to-receive lag, using one mergeable sketch per topic."""
    lag = F.unix_micros("received_at") - F.unix_micros("sent_at")
    quantiles = F.percentile_approx(
        lag, [p / 100 for p in percentiles], SKETCH_ACCURACY
    ).alias("lags")
    stats = (
        coalesce_for_aggregation(messages)
        .groupBy("topic")
        .agg(F.count("*").alias("message_count"), quantiles)
    )
    percentile_lags = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "lags")
    ).alias("percent_point", "lag_micros")
    return stats.select("*", percentile_lags).select(
        "topic", "percent_point", "message_count", "lag_micros"
    )
