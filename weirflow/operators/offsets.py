"""Topic offset analysis: sizes, offset gaps and retention simulation."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirflow.storage import materialize

# Gaps are detected hierarchically: within blocks of 2**14 offsets, then of 2**39, then across the whole partition.
# Offsets are unique within a partition, so no window ever holds more than 2**25 rows.
_BLOCK_BITS = (14, 39, None)


def get_partition_offsets(messages: DataFrame) -> DataFrame:
    """Return the earliest offset, the next offset to be written and the message count per topic and partition."""
    return messages.groupBy("topic", "msg_partition").agg(
        F.min("msg_offset").alias("earliest_offset"),
        (F.max("msg_offset") + 1).alias("latest_offset"),
        F.count("*").alias("message_count"),
    )


def get_topic_sizes(messages: DataFrame) -> DataFrame:
    """Return each topic's size as implied by its latest offsets, with its expired and actual message counts."""
    return (
        get_partition_offsets(messages)
        .groupBy("topic")
        .agg(
            F.count("*").alias("partition_count"),
            F.sum("latest_offset").alias("latest_offset_sum"),
            F.sum("earliest_offset").alias("expired_count"),
            F.sum("message_count").alias("message_count"),
        )
    )


def simulate_retention(messages: DataFrame, retention: timedelta) -> DataFrame:
    """Report what would expire under ``retention`` per topic and partition, as of the latest ``received_at``.

    A log is only truncated from its start, so an old message is retained if an unexpired one has a lower offset.
    """
    as_of_micros = messages.agg(F.unix_micros(F.max("received_at"))).first()[0] or 0
    is_within_retention = F.unix_micros(
        "sent_at"
    ) >= as_of_micros - retention // timedelta(microseconds=1)
    start_offset = F.coalesce(
        F.min(F.when(is_within_retention, F.col("msg_offset"))), F.max("msg_offset") + 1
    )
    # One row per partition. Materialize it so Spark knows it is small and avoids shuffling the messages.
    cutoffs = materialize(
        messages.groupBy("topic", "msg_partition").agg(
            start_offset.alias("earliest_offset")
        ),
        "cuts",
    )
    is_expired = F.col("msg_offset") < F.col("earliest_offset")
    return (
        messages.join(cutoffs, ["topic", "msg_partition"])
        .groupBy(*cutoffs.columns)
        .agg(
            F.count_if(~is_expired).alias("kept_count"),
            F.count_if(is_expired).alias("expired_count"),
            F.coalesce(
                F.sum(F.when(is_expired, F.octet_length("msg_value"))), F.lit(0)
            ).alias("expired_value_bytes"),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return one row per range of missing offsets between two messages in a partition. Expects a single topic.

    A topic has few partitions, so sorting each in one task would not scale. Adjacent offset ranges are compared
    within small blocks, and only the first and last offset of each block are passed to the next level.
    """
    ranges = _find_offset_runs(messages)
    levels = []
    for bits in _BLOCK_BITS:
        with_block = ranges.withColumn(
            "block", F.shiftright("low", bits) if bits else F.lit(0)
        )
        block_window = Window.partitionBy("msg_partition", "block").orderBy("low")
        levels.append(
            with_block.select(
                "msg_partition",
                F.lag("high").over(block_window).alias("previous"),
                "low",
            )
        )
        ranges = with_block.groupBy("msg_partition", "block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return (
        reduce(DataFrame.unionByName, levels)
        .filter(F.col("previous") + 1 < F.col("low"))
        .select(
            "msg_partition",
            (F.col("previous") + 1).alias("first_missing"),
            (F.col("low") - 1).alias("last_missing"),
            (F.col("low") - F.col("previous") - 1).alias("missing_count"),
        )
    )


def _find_offset_runs(messages: DataFrame) -> DataFrame:
    """Return contiguous offset ranges, ``low`` to ``high``. Offsets are packed into 64-bit bitmaps for the shuffle."""
    bitmaps = messages.groupBy(
        "msg_partition", F.col("msg_offset").bitwiseAND(~63).alias("base")
    ).agg(F.expr("bit_or(shiftleft(1L, int(msg_offset & 63)))").alias("held"))

    def find_bounds(shifted_bitmap: Column) -> Column:
        boundary_bits = F.col("held").bitwiseAND(F.bitwise_not(shifted_bitmap))
        return F.filter(
            F.sequence(F.lit(0), F.lit(63)),
            lambda pos: F.getbit(boundary_bits, pos) == 1,
        )

    starts = find_bounds(F.shiftleft("held", 1)).alias("first")
    ends = find_bounds(F.shiftrightunsigned("held", 1)).alias("last")
    runs = bitmaps.select("msg_partition", "base", F.inline(F.arrays_zip(starts, ends)))
    return runs.selectExpr(
        "msg_partition", "base + first AS low", "base + last AS high"
    )
