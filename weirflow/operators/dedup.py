"""Deduplication by key. Duplicates are partially aggregated before the shuffle, so a hot key costs one row per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.operators.windows import has_watermark
from weirflow.session import get_shuffle_partitions

# The duplicates of a row are expanded in chunks of this size.
COPIES_PER_PIECE = 10_000


def get_latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    newest_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the full row with the greatest ``newest_by`` per key. Nulls sort lowest, and null is a valid key.

    Ties are broken by the greatest remaining columns, so a retried task picks the same row. ``count_as`` names an
    extra column with the number of input rows for the key.
    """
    sort_cols = [
        *newest_by,
        *(name for name in rows.columns if name not in (*key, *newest_by)),
    ]
    latest_df = rows.groupBy(*key).agg(
        F.max(F.struct(*sort_cols)).alias("_newest"), F.count("*").alias("_copies")
    )
    output_cols = [
        name if name in key else F.col("_newest")[name].alias(name)
        for name in rows.columns
    ]
    return latest_df.select(
        *output_cols, *([F.col("_copies").alias(count_as)] if count_as else [])
    )


def count_duplicates(rows: DataFrame, count_as: str = "copy_count") -> DataFrame:
    """Return each distinct row with its occurrence count."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(count_as))


def expand_duplicates(
    rows: DataFrame, count_col: str = "copy_count", number_as: str | None = None
) -> DataFrame:
    """Repeat each row by its ``count_col`` value, which must be positive, distributing large counts across all tasks.

    ``number_as`` names an extra column with the zero-based index of each copy of a row.
    """
    last_index = F.col(count_col) - 1
    chunk_start = F.col("_first")
    chunks_df = rows.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last_index, F.lit(COPIES_PER_PIECE)))
    )
    copy_index = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + COPIES_PER_PIECE - 1, last_index))
    )
    expanded_df = chunks_df.repartition(
        get_shuffle_partitions(rows.sparkSession)
    ).withColumn(number_as or "_number", copy_index)
    return expanded_df.drop(count_col, "_first", "_number")


def deduplicate_stream(
    stream_df: DataFrame, key: Sequence[str], unbounded: bool = False
) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. Requires update output mode.

    Streaming ``dropDuplicates`` shuffles every duplicate to the task that owns its key, which stalls on a burst with
    one hot key. This uses an aggregation instead, so duplicates are combined map-side. The state tracks the first
    and last micro-batch of each key, and a key is new if and only if the two are the same.

    A key's state is evicted when the watermark passes its event-time column or window. A key without one causes
    unbounded state growth, and is rejected unless ``unbounded`` is set.
    """
    if stream_df.isStreaming and not unbounded and not has_watermark(stream_df, key):
        raise ValueError(
            f"none of {list(key)} carries a watermark, so no key would ever be forgotten"
        )
    value_cols = [name for name in stream_df.columns if name not in key]
    agg_exprs = [
        F.min("_batch_time").alias("_first_seen"),
        F.max("_batch_time").alias("_last_seen"),
    ]
    if value_cols:
        agg_exprs.append(F.max(F.struct(*value_cols)).alias("_row"))
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*key)
        .agg(*agg_exprs)
        .filter(F.col("_first_seen") == F.col("_last_seen"))
        .select(
            *(
                name if name in key else F.col("_row")[name].alias(name)
                for name in stream_df.columns
            )
        )
    )


def anti_join(
    rows: DataFrame,
    seen_df: DataFrame,
    key: Sequence[str],
    nullable: Sequence[str] = (),
) -> DataFrame:
    """Return the rows whose key is not in ``seen_df``. Key columns listed in ``nullable`` use null-safe equality.

    The other key columns use standard equality, which lets Spark push later filters on them down to ``seen_df`` too.
    """
    return _join_on_keys(rows, seen_df, key, nullable, "left_anti")


def among(
    rows: DataFrame,
    seen_df: DataFrame,
    key: Sequence[str],
    nullable: Sequence[str] = (),
) -> DataFrame:
    """Return the rows whose key is in ``seen_df``. This left semi join is the complement of ``anti_join``."""
    return _join_on_keys(rows, seen_df, key, nullable, "left_semi")


def _join_on_keys(
    rows: DataFrame,
    seen_df: DataFrame,
    key: Sequence[str],
    nullable: Sequence[str],
    how: str,
) -> DataFrame:
    seen_keys_df = seen_df.select(*(F.col(name).alias(f"_seen_{name}") for name in key))
    key_pairs = {name: (F.col(name), F.col(f"_seen_{name}")) for name in key}
    conditions = [
        left.eqNullSafe(right) if name in nullable else left == right
        for name, (left, right) in key_pairs.items()
    ]
    return rows.join(seen_keys_df, conditions, how)
