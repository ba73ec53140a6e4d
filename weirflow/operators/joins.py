"""Skew-resistant joins: micro-batch to table, and stream to stream.

Spark's built-in skew handling is not enough for these. It cannot split streaming state, and it detects skew from the
compressed size of a shuffle partition, which misses hot keys whose rows are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.operators.dedup import expand_duplicates
from weirflow.operators.windows import Windows, flatten_window
from weirflow.session import fits_broadcast, get_shuffle_partitions
from weirflow.storage import cached

# Minimum row count for a hot key, and the sample fraction used to detect hot keys. Sampling only affects how the
# work is distributed, never the result.
HOT_ROWS = 100_000
GLIMPSE = 0.01

_SALTS_PER_TASK = 4

# Maximum size, in 64-bit words, of the bitmap of a micro-batch's join keys.
_BITMAP_WORDS = 2**20

# Number of streaming rows a task pre-aggregates at a time.
_COMBINE_BATCH_SIZE = 500_000


def hot_keys(rows: DataFrame, key: str) -> list:
    """Return the keys estimated to fill at least a quarter of a shuffle partition (at most four per partition)."""
    with cached(
        rows.sample(GLIMPSE, seed=0).groupBy(key).agg(F.count("*").alias("_rows"))
    ) as counts:
        total = counts.agg(F.sum("_rows")).first()[0] or 0
        threshold = max(HOT_ROWS * GLIMPSE, total / _lanes(rows))
        return [
            row[key]
            for row in counts.filter(
                F.col(key).isNotNull() & (F.col("_rows") >= threshold)
            ).collect()
        ]


def join_table(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    row_id: Sequence[Column | str],
    how: str = "inner",
    hot_in_table: Sequence = (),
    cache: bool = False,
) -> DataFrame:
    """Inner or left join a batch of ``rows``, each identified by ``row_id``, with a table of any size.

    A table within Spark's broadcast threshold is broadcast. A larger one is prefiltered to the keys of ``rows`` before
    the shuffle. Rows with a hot key are salted and only their matches are replicated for every salt, so each pair
    still joins exactly once. This reads ``rows`` several times; with ``cache`` they are persisted, and the caller must
    unpersist them. ``hot_in_table`` is the table's ``hot_keys``, for an inner join with a table read directly from
    files.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, how)
    if cache:
        rows.persist()
    hot_in_rows = hot_keys(rows, key)
    num_salts = _lanes(rows)

    def assign_salt(
        skewed_keys: Sequence, id_columns: Sequence[Column | str]
    ) -> Column:
        needs_salt = F.col(key).isin(*skewed_keys) | F.col(key).isNull()
        return F.when(
            needs_salt, F.pmod(F.hash(*id_columns), F.lit(num_salts))
        ).otherwise(0)

    def explode_salts(skewed_keys: Sequence) -> Column:
        return F.explode(
            F.sequence(
                F.lit(0),
                F.when(F.col(key).isin(*skewed_keys), num_salts - 1).otherwise(0),
            )
        )

    left_df = rows.withColumn("_left_lane", assign_salt(hot_in_rows, row_id))
    right_df = prefilter_by_keys(table, rows, key)
    right_df = right_df.withColumn(
        "_right_lane", assign_salt(hot_in_table, [F.monotonically_increasing_id()])
    )
    joined = left_df.withColumn("_right_lane", explode_salts(hot_in_table)).join(
        right_df.withColumn("_left_lane", explode_salts(hot_in_rows)),
        [key, "_left_lane", "_right_lane"],
        how,
    )
    return joined.drop("_left_lane", "_right_lane")


def prefilter_by_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to the join keys of ``rows`` without shuffling it. False positives are possible."""
    key_hash = F.xxhash64(F.col(key).cast(table.schema[key].dataType))
    word = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit = F.pmod(key_hash, F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bitmap = rows.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return table.join(
        F.broadcast(bitmap),
        (word == F.col("_word")) & (F.bit_get("_bits", bit) == 1),
        "left_semi",
    )


@dataclass(frozen=True)
class WindowJoin:
    """A stream-stream join on ``key`` and tumbling window.

    Each task first pre-aggregates its rows to one count per key and window. Any key that becomes hot therefore reaches
    the state store as one row per task, and the counts are expanded back into matches across all tasks.

    The result has one row per match, with the key, the window bounds and ``has_partner``. With ``how="left"``, an
    unmatched left row is emitted once, when both watermarks have passed its window. State is evicted at that point, so
    ``windows`` needs a watermark delay. After a restart, Spark only advances once each side has received a new row.
    """

    key: str
    windows: Windows
    how: str = "inner"

    def __post_init__(self) -> None:
        if self.how not in ("inner", "left"):
            raise ValueError(f"how must be 'inner' or 'left', not {self.how!r}")
        if not self.windows.delay:
            raise ValueError(
                "a join of two streams needs a watermark delay, or it keeps every row for ever"
            )
        if self.windows.slide:
            raise ValueError("a join of two streams takes tumbling windows")

    def match(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Return the stream of match counts. Run it in append mode, and pass each micro-batch through ``expand``."""
        right_counts = self._counted(
            right_df.filter(F.col(self.key).isNotNull()), "_partners"
        )
        joined = self._counted(left_df, "_seekers").join(
            right_counts, [self.key, "window"], self.how
        )
        match_count = F.col("_seekers") * F.coalesce("_partners", F.lit(1))
        has_match = F.col("_partners").isNotNull().alias("has_partner")
        return flatten_window(
            joined.select(
                self.key, "window", has_match, match_count.alias("match_count")
            )
        )

    def expand(self, batch_df: DataFrame) -> DataFrame:
        """Expand a micro-batch of counts from ``match`` into one row per match."""
        return expand_duplicates(batch_df, "match_count")

    def _counted(self, rows: DataFrame, count_as: str) -> DataFrame:
        """Count rows per key and window within each task.

        Uses Arrow because Spark's streaming aggregations are stateful and cannot feed this join.
        """
        time_column = self.windows.time_column
        batch_size = _COMBINE_BATCH_SIZE

        def aggregate_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
            groups = pa.Table.from_batches(batches).group_by(
                ["key", "start"], use_threads=False
            )
            counts = groups.aggregate([("time", "max"), ([], "count_all")]).select(
                ["key", "time_max", "count_all"]
            )
            return counts.rename_columns(["key", "time", "count"]).to_batches()

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer: list[pa.RecordBatch] = []
            for batch in batches:
                if sum(map(len, buffer)) >= batch_size:
                    yield from aggregate_batches(buffer)
                    buffer.clear()
                buffer.append(batch)
            yield from aggregate_batches(buffer) if buffer else ()

        start = F.window(time_column, self.windows.length).start
        windowed = rows.select(
            F.col(self.key).alias("key"),
            F.col(time_column).alias("time"),
            start.alias("start"),
        )
        schema = f"key {rows.schema[self.key].dataType.simpleString()}, time timestamp, count bigint"
        counts = windowed.mapInArrow(aggregate_partition, schema).toDF(
            self.key, time_column, count_as
        )
        return self.windows.assign(counts, self.key, count_as)


def _lanes(rows: DataFrame) -> int:
    return _SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
