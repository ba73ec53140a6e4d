"""Corpus-wide aggregation over words, shingles and substrings, without creating a Spark row for each one.

Documents are partitioned into *blocks* of a few megabytes, and keys into the same number of *shards*. A block sends
each distinct key once to that key's shard, and the shard responds. Even a hot key that makes up a third of the corpus
therefore costs its shard only one entry per block. Entries with the same destination are batched into a single
compressed row, a *packet*, which Spark shuffles.

With very many shards, a block would have only one or two entries per shard. In that case it sends to groups of shards,
and a second shuffle regroups the entries from many blocks by shard, so packets stay large at any corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from weirflow.llm.support.arrays import Groups, find_runs
from weirflow.llm.support.frames import Materializer, join_lookup
from weirflow.session import get_shuffle_partitions

BLOCK_BYTES = 8 * 2**20

# Maximum number of logical partitions that exchange packets in a single shuffle.
MAX_DIRECT = 2048

# Frequencies are capped at this value.
MAX_FREQUENCY = 2**16 - 1

_BLOCKS_PER_TASK = 16
_MAX_TASKS = 50_000

# Duplicates of a text are co-located until they fill about this fraction of a block.
_DUPLICATE_SHARE_THRESHOLD = 1 / 8

# Equal-length arrays: each entry's destination partition (``to``) and the fields of its packet schema.
Entries = dict[str, np.ndarray]


class PacketSchema:
    """A packet format, defined by the NumPy dtype of each field."""

    def __init__(self, **fields: str) -> None:
        self._fields = {"to": "i4", "sender": "i4", **fields}
        self.schema = ", ".join(
            [
                "place int",
                "first_sender int",
                *(f"`{name}` binary" for name in self._fields),
            ]
        )

    def pack(
        self, sender: np.ndarray | int, entries: Entries, group: int = 1
    ) -> pa.Table:
        """Serialize entries into one row per destination, or per ``group`` destinations, preserving entry order."""
        order = np.argsort(entries["to"], kind="stable")
        sorted_entries = {name: values[order] for name, values in entries.items()}
        sorted_entries["sender"] = (
            sender[order] if np.ndim(sender) else np.full(len(order), sender, np.int32)
        )
        starts, lengths = find_runs(sorted_entries["to"] // group)
        destinations = sorted_entries["to"][starts]
        senders = sorted_entries["sender"][starts]
        partition_ids = (
            destinations
            if group == 1
            else senders // group * group + destinations // group
        )

        bounds = list(zip(starts.tolist(), (starts + lengths).tolist(), strict=True))
        compress = zstandard.ZstdCompressor(level=1).compress
        columns = {"place": partition_ids.astype(np.int32), "first_sender": senders}
        for name, dtype in self._fields.items():
            values = sorted_entries[name].astype(dtype, copy=False)
            columns[name] = pa.array(
                [compress(values[start:stop].tobytes()) for start, stop in bounds],
                pa.binary(),
            )
        return pa.table(columns)

    def unpack(self, rows: pa.Table) -> SimpleNamespace:
        """Deserialize the fields and ``sender`` of all entries, ordered by sender. Skip packets of other schemas."""
        rows = (
            rows.select(["first_sender", *self._fields])
            .drop_null()
            .sort_by("first_sender")
        )
        decompress = zstandard.ZstdDecompressor().decompress
        buffers = {
            name: b"".join(map(decompress, rows[name].to_pylist()))
            for name in self._fields
        }
        return SimpleNamespace(
            **{
                name: np.frombuffer(buffers[name], dtype)
                for name, dtype in self._fields.items()
            }
        )

    def regroup(self, rows: pa.Table) -> pa.Table:
        """Repack the packets sent to a group of partitions into one packet per destination partition."""
        entries = vars(self.unpack(rows))
        return self.pack(entries.pop("sender"), entries)


_FINGERPRINT_COUNT_PACKET = PacketSchema(fingerprint="u4", times="u2")
_FREQUENCY_PACKET = PacketSchema(frequency="u2")


@dataclass(frozen=True)
class BlockLayout:
    """A layout of ``count`` logical partitions, each both a block and a shard, spread evenly over ``tasks`` tasks.

    Packets are addressed to groups of ``group`` partitions. A block holds ``mean_bytes`` of text on average.
    """

    count: int
    tasks: int
    group: int
    mean_bytes: float

    def deal(self, docs: DataFrame) -> DataFrame:
        """Add the partition id column ``place``. It depends only on the row, so a retried task gets the same block."""
        return docs.withColumn(
            "place", F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count)).cast("int")
        )

    def deal_by_text(self, docs: DataFrame, keep: Materializer) -> DataFrame:
        """Like ``deal``, but co-locate identical texts. Heavily duplicated texts are salted across partitions."""
        hashed_docs = docs.withColumn("digest", F.xxhash64("text"))
        n_salts = F.least(
            F.count("*"),
            F.ceil(
                _total_text_bytes() / (_DUPLICATE_SHARE_THRESHOLD * self.mean_bytes)
            ),
        )
        hot_digests = (
            hashed_docs.groupBy("digest")
            .agg(n_salts.alias("lanes"))
            .filter("lanes > 1")
            .hint("rebalance")
        )
        salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("lanes", F.lit(1)))
        partition_id = F.pmod(
            F.pmod("digest", F.lit(self.count)) + salt, F.lit(self.count)
        ).cast("int")
        return join_lookup(
            hashed_docs, "digest", keep(hot_digests), salt="doc_id"
        ).select(*docs.columns, partition_id.alias("place"))

    def shards(self, keys: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to its shard. Keys are range-partitioned, so responses in shard order are in key order."""
        return (((keys >> 32) * np.uint64(self.count)) >> 32).astype(np.int32)

    def each(
        self, work: Callable[..., pa.Table], schema: str, *tables: DataFrame
    ) -> DataFrame:
        """Apply ``work`` to each logical partition of one table, or of two cogrouped tables."""
        return self._at_places(lambda _, *rows: work(*rows), schema, tables)

    def send(
        self, work: Callable[..., Entries], kind: PacketSchema, *tables: DataFrame
    ) -> DataFrame:
        """Like ``each``, but ``work`` produces entries for other partitions, which are returned as packets."""
        sent = self._at_places(
            lambda partition_id, *rows: kind.pack(
                partition_id, work(*rows), self.group
            ),
            kind.schema,
            tables,
        )
        return self.deliver(kind, sent)

    def deliver(self, kind: PacketSchema, sent: DataFrame) -> DataFrame:
        """Regroup packets by destination partition if they were addressed to groups of partitions."""
        return sent if self.group == 1 else self.each(kind.regroup, kind.schema, sent)

    def frequencies(
        self,
        partitioned_docs: DataFrame,
        extract_keys: Callable[[pa.Table], np.ndarray],
    ) -> DataFrame:
        """Return packets with the corpus frequency of each block's keys. Read them with ``lookup_frequencies``.

        Only a 32-bit fingerprint of each key is shuffled. Frequencies are consistent across blocks and never
        undercounted, but about one key in several thousand is overcounted because of a fingerprint collision.
        """

        def count_block_keys(block: pa.Table) -> Entries:
            keys = np.sort(extract_keys(block))
            starts, counts = find_runs(keys)
            keys = keys[starts]
            return {
                "to": self.shards(keys),
                "fingerprint": keys,
                "times": counts.clip(max=MAX_FREQUENCY),
            }

        def merge_counts(received: pa.Table) -> Entries:
            entries = _FINGERPRINT_COUNT_PACKET.unpack(received)
            by_fingerprint = Groups(entries.fingerprint)
            totals = by_fingerprint.reduce(np.add, entries.times.astype(np.int64)).clip(
                max=MAX_FREQUENCY
            )
            return {
                "to": entries.sender,
                "frequency": by_fingerprint.spread(totals.astype(np.uint16)),
            }

        return self.send(
            merge_counts,
            _FREQUENCY_PACKET,
            self.send(count_block_keys, _FINGERPRINT_COUNT_PACKET, partitioned_docs),
        )

    def _at_places(
        self, work: Callable[..., pa.Table], schema: str, tables: tuple[DataFrame, ...]
    ) -> DataFrame:
        first, *rest = map(self._gathered, tables)
        if not rest:
            return first.applyInArrow(
                lambda key, rows: work(key[0].as_py(), rows), schema
            )
        return first.cogroup(*rest).applyInArrow(
            lambda key, rows, other_rows: work(key[0].as_py(), rows, other_rows), schema
        )

    def _gathered(self, rows: DataFrame) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both sides of a cogroup derive from the same table.
        return (
            rows.repartitionById(self.tasks, "place")
            .toDF(*rows.columns)
            .groupBy("place")
        )


def plan_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> BlockLayout:
    """Measure the total text size and choose enough partitions for blocks of ``block_bytes`` on average."""
    text_bytes = docs.agg(_total_text_bytes()).first()[0] or 1
    min_blocks = math.ceil(text_bytes / block_bytes)
    n_tasks = max(
        get_shuffle_partitions(docs.sparkSession),
        min(math.ceil(min_blocks / _BLOCKS_PER_TASK), _MAX_TASKS),
    )
    n_blocks = n_tasks * math.ceil(min_blocks / n_tasks)
    return BlockLayout(
        n_blocks,
        n_tasks,
        1 if n_blocks <= MAX_DIRECT else math.isqrt(n_blocks - 1) + 1,
        text_bytes / n_blocks,
    )


def measure_duplicate_share(docs: DataFrame) -> float:
    """Return the fraction of text bytes that exact deduplication would remove."""
    text_stats = docs.groupBy(F.xxhash64("text")).agg(
        _total_text_bytes().alias("bytes"), F.count("*").alias("copies")
    )
    return (
        text_stats.agg(F.expr("1 - sum(bytes / copies) / sum(bytes)")).first()[0] or 0.0
    )


def lookup_frequencies(keys: np.ndarray, received: pa.Table) -> np.ndarray:
    """Return the corpus frequency of each key that a block reported."""
    return Groups(keys).spread(_FREQUENCY_PACKET.unpack(received).frequency)


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that blocks expect."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def _total_text_bytes() -> Column:
    return F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 16)
