"""Document packing into training sequences that each contain the sources in their target proportions.

Each source is a queue of tokens. For each sequence, a deficit round-robin scheduler visits the queues in order: a queue
is credited with its share of the remaining capacity, emits the integer part of that credit as tokens, and carries the
fractional part to the next sequence. The last queue fills the sequence, so only the corpus's final one needs padding.

The deficits after any number of sequences can be computed in closed form. Tasks can therefore schedule segments
(contiguous ranges of sequences) independently, each starting from the final deficits of the previous segment, and the
combined result matches a single sequential run.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.llm.support.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_runs,
)
from weirflow.llm.support.frames import keep_result, sum_by_source
from weirflow.llm.support.texts import chunks
from weirflow.llm.tokens import Encoder, Tokenization
from weirflow.operators.running import running_sums
from weirflow.session import get_shuffle_partitions, temporary_settings

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_SEGMENT = 2048

# Input splits per tokenization task, chosen so that most words occur more than once within a task.
_SPLITS_PER_TASK = 8

# Keep Arrow batches small: the JVM and Python hold several off-heap copies of each, on top of the tokenizer's memory.
_ENCODE_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}

_CUT_FIELDS = ("start", "length", "sequence_id", "offset")
_DOCUMENT_COLUMNS = ("doc_id", "source", "queue_start", "doc_tokens")
_PIECE_SCHEMA = (
    "doc_id bigint, source string, queue_start bigint, doc_tokens bigint, "
    "start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"
)


def pack(
    docs: DataFrame,
    tokenizer_config: Tokenization,
    sequence_length: int = SEQUENCE_LENGTH,
    weights: Mapping[str | None, float] | None = None,
    sequences_per_stretch: int = SEQUENCES_PER_SEGMENT,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences. Every token belongs to exactly one piece.

    ``weights`` sets each source's target proportion. It defaults to the source's share of all tokens, so no queue is
    exhausted early. Once a queue is exhausted, its capacity is redistributed to the others by weight.

    Returns one row per piece: its document's ``doc_id``, ``source``, ``queue_start`` and ``doc_tokens``; its ``start``
    in the document and its ``length``; its ``sequence_id`` and ``offset``; and its ``ids`` (32-bit little-endian).

    Every input row is a separate document, including duplicates and rows with a null ID; ``source`` and ``queue_start``
    identify it uniquely. Null or empty text is encoded as a single end-of-text token, and a null source is treated as
    its own source. Texts are never truncated, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    id_type = tokenizer_config.id_type()
    with temporary_settings(docs.sparkSession, _ENCODE_SETTINGS):
        encoded_df = keep_result(_encode(docs, tokenizer_config, id_type), "token-ids")
    scheduler = DeficitRoundRobin(
        sum_by_source(encoded_df, "doc_tokens"), weights, sequence_length
    )

    metadata_df = encoded_df.drop("ids").withColumn("draw", F.xxhash64("doc_id"))
    queued_df = running_sums(
        metadata_df, ["doc_tokens"], ["draw", "text_hash", "row"], within=["source"]
    )
    queued_df = queued_df.select(
        "row", "source", F.col("doc_tokens_before").alias("queue_start"), "doc_tokens"
    )
    cuts_df = _schedule_cuts(queued_df, scheduler, sequences_per_stretch)
    return (
        encoded_df.drop("text_hash")
        .join(cuts_df, "row")
        .mapInArrow(lambda batches: _iter_pieces(batches, id_type), _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces from ``pack`` into sequences: ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    padded_ids = F.rpad(
        concatenated_ids,
        (4 * padded_length).cast("int"),
        F.lit(pad_id.to_bytes(4, "little")),
    )
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


class DeficitRoundRobin:
    """Deficit round-robin scheduler for the source queues, using exact integer arithmetic.

    A queue's deficit is in units of ``1 / remaining_weight``, where ``remaining_weight`` is the total weight of that
    queue and all later ones.

    Attributes:
        turns: Queue index of each source. Queues that are exhausted sooner come first, so their capacity passes to
            the rest.
        sequence_count: Number of sequences needed to hold all tokens.
    """

    def __init__(
        self,
        tokens: Mapping[str | None, int],
        weights: Mapping[str | None, float] | None,
        sequence_length: int,
    ) -> None:
        source_weights = {
            source: Fraction((weights or tokens).get(source, 0)) for source in tokens
        }
        if invalid_sources := [
            source for source, weight in source_weights.items() if weight <= 0
        ]:
            raise ValueError(
                f"every source needs a positive weight, but {invalid_sources[0]!r} has none"
            )
        source_order = sorted(
            tokens, key=lambda source: tokens[source] / source_weights[source]
        )
        scale = math.lcm(*(weight.denominator for weight in source_weights.values()))
        int_weights = [int(source_weights[source] * scale) for source in source_order]
        remaining_weights = list(itertools.accumulate(reversed(int_weights)))[::-1]
        self._queues = list(
            zip(
                (tokens[source] for source in source_order),
                int_weights,
                remaining_weights,
                strict=True,
            )
        )
        self._length = sequence_length
        self.turns = {
            source: queue_idx for queue_idx, source in enumerate(source_order)
        }
        self.sequence_count = -(-sum(tokens.values()) // sequence_length)

    def state_before(self, sequence_id: int) -> tuple[list[int], list[int]]:
        """Return each queue's emitted token count and deficit at the start of the given sequence."""
        capacity = sequence_id * self._length
        sent = []
        deficits = []
        for tokens, weight, remaining_weight in self._queues:
            credit, deficit = divmod(capacity * weight, remaining_weight)
            sent.append(min(credit, tokens))
            deficits.append(deficit)
            capacity -= sent[-1]
        return sent, deficits

    def run(self, first_sequence: int, num_sequences: int) -> np.ndarray:
        """Return each queue's emitted token count at ``num_sequences + 1`` boundaries, from ``first_sequence`` on."""
        sent, deficits = self.state_before(first_sequence)
        history = np.empty((num_sequences + 1, len(sent)), np.int64)
        history[0] = sent
        for row in range(1, num_sequences + 1):
            capacity = self._length
            for queue_idx, (tokens, weight, remaining_weight) in enumerate(
                self._queues
            ):
                credit, deficits[queue_idx] = divmod(
                    deficits[queue_idx] + capacity * weight, remaining_weight
                )
                allocated = min(credit, tokens - sent[queue_idx])
                sent[queue_idx] += allocated
                capacity -= allocated
            history[row] = sent
        return history

    def sequence_of(self, queue_idx: int, position: int) -> int:
        """Return the ID of the sequence that contains the token at ``position`` in the given queue."""
        _, weight, remaining_weight = self._queues[queue_idx]
        capacity = -(-(position + 1) * remaining_weight // weight)
        for tokens, weight, remaining_weight in reversed(self._queues[:queue_idx]):
            capacity = min(
                (capacity - 1) * remaining_weight // (remaining_weight - weight) + 1,
                capacity + tokens,
            )
        return (capacity - 1) // self._length


def _encode(docs: DataFrame, tokenizer_config: Tokenization, id_type: str) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # In a reused worker, Arrow's pool still holds buffers freed by earlier tasks, which the tokenizer cannot use.
        pa.default_memory_pool().release_unused()
        encoder = Encoder(tokenizer_config, id_type)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                ids_per_doc = list(encoder.encode(batch["text"][chunk]))
                output_batch = (
                    batch[chunk]
                    .drop_columns("text")
                    .append_column("doc_tokens", pa.array(map(len, ids_per_doc)))
                )
                yield output_batch.append_column(
                    "ids", pa.array([token_ids.tobytes() for token_ids in ids_per_doc])
                )

    input_df = docs.selectExpr(
        "cast(doc_id as bigint) doc_id",
        "cast(source as string) source",
        "cast(text as string) text",
    ).withColumn("text_hash", F.xxhash64("text"))
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        input_df.rdd.getNumPartitions() // _SPLITS_PER_TASK,
    )
    schema = (
        "doc_id bigint, source string, text_hash bigint, doc_tokens bigint, ids binary"
    )
    return (
        input_df.coalesce(num_partitions)
        .mapInArrow(encode_partition, schema)
        .withColumn("row", F.monotonically_increasing_id())
    )


def _schedule_cuts(
    queued_df: DataFrame, scheduler: DeficitRoundRobin, segment_length: int
) -> DataFrame:
    """Return one row per document and segment, with the ``cuts`` that define the document's pieces in that segment."""

    def iter_segment_ids(
        source: str | None, position: int, tokens: int
    ) -> Iterator[int]:
        queue_idx = scheduler.turns[source]
        last_segment_id = (
            scheduler.sequence_of(queue_idx, position + tokens - 1) // segment_length
        )
        while (
            segment_id := scheduler.sequence_of(queue_idx, position) // segment_length
        ) < last_segment_id:
            yield segment_id
            position = scheduler.state_before((segment_id + 1) * segment_length)[0][
                queue_idx
            ]
        yield last_segment_id

    def assign_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = zip(
                *(
                    batch[name].to_pylist()
                    for name in ("source", "queue_start", "doc_tokens")
                ),
                strict=True,
            )
            segment_ids = pa.array(
                [list(iter_segment_ids(*doc)) for doc in docs], pa.list_(pa.int32())
            )
            yield batch.take(segment_ids.value_parent_indices()).append_column(
                "stretch", segment_ids.flatten()
            )

    def compute_segment_cuts(docs: pa.Table) -> pa.Table:
        first_sequence = docs["stretch"][0].as_py() * segment_length
        sent = scheduler.run(
            first_sequence,
            min(segment_length, scheduler.sequence_count - first_sequence),
        )
        queue_indices = pa.array(
            [scheduler.turns[source] for source in docs["source"].to_pylist()]
        )
        sorted_docs = docs.append_column("turn", queue_indices).sort_by(
            [("turn", "ascending"), ("queue_start", "ascending")]
        )
        return _cut_segment(sorted_docs, sent, first_sequence)

    num_partitions = max(
        get_shuffle_partitions(queued_df.sparkSession),
        scheduler.sequence_count // (64 * segment_length),
    )
    partitioned_df = queued_df.mapInArrow(
        assign_segments, f"{queued_df.schema.toDDL()}, stretch int"
    ).repartitionById(num_partitions, "stretch")
    cut_type = ", ".join(f"{name} bigint" for name in _CUT_FIELDS)
    schema = f"row bigint, queue_start bigint, cuts array<struct<{cut_type}>>"
    return partitioned_df.groupBy("stretch").applyInArrow(compute_segment_cuts, schema)


def _cut_segment(docs: pa.Table, sent: np.ndarray, first_sequence: int) -> pa.Table:
    """Split each queue at its document and sequence boundaries."""
    allocated = np.diff(sent, axis=0)
    sequence_offsets = np.cumsum(allocated, axis=1) - allocated
    doc_starts = docs["queue_start"].to_numpy()
    queue_indices = docs["turn"].to_numpy()
    parts = []
    for first_doc, num_docs in zip(*find_runs(queue_indices), strict=True):
        queue_idx, starts = (
            queue_indices[first_doc],
            doc_starts[first_doc : first_doc + num_docs],
        )
        bounds = sent[:, queue_idx]
        cuts = np.union1d(bounds, starts.clip(min=bounds[0]))
        doc_idx, sequence_idx = (
            np.searchsorted(edges, cuts[:-1], "right") - 1 for edges in (starts, bounds)
        )
        offset = (
            sequence_offsets[sequence_idx, queue_idx] + cuts[:-1] - bounds[sequence_idx]
        )
        parts.append(
            [
                first_doc + doc_idx,
                cuts[:-1] - starts[doc_idx],
                np.diff(cuts),
                first_sequence + sequence_idx,
                offset,
            ]
        )
    doc_indices, *fields = np.concatenate(parts, axis=1)
    cuts_per_doc = to_list_array(
        pa.StructArray.from_arrays(fields, _CUT_FIELDS),
        np.bincount(doc_indices, minlength=len(docs)),
    )
    return pa.table(
        {"row": docs["row"], "queue_start": docs["queue_start"], "cuts": cuts_per_doc}
    )


def _iter_pieces(
    batches: Iterator[pa.RecordBatch], id_type: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["ids"]):
            docs = batch[chunk]
            cuts = docs["cuts"].flatten()
            doc_indices = lengths_to_run_ids(docs["cuts"].value_lengths().to_numpy())
            starts = (
                lengths_to_offsets(docs["doc_tokens"].to_numpy())[doc_indices]
                + cuts.field("start").to_numpy()
            )
            lengths = cuts.field("length").to_numpy()
            ids = np.frombuffer(b"".join(docs["ids"].to_pylist()), id_type)[
                concat_ranges(starts, lengths)
            ].astype("<u4")
            buffers = [
                None,
                pa.py_buffer(lengths_to_offsets(4 * lengths).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            columns = [
                *docs.select(_DOCUMENT_COLUMNS).take(doc_indices).columns,
                *cuts.flatten(),
            ]
            columns.append(pa.Array.from_buffers(pa.binary(), len(lengths), buffers))
            yield pa.record_batch(columns, [*_DOCUMENT_COLUMNS, *_CUT_FIELDS, "ids"])
