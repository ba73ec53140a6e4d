"""Document scoring with a gated recurrent unit (GRU) language model trained on the corpus itself.

A token is either an end-of-text marker or a word delimited by ASCII whitespace, with A-Z lowercased, identified by a
64-bit hash. The most frequent words and the end marker have their own vocabulary symbols. Every other word is predicted
in two steps: the network predicts its *bucket*, derived from its first two bytes, and its corpus count determines its
probability within that bucket. Each bucket reserves one count for unseen words, so token probabilities sum to 1.

Word counts and network training both use every token of every training document. Training runs for a few rounds over
increasingly large splits of the corpus. In each round, every task trains a replica of the network on its own partition,
and the replicas' weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.llm.gru import Gru, GruShape
from weirflow.llm.support.arrays import (
    GOLDEN_GAMMA,
    Groups,
    lengths_to_offsets,
    run_sums,
    find_runs,
)
from weirflow.llm.support.blocks import BLOCK_BYTES, plan_blocks, select_ids_and_texts
from weirflow.llm.support.frames import keep_result, uniform
from weirflow.llm.support.learning import Adam, HashIndex
from weirflow.llm.support.texts import TextBuffer, chunks

# (start fraction of the documents, end fraction, learning rate) for each training round.
TRAINING_ROUNDS = ((0, 1 / 16, 0.03), (1 / 16, 1 / 4, 0.02), (1 / 4, 1, 0.01))

_END_SYMBOL = 0
_NUM_BUCKETS = 256
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


class SymbolVocabulary:
    """The network's vocabulary, with symbol IDs assigned in descending order of frequency.

    Attributes:
        frequencies: Count of each symbol, smoothed by adding one per distinct word and one per bucket for unseen words.
        end: ID of the end-of-text symbol.
    """

    def __init__(
        self, common_tokens: np.ndarray, frequencies: np.ndarray, size: int
    ) -> None:
        """``frequencies`` holds the counts of ``common_tokens`` (end-of-text first), followed by the bucket counts."""
        padded = np.pad(frequencies, (0, size - len(frequencies)))
        order = np.argsort(-padded, kind="stable")
        symbols = np.argsort(order).astype(np.uint16)
        self._common = HashIndex(common_tokens)
        self._of_common = symbols[: len(common_tokens)]
        self._of_bucket = symbols[len(common_tokens) :]
        self.frequencies = padded[order]
        self.end = int(symbols[0])

    def symbols(self, tokens: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Map each token to its symbol ID."""
        symbols = self._of_bucket[buckets]
        positions, common_indices = self._common.find(tokens)
        symbols[positions] = self._of_common[common_indices]
        return symbols


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. The network has a fixed size; ``counts`` (one row per distinct token) stays distributed."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    alphabet: SymbolVocabulary
    shape: GruShape
    weights: np.ndarray


def train_language_model(
    docs: DataFrame, hidden: int = 16, classes: int = 32
) -> LanguageModel:
    """Train on the full text of every row. The vocabulary has ``classes**2`` symbols; ``classes`` must be 17 to 256.

    Null text is treated as empty, and rows are not deduplicated. Empty input gives all buckets equal probability.
    The weights depend slightly on how the input is partitioned; the counts do not.
    """
    if not 17 <= classes <= 256:
        raise ValueError("classes must be from 17 to 256")
    docs = select_ids_and_texts(docs)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, buckets, _ in _iter_token_blocks(batches):
            groups = Groups(tokens)
            tokens = tokens[groups.examples].view(np.int64)
            buckets = buckets[groups.examples].astype(np.int32)
            yield pa.record_batch(
                {"token": tokens, "bucket": buckets, "times": groups.sizes}
            )

    partial_counts_df = docs.select("text").mapInArrow(
        count_tokens, "token bigint, bucket int, times bigint"
    )
    aggregated_df = partial_counts_df.groupBy("token").agg(
        F.min("bucket").alias("bucket"), F.sum("times").alias("times")
    )
    counts_df = keep_result(aggregated_df, "token-counts")
    bucket_totals = np.zeros((2, _NUM_BUCKETS), np.int64)
    for bucket, token_count, distinct_count in (
        counts_df.groupBy("bucket").agg(F.sum("times"), F.count("*")).collect()
    ):
        bucket_totals[:, bucket] = token_count, distinct_count

    vocab = _build_vocabulary(counts_df, bucket_totals.sum(axis=0) + 1, classes**2)
    shape = GruShape(hidden, classes, vocab.end)
    weights = Gru.untrained(shape, vocab.frequencies).weights
    split_key = uniform("doc_id")
    for low, high, learning_rate in TRAINING_ROUNDS:
        weights = _train_round(
            docs.filter((low <= split_key) & (split_key < high)),
            vocab,
            shape,
            weights,
            learning_rate,
        )
    return LanguageModel(
        counts_df, *bucket_totals.sum(axis=1).tolist(), vocab, shape, weights
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, block_bytes: int = 2 * BLOCK_BYTES
) -> DataFrame:
    """Compute the log-likelihood of each document, carrying the hidden state across its full text.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10
    probability of the text) and ``base_score`` (the same under a unigram baseline with add-one smoothing).

    Null or empty text is scored as a single end-of-text token. Duplicate rows and rows with a null ID are scored
    normally. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    docs = select_ids_and_texts(docs)
    blocks = plan_blocks(docs, block_bytes)
    blocked_df = blocks.deal(docs)
    vocab = model.alphabet
    shape = model.shape
    weights = model.weights
    unigram_total = model.train_tokens + model.distinct_tokens + 1

    def get_distinct_tokens(block: pa.Table) -> pa.Table:
        tokens = np.sort(_hash_tokens(block["text"])[0])
        distinct_tokens = tokens[find_runs(tokens)[0]].view(np.int64)
        return pa.table(
            {
                "place": pa.repeat(block["place"][0], len(distinct_tokens)),
                "token": distinct_tokens,
            }
        )

    def score_block(block: pa.Table, received: pa.Table) -> pa.Table:
        symbols, counts, lengths = _symbols_and_counts(block["text"], vocab, received)
        offsets = lengths_to_offsets(lengths)
        log_token_counts = run_sums(np.log10(counts + 1), offsets, float)
        log_symbol_probs = run_sums(
            Gru(shape, weights).log_probabilities(symbols, lengths), offsets, float
        ) / np.log(10)
        log_symbol_counts = run_sums(
            np.log10(vocab.frequencies.clip(min=1))[symbols], offsets, float
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_tokens": lengths,
                "n_known": run_sums(counts > 0, offsets),
                "base_score": log_token_counts - lengths * np.log10(unigram_total),
                "score": log_symbol_probs + log_token_counts - log_symbol_counts,
            }
        )

    # Deduplicate tokens within each block to limit join skew: even the most frequent token has one row per block.
    block_counts_df = blocks.each(
        get_distinct_tokens, "place int, token bigint", blocked_df
    ).join(model.counts.select("token", "times"), "token")
    return blocks.each(score_block, _SCORES_SCHEMA, blocked_df, block_counts_df)


def _hash_tokens(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """Tokenize the texts and return the token hashes, the token buckets and the number of tokens per text."""
    parts = []
    for chunk in chunks(column):
        texts = TextBuffer.of(column[chunk], lower=True)
        words = texts.words()
        first_bytes = texts.octets[words.starts] & np.where(
            words.lengths > 1, np.uint64(0xFFFF), np.uint64(0xFF)
        )
        buckets = ((first_bytes * GOLDEN_GAMMA) >> 56).astype(np.uint8)
        ends = np.cumsum(words.per_text)
        hashes = texts.hashes(words.starts, words.lengths)
        parts.append(
            (
                np.insert(hashes, ends, _END_SYMBOL),
                np.insert(buckets, ends, 0),
                words.per_text + 1,
            )
        )
    return tuple(np.concatenate(part) for part in zip(*parts, strict=True))


def _iter_token_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for chunk in chunks(batch["text"], BLOCK_BYTES):
            yield _hash_tokens(batch["text"][chunk])


def _symbols_and_counts(
    column: pa.ChunkedArray, vocab: SymbolVocabulary, received: pa.Table
) -> tuple[np.ndarray, ...]:
    tokens, buckets, lengths = _hash_tokens(column)
    groups = Groups(tokens)
    symbols = vocab.symbols(tokens[groups.examples], buckets[groups.examples])
    positions, rows = HashIndex(received["token"].to_numpy().view(np.uint64)).find(
        tokens[groups.examples]
    )
    counts = np.zeros(len(symbols), np.int64)
    counts[positions] = received["times"].to_numpy()[rows]
    return groups.spread(symbols), groups.spread(counts), lengths


def _build_vocabulary(
    counts_df: DataFrame, bucket_frequencies: np.ndarray, size: int
) -> SymbolVocabulary:
    """Assign dedicated symbols to the most frequent tokens and subtract their counts from their buckets."""
    common_counts = {_END_SYMBOL: 1}
    bucket_counts = bucket_frequencies.copy()
    for token, bucket, count in counts_df.orderBy(
        F.col("token") != _END_SYMBOL, F.desc("times"), "token"
    ).take(size - _NUM_BUCKETS):
        common_counts[token] = count + 1
        bucket_counts[bucket] -= count + 1
    return SymbolVocabulary(
        np.array(list(common_counts), np.int64).view(np.uint64),
        np.array([*common_counts.values(), *bucket_counts]),
        size,
    )


def _train_round(
    docs: DataFrame,
    vocab: SymbolVocabulary,
    shape: GruShape,
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train one replica per partition, starting from ``weights``, and return their average weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Gru(shape, weights.copy())
        num_tokens = 0.0
        optimizer = Adam(network.weights)
        for tokens, buckets, _ in _iter_token_blocks(batches):
            network.train(vocab.symbols(tokens, buckets), optimizer, learning_rate)
            num_tokens += len(tokens)
        if num_tokens:
            indices = np.arange(len(weights))
            yield pa.record_batch(
                {
                    "place": indices,
                    "weight": network.weights,
                    "tokens": np.full(len(indices), num_tokens),
                }
            )

    replicas_df = docs.select("text").mapInArrow(
        train_partition, "place bigint, weight float, tokens double"
    )
    weighted_mean = F.sum(F.col("weight") * F.col("tokens")) / F.sum("tokens")
    averaged_weights = (
        replicas_df.groupBy("place")
        .agg(weighted_mean.cast("float").alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return averaged_weights["weight"].to_numpy() if len(averaged_weights) else weights
