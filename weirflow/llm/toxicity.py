"""A toxicity classifier that mitigates identity term bias.

The model is a logistic regression on words and word prefixes that are significantly more common in toxic examples.
Abusive text often names its target, so an unconstrained classifier associates identity terms with toxicity. To counter
this, labelled sentences containing such a term are paired with a copy about another group, and the squared difference
of each pair's logits is added to the loss (counterfactual logit pairing, Garg et al. 2019).
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirflow.llm.identity_terms import IDENTITY_TERMS, IdentityTermSwapper
from weirflow.llm.support.arrays import (
    GOLDEN_GAMMA,
    Groups,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    find_runs,
)
from weirflow.llm.support.frames import (
    Materializer,
    bounded_sample,
    with_text_results,
    working_tables,
)
from weirflow.llm.support.learning import Adam, HashIndex, sigmoid
from weirflow.llm.support.texts import (
    WHITE_SPACE,
    TextBuffer,
    byte_table_excluding,
    chunks,
)

THRESHOLD = 0.5

_WORD_BYTES = byte_table_excluding(WHITE_SPACE + string.punctuation.encode())
_PREFIX_BYTES = (4, 5, 6, 7)
_MAX_NEAR_DUPLICATES = 3
_TRAINING_STEPS = 300

# Critical value for the G-test at p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.83

# Smoothing term added to a text's word count when normalizing feature counts by length.
_PRIOR_WORDS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the classifier.

    Attributes:
        max_examples: The maximum number of labelled training documents, sampled by a hash of their ids.
        max_features: The maximum number of word and prefix features in the model.
        sparsity: The L1 regularization strength, in units of one example's loss.
        fairness: The weight of the counterfactual penalty; 0 disables it.
        identity_terms: Groups of interchangeable lowercase identity terms.
    """

    max_examples: int = 10_000
    max_features: int = 512
    sparsity: float = 0.1
    fairness: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with non-negative feature weights and a bias term."""

    features: HashIndex
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the full text of documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Other label values and labels without a matching document are ignored. Each near-duplicate cluster is capped at a
    few documents. If either class is missing, the model has no features and every score is roughly the toxic base rate.
    """
    with working_tables(docs, "toxicity") as materialize:
        examples = materialize(_sample_examples(docs, labels, config.max_examples))
        features = HashIndex(
            _select_features(examples, config.max_features, materialize)
        )
        swapper = IdentityTermSwapper(config.identity_terms)
        vector_type = "array<struct<feature bigint, value double>>"
        featurized = with_text_results(
            examples,
            lambda texts: _featurize_examples(texts, features, swapper),
            f"own {vector_type}, swaps array<{vector_type}>",
        )
        table = featurized.drop("text").toArrow().sort_by("doc_id").combine_chunks()
    pair_diffs = _SparseMatrix.of_lists(pc.list_flatten(table["swaps"]))
    weights = _fit_weights(
        _SparseMatrix.of_lists(table["own"]),
        table["toxic"].to_numpy(),
        pair_diffs,
        len(features),
        config,
    )
    return ToxicityModel(features, weights[:-1], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the full text's toxicity probability, and ``predicted``, 1 if the score is at least ``THRESHOLD``.

    Existing columns with these names are replaced. The score depends only on the text, so duplicates score the same.
    Null or empty texts have no features and get the lowest score. An empty input produces an empty result.
    """

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = sigmoid(
            _build_feature_matrix(texts, model.features).times(model.weights)
            + model.bias
        )
        return scores, (scores >= THRESHOLD).astype(np.int32)

    return with_text_results(docs, predict, "score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic and return the rest unchanged."""
    return (
        score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
        .filter("predicted = 0")
        .select("row.*")
    )


@dataclass(frozen=True)
class _SparseMatrix:
    """A sparse matrix of ``height`` rows in coordinate (COO) format, sorted by row. Duplicate entries are summed."""

    height: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ChunkedArray) -> _SparseMatrix:
        entries = pc.list_flatten(lists).flatten()
        return cls(
            len(lists),
            lengths_to_run_ids(pc.list_value_length(lists).to_numpy()),
            *(x.to_numpy() for x in entries),
        )

    def to_lists(self) -> pa.Array:
        entries = pa.StructArray.from_arrays(
            [self.features, self.values], ["feature", "value"]
        )
        return to_list_array(entries, np.bincount(self.rows, minlength=self.height))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.features], self.height)

    def transposed_times(
        self, row_weights: np.ndarray, num_features: int
    ) -> np.ndarray:
        return np.bincount(
            self.features, self.values * row_weights[self.rows], num_features
        )


def _extract_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and text index of every word and word prefix, plus the word count of each text."""
    texts = TextBuffer.of(pc.utf8_lower(column))
    words = texts.words(_WORD_BYTES)
    leading_bytes = texts.octets[words.starts]
    word_to_text = lengths_to_run_ids(words.per_text)
    hashes = [texts.hashes(words.starts, words.lengths)]
    text_indices = [word_to_text]
    for prefix_length in _PREFIX_BYTES:
        longer_words = np.flatnonzero(words.lengths > prefix_length)
        hashes.append(
            (leading_bytes[longer_words] & np.uint64(256**prefix_length - 1))
            * GOLDEN_GAMMA
        )
        text_indices.append(word_to_text[longer_words])
    return np.concatenate(hashes), np.concatenate(text_indices), words.per_text


def _build_feature_matrix(column: pa.Array, features: HashIndex) -> _SparseMatrix:
    """Build a sparse matrix of feature densities with one row per text."""
    hashes, text_indices, word_counts = _extract_features(column)
    positions, feature_ids = features.find(hashes)
    num_cols = max(len(features), 1)
    flat_indices = np.sort(text_indices[positions] * num_cols + feature_ids)
    starts, counts = find_runs(flat_indices)
    rows, cols = np.divmod(flat_indices[starts], num_cols)
    return _SparseMatrix(len(column), rows, cols, _density(counts, word_counts[rows]))


def _density(occurrences: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return the square root of the smoothed term frequency per 100 words."""
    return np.sqrt(100 * occurrences / (word_counts + _PRIOR_WORDS))


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` labelled texts, capping near-duplicates so their words do not all appear significant."""
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")
    ).filter("toxic in (0, 1)")
    sampled_labels = bounded_sample(
        valid_labels, limit, valid_labels.count(), ["doc_id"]
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    hashed = with_text_results(examples, _compute_minhash, "family bigint")
    rank = F.row_number().over(Window.partitionBy("family", "toxic").orderBy("doc_id"))
    return (
        hashed.withColumn("rank", rank)
        .filter(F.col("rank") <= _MAX_NEAR_DUPLICATES)
        .drop("family", "rank")
    )


def _compute_minhash(column: pa.Array) -> list[np.ndarray]:
    """Compute a word trigram MinHash, which near-duplicates usually share. Short texts use the sum of word hashes."""
    texts = TextBuffer.of(column, lower=True)
    words = texts.words()
    signatures = []
    for hashes in np.split(
        texts.hashes(words.starts, words.lengths),
        lengths_to_offsets(words.per_text)[1:-1],
    ):
        signatures.append(
            mix64(hashes[:-2] + 3 * hashes[1:-1] + 5 * hashes[2:]).min()
            if len(hashes) > 20
            else hashes.sum()
        )
    return [np.array(signatures, np.uint64).view(np.int64)]


def _select_features(
    examples: DataFrame, limit: int, materialize: Materializer
) -> np.ndarray:
    """Select the features most overrepresented in toxic examples, by a G-test against the rate across all features.

    Each example adds a count of up to 2 to a feature, increasing with the feature's density in that example.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], 2**21):
                hashes, text_indices, word_counts = _extract_features(
                    batch["text"][chunk]
                )
                by_text_feature = Groups(hashes + text_indices.view(np.uint64))
                hashes = hashes[by_text_feature.examples].view(np.int64)
                text_indices = text_indices[by_text_feature.examples]
                weights = 2 * _density(
                    by_text_feature.sizes, word_counts[text_indices]
                ).clip(max=1)
                by_feature = Groups(hashes)
                toxic_counts = by_feature.reduce(
                    np.add, weights * batch["toxic"][chunk].to_numpy()[text_indices]
                )
                yield pa.record_batch(
                    {
                        "id": hashes[by_feature.examples],
                        "toxic": toxic_counts,
                        "all": by_feature.reduce(np.add, weights),
                    }
                )

    def g_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    toxic_count = F.col("toxic")
    total_count = F.col("all")
    grouped = examples.mapInArrow(
        count_features, "id bigint, toxic double, all double"
    ).groupBy("id")
    totals = materialize(
        grouped.agg(F.sum(toxic_count).alias("toxic"), F.sum(total_count).alias("all"))
    )
    base_rate = totals.agg(F.sum(toxic_count) / F.sum(total_count)).first()[0]
    if not base_rate or base_rate >= 1:
        return np.zeros(0, np.uint64)
    g_statistic = F.round(
        g_term(toxic_count, total_count * base_rate)
        + g_term(total_count - toxic_count, total_count * (1 - base_rate)),
        6,
    )
    significant = totals.filter(
        (toxic_count > total_count * base_rate) & (g_statistic >= _CHI_SQUARE_THRESHOLD)
    ).orderBy(g_statistic.desc(), "id")
    return np.array([row.id for row in significant.take(limit)], np.int64).view(
        np.uint64
    )


def _featurize_examples(
    texts: pa.Array, features: HashIndex, swapper: IdentityTermSwapper
) -> tuple[pa.Array, pa.Array]:
    """Return each text's feature vector and the feature difference of each of its counterfactual pairs."""
    pairs = [list(swapper.pairs(text or "")) for text in texts.to_pylist()]
    matrix = _build_feature_matrix(
        pa.array(
            [
                sentence
                for text_pairs in pairs
                for pair in text_pairs
                for sentence in pair
            ],
            pa.string(),
        ),
        features,
    )
    pair_indices, is_swapped = np.divmod(matrix.rows, 2)
    pair_diffs = _SparseMatrix(
        matrix.height // 2,
        pair_indices,
        matrix.features,
        np.where(is_swapped, -matrix.values, matrix.values),
    )
    return _build_feature_matrix(texts, features).to_lists(), to_list_array(
        pair_diffs.to_lists(), np.array([len(text_pairs) for text_pairs in pairs])
    )


def _fit_weights(
    feature_matrix: _SparseMatrix,
    labels: np.ndarray,
    pair_diffs: _SparseMatrix,
    num_features: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimize log loss plus the L1 and counterfactual penalties. Return the weights with the bias appended."""
    weights = np.zeros(num_features + 1)
    weights[-1] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
    optimizer = Adam(weights)
    for step in range(_TRAINING_STEPS if num_features else 0):
        errors = sigmoid(feature_matrix.times(weights) + weights[-1]) - labels
        pair_gradient = (
            2
            * config.fairness
            * len(labels)
            / max(pair_diffs.height, 1)
            * pair_diffs.times(weights)
        )
        gradient = feature_matrix.transposed_times(
            errors, num_features
        ) + pair_diffs.transposed_times(pair_gradient, num_features)
        optimizer.step(
            np.append(gradient + config.sparsity, errors.sum()),
            0.5 * (1 - step / _TRAINING_STEPS),
        )
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights
