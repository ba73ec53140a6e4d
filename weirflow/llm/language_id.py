"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. For each bit, a binary logistic classifier on hashed byte n-grams separates the
languages that have the bit set from the rest. The predicted language is the one whose codeword minimizes the loss
against the classifier outputs, with each bit weighted by its training accuracy for that language (loss-weighted
decoding, Escalera et al. 2010). Codewords differ in many bits, so decoding tolerates a few classifier errors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirflow.llm.support.frames import uniform, with_text_results
from weirflow.llm.support.learning import Adam, sigmoid, softmax
from weirflow.llm.support.texts import CHUNK_BYTES, TextBuffer, chunks
from weirflow.session import create_literal_df

UNDETERMINED = "und"
MAX_EXAMPLES = 1200

# A prediction is ambiguous if the top two language probabilities differ by less than this.
AMBIGUITY_MARGIN = 0.3

_FEATURE_BITS = 12
_NUM_FEATURES = 2**_FEATURE_BITS
_NGRAM_SIZES = (2, 3, 4)
_MAX_EXHAUSTIVE_LANGUAGES = 6
_SNIPPET_CHARS = 40
_TRAINING_STEPS = 60

# Lowercase ASCII letters and map all other ASCII bytes to a space, so digits and punctuation carry no signal.
_BYTE_NORMALIZATION_TABLE = bytes(
    ord(chr(byte).lower()) if chr(byte).isalpha() else 32 for byte in range(128)
) + bytes(range(128, 256))
# Knuth's multiplicative hash constant for 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained language identification model.

    Attributes:
        languages: Supported languages, in code point order.
        codewords: Code matrix with +1 or -1 for each language and bit.
        reliability: Loss weight for each language and bit. Each language's weights average 1.
        weights: Classifier weight for each n-gram feature and bit. The last row holds the biases.
    """

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert classifier margins to probabilities, with one row per language and one column per text.

        Any two codewords differ in about half their bits. Those bits' classifiers all see the same text, so their
        losses are averaged.
        """
        positive_loss = np.logaddexp(0, -margins.T, dtype=float)
        negative_loss = np.logaddexp(0, margins.T, dtype=float)
        is_set = self.codewords > 0
        losses = (self.reliability * is_set) @ positive_loss + (
            self.reliability * ~is_set
        ) @ negative_loss
        return softmax(-2 * losses / (len(positive_loss) + 1))


def codewords(num_classes: int) -> np.ndarray:
    """Return one codeword per class, using an exhaustive code for a few classes and Hadamard rows otherwise."""
    classes = np.arange(num_classes)[:, None]
    if num_classes <= _MAX_EXHAUSTIVE_LANGUAGES:
        bits = np.arange(1, 2 ** max(num_classes - 1, 0)) >> classes
    else:
        bits = np.bitwise_count(
            classes & np.arange(1, 2 ** (num_classes - 1).bit_length())
        )
    return np.where(bits & 1, 1, -1)


def train_language_id_model(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LanguageIdModel:
    """Train on ``text`` and ``lang`` from up to ``max_examples`` rows, balanced across languages where possible.

    Rows with a null language or no letters are skipped. Each example is augmented with a short snippet so that the
    classifiers learn to be less confident on short texts. Raises ``ValueError`` if there are more languages than
    ``max_examples``.
    """
    labeled_df = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("doc_id", "text", "lang")
    lang_counts = dict(labeled_df.groupBy("lang").count().take(max_examples + 1))
    if len(lang_counts) > max_examples:
        raise ValueError(
            f"{max_examples} examples are too few for the number of languages"
        )
    languages = sorted(lang_counts)
    code_matrix = codewords(len(lang_counts))
    if len(languages) < 2:
        return LanguageIdModel(
            languages,
            code_matrix,
            np.ones(code_matrix.shape),
            np.zeros((_NUM_FEATURES + 1, 0), np.float32),
        )

    features, labels = _collect_training_examples(
        labeled_df, lang_counts, max_examples // len(lang_counts)
    )
    weights = _fit_bit_classifiers(
        features, code_matrix[labels], 1 / np.bincount(labels)[labels] / len(languages)
    )
    is_correct = _margins(features, weights) * code_matrix[labels] > 0
    accuracy = (
        np.array(
            [
                is_correct[labels == label].mean(axis=0)
                for label in range(len(languages))
            ]
        )
        + 1e-3
    )
    return LanguageIdModel(
        languages, code_matrix, accuracy / accuracy.mean(axis=1, keepdims=True), weights
    )


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and an ``ambiguous`` flag, replacing columns with the same names.

    Predictions depend only on the full text, so duplicate rows get the same result. Null texts and texts without
    letters are labeled ``und`` with score 0 and flagged as ambiguous, as are all texts if the model has no languages.
    Ties go to the first language. Empty input returns an empty DataFrame.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        probs = np.zeros((len(labels) + 1, len(texts)))
        if model.languages:
            margins = [
                _margins(_extract_ngram_features(texts[chunk]), model.weights)
                for chunk in chunks(texts, per_row=1024)
            ]
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            probs[:-2] = model.decode(np.concatenate(margins)) * has_letter
        second_prob, top_prob = np.sort(probs, axis=0)[-2:]
        return (
            labels[np.where(top_prob > 0, probs.argmax(axis=0), -1)],
            top_prob,
            top_prob - second_prob < AMBIGUITY_MARGIN,
        )

    return with_text_results(
        docs, predict_batch, "lang_pred string, score double, ambiguous boolean"
    )


def _extract_ngram_features(column: pa.Array) -> np.ndarray:
    """Return one unit vector per text: the square roots of the relative frequencies of its hashed n-grams."""
    texts = TextBuffer.of(column)
    normalized = b" " + texts.raw.translate(_BYTE_NORMALIZATION_TABLE)
    byte_windows = np.ndarray(texts.offsets[-1], "<u4", normalized, strides=(1,))
    counts = np.zeros((len(texts) + 1) * _NUM_FEATURES, np.float32)
    for start in range(0, len(byte_windows), CHUNK_BYTES):
        chunk = byte_windows[start : start + CHUNK_BYTES].copy()
        row_offsets = np.repeat(
            np.arange(len(texts)) * _NUM_FEATURES,
            np.diff(texts.offsets.clip(start, start + len(chunk))),
        )
        for ngram_size in _NGRAM_SIZES:
            if ngram_size > 2:
                # N-grams that cross a text boundary are counted in an extra row, which is dropped below.
                crossings = texts.offsets[1:] - start - (ngram_size - 2)
                row_offsets[crossings[(crossings >= 0) & (crossings < len(chunk))]] = (
                    len(texts) * _NUM_FEATURES
                )
            hashes = (
                (chunk & np.uint32(256**ngram_size - 1)) * _HASH_MULTIPLIER
            ) >> (32 - _FEATURE_BITS)
            counts += np.bincount(row_offsets + hashes, minlength=len(counts)).astype(
                np.float32
            )
    counts = counts.reshape(-1, _NUM_FEATURES)[:-1]
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return features @ weights[:-1] + weights[-1]


def _collect_training_examples(
    labeled_df: DataFrame, lang_counts: dict[str, int], max_per_lang: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw a stratified sample and return the features and language index of each example and its snippet."""
    fractions = [
        (lang, (1.2 * max_per_lang + 30) / count) for lang, count in lang_counts.items()
    ]
    fractions_df = F.broadcast(
        create_literal_df(
            labeled_df.sparkSession, fractions, "lang string, share double"
        )
    )
    sampled_df = (
        labeled_df.withColumn("draw", uniform("doc_id", "text"))
        .join(fractions_df, "lang")
        .filter("draw <= share")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    snippet = F.substring("text", (F.length("text") / 2).cast("int"), _SNIPPET_CHARS)
    examples_df = sampled_df.withColumn("rank", rank).filter(
        F.col("rank") <= max_per_lang
    )
    augmented_df = examples_df.select(
        "lang", "rank", F.posexplode(F.array("text", snippet)).alias("view", "text")
    )

    def featurize(texts: pa.Array) -> list[list[bytes]]:
        parts = [
            _extract_ngram_features(texts[chunk]).astype(np.float16)
            for chunk in chunks(texts, per_row=1024)
        ]
        return [[row.tobytes() for part in parts for row in part]]

    table = (
        with_text_results(augmented_df, featurize, "features binary")
        .drop("text")
        .toArrow()
    )
    table = table.sort_by([(name, "ascending") for name in ("lang", "rank", "view")])
    features = np.frombuffer(
        b"".join(table["features"].to_pylist()), np.float16
    ).reshape(-1, _NUM_FEATURES)
    return (
        features.astype(np.float32),
        pc.index_in(table["lang"], pa.array(sorted(lang_counts))).to_numpy(),
    )


def _fit_bit_classifiers(
    features: np.ndarray, bits: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit one logistic regression per column of ``bits`` simultaneously, regularized by early stopping."""
    feature_means = features.mean(axis=0)
    centered = features - feature_means
    sample_weights = sample_weights.astype(np.float32)[:, None]
    weights = np.zeros((_NUM_FEATURES + 1, bits.shape[1]), np.float32)
    optimizer = Adam(weights)
    for _ in range(_TRAINING_STEPS):
        errors = (sigmoid(_margins(centered, weights)) - (bits > 0)) * sample_weights
        optimizer.step(
            np.vstack([centered.T @ errors + 1e-4 * weights[:-1], errors.sum(axis=0)]),
            0.05,
        )
    weights[-1] -= feature_means @ weights[:-1]
    return weights
