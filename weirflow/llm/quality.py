"""Quality filtering based on distribution divergence, using only built-in Spark functions.

Prose in a given language has a stable distribution of character classes and common words. All-caps text, menus, tables
and keyword lists do not. Each document's two histograms are compared with its language reference using Jensen-Shannon
distance, which ranges from 0 (identical) to 1 (disjoint). Short texts deviate from any reference by chance, so each
histogram is only checked from a minimum text length, and its threshold increases with the expected sampling noise.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirflow.llm.support.frames import (
    Materializer,
    keep_result,
    join_lookup,
    unique_column_name,
    with_struct_fields,
    working_tables,
)
from weirflow.session import fits_broadcast

_WINDOW_WORDS = 8
_SYMBOLS = r"#*$%&|<>"
_OTHER_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
# Uppercase letters, digits, punctuation and symbols. The other classes are whitespace, other letters and the remainder.
_COUNTED_CHAR_CLASSES = (r"A-Z\p{Lu}\p{Lt}", r"\p{N}", r""".,;:'"()\-""", _SYMBOLS)

# The expected divergence of n samples over k bins is about (k - 1) / (8 n ln 2) bits. Allow three times that.
_SAMPLING_NOISE_FACTOR = 3 / (8 * math.log(2))

# Shorter texts are excluded from the reference word frequencies. Reference frequencies are smoothed to avoid zeros.
_MIN_REFERENCE_WORDS = 50
_MIN_SHARE = 1e-4

# In most languages the most frequent words are short, while most of the vocabulary is not. Longer words are hashed into
# this many buckets per requested common word. Both constants affect only performance, never the result.
_SHORT_WORD_CHARS = 5
_BUCKETS_PER_WORD = 64

_RESULT_COLUMNS = (
    *(
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ),
    *("kept", "char_distance", "word_distance"),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        min_words: Minimum word count to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated n-grams to pass the base rules.
        max_char_distance: Maximum character-class distance, before adjusting for sampling noise.
        max_word_distance: Maximum common-word distance, before adjusting for sampling noise.
        min_judged_chars: Minimum character count for the character-class check to apply.
        min_judged_words: Minimum word count for the common-word check to apply.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.17
    max_word_distance: float = 0.27
    min_judged_chars: int = 100
    min_judged_words: int = 50


def build_language_references(docs: DataFrame, num_common_words: int = 16) -> DataFrame:
    """Build reference histograms per ``lang`` from all documents: ``char_shares``, ``common_words``, ``word_shares``.

    The last ``word_shares`` entry covers all other words. Each frequency is a median across documents, so it is robust
    to junk, even if duplicates of one text make up a third of the rows. A null language gets no common words.
    """
    texts = docs.filter(F.col("text") != "").select("doc_id", "lang", "text")
    text = F.col("text")

    def compute_word_freqs(words: Column) -> Column:
        return F.when(
            F.size(words) >= _MIN_REFERENCE_WORDS,
            _normalize_counts(_count_common_words(words, F.col("common_words"))),
        )

    # Rounding reduces cardinality, which keeps the aggregation state of the exact median small.
    median = F.median(F.round("share", 3)) + _MIN_SHARE
    histograms = F.array(
        _normalize_counts(_count_char_classes(text)),
        _let(_split_words(text), compute_word_freqs),
    )
    with working_tables(docs, "common-words") as materialize:
        top_words = materialize(
            _find_common_words(texts, num_common_words, materialize)
        )
        doc_histograms = join_lookup(texts, "lang", top_words, salt="doc_id").select(
            "lang", F.posexplode(histograms)
        )
        bins = doc_histograms.select(
            "lang",
            F.col("pos").alias("histogram"),
            F.posexplode("col").alias("bin", "share"),
        )
        medians = bins.groupBy("lang", "histogram", "bin").agg(median.alias("share"))
        lang_histograms = medians.groupBy("lang", "histogram").agg(
            _normalize_counts(_collect_sorted("bin", "share")).alias("shares")
        )
        pivoted = (
            lang_histograms.groupBy("lang")
            .pivot("histogram", [0, 1])
            .agg(F.first("shares"))
        )
        references = pivoted.toDF("lang", "char_shares", "word_shares").join(
            top_words, "lang", "left"
        )
        return keep_result(references, "language-references")


def judge_quality(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a pass/fail flag for each full text, replacing any existing columns with the same names.

    - ``n_words`` (split on ASCII whitespace), their total ``word_chars``, and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text, compared by 64-bit hash;
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``char_distance`` and ``word_distance``: null if the text is too short or its language has no reference;
    - ``kept``: the document passes the base rules and exceeds neither distance threshold.

    Null text is treated as empty and fails the base rules. Rows are evaluated independently, so duplicate rows get the
    same result regardless of ID. Empty input returns an empty DataFrame.
    """
    ref_col = unique_column_name(docs, "reference")
    lookup_df = references.select(
        "lang", F.struct("char_shares", "common_words", "word_shares").alias(ref_col)
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    metrics_expr = _let(
        _split_words(text),
        lambda words: _compute_text_metrics(text, words, F.col(ref_col).common_words),
    )
    result = _let(
        metrics_expr,
        lambda metrics: _apply_quality_rules(metrics, F.col(ref_col), rules),
    )
    return with_struct_fields(
        join_lookup(docs, "lang", lookup_df, salt="doc_id"), result, _RESULT_COLUMNS
    ).drop(ref_col)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    divergence = _array_sum(
        F.zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2),
        "double",
    )
    return F.sqrt(F.abs(divergence))


def _find_common_words(
    texts: DataFrame, top_k: int, materialize: Materializer
) -> DataFrame:
    """Find the exact ``top_k`` most frequent words per language without shuffling the full vocabulary.

    Short words are counted individually and long words by hash bucket. A bucket's total is an upper bound for each of
    its words, so they only need counting in a second pass if that total reaches the count of the k-th short word.
    """
    texts = texts.filter(F.col("lang").isNotNull())
    num_buckets = _BUCKETS_PER_WORD * max(top_k, 1)
    candidates = materialize(
        _find_top_word_candidates(_explode_words(texts, num_buckets), top_k)
    )
    counts = candidates.filter(F.col("bucket").isNull()).drop("bucket")
    candidate_buckets = candidates.filter(F.col("bucket").isNotNull()).select(
        "lang", "bucket"
    )
    if not candidate_buckets.isEmpty():
        counts = counts.unionByName(
            _explode_long_words(texts, num_buckets, candidate_buckets)
            .groupBy("lang", "word")
            .count()
        )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = counts.withColumn("rank", rank).filter(F.col("rank") <= top_k)
    return top_words.groupBy("lang").agg(
        _collect_sorted("rank", "word").alias("common_words")
    )


def _find_top_word_candidates(words: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` short words per language, plus the buckets that could contain a higher-ranked word.

    Spark applies the rank limit within each task first, so no task sorts a language's entire vocabulary.
    """
    is_short = F.col("bucket").isNull()
    total = F.col("count")
    lang_window = Window.partitionBy("lang")
    totals = words.groupBy(
        "lang", "bucket", F.when(is_short, F.col("word")).alias("word")
    ).count()
    # All buckets tie at rank 1, followed by the short words. With fewer than top_k short words, no bucket is pruned.
    rank = F.dense_rank().over(
        lang_window.orderBy(F.when(is_short, total).desc_nulls_first(), "word")
    )
    top_ranked = totals.withColumn("place", rank).filter(F.col("place") <= top_k + 1)
    min_count = F.max(F.when(F.col("place") == top_k + 1, total).otherwise(0)).over(
        lang_window
    )
    return (
        top_ranked.withColumn("least", min_count)
        .filter(total >= F.col("least"))
        .select(*totals.columns)
    )


def _explode_words(texts: DataFrame, num_buckets: int) -> DataFrame:
    """Explode texts into one row per ``word``, with its ``lang`` and hash ``bucket`` (null for short words)."""
    bucket = F.when(
        F.length("word") > _SHORT_WORD_CHARS, F.pmod(F.hash("word"), F.lit(num_buckets))
    )
    return texts.select(
        "lang", F.explode(_split_words(F.col("text"))).alias("word")
    ).withColumn("bucket", bucket)


def _explode_long_words(
    texts: DataFrame, num_buckets: int, candidate_buckets: DataFrame
) -> DataFrame:
    """Explode the long words in ``candidate_buckets``, or all long words if that table is too large to broadcast."""
    if not fits_broadcast(candidate_buckets):
        return _explode_words(texts, num_buckets).filter(F.col("bucket").isNotNull())
    matching_texts = texts.join(F.broadcast(candidate_buckets), "lang", "left_semi")
    return _explode_words(matching_texts, num_buckets).join(
        F.broadcast(candidate_buckets), ["lang", "bucket"], "left_semi"
    )


def _compute_text_metrics(text: Column, words: Column, common_words: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        _count_char_classes(text).alias("char_counts"),
        _count_common_words(words, common_words).alias("word_counts"),
        _let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))
        .cast("bigint")
        .alias("n_dup_lines"),
        _count_repeated_words(words).alias("n_repeat_words"),
    )


def _apply_quality_rules(
    metrics: Column, reference: Column, rules: QualityRules
) -> Column:
    def check_distance(
        counts: Column, ref_freqs: Column, min_samples: int, max_distance: float
    ) -> tuple[Column, Column]:
        n_samples = _array_sum(counts)
        distance = F.when(
            n_samples >= max(min_samples, 1),
            jensen_shannon_distance(_normalize_counts(counts), ref_freqs),
        )
        threshold = F.sqrt(
            max_distance**2
            + _SAMPLING_NOISE_FACTOR
            * (F.size(counts) - 1)
            / F.greatest(n_samples, F.lit(1))
        )
        return distance, F.coalesce(distance <= threshold, F.lit(True))

    char_counts = metrics.char_counts
    word_counts = metrics.word_counts
    char_distance, chars_ok = check_distance(
        char_counts,
        reference.char_shares,
        rules.min_judged_chars,
        rules.max_char_distance,
    )
    word_distance, words_ok = check_distance(
        word_counts,
        reference.word_shares,
        rules.min_judged_words,
        rules.max_word_distance,
    )
    too_repetitive = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    base_failed = (metrics.n_words < rules.min_words) | too_repetitive
    values = (
        *(
            metrics.n_words,
            _array_sum(char_counts) - char_counts[0],
            char_counts[1 + len(_COUNTED_CHAR_CLASSES)],
            metrics.n_dup_lines,
        ),
        *(
            metrics.n_repeat_words,
            base_failed,
            ~base_failed & chars_ok & words_ok,
            char_distance,
            word_distance,
        ),
    )
    return F.struct(
        *(
            value.alias(name)
            for name, value in zip(_RESULT_COLUMNS, values, strict=True)
        )
    )


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"\s"), "")


def _count_char_classes(text: Column) -> Column:
    """Count characters by class: whitespace, non-uppercase letters, each of ``_COUNTED_CHAR_CLASSES``, and the rest."""

    def count_chars(residual: Column, char_class: str) -> Column:
        return F.length(F.regexp_replace(residual, f"[^{char_class}]+", ""))

    def build_histogram(residual: Column, n_spaces: Column) -> Column:
        n_whitespace = n_spaces + count_chars(residual, r"\s")
        n_letters = (
            F.length(text)
            - n_spaces
            - F.length(residual)
            + count_chars(residual, _OTHER_LETTERS)
        )
        class_counts = [
            count_chars(residual, char_class) for char_class in _COUNTED_CHAR_CLASSES
        ]
        return _append_remainder(
            F.array(n_whitespace, n_letters, *class_counts), F.length(text)
        )

    # Strip lowercase ASCII and spaces in one fast pass, leaving little text for the slower regexes to scan.
    residual_expr = F.regexp_replace(text, f"[{string.ascii_lowercase} ]+", "")
    n_spaces_expr = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    return _let(
        residual_expr,
        lambda residual: _let(
            n_spaces_expr, lambda n_spaces: build_histogram(residual, n_spaces)
        ),
    )


def _count_common_words(words: Column, common_words: Column) -> Column:
    """Count the occurrences of each common word, with a final entry for all other words."""

    def count_occurrences(candidates: Column) -> Column:
        return F.transform(
            common_words,
            lambda word: F.size(candidates) - F.size(F.array_remove(candidates, word)),
        )

    joined_expr = F.array_join(common_words, " ")
    candidates_expr = _let(
        joined_expr, lambda joined: F.filter(words, lambda word: joined.contains(word))
    )
    return _append_remainder(_let(candidates_expr, count_occurrences), F.size(words))


def _count_repeated_words(words: Column) -> Column:
    def double_ngrams(ngrams: Column, n: int) -> Column:
        """Combine the n-grams at positions ``i`` and ``i + n`` into a hash of the 2n-gram at position ``i``."""

        def hash_pairs(arr: Column) -> Column:
            return F.zip_with(
                arr,
                F.slice(arr, n + 1, F.size(arr)),
                lambda left, right: F.xxhash64(left, right),
            )

        return _let(ngrams, hash_pairs)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (F.get(sorted_ngrams, i - 1).hash == ngram.hash) | (
                F.get(sorted_ngrams, i + 1).hash == ngram.hash
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda pos, i: F.least(
                    pos - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
                ),
            )
        )

    def count_repeats(hashes: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                hashes,
                lambda value, pos: F.struct(value.alias("hash"), pos.alias("start")),
            )
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates,
            _let(_let(sorted_ngrams, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    ngram_hashes = F.slice(
        double_ngrams(double_ngrams(double_ngrams(words, 1), 2), 4),
        1,
        F.size(words) - _WINDOW_WORDS + 1,
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS, _let(ngram_hashes, count_repeats)
    ).otherwise(0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it per use, even in loops."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _array_sum(values: Column, data_type: str = "bigint") -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, value: acc + value)


def _append_remainder(counts: Column, total: Column) -> Column:
    return _let(
        counts.cast("array<bigint>"),
        lambda arr: F.concat(arr, F.array(total - _array_sum(arr))),
    )


def _normalize_counts(counts: Column) -> Column:
    return _let(
        counts,
        lambda arr: F.transform(arr, lambda count: count / _array_sum(arr, "double")),
    )


def _collect_sorted(sort_col: str, value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(sort_col, value_col)))[value_col]
