"""Tests for the quality filters against a pure Python reference and labelled documents."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.results import query_plan, rows, count_shuffled_rows
from weirflow.llm.plans import document_quality, read_corpus_table
from weirflow.llm.quality import (
    jensen_shannon_distance,
    judge_quality,
    build_language_references,
)
from weirflow.llm.support import frames

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def most_common_words(texts, count):
    counts = Counter(word for text in texts for word in split_words(text))
    return sorted(counts, key=lambda word: (-counts[word], word))[:count] or None


def evaluate_quality(df):
    return judge_quality(df, build_language_references(df))


def random_sentences(draw, count, stop_words=("the", "of", "and")):
    return (
        " ".join(
            draw.choice(stop_words) if draw.random() < 0.35 else random_text(draw, 1)
            for _ in range(count)
        )
        + "."
    )


def test_edge_case_base_metrics_match_reference(spark, draw):
    phrase = random_text(draw, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n\n \n \nx\nx\r\nx",
        "<a> #1 & *2* | 5% $",
    ]
    texts += [random_text(draw, 30_000) + " z" * 9]
    texts += [f"{phrase} {random_text(draw, count)} {phrase}" for count in (41, 42)]
    texts += [" ".join(draw.choices("ab", k=draw.randrange(60))) for _ in range(20)]
    docs = [
        (doc_id, text, draw.choice(["en", None])) for doc_id, text in enumerate(texts)
    ] + [(None, "x", "de")] * 2
    result_df = evaluate_quality(
        with_conflicting_columns(
            make_documents(spark, docs),
            "kept",
            "N_words",
            "word",
            "count",
            "col",
            "pos",
        )
    )
    assert Counter(rows(result_df, "doc_id", *BASE_METRIC_COLUMNS)) == Counter(
        (doc[0], *compute_base_metrics(doc[1])) for doc in docs
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs))
        .first()
    )
    assert distances == pytest.approx((0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))))


def test_long_documents_are_checked_against_language_reference_despite_spam_in_corpus(
    spark, draw
):
    german = ("der", "die", "und")
    corpus = [(0, random_sentences(draw, 300), "en") for _ in range(20)] + [
        (0, random_sentences(draw, 3000, german), "de")
    ]
    corpus += [(0, "BUY!! NOW!! " * 150, "en")] * 10
    cases = [
        (random_sentences(draw, 400), "en", True),
        (random_sentences(draw, 400, german), "de", True),
        (random_sentences(draw, 400, german), "en", False),
        (random_sentences(draw, 400).upper(), "en", False),
        (random_text(draw, 400), "en", False),
        (random_text(draw, 40), "en", True),
        (random_text(draw, 400), "unknown", True),
    ]
    df = make_documents(
        spark, [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(cases)]
    )
    results = collect_by_id(
        judge_quality(df, build_language_references(make_documents(spark, corpus)))
    )
    assert [results[doc_id].kept for doc_id in range(len(cases))] == [
        expected for *_, expected in cases
    ]
    assert results[5].word_distance is results[6].char_distance is None


@pytest.mark.parametrize(
    ("count", "broadcast_limit"),
    [(0, "10MB"), (1, "10MB"), (3, "10MB"), (16, "10MB"), (3, -1)],
)
def test_common_words_of_any_length_match_reference(
    spark, setting, draw, count, broadcast_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    texts_by_lang = {
        "short": [random_sentences(draw, 2000)],
        "long": [random_sentences(draw, 2000, ("dengan", "adalah", "dan"))],
        "only short": [" ".join(draw.choices("abcdefghiklmnoprstu", k=200))],
        "only long": [" ".join(f"compound{draw.randrange(300)}" for _ in range(1000))],
        "tied": ["x y z aaaaaaaa"] * 3,
        "flat": [random_text(draw, 3000)],
        "scattered": [f"everywhere {word} {word}" for word in "abcdefgh"],
        "odd": EDGE_CASE_TEXTS,
        "blank": [" \n", "", None],
        "": ["alone"],
    }
    docs = [
        (draw.choice([1, 2, None]), text, lang)
        for lang, texts in texts_by_lang.items()
        for text in texts
    ]
    df = make_documents(spark, [*docs, (1, "without a language", None)]).repartition(3)
    actual = dict(rows(build_language_references(df, count), "lang", "common_words"))
    assert actual == {None: None} | {
        lang: most_common_words(texts, count) for lang, texts in texts_by_lang.items()
    }


@pytest.mark.parametrize(
    ("phrase", "most_shuffled", "passes"),
    [
        pytest.param("the of and", 3_000, 2, id="short common words"),
        pytest.param(
            "the of and therefore therefore", 3_000, 3, id="a long common word"
        ),
        pytest.param("the of therefore", 33_000, 3, id="too few short words"),
    ],
)
def test_rare_words_are_shuffled_only_if_short_word_counts_cannot_prune_them(
    spark, monkeypatch, phrase, most_shuffled, passes
):
    shuffle_counts = []
    scan_counts = []
    original_write = frames._written

    def record_metrics(df, path):
        scan_counts.append(query_plan(df).count("Range (0, 30000"))
        shuffle_counts.append(count_shuffled_rows(df))
        return original_write(df, path)

    monkeypatch.setattr(frames, "_written", record_metrics)
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'en' AS lang", f"'{phrase} rarity' || id AS text"
    )
    assert rows(build_language_references(docs, 3), "common_words") == [
        (most_common_words([phrase], 3),)
    ]
    assert sum(shuffle_counts) < most_shuffled
    assert sum(scan_counts) == passes


def test_empty_input_returns_no_quality_results(spark):
    assert rows(evaluate_quality(make_documents(spark, []))) == []


def test_quality_filter_agrees_with_labels_and_uses_no_python_udfs(
    spark, larger_tables
):
    quality_df = document_quality(spark, larger_tables)
    assert not any(
        name in query_plan(quality_df) for name in ("Python", "Arrow", "Pandas")
    )
    labelled_df = quality_df.join(
        read_corpus_table(spark, larger_tables, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        row[1:]
        for row in rows(labelled_df, "base_failed", "quality", "kept")
        if not row[0]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
