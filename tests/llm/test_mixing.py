"""Tests for source mixing: per-source targets and the properties of weighted sampling."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.results import rows
from weirflow.llm.mixing import MIN_QUALITY, MixtureConfig, mix_sources, plan_mix


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap():
    # Uncapped, "a" would get 577 of the 1,500 words and "b" 231. The null source would then get 1,017, above its cap of 1,000.
    assert MixtureConfig().targets({"a": 40, "b": 100, "c": 360, None: 500}) == {
        "a": 80,
        "b": 200,
        "c": 220,
        None: 1000,
    }
    assert MixtureConfig({"a": 1, "b": 3}, budget=0.5).targets(
        {"a": 40, "b": 0, "c": 60}
    ) == {"a": 50, "b": 0, "c": 0}


def test_plan_takes_full_epochs_then_fills_remainder_by_lowest_sample_key(spark, draw):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(draw, 30_000),
        *(random_text(draw, draw.randrange(900)) for _ in range(200)),
    ]
    docs = [
        (doc_id, text, "en", draw.choice(["a", "B", "～", "😀", None]))
        for doc_id, text in enumerate(texts)
    ]
    df = with_conflicting_columns(
        make_documents(spark, docs), "size", "Copies", "target", "sample_key"
    )
    plan_rows = plan_mix(df).collect()
    assert {row.doc_id: row.size for row in plan_rows} == {
        doc[0]: len(split_words(doc[1])) for doc in docs
    }

    by_source = defaultdict(list)
    for row in sorted(plan_rows, key=lambda row: row.sample_key):
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in by_source[source])
        for source in ["B", "a", "～", "😀", None]
    }
    for source, target in MixtureConfig().targets(sizes).items():
        epochs, remainder = divmod(target, sizes[source])
        for row in by_source[source]:
            assert (row.source_size, row.target) == (sizes[source], float(target))
            assert row.copies == epochs + (row.size / 2 < remainder) <= 2
            remainder -= row.size
    assert sorted(plan_mix(df.repartition(5)).collect()) == sorted(plan_rows)


def test_documents_are_sampled_in_proportion_to_quality(spark):
    df = make_documents(spark, ["word"] * 4000)
    plan_df = plan_mix(
        df,
        MixtureConfig(budget=0.1),
        quality=F.when(F.col("doc_id") < 2000, 3).otherwise(1),
    )
    sample_counts = Counter(
        doc_id < 2000 for (doc_id,) in rows(plan_df.filter("copies = 1"), "doc_id")
    )
    assert sample_counts.total() == 400
    assert 2.2 < sample_counts[True] / sample_counts[False] < 3.6


def test_null_nan_and_non_positive_quality_fall_back_to_minimum(spark):
    quality = F.lit([None, math.nan, -1.0, 0.0])[F.col("doc_id").cast("int")]
    assert (
        rows(plan_mix(make_documents(spark, "abcd"), quality=quality), "quality_weight")
        == [(MIN_QUALITY,)] * 4
    )


def test_mix_upsamples_whole_rows_including_duplicates_and_null_ids(spark):
    df = with_conflicting_columns(
        make_documents(spark, [(1, "a b"), (1, "a b"), (None, "c"), (2, None)]),
        "size",
        "copies",
    )
    mixed_df = mix_sources(df, MixtureConfig(budget=2))
    assert mixed_df.columns == df.columns
    assert Counter(rows(mixed_df)) == Counter(rows(df) * 2)


def test_input_without_words_returns_empty_mix(spark):
    assert rows(plan_mix(make_documents(spark, []))) == []
    assert (
        rows(plan_mix(make_documents(spark, [None, " "])), "target", "copies")
        == [(0, 0)] * 2
    )
