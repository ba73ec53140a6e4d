"""End-to-end tests for the five-stage pipeline on a synthetic corpus with injected test cases."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.results import get_data_file_mtimes, rows, read_parquet_rows
from weirflow.session import create_literal_df


def write_corpus(spark, corpus_dir, docs, labels):
    df = make_documents(spark, docs).selectExpr("*", "bigint(length(text)) AS n_chars")
    with_conflicting_columns(
        df, "score", "component_id", "masked", "copies", "ids"
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    create_literal_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_each_stage_and_reuses_outputs_on_rerun(
    spark, tmp_path, output, draw
):
    clean = [random_text(draw, 80) for _ in range(60)]
    toxic = [f"{random_text(draw, 80)} idiot idiot" for _ in range(20)]
    injected = [
        clean[0],
        clean[1] + " one more",
        f"{random_text(draw, 80)} mail someone@example.com",
        *EDGE_CASE_TEXTS,
    ]
    docs = [
        (doc_id, text, "en", ["a", "b", None][doc_id % 3])
        for doc_id, text in enumerate(clean + toxic + injected)
    ]
    docs += [(None, "no id", None, None), docs[5]]
    corpus_dir = write_corpus(
        spark, tmp_path, docs, [(doc_id, int(doc_id >= 60)) for doc_id in range(75)]
    )
    pieces = corpus_pipeline.run(spark, corpus_dir, output)

    stages = [
        spark.read.parquet(f"{output}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage.dtypes == spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
        for stage in stages
    )
    non_toxic_ids, deduplicated_ids, masked_ids, mixed_ids = (
        [doc_id for (doc_id,) in rows(stage, "doc_id")] for stage in stages
    )
    assert set(non_toxic_ids) == {doc[0] for doc in docs} - set(range(60, 80))
    assert set(deduplicated_ids) == set(non_toxic_ids) - {80, 81}
    assert masked_ids == deduplicated_ids
    ((text, n_chars),) = rows(stages[2].filter("doc_id = 82"), "text", "n_chars")
    assert text.endswith(" mail [EMAIL]") and n_chars == len(text)
    assert set(mixed_ids) <= set(masked_ids)
    char_totals = [
        np.sum(read_parquet_rows(spark, f"{output}/{name}", "n_chars")[2:])
        for name in ("personal_data", "mixing")
    ]
    assert char_totals[1] / char_totals[0] == pytest.approx(1.5, abs=0.05)
    assert [
        doc_id for (doc_id,) in rows(pieces.filter("start = 0"), "doc_id")
    ] == mixed_ids

    mtimes_before = get_data_file_mtimes(output)
    assert corpus_pipeline.run(spark, corpus_dir, output).count() == pieces.count()
    assert get_data_file_mtimes(output) == mtimes_before


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))) == []
