"""Tests for the helpers shared by the corpus operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents, random_text, split_words
from tests.support.results import rows
from weirflow.llm.support import blocks, frames
from weirflow.llm.support.arrays import slice_by_weight, time_major_order
from weirflow.llm.support.blocks import plan_blocks, lookup_frequencies
from weirflow.llm.support.components import EDGE_SCHEMA, connected_components
from weirflow.llm.support.frames import join_lookup, sum_by_source, working_tables
from weirflow.llm.support.texts import TextBuffer
from weirflow.session import create_literal_df, get_shuffle_partitions
from weirflow.storage import HadoopFileSystem


@settings(deadline=None, database=None)
@given(st.lists(st.text(" \n\tab\x00é", max_size=200), max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(values):
    texts = TextBuffer([value.encode() for value in values])
    word_spans = texts.words()
    expected = [word for value in values for word in split_words(value)]
    hashes = texts.hashes(word_spans.starts, word_spans.lengths).tolist()
    assert word_spans.per_text.tolist() == [len(split_words(value)) for value in values]
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    texts = TextBuffer(
        [
            b"a" * position + b"b" + b"a" * (length - position)
            for length in (20, 63, 99)
            for position in range(length)
        ]
    )
    word_spans = texts.words()
    assert len(set(texts.hashes(word_spans.starts, word_spans.lengths))) == len(texts)


def test_slice_by_weight_isolates_oversized_item():
    assert list(slice_by_weight(np.array([2, 2, 9, 1, 0, 3]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
    ]


def test_time_major_order_interleaves_sequences_longest_first():
    order, step_offsets = time_major_order(np.array([1, 3, 0, 2]))
    assert (order.tolist(), step_offsets.tolist()) == ([1, 4, 0, 2, 5, 3], [0, 3, 5, 6])


@pytest.mark.parametrize("max_direct", [1000, 5])
def test_blocks_receive_corpus_frequencies_directly_and_via_groups(
    spark, draw, monkeypatch, max_direct
):
    def hash_words(block):
        texts = TextBuffer.of(block["text"])
        return texts.hashes(texts.words().starts, texts.words().lengths)

    def get_word_frequencies(block, frequencies):
        words = [word for text in block["text"].to_pylist() for word in text.split()]
        return pa.table(
            {
                "word": words,
                "frequency": lookup_frequencies(hash_words(block), frequencies).astype(
                    np.int32
                ),
            }
        )

    monkeypatch.setattr(blocks, "MAX_DIRECT", max_direct)
    texts = [random_text(draw, 40, "ab") for _ in range(50)]
    partitioner = plan_blocks(make_documents(spark, texts), block_bytes=600)
    partitioned_df = partitioner.deal(make_documents(spark, texts))
    result_df = partitioner.each(
        get_word_frequencies,
        "word string, frequency int",
        partitioned_df,
        partitioner.frequencies(partitioned_df, hash_words),
    )
    assert (partitioner.group > 1) == (max_direct == 5)
    assert set(rows(result_df)) == set(Counter(" ".join(texts).split()).items())


def test_duplicates_share_a_block_unless_they_cause_skew(spark, draw):
    rare_texts = [random_text(draw, 5) for _ in range(200)]
    hot_text = random_text(draw, 40)
    docs_df = make_documents(spark, rare_texts * 2 + [hot_text] * 600)
    with working_tables(docs_df, "test") as materialize:
        assignment_counts = Counter(
            rows(
                plan_blocks(docs_df).deal_by_text(docs_df, materialize), "text", "place"
            )
        )
    assert Counter(text for text, _ in assignment_counts) == dict.fromkeys(
        rare_texts, 1
    ) | {hot_text: 3}
    assert max(assignment_counts.values()) < 300


def test_connected_components_of_chain_and_star_split_across_tasks(spark, draw):
    chain = draw.sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(100, 140)),
        (7000, 7000),
    ]
    edges_df = create_literal_df(spark, edges, EDGE_SCHEMA)
    with working_tables(edges_df, "test") as materialize:
        components = dict(
            rows(connected_components(edges_df, materialize, links_per_task=25))
        )
    assert components == dict.fromkeys(chain, -20) | dict.fromkeys(
        [999, *range(100, 140)], 100
    )


def test_small_graph_is_contracted_in_parallel_before_final_single_task(spark):
    def materialize_spy(df):
        if "FlatMapGroupsInArrow" in df._jdf.queryExecution().analyzed().toString():
            nodes_per_task.append(
                [
                    count
                    for _, count in df.groupBy(F.spark_partition_id()).count().collect()
                ]
            )
        return materialize(df)

    nodes_per_task = []
    edges_df = create_literal_df(
        spark, [(node - 1, node) for node in range(600) if node % 4], EDGE_SCHEMA
    )
    with working_tables(edges_df, "test") as materialize:
        components = dict(rows(connected_components(edges_df, materialize_spy)))
    assert components == {node: node // 4 * 4 for node in range(600)}
    assert len(nodes_per_task[0]) == get_shuffle_partitions(spark)
    assert sum(nodes_per_task[-1]) < len(components) / 2


def test_join_lookup_salts_hot_key_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(900).selectExpr(
        "id", "CASE id WHEN 0 THEN NULL WHEN 1 THEN 'new' ELSE 'hot' END AS key"
    )
    lookup_df = create_literal_df(
        spark, [("hot", 1), (None, 2), ("unused", 3)], "key string, value int"
    )
    actual = rows(
        join_lookup(skewed_df, "key", lookup_df, salt="id").select(
            "id", "value", F.spark_partition_id()
        )
    )
    assert [value for _, value, _ in actual] == [2, None, *[1] * 898]
    assert np.bincount([partition_id for *_, partition_id in actual]).max() < 600


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark.range(1), "test") as materialize:
        files = materialize(spark.range(3)).inputFiles()
        assert all(map(HadoopFileSystem(spark).exists, files))
    assert not any(map(HadoopFileSystem(spark).exists, files))


def test_sum_by_source_raises_instead_of_collecting_too_many_sources(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_SOURCES", 5)
    with pytest.raises(ValueError, match="at most 5 sources"):
        sum_by_source(spark.range(6).selectExpr("string(id) AS source", "id"), "id")
