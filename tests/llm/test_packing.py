"""Tests for deficit round robin sequence packing: lossless round trips and per-sequence source proportions."""

import zlib
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.results import rows
from weirflow.llm import packing, tokens
from weirflow.llm.packing import DeficitRoundRobin, pack, assemble_sequences
from weirflow.llm.plans import packed_pieces, read_corpus_table
from weirflow.llm.support.texts import chunks
from weirflow.llm.tokens import Encoder, Tokenization


@pytest.fixture(scope="module")
def tokenization():
    return Tokenization.of_words()


@pytest.fixture(scope="module")
def ids_of(tokenization):
    tokenizer = Tokenizer.from_str(tokenization.definition)
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)


def unpack_token_ids(ids):
    return tuple(np.frombuffer(ids, "<u4").tolist())


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 60), st.integers(1, 9)), min_size=1, max_size=5),
    st.integers(1, 12),
)
def test_schedule_resumed_at_any_sequence_matches_full_run(queues, length):
    sizes, weights = (dict(enumerate(column)) for column in zip(*queues, strict=True))
    scheduler = DeficitRoundRobin(sizes, weights, length)
    offsets = scheduler.run(0, scheduler.sequence_count)
    assert all(
        scheduler.run(start, 1).tolist() == offsets[start : start + 2].tolist()
        for start in range(len(offsets) - 1)
    )
    assert (np.diff(offsets, axis=0).sum(axis=1)[:-1] == length).all()
    for source, queue_index in scheduler.turns.items():
        expected = np.repeat(
            np.arange(len(offsets) - 1), np.diff(offsets[:, queue_index])
        ).tolist()
        assert [
            scheduler.sequence_of(queue_index, position)
            for position in range(sizes[source])
        ] == expected


@pytest.mark.parametrize("by_word", [True, False])
def test_undersized_word_cache_preserves_token_ids(
    tokenization, ids_of, draw, monkeypatch, by_word
):
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", 64)
    monkeypatch.setattr(tokens, "_CACHED_IDS", 900)
    encoder = Encoder(Tokenization(tokenization.definition, by_word=by_word), "<u2")
    for _ in range(6):
        texts = [*EDGE_CASE_TEXTS, random_text(draw, 80, "ab'Σé.1")]
        assert [tuple(ids) for ids in encoder.encode(pa.array(texts))] == list(
            map(ids_of, texts)
        )


def test_full_word_cache_does_not_grow(tokenization, ids_of, draw, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_IDS", 900)
    encoder = Encoder(tokenization, "<u2")
    for text in (random_text(draw, 80) for _ in range(20)):
        assert [tuple(ids) for ids in encoder.encode(pa.array([text]))] == [
            ids_of(text)
        ]
    assert len(encoder._ids) == 900


def test_word_is_tokenized_once_regardless_of_case_and_punctuation(
    tokenization, ids_of, draw
):
    encoder = Encoder(tokenization, "<u2")
    tokenizer_spy = encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    words = sorted(set(random_text(draw, 300, "abcdeéñжя").split()))
    for template in ("{},", "{}", "({})", "{}42"):
        for convert_case in (str.title, str.lower, str.upper):
            text = " ".join(template.format(convert_case(word)) for word in words)
            assert [tuple(ids) for ids in encoder.encode(pa.array([text]))] == [
                ids_of(text)
            ]
    assert sorted(
        text
        for call in tokenizer_spy.encode_batch_fast.call_args_list
        for text in call.args[0]
    ) == list("(),24")
    assert tokenizer_spy.model.tokenize.call_count == len(words)


def test_word_splitting_preserves_token_ids_across_unicode_characters(
    tokenization, ids_of
):
    characters = [chr(code) for code in (*range(0xD800), *range(0xE000, 0x10500))]
    texts = [f"{char} A{char}{char}b.{char}!7{char}" for char in characters]
    assert [
        tuple(ids) for ids in Encoder(tokenization, "<u2").encode(pa.array(texts))
    ] == list(map(ids_of, texts))


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: None,
        lambda tokenizer: tokenizer.add_tokens(
            [AddedToken("S1", normalized=True), AddedToken("j.", normalized=False)]
        ),
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFKC()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
    ],
    ids=["as given", "added tokens", "other normalizer", "other splitting"],
)
def test_context_sensitive_characters_match_reference_tokenizer(
    tokenization, draw, change
):
    tokenizer = Tokenizer.from_str(tokenization.definition)
    change(tokenizer)
    # Synthetic fuzz input built from contractions, added tokens and characters that compose or change case.
    fragments = [
        *"aJjsS'.=<1٣²ΣİÉß漢😀 ’\xa0\u0301\u030c\u0338\u1100\u1161\u11a8\uac00\u212a\u037e",
        "ll",
        "RE",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = [
        "".join(draw.choices(fragments, k=draw.randrange(7))) for _ in range(20_000)
    ]
    encoded = Encoder(Tokenization(tokenizer.to_str(), by_word=True), "<u2").encode(
        pa.array(texts)
    )
    assert [ids[:-1].tolist() for ids in encoded] == [
        encoding.ids for encoding in tokenizer.encode_batch(texts)
    ]


def test_texts_are_tokenized_in_small_batches(spark, tokenization, monkeypatch):
    def chunks_with_size_check(column):
        if pa.types.is_string(column.type) and column.nbytes > 3 * 2**20:
            raise MemoryError(f"a batch of {column.nbytes} bytes")
        return chunks(column)

    monkeypatch.setattr(packing, "chunks", chunks_with_size_check)
    docs = spark.range(0, 100, 1, 1).selectExpr(
        "id AS doc_id", "'web' AS source", "rpad('the', 100000) AS text"
    )
    assert pack(docs, tokenization).filter("start = 0").count() == 100


def test_edge_case_documents_round_trip_through_packed_sequences(
    spark, tokenization, ids_of, draw
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(draw, 4000),
        *(random_text(draw, draw.randrange(90)) for _ in range(20)),
    ]
    docs = [
        (doc_id, text, "en", draw.choice(["a", "b", None]))
        for doc_id, text in enumerate(texts)
    ]
    docs += [docs[-1], (None, "no id", None, "tiny")]
    df = with_conflicting_columns(
        make_documents(spark, docs), "ids", "start", "doc_tokens", "text_hash"
    )
    pieces = pack(df, tokenization, sequence_length=100, sequences_per_stretch=7)
    packed = {
        sequence_id: unpack_token_ids(ids)[:count]
        for sequence_id, count, _, ids in rows(assemble_sequences(pieces, 100))
    }

    restored = defaultdict(tuple)
    for piece in sorted(pieces.collect(), key=lambda piece: piece.start):
        key = piece.doc_id, piece.source, piece.queue_start
        assert len(restored[key]) == piece.start
        restored[key] += packed[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    assert Counter((key[0], ids) for key, ids in restored.items()) == Counter(
        (doc[0], ids_of(doc[1])) for doc in docs
    )
    assert sum(map(len, packed.values())) == sum(map(len, restored.values()))
    assert all(
        len(packed[sequence_id]) == 100 for sequence_id in range(len(packed) - 1)
    )


def test_sequences_match_target_proportions_until_a_source_is_exhausted(
    spark, tokenization
):
    docs = [(doc_id, "a " * 99, "en", "xyz"[doc_id % 3]) for doc_id in range(12)]
    pieces = pack(
        make_documents(spark, docs),
        tokenization,
        25,
        {"x": 4, "y": 2, "z": 1},
        sequences_per_stretch=5,
    )
    token_counts = np.zeros((48, 3))
    for sequence_id, source, length in rows(pieces, "sequence_id", "source", "length"):
        token_counts[sequence_id, "xyz".index(source)] += length
    assert (
        np.abs(
            np.cumsum(token_counts[:28] - np.array([4, 2, 1]) * 25 / 7, axis=0)
        ).max()
        < 1.5
    )
    assert (
        np.abs(
            np.cumsum(token_counts[28:40] - np.array([0, 2, 1]) * 25 / 3, axis=0)
        ).max()
        < 1.5
    )


@pytest.mark.parametrize(("text", "padding"), [("a a a", ()), ("a a a a", (9, 9, 9))])
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenization, ids_of, text, padding
):
    (sequence,) = assemble_sequences(
        pack(make_documents(spark, [text]), tokenization, 8), 8, pad_id=9
    ).collect()
    assert unpack_token_ids(sequence.ids) == ids_of(text) + padding


def test_missing_source_weight_raises():
    with pytest.raises(ValueError, match="'b' has none"):
        DeficitRoundRobin({"a": 1, "b": 1}, {"a": 1}, 8)


def test_empty_input_returns_no_pieces(spark, tokenization):
    assert rows(pack(make_documents(spark, []), tokenization)) == []


def test_sample_corpus_piece_checksums_match_token_ids(spark, sample_tables, ids_of):
    ids_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in rows(
            read_corpus_table(spark, sample_tables), "doc_id", "text"
        )
    }
    offsets = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in rows(
        packed_pieces(spark, sample_tables)
    ):
        expected = zlib.crc32(
            np.array(ids_by_doc[doc_id][start : start + length], "<u4").tobytes()
        )
        assert (start, checksum, doc_tokens) == (
            offsets[doc_id],
            expected,
            len(ids_by_doc[doc_id]),
        )
        offsets[doc_id] += length
    assert offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
