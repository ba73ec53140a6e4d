"""Tests for the metric-space Jaccard join, using a brute-force all-pairs comparison as the reference."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lower,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.results import rows
from weirflow.llm import jaccard_join
from weirflow.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from weirflow.llm.plans import near_duplicate_documents, read_corpus_table
from weirflow.llm.shingles import _iter_star_graphs
from weirflow.llm.voronoi import JaccardSpace


def shingles(text):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def connected_component_ids(ids, sets):
    components = {doc_id: doc_id for doc_id in ids}
    linkable = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in zip(ids, sets, strict=True)
        if doc_id is not None and shingle_set
    ]
    for (left_id, left), (right_id, right) in itertools.combinations(linkable, 2):
        if components[left_id] != components[right_id] and 7 * len(
            left & right
        ) >= 3 * (len(left) + len(right)):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if component == high else component
                for doc_id, component in components.items()
            }
    return [components[doc_id] for doc_id in ids]


def brute_force_groups(docs):
    ids = [doc_id for doc_id, _ in docs]
    sets = [shingles(text) for _, text in docs]
    return Counter(
        zip(ids, map(len, sets), connected_component_ids(ids, sets), strict=True)
    )


def apply_random_edits(draw, text, num_edits):
    words = text.split()
    for position in draw.sample(range(len(words)), num_edits):
        words[position] = random_text(draw, 1)
    return " ".join(words)


def make_set_space(sets):
    shared = [np.array(sorted(hashes), np.uint64).tobytes() for hashes in sets]
    return JaccardSpace(shared, np.array([len(hashes) for hashes in sets]), 75)


@pytest.mark.parametrize("spread", [60, 400, 2000])
def test_recursive_partitioning_preserves_connected_components(draw, spread):
    sets = [
        set(range(start := draw.randrange(spread), start + draw.randint(20, 150)))
        for _ in range(200)
    ]
    labels = np.arange(len(sets))
    make_set_space(sets).join(labels)
    assert labels.tolist() == connected_component_ids(range(len(sets)), sets)


def test_every_similar_pair_shares_a_region(draw):
    sets = [set(range(start := draw.randrange(300), start + 60)) for _ in range(150)]
    space = make_set_space(sets)
    indices = np.arange(len(sets))
    membership = space.regions(space.compare(indices, indices[:8])[0])
    assert (membership @ membership.T)[space.compare(indices, indices)[1]].all()
    assert membership.sum() < 4 * len(sets)


def test_pivot_differences_preserve_distances_with_fewer_hashes(draw):
    sets = [
        set(range(100)) ^ set(draw.sample(range(150), draw.randrange(20)))
        for _ in range(40)
    ] + [{500}]
    space = make_set_space(sets)
    indices = np.arange(len(sets))
    sizes = np.array([len(hashes) for hashes in sets])
    differences = space.differences(indices, indices[:8])
    omitted = sizes - [len(difference) // 8 for difference in differences]
    compact_space = JaccardSpace(differences, sizes, 75, omitted)
    assert np.array_equal(
        compact_space.compare(indices, indices), space.compare(indices, indices)
    )
    assert omitted.sum() > 0.8 * sizes.sum()


def test_edge_case_groups_match_brute_force(spark, draw):
    words = random_text(draw, 12).split()
    long_text = random_text(draw, 30_000)
    at_threshold = [" ".join(words), " ".join(words[:10])]
    below_threshold = ["p q r s t u v", "p q r s t u"]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *at_threshold,
        *below_threshold,
        "a b",
        "A\tB ",
        "b a",
        "É",
        "é",
    ]
    texts += ["z z", "z " * 5, "z " * 50]
    texts += [
        long_text,
        apply_random_edits(draw, long_text, 300),
        long_text[:9000] + random_text(draw, 9000),
    ]
    docs = [
        *enumerate(texts, -3),
        (None, "a b"),
        (77, "twice the same"),
        (77, "twice the same"),
        (77, "b a"),
    ]
    df = with_conflicting_columns(
        make_documents(spark, docs), "place", "region", "component_id", "n_shingles"
    )
    assert Counter(
        rows(find_near_duplicate_groups(df, block_bytes=80_000))
    ) == brute_force_groups(docs)


def test_oversized_regions_are_split_or_tiled_without_changing_groups(
    spark, draw, monkeypatch
):
    base_text = random_text(draw, 100)
    medium_doc = random_text(draw, 450).split()
    long_doc = random_text(draw, 5000).split()
    texts = [base_text] * 20 + [
        apply_random_edits(draw, base_text, draw.randint(1, 3)) for _ in range(30)
    ] * 2
    texts += [
        " ".join(medium_doc[start : start + draw.randint(94, 106)])
        for start in range(0, 350, 5)
    ]
    texts += [
        " ".join(long_doc[start : start + draw.randint(98, 102)])
        for start in range(0, 4900, 11)
    ]
    strategies = set()
    original_verdicts = jaccard_join._verdicts

    def record_strategies(*args):
        verdicts, sublists = original_verdicts(*args)
        strategies.update(verdict.way for verdict in verdicts.collect())
        return verdicts, sublists

    monkeypatch.setattr(jaccard_join, "_verdicts", record_strategies)
    docs = list(zip(draw.sample(range(1000), len(texts)), texts, strict=True))
    assert Counter(
        rows(
            find_near_duplicate_groups(make_documents(spark, docs), region_bytes=40_000)
        )
    ) == brute_force_groups(docs)
    assert strategies >= {"pivots", "shingles", "tiles"}


def test_incidental_shared_phrase_does_not_merge_clusters_into_one_region(
    spark, draw, monkeypatch
):
    base_texts = [random_text(draw, 100) for _ in range(6)]
    phrases = [random_text(draw, 5) for _ in range(7)]
    texts = [
        f"{base_text} {suffix}"
        for i, base_text in enumerate(base_texts)
        for suffix in ("a", "b", *phrases[i : i + 2])
    ]
    region_sizes = []
    original_region_links = jaccard_join._region_links

    def record_region_sizes(members, *args):
        region_sizes.extend(
            count for _, count in members.groupBy("region").count().collect()
        )
        return original_region_links(members, *args)

    monkeypatch.setattr(jaccard_join, "_region_links", record_region_sizes)
    assert rows(drop_near_duplicates(make_documents(spark, texts)), "doc_id") == [
        (doc_id,) for doc_id in range(0, 24, 4)
    ]
    assert region_sizes == [4] * 6


@pytest.mark.parametrize("percent", [1, 50, 75, 100])
def test_similar_sets_are_neighbours_via_rare_and_middle_shingles(percent):
    subsets = [
        subset
        for size in range(1, 7)
        for subset in itertools.combinations(range(6), size)
    ]
    for pair in itertools.combinations_with_replacement(subsets, 2):
        if 100 * len(set(pair[0]) & set(pair[1])) >= percent * len(
            set(pair[0]) | set(pair[1])
        ):
            shared = [np.array(subset, np.int64).tobytes() for subset in pair]
            batch = pa.record_batch(
                {
                    "nodes": [[0, 1], [2, 3]],
                    "n_shingles": list(map(len, pair)),
                    "shared": shared,
                }
            )
            neighbours = [
                stars["neighbours"].to_pylist()
                for stars in _iter_star_graphs([batch], percent)
            ]
            assert neighbours == [[[], [0]], [[], [1]]]


def test_tiles_of_loose_cluster_are_shuffled_in_batches(spark, draw, monkeypatch):
    base_words = random_text(draw, 100).split()
    deletions = [draw.sample(range(5, 100, 10), draw.randint(2, 4)) for _ in range(70)]
    docs = list(
        enumerate(
            " ".join(
                word
                for position, word in enumerate(base_words)
                if position not in deleted
            )
            for deleted in deletions
        )
    )
    shuffle_counts = []
    original_join = jaccard_join._join_in_tasks

    def record_shuffle_count(members, *args):
        shuffle_counts.append(members.count())
        return original_join(members, *args)

    monkeypatch.setattr(jaccard_join, "_join_in_tasks", record_shuffle_count)
    assert Counter(
        rows(
            find_near_duplicate_groups(make_documents(spark, docs), region_bytes=4_000)
        )
    ) == brute_force_groups(docs)
    assert sum(shuffle_counts) > 3 * len(docs)
    assert max(shuffle_counts) < 2 * len(docs)


def test_exact_duplicates_are_grouped_without_storing_shingles(
    spark, draw, monkeypatch
):
    texts = [random_text(draw, 60) for _ in range(100)]
    docs = [(None, texts[0]), *enumerate([*texts, None, "", " "] * 3)]
    stored_counts = []
    original_links = jaccard_join._links

    def record_stored_count(sets_df, *args):
        stored_counts.append(sets_df.filter("shared IS NOT NULL").count())
        return original_links(sets_df, *args)

    monkeypatch.setattr(jaccard_join, "_links", record_stored_count)
    assert Counter(
        rows(find_near_duplicate_groups(make_documents(spark, docs)))
    ) == brute_force_groups(docs)
    assert stored_counts == [0]


def test_equivalence_classes_and_pairs_cover_all_matches(spark, draw):
    base_text = random_text(draw, 100)
    texts = [
        None,
        None,
        base_text,
        base_text.upper(),
        *(apply_random_edits(draw, base_text, draw.randint(1, 3)) for _ in range(50)),
    ]
    classes, pairs = find_similar_pairs(
        make_documents(spark, texts), region_bytes=20_000
    )
    assert [row for row in rows(classes) if row[0] != row[1]] == [(3, 2)]
    sets = {doc_id: shingles(texts[doc_id]) for doc_id in [2, *range(4, len(texts))]}
    candidates = itertools.combinations(sets, 2)
    assert rows(pairs) == [
        (a, b)
        for a, b in candidates
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]


def test_deduplication_keeps_first_document_per_group_with_all_columns(spark):
    df = with_conflicting_columns(
        make_documents(spark, ["a b c", "A B C", None, None, "other"]), "component_id"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert rows(deduplicated_df) == [row for row in rows(df) if row[0] != 1]


def test_deduplication_keeps_one_copy_of_repeated_rows(spark):
    originals = [
        (1, "a b c"),
        (1, "same id"),
        (3, None),
        (4, "alone"),
        (None, "no id"),
        (None, "no id"),
    ]
    duplicates = [(1, "a b c"), (1, "a b c"), (2, "A B C"), (2, "A B C"), (3, None)]
    input_df, expected_df = (
        with_conflicting_columns(make_documents(spark, docs), "count", "is_first")
        for docs in (originals + duplicates, originals)
    )
    assert rows(drop_near_duplicates(input_df)) == rows(expected_df)


def test_empty_input_returns_no_groups(spark):
    assert rows(find_near_duplicate_groups(make_documents(spark, []))) == []


def test_sample_corpus_groups_match_brute_force(spark, sample_tables):
    docs = rows(read_corpus_table(spark, sample_tables), "doc_id", "text")
    assert Counter(
        rows(near_duplicate_documents(spark, sample_tables))
    ) == brute_force_groups(docs)
