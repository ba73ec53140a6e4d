"""Tests for the inverted multi-index and its near-duplicate clusters against a brute-force all-pairs baseline."""

import math

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support.results import rows
from weirflow.llm.embedding_dedup import (
    SearchConfig,
    measure_recall,
    find_near_duplicate_vectors,
)
from weirflow.llm.multi_index import MultiIndex
from weirflow.llm.support.arrays import union_components
from weirflow.session import create_literal_df


def table(spark, data):
    return create_literal_df(spark, data, "vec_id bigint, embedding array<double>")


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosine, scale=1.0):
    noise = rng.normal(size=vectors.shape) * scale
    return cosine * vectors + math.sqrt(1 - cosine**2) * normalize_rows(
        noise - (noise * vectors).sum(1, keepdims=True) * vectors
    )


def test_nearest_cells_returns_all_cells_in_distance_order():
    vectors = normalize_rows(np.random.default_rng(1).normal(size=(200, 9)))
    index = MultiIndex.fit(vectors, 5)
    centroids = np.array(
        [
            np.concatenate([first, second])
            for first in index.first
            for second in index.second
        ]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert (index.nearest_cells(vectors, 99) == np.argsort(distances, axis=1)).all()


def test_finds_borderline_pairs_and_dense_cluster_without_false_positives(spark):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.normal(size=(1500, 48)))
    dense_cluster = rotate_vectors(rng, np.tile(base[-1], (500, 1)), 0.99)
    vectors = np.vstack(
        [
            base,
            rotate_vectors(rng, base[:500], 0.905),
            rotate_vectors(rng, base[500:900], 0.895),
            dense_cluster,
            dense_cluster,
        ]
    )
    df = table(
        spark, enumerate((vectors * rng.choice([0.5, 4.0], (len(vectors), 1))).tolist())
    )
    result_df = find_near_duplicate_vectors(
        df, SearchConfig(vectors_per_cell=8, vectors_per_task=200)
    )
    _, n_links, cluster_ids, is_kept = map(np.array, zip(*rows(result_df), strict=True))

    adjacency = vectors @ vectors.T >= 0.9
    true_n_links = adjacency.sum(axis=1) - 1
    true_cluster_ids = np.arange(len(vectors))
    union_components(true_cluster_ids, *np.nonzero(adjacency))
    assert (n_links <= true_n_links).all()
    assert (true_cluster_ids[cluster_ids] == true_cluster_ids).all()
    assert n_links[:500].mean() >= 0.92
    assert (cluster_ids[-1000:] == 1499).all()
    assert (is_kept == (cluster_ids == np.arange(len(vectors)))).all()
    recall = measure_recall(df, result_df, queries_per_pass=40)
    assert recall == pytest.approx(n_links[::50].sum() / true_n_links[::50].sum())
    assert n_links.sum() >= 0.99 * true_n_links.sum()


@pytest.mark.parametrize("id_step", [1, 2], ids=["all ids", "odd ids"])
def test_meets_recall_target_for_anisotropic_vectors_outside_dense_cluster(
    spark, id_step
):
    rng = np.random.default_rng(3)
    scale = np.arange(1, 49) ** -0.5
    base = normalize_rows(rng.normal(size=(1500, 48)) * scale)
    dense_cluster = rotate_vectors(rng, np.tile(base[-1], (400, 1)), 0.9999)
    vectors = np.vstack(
        [base, rotate_vectors(rng, base, 0.905, scale**3), dense_cluster]
    )
    df = table(
        spark, [(1 + id_step * i, vector) for i, vector in enumerate(vectors.tolist())]
    )
    config = SearchConfig(vectors_per_cell=8)
    n_links = np.array(
        [row[1] for row in rows(find_near_duplicate_vectors(df, config))]
    )

    true_n_links = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (n_links <= true_n_links).all()
    outside_cluster = true_n_links < len(dense_cluster) / 2
    recall = n_links[outside_cluster].sum() / true_n_links[outside_cluster].sum()
    assert recall >= config.recall


def test_pair_is_counted_once_whether_found_in_one_or_both_directions(
    spark, monkeypatch
):
    vectors = normalize_rows(np.random.default_rng(4).normal(size=(600, 6)))
    index = MultiIndex.fit(vectors, 5)
    monkeypatch.setattr(MultiIndex, "fit", lambda *_: index)
    monkeypatch.setattr(MultiIndex, "probes_for", lambda *_: 2)
    result_df = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist())),
        SearchConfig(recall=0, vectors_per_task=20),
    )

    cells = index.nearest_cells(vectors, 2)
    probe_matches = (cells[:, :, None] == cells[:, 0]).any(axis=1) & (
        vectors @ vectors.T >= 0.9
    )
    assert (probe_matches != probe_matches.T).any()
    assert [row[1] for row in rows(result_df)] == (
        (probe_matches | probe_matches.T).sum(axis=1) - 1
    ).tolist()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-300, 0.0]),
        (23, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    mixed_dim_rows = [
        (30, [1.0, 0.0, 0.0]),
        (30, [1.0, 0.0, 0.0]),
        (40, [2.0]),
        (41, [3.0]),
    ]
    df = with_conflicting_columns(
        table(spark, [*enumerate(invalid_vectors), *valid_rows, *mixed_dim_rows]),
        "digest",
        "n_links",
        "kept",
    )
    assert rows(find_near_duplicate_vectors(df)) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False), (23, 0, 23, True)],
        *[(30, 1, 30, True), (30, 1, 30, True), (40, 1, 40, True), (41, 1, 40, False)],
    ]


def test_empty_input_returns_no_clusters(spark):
    assert rows(find_near_duplicate_vectors(table(spark, []))) == []
