"""Tests for embedding deduplication, checked against brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np

from claimlake.llm import bundles
from claimlake.llm.embedding_dedup import group_similar_vectors
from claimlake.llm.quantizer import InvertedIndex
from claimlake.llm.vector_search import IndexSettings
from claimlake.llm.vectors import normalize_vectors
from tests.llm.support import compute_component_ids, table, with_conflicting_columns
from tests.support import collect_sorted_rows


def create_embeddings_df(spark, rows):
    ddl = "vec_id bigint, embedding array<float>, label int"
    return with_conflicting_columns(table(spark, ddl, rows))


def rotate_vectors(vectors, cosines, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def brute_force_dedup(vectors, labels):
    unit_vectors = normalize_vectors(vectors.astype(np.float32))
    edges = np.argwhere(
        np.triu(
            (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels), 1
        )
    )
    degrees = Counter(edges.ravel())
    component_ids = compute_component_ids(list(range(len(unit_vectors))), edges)
    return [
        (n, degrees[n], component_id, n == component_id)
        for n, component_id in enumerate(component_ids)
    ]


def search(spark, vectors, labels, settings):
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist())
    return collect_sorted_rows(
        group_similar_vectors(create_embeddings_df(spark, rows), settings=settings)
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    centres = normalize_vectors(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [centres, 5 * rotate_vectors(centres, rng.uniform(0.92, 0.945, 2000), rng)]
    )
    labels = np.arange(4000) % 2
    actual = search(spark, vectors, labels, IndexSettings(list_rows=8))
    actual, exact = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_dedup(vectors, labels))
    )
    assert (actual <= exact).all()
    assert actual.sum() / exact.sum() > 0.97


def test_cluster_of_exact_and_near_duplicates_matches_brute_force(spark, as_if_large):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.standard_normal((200, 16)))
    cluster = rotate_vectors(base_vectors[[0] * 300], rng.uniform(0.9, 1, 300), rng)
    vectors = np.vstack([base_vectors, cluster, cluster[:20], base_vectors[[1] * 50]])
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    settings = IndexSettings(recall=math.inf, list_rows=60, tile_rows=64)
    assert search(spark, vectors, labels, settings) == brute_force_dedup(
        vectors, labels
    )


def test_bundling_dense_clusters_reduces_search_size_without_losing_edges(
    spark, monkeypatch
):
    vector_counts = []

    def search_spy(vectors_df, *args, original=bundles.search):
        vector_counts.append(vectors_df.count())
        return original(vectors_df, *args)

    monkeypatch.setattr(bundles, "search", search_spy)
    rng = np.random.default_rng(4)
    centre = normalize_vectors(rng.standard_normal((1, 32)))
    # Similarity to cluster 1 is well above the threshold for cluster 2, and borderline for cluster 3 and the outliers.
    centres = rotate_vectors(centre[[0] * 3], np.array([1, 0.97, 0.93]), rng)
    clusters = rotate_vectors(
        np.repeat(centres, 400, axis=0), rng.uniform(0.9999, 1, 1200), rng
    )
    outliers = rotate_vectors(centre[[0] * 40], rng.uniform(0.925, 0.935, 40), rng)
    vectors = np.vstack([clusters, outliers, clusters[::50]])
    labels = np.zeros(len(vectors), int)
    settings = IndexSettings(recall=math.inf, list_rows=20, tile_rows=64, bundle_rows=8)
    assert search(spark, vectors, labels, settings) == brute_force_dedup(
        vectors, labels
    )
    assert vector_counts[0] < 150


def test_cluster_split_across_bundles_forms_one_group(spark):
    rng = np.random.default_rng(5)
    centre = normalize_vectors(rng.standard_normal((1, 32)))
    vectors = rotate_vectors(centre[[0] * 600], np.full(600, 0.998), rng)
    labels = np.zeros(600, int)
    settings = IndexSettings(recall=math.inf, bundle_rows=2)
    assert search(spark, vectors, labels, settings) == [
        (n, 599, 0, n == 0) for n in range(600)
    ]


def test_index_probes_few_lists_and_distances_are_within_quantization_error():
    vectors = normalize_vectors(np.random.default_rng(3).standard_normal((3000, 32)))
    index = InvertedIndex.fit(vectors, lists=400, min_cosine=0.93, recall=0.99)
    assert 1 < index.probes < index.lists / 10
    list_ids = index.nearest_lists(vectors[:50])[:, 0]
    codes, errors = index.encode(vectors[:50], list_ids)
    approx_distances = np.sqrt(index.squared_distances(list_ids, codes, vectors))
    exact_distances = np.linalg.norm(vectors[:50, None] - vectors, axis=2)
    assert (np.abs(approx_distances - exact_distances) <= errors[:, None] + 1e-4).all()


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    unmatched_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    unmatched_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0], 1),
    ]
    matched_rows = [(30, [1.0, 0.0], 1)] * 2 + [
        (31, [3e38, 1e37], 1),
        (None, [2.0, 0.0], 1),
    ]
    assert collect_sorted_rows(
        group_similar_vectors(
            create_embeddings_df(spark, unmatched_rows + matched_rows)
        )
    ) == [
        (None, 3, 30, False),
        *((vec_id, 0, vec_id, True) for vec_id, *_ in unmatched_rows),
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_rows(group_similar_vectors(create_embeddings_df(spark, [])))
        == []
    )
