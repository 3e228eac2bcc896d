"""Test that forest search finds the same similar pairs as brute force and counts each once."""

from __future__ import annotations

import math

import numpy as np

from stationlake.llm.embedding_dedup import compute_forest_params, find_similar_vectors
from tests.llm.corpus import reference_components
from tests.samples import make_df, collect_sorted

SCHEMA = "vec_id bigint, embedding array<double>, label int, id string, n_links string"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(rng, vectors, cosine):
    """Generate unit vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_deep_trees_match_brute_force_on_clusters_duplicates_and_borderline_pairs(
    spark,
):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(size=(600, 24)))
    dense_cluster = vectors_at_cosine(rng, base_vectors[[0] * 200], 0.96)
    near_threshold = vectors_at_cosine(
        rng, base_vectors[1:60], 0.9301
    ), vectors_at_cosine(rng, base_vectors[60:120], 0.9299)
    vectors = np.vstack(
        [
            base_vectors,
            dense_cluster,
            *near_threshold,
            base_vectors[[1] * 50],
            3 * base_vectors[2:5],
        ]
    )
    ids = rng.permutation(len(vectors))
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    rows = [(int(n), list(v), int(label)) for n, v, label in zip(ids, vectors, labels)]
    options = {"leaf_size": 40, "vectors_per_block": 64, "max_miss": 1e-5}
    result_df = find_similar_vectors(
        make_df(spark, rows, SCHEMA).repartition(3), **options
    )

    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = reference_components(ids, ids[np.argwhere(adjacency)])
    link_counts = adjacency.sum(axis=1) - 1
    assert collect_sorted(result_df) == sorted(
        (n, c, component_ids[n], n == component_ids[n])
        for n, c in zip(ids, link_counts)
    )


def test_recall_at_threshold_matches_configured_target(spark):
    rng = np.random.default_rng(4)
    base_vectors = l2_normalize(rng.normal(size=(2000, 48)))
    vectors = np.vstack([base_vectors, vectors_at_cosine(rng, base_vectors, 0.93001)])
    vectors_df = make_df(
        spark, [(n, list(vector), 0) for n, vector in enumerate(vectors)], SCHEMA
    )
    result_df = find_similar_vectors(vectors_df, leaf_size=32, max_miss=0.1)
    assert compute_forest_params(len(vectors), 0.93, 32, 0.5, 0.1)[:2] == (3, 8)
    assert 0.9 < result_df.filter("n_links = 1").count() / len(vectors) < 0.99


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 0)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1e300, 1e300], 0), (31, [1e-300, 1e-300], 0), (None, [1.0, 1.0], 0)]
    rows += [(40, [0.0, 1.0], 0), (40, [0.0, 1.0], 0), (41, [-0.0, 1.0], 0)]
    assert collect_sorted(
        find_similar_vectors(make_df(spark, rows, SCHEMA))
    ) == singletons + [
        (30, 1, 30, True),
        (31, 1, 30, False),
        *[(40, 2, 40, True)] * 2,
        (41, 2, 40, False),
    ]


def test_empty_table(spark):
    assert find_similar_vectors(make_df(spark, [], SCHEMA)).isEmpty()
