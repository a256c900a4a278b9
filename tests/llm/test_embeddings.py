"""Tests comparing cross-polytope LSH deduplication with brute force."""

import numpy as np
import pytest

from jetwake.llm.embeddings import CrossPolytopeIndex, cluster_embeddings, hadamard
from tests.llm.corpus import reference_connected_components, table

SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_fast_transform_matches_hadamard_matrix():
    values = np.eye(16)
    hadamard(values)
    assert values.tolist() == [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]


@pytest.mark.parametrize("dimension", [3, 64, 200])
def test_recall_at_similarity_threshold(dimension):
    rng = np.random.default_rng(dimension)
    vectors = l2_normalize(rng.normal(size=(2000, dimension)))
    noise = rng.normal(size=(2000, dimension))
    noise = l2_normalize(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    probes, entries = map(
        CrossPolytopeIndex().buckets,
        (vectors, 0.98 * vectors + (1 - 0.98**2) ** 0.5 * noise),
    )
    assert (probes == entries[..., :1]).any(axis=(1, 2)).mean() >= 0.999


def test_neighbour_counts_and_clusters_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(12, 48))[
        rng.integers(0, 12, 360) * (np.arange(360) % 3 > 0)
    ]
    vectors = (
        centroids
        + rng.normal(size=centroids.shape) * rng.choice([0, 0.05, 0.14], (360, 1))
    ).astype("f4")
    labels = rng.integers(0, 2, 360)
    adjacency = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.98
    ) & (labels[:, None] == labels)
    cluster_ids = reference_connected_components(range(360), zip(*adjacency.nonzero()))
    expected = [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            cluster_ids[vec_id],
            cluster_ids[vec_id] == vec_id,
        )
        for vec_id in range(360)
    ]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    singletons = (
        [(vector, 0) for vector in invalid_vectors * 2]
        + [(vectors[0].tolist(), None)] * 2
        + [([1.0], 0), ([1.0, 0.0], 0)]
    )
    rows = [
        *zip(range(360), vectors.tolist(), labels.tolist()),
        *((1000 + i, *row) for i, row in enumerate(singletons)),
    ]
    expected += [(1000 + i, 0, 1000 + i, True) for i in range(len(singletons))]
    assert (
        sorted(cluster_embeddings(table(spark, rows, SCHEMA), tile_side=16).collect())
        == expected
    )


def test_handles_duplicate_rows_null_ids_and_scaled_vectors(spark, nothing_broadcast):
    rows = [
        (1, [1.0, 2.0], 0),
        (1, [1.0, 2.0], 0),
        (2, [1e30, 2e30], 0),
        (None, [1.0, 2.0], 0),
        (3, [-1.0, -2.0], 0),
    ]
    actual = cluster_embeddings(table(spark, rows, SCHEMA)).orderBy("vec_id").collect()
    assert actual == [
        (None, 0, None, True),
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 0, 3, True),
    ]


def test_handles_empty_input(spark):
    assert cluster_embeddings(table(spark, [], SCHEMA)).collect() == []
