"""Tests for embedding near-duplicate detection: precision, recall and pair counts."""

import math
from collections import Counter

import numpy as np
import pytest

from askledger.llm import embeddings, quantisation, queries
from askledger.llm.quantisation import normalise_rows
from tests.llm import brute_force
from tests.llm.samples import stored, with_conflicting_columns
from tests.support import collect_multiset, create_df, collect_tuples


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<float>", rows)
    )


def rotate_vectors(vectors: np.ndarray, cosines: np.ndarray, rng) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalise_rows(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def test_clusters_match_brute_force_on_edge_cases(spark):
    unit_vector = [1.0, 0.0, 0.0, 0.0]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    at_threshold = [9.0, 3.0, 3.0, 1.0]
    below_threshold = [9.0, -3.0, -3.0, -1.01]
    others = [
        [1e30, 0.0, 0.0, 0.0],
        [-1.0, 0.0, 0.0, 0.0],
        [1.0, 0.0],
        [2.0, 0.1],
        [3.0],
    ]
    rows = [
        *enumerate(
            [unit_vector, at_threshold, below_threshold, *invalid, *invalid, *others]
        )
    ]
    rows += [(0, unit_vector), (None, unit_vector), (None, None)]
    clusters_df = embeddings.cluster_embeddings(make_embeddings_df(spark, rows))
    assert collect_multiset(clusters_df) == Counter(
        brute_force.embedding_clusters(rows)
    )


@pytest.mark.parametrize("offset", [0, 1], ids=["even", "lopsided"])
def test_high_recall_and_no_false_positives_near_threshold(spark, offset):
    rng = np.random.default_rng(offset)
    base_vectors = normalise_rows(
        rng.standard_normal((1500, 64)) * np.linspace(1, 1 + offset, 64) + offset
    )
    cosines = rng.uniform(0.89, 0.91, len(base_vectors))
    vectors = np.concatenate(
        (base_vectors, rotate_vectors(base_vectors, cosines, rng))
    ).tolist()
    expected = {
        row[0]: row for row in brute_force.embedding_clusters([*enumerate(vectors)])
    }

    actual = collect_tuples(
        embeddings.cluster_embeddings(
            make_embeddings_df(spark, [*enumerate(vectors)]), sample_size=1000
        )
    )
    assert all(row in (expected[row[0]], (row[0], 0, row[0], True)) for row in actual)
    assert (
        sum(row[1] for row in actual)
        >= 0.96 * sum(row[1] for row in expected.values())
        > 1000
    )


def test_large_near_duplicate_cluster_is_tiled_with_exact_counts(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalise_rows(rng.standard_normal((800, 32)))
    near_duplicates = rotate_vectors(
        np.tile(base_vectors[0], (400, 1)), rng.uniform(0.995, 1, 400), rng
    )
    rows = [
        *enumerate(
            [
                *base_vectors.tolist(),
                *near_duplicates.tolist(),
                *[near_duplicates[0].tolist()] * 50,
            ]
        )
    ]
    clusters_df = embeddings.cluster_embeddings(make_embeddings_df(spark, rows))
    assert collect_multiset(clusters_df) == Counter(
        brute_force.embedding_clusters(rows)
    )


def test_learned_rotation_is_orthogonal_and_reduces_quantisation_error():
    rng = np.random.default_rng(3)
    vertices = rng.choice([-1.0, 1.0], (500, 3))
    points = vertices @ np.linalg.qr(rng.standard_normal((3, 3)))[0]
    rotation = quantisation.learn_rotation(points, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(3))
    assert np.abs(points @ rotation).mean() > np.abs(points).mean()


def test_query_matches_brute_force(spark, small_tables):
    expected = brute_force.embedding_clusters(
        stored(small_tables, "embeddings", "vec_id", "embedding")
    )
    assert collect_multiset(
        queries.embedding_near_duplicates(spark, small_tables)
    ) == Counter(expected)
