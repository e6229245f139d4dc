"""Tests for embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from cardlens.llm.embedding_dedup import EmbeddingDeduplicator
from cardlens.llm.quantisation import fit_coder, learn_rotation, normalize_rows
from cardlens.runtime import create_local_dataframe
from tests.llm.support import (
    sort_rows,
    reference_component_ids,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def check_against_brute_force(spark, vectors, labels, deduplicator):
    """Check for false positives against a brute-force reference and return the recall of duplicate pairs."""
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    expected_n_links = adjacency.sum(axis=1) - 1
    expected_group_ids = np.array(
        reference_component_ids(range(len(vectors)), np.argwhere(adjacency).tolist())
    )
    vectors_df = create_local_dataframe(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    ids, n_links, group_ids, is_canonical = np.array(
        sorted(deduplicator.groups(vectors_df).collect())
    ).T
    assert np.array_equal(ids, range(len(vectors))) and np.array_equal(
        is_canonical, ids == group_ids
    )
    assert (n_links <= expected_n_links).all() and np.array_equal(
        expected_group_ids[group_ids], expected_group_ids
    )
    assert (group_ids == expected_group_ids).mean() > 0.98
    return n_links.sum() / expected_n_links.sum()


def test_finds_pairs_near_threshold_with_small_training_sample(spark):
    rng = np.random.default_rng(0)
    centroids = normalize_rows(rng.standard_normal((700, 64)) + 0.7)
    vectors = centroids.repeat(3, axis=0) + rng.normal(0, 0.0175, (2100, 64))
    deduplicator = EmbeddingDeduplicator(max_training_vectors=500)
    assert (
        check_against_brute_force(
            spark, vectors, rng.integers(0, 2, 2100), deduplicator
        )
        > 0.97
    )


def test_skewed_near_duplicate_group_is_counted_in_blocks(spark):
    rng = np.random.default_rng(1)
    noise = rng.standard_normal((500, 32)) * rng.uniform(0.002, 0.035, (500, 1))
    near_duplicates = normalize_rows(rng.standard_normal((1, 32))) + noise
    vectors = np.vstack(
        [near_duplicates, near_duplicates[:50], rng.standard_normal((450, 32))]
    )
    labels = (rng.random(1000) < 0.2).astype(int)
    assert (
        check_against_brute_force(
            spark, vectors, labels, EmbeddingDeduplicator(block_size=32)
        )
        > 0.99
    )


def test_grouping_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    cases = [
        ((20 + i, vector, 1), (0, 20 + i))
        for i, vector in enumerate(2 * invalid_vectors)
    ] + [
        ((1, [1.0, 0.0], 1), (4, 1)),
        ((2, [1e300, 1.5e299], 1), (5, 1)),
        ((3, [1e-300, 3e-301], 1), (1, 1)),
        ((4, [2.0, -0.0], 1), (4, 1)),
        ((4, [2.0, -0.0], 1), (4, 1)),
        ((None, [3.0, 0.0], 1), (4, 1)),
        ((5, [1.0, 0.0], 2), (0, 5)),
        ((6, [1.0, 0.0], None), (0, 6)),
        ((7, [1.0, 0.0], None), (0, 7)),
        ((8, [1.0, 0.0, 0.0], 1), (1, 8)),
        ((9, [1.0, 0.0, 0.01], 1), (1, 8)),
        ((None, [-1.0, 0.0], 1), (0, None)),
    ]
    vectors_df = with_conflicting_columns(
        create_local_dataframe(spark, [row for row, _ in cases], SCHEMA)
    )
    expected = [
        (row[0], n_links, group_id, row[0] == group_id)
        for row, (n_links, group_id) in cases
    ]
    assert sort_rows(EmbeddingDeduplicator().groups(vectors_df).collect()) == sort_rows(
        expected
    )


def test_learned_rotation_is_orthogonal_and_reduces_quantisation_error():
    points = np.random.default_rng(2).standard_normal((500, 8)) * np.arange(1, 9)
    initial, learned = (
        learn_rotation(points, np.random.default_rng(0), steps) for steps in (0, 30)
    )
    assert learned @ learned.T == pytest.approx(np.eye(8), abs=1e-9)
    assert np.abs(points @ learned).sum() > np.abs(points @ initial).sum()


def test_hash_bits_are_balanced_for_uncentred_vectors():
    sample = normalize_rows(np.random.default_rng(3).standard_normal((2000, 32)) + 1)
    coder = fit_coder(sample, key_bits=10, threshold=0.98, recall=0.99, seed=0)
    bit_frequencies = (
        coder.encode(sample)[..., None] >> np.arange(coder.key_bits) & 1
    ).mean(axis=0)
    assert coder.key_bits == 10 and np.abs(bit_frequencies - 0.5).max() < 0.08
