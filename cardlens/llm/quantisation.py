"""Iterative quantisation (ITQ; Gong and Lazebnik, 2011) of unit vectors into binary codes for multi-index hashing.

Vectors are centred, projected onto their principal components and rotated to minimise quantisation error; the
signs give the bits. One rotation yields at most one bit per dimension, so several rotations with different random
initialisations are concatenated. The code is split into substrings, each used as the key of one hash table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

MAX_TABLES = 32
MAX_KEY_BITS = 31

_MAX_COMPONENTS = 128
_ROTATION_STEPS = 30
_PROBES = 4096


@dataclass(frozen=True)
class BinaryCoder:
    """Hyperplanes for ``n_tables`` keys of ``key_bits`` bits. Neighbours are within Hamming distance ``radius``."""

    projection: np.ndarray
    offsets: np.ndarray
    n_tables: int
    key_bits: int
    radius: int = 0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's hash keys. The projection is tiled or truncated to match the input dimension."""
        n_bits = self.n_tables * self.key_bits
        hyperplanes = self.projection[
            np.arange(vectors.shape[1]) % len(self.projection), :n_bits
        ]
        bits = (vectors @ hyperplanes > self.offsets[:n_bits]).reshape(
            len(vectors), self.n_tables, self.key_bits
        )
        return (bits @ (1 << np.arange(self.key_bits))).astype(np.int32)


def fit_coder(
    sample: np.ndarray, key_bits: int, threshold: float, recall: float, seed: int
) -> BinaryCoder:
    """Fit a coder on unit vectors, using the fewest tables that reach ``recall`` at cosine similarity ``threshold``.

    Recall is estimated on the sample against synthetic neighbours at exactly the threshold; closer pairs have higher
    recall. If ``MAX_TABLES`` is not enough, keys are shortened, in the worst case until all vectors share one bucket.
    """
    rng = np.random.default_rng(seed)
    key_bits = min(key_bits, MAX_KEY_BITS)
    # Hold out half of the sample so that the recall estimate includes unseen vectors.
    mean = sample[::2].mean(axis=0)
    centred = sample[::2] - mean
    components = np.linalg.eigh(centred.T @ centred)[1][:, -_MAX_COMPONENTS:]
    n_rotations = max(1, math.ceil(MAX_TABLES * key_bits / components.shape[1]))
    projection = np.hstack(
        [
            components @ learn_rotation(centred @ components, rng)
            for _ in range(n_rotations)
        ]
    )

    probes = sample[np.arange(_PROBES) % len(sample)]
    noise = rng.standard_normal(probes.shape)
    # Generate two sets of neighbours: one in random directions and one towards other sample vectors.
    directions = [noise, rng.permutation(probes) + 1e-6 * noise]
    neighbour_sets = [
        _rotate_towards(probes, direction, threshold) for direction in directions
    ]
    for bits in range(key_bits, 0, -1):
        coder = BinaryCoder(projection, mean @ projection, MAX_TABLES, bits)
        bit_diffs = np.stack(
            [coder.encode(neighbours) for neighbours in neighbour_sets]
        ) ^ coder.encode(probes)
        cumulative_recall = (
            np.logical_or.accumulate(bit_diffs == 0, axis=2).mean(axis=1).min(axis=0)
        )
        if cumulative_recall[-1] >= recall:
            n_tables = int(np.argmax(cumulative_recall >= recall)) + 1
            radius = int(np.bitwise_count(bit_diffs[..., :n_tables]).sum(axis=2).max())
            return BinaryCoder(projection, mean @ projection, n_tables, bits, radius)
    return BinaryCoder(projection, mean @ projection, n_tables=1, key_bits=0)


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, steps: int = _ROTATION_STEPS
) -> np.ndarray:
    """Fit an ITQ rotation by alternating between sign quantisation and an orthogonal Procrustes update."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0]
    for _ in range(steps):
        signs = np.where(points @ rotation > 0, 1.0, -1.0)
        # Regularise towards the previous rotation to resolve directions that the data leaves unconstrained.
        u, _, vt = np.linalg.svd(points.T @ signs + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero vectors in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _rotate_towards(
    points: np.ndarray, directions: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = directions - (directions * points).sum(axis=1, keepdims=True) * points
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-300)
    return cosine * points + math.sqrt(1 - cosine**2) * orthogonal
