"""Feature vectors, stored as ``array<double>`` columns and processed as matrices within Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col, expr, zip_with

from cardlens.functions.numeric import quoted, sql_double

_BLOCK_CELLS = 1 << 17


def feature_array(columns: Sequence[str]) -> Column:
    """Assemble the columns into an array of doubles, preserving missing values."""
    elements = ", ".join(f"double({quoted(name)})" for name in columns)
    return expr(f"CAST(array({elements}) AS array<double>)")


def squared_distance_to(features_col: str, point: Sequence[float]) -> Column:
    """Compute the squared Euclidean distance from each row's vector to a fixed point."""
    diffs = [
        f"({quoted(features_col)}[{dim}] - {sql_double(value)})"
        for dim, value in enumerate(point)
    ]
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def dot(features_col: str, weights: Sequence[float]) -> Column:
    """Compute the dot product of each row's vector with a fixed vector."""
    terms = [
        f"{quoted(features_col)}[{dim}] * {sql_double(weight)}"
        for dim, weight in enumerate(weights)
    ]
    return expr(" + ".join(terms))


def between(start_col: str, end_col: str, fraction_col: str) -> Column:
    """Linearly interpolate between the vectors in ``start_col`` and ``end_col`` by ``fraction_col``."""
    return zip_with(
        start_col, end_col, lambda start, end: start + col(fraction_col) * (end - start)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if vectors.null_count:
        raise ValueError("a feature vector is null; leave such rows out first")
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow array of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_distance_blocks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield pairwise squared distances to all rows of ``right``, for one cache-sized slice of ``left`` at a time.

    Each block is a single matrix product, with rounding error of up to about 1e-15 times the squared norms.
    Recompute from element-wise differences when near-zero distances or exact ties matter.
    """
    left_sq_norms, right_sq_norms = (np.einsum("ij,ij->i", x, x) for x in (left, right))
    augmented_left = np.column_stack([left, left_sq_norms, np.ones(len(left))])
    augmented_right = np.vstack([-2 * right.T, np.ones(len(right)), right_sq_norms])
    block_size = max(_BLOCK_CELLS // max(len(right), 1), left.shape[1])
    for start in range(0, len(left), block_size):
        rows = slice(start, min(start + block_size, len(left)))
        block = augmented_left[rows] @ augmented_right
        yield rows, np.abs(block, out=block)


def squared_distance_lower_bounds(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Like :func:`squared_distance_blocks`, but yield single-precision lower bounds for fast candidate pruning.

    The norms are scaled down by more than the rounding error, so no bound exceeds the true squared distance.
    """
    centroid = left.mean(axis=0)
    centred_left = left - centroid
    centred_right = right - centroid
    scale = 1 - 2 * (left.shape[1] + 4) * float(np.finfo(np.float32).eps)
    left_sq_norms, right_sq_norms = (
        scale * np.einsum("ij,ij->i", x, x) - 1e-30
        for x in (centred_left, centred_right)
    )
    if not left_sq_norms.max() + right_sq_norms.max(initial=0) < 1e30:
        yield from squared_distance_blocks(left, right)
        return
    augmented_left = np.column_stack(
        [centred_left, left_sq_norms, np.ones(len(left))]
    ).astype(np.float32)
    augmented_right = np.vstack(
        [-2 * centred_right.T, np.ones(len(right)), right_sq_norms]
    ).astype(np.float32)
    block_size = max(4 * _BLOCK_CELLS // max(len(right), 1), left.shape[1])
    for start in range(0, len(left), block_size):
        rows = slice(start, min(start + block_size, len(left)))
        yield rows, augmented_left[rows] @ augmented_right
