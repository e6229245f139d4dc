"""Helpers for passing texts and vectors between Spark and NumPy kernels in bounded-size batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

VECTOR_SLICES_SCHEMA = "start long, values binary"

_SLICE_LENGTH = 2048


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return :func:`text_or_empty` as UTF-8 bytes, which are passed to Python without decoding or validation."""
    return text_or_empty(column).cast("binary")


def batch_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[list[bytes]]:
    """Yield batches of texts in order, flushing each batch once its size reaches or exceeds ``max_bytes``."""
    batch, batch_bytes = [], 0
    for text in texts:
        batch.append(text.as_py())
        batch_bytes += len(batch[-1])
        if batch_bytes >= max_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of (range index, value)."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(sizes))[range_indices],
    )


def to_vector_slices(vector: np.ndarray) -> pa.RecordBatch:
    """Serialize one task's vector as ``VECTOR_SLICES_SCHEMA`` rows for :func:`sum_vector_slices`."""
    starts = range(0, len(vector), _SLICE_LENGTH)
    return _slices_to_record_batch(
        {
            start: vector[start : start + _SLICE_LENGTH].astype(np.float64)
            for start in starts
        }
    )


def sum_vector_slices(slices: DataFrame, length: int) -> np.ndarray:
    """Sum the per-task vectors slice by slice on the executors, and collect only the result to the driver."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                sums[start] = sums.get(start, 0.0) + np.frombuffer(values.as_py())
        yield _slices_to_record_batch(sums)

    total = np.zeros(length)
    for start, values in (
        slices.repartition("start")
        .mapInArrow(sum_partition, VECTOR_SLICES_SCHEMA)
        .collect()
    ):
        total[start : start + _SLICE_LENGTH] = np.frombuffer(values)
    return total


def _slices_to_record_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = pa.array(
        [vector_slice.tobytes() for vector_slice in slices.values()], pa.binary()
    )
    return pa.record_batch(
        {"start": pa.array(list(slices), pa.int64()), "values": values}
    )
