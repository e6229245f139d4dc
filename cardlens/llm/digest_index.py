"""A string-to-byte lookup index, stored as sorted 64-bit digests in files that executors memory-map.

Spark writes one segment file per digest range to the shared scratch directory. Each executor downloads the files
once, and its Python workers share them through the page cache, so no worker holds a private copy in memory.

Segment layout (little-endian): the key count ``n``, the sorted digests, ``n + 1`` key offsets, one value byte
per key, and the concatenated keys.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, shiftright, xxhash64

from cardlens.llm.batches import expand_ranges
from cardlens.runtime import new_scratch_path

ABSENT = 0
SEGMENT_BYTES = 64 << 20
MAX_INDEX_BYTES = 16 << 30

# Must match the seed of Spark's xxhash64, which computes the stored digests.
_SEED = 42
_BYTES_PER_ENTRY = 17


@dataclass(frozen=True)
class DigestIndex:
    """A handle to a built index, small enough to serialise with every task."""

    file_names: tuple[str, ...]

    @classmethod
    def build(
        cls,
        entries: DataFrame,
        segment_bytes: int = SEGMENT_BYTES,
        max_bytes: int = MAX_INDEX_BYTES,
    ) -> DigestIndex:
        """Build an index from rows with a unique, non-null string ``key`` and a ``value`` from 1 to 255.

        Raises ``ValueError`` if the index would exceed ``max_bytes``, since every executor stores a copy on disk.
        """
        spark = entries.sparkSession
        size = (
            entries.agg(F.sum(octet_length("key") + _BYTES_PER_ENTRY)).first()[0] or 0
        )
        if size > max_bytes:
            raise ValueError(
                f"the index would take {size} bytes on every executor; at most {max_bytes} are allowed"
            )
        prefix_bits = max(1, (size // segment_bytes).bit_length())

        def serialise_segment(segment: pa.Table) -> pa.Table:
            return pa.table({"content": [Segment.serialise(segment)]})

        index_dir = new_scratch_path(spark, "digest-index")
        (
            entries.select(
                xxhash64("key").alias("digest"), col("key").cast("binary"), "value"
            )
            .withColumn("segment", shiftright("digest", 64 - prefix_bits))
            .groupBy("segment")
            .applyInArrow(serialise_segment, "content binary")
            # The text writer passes bytes through unchanged, and commits them on any file system.
            .withColumn("content", col("content").cast("string"))
            .write.option("maxRecordsPerFile", 1)
            .text(index_dir, compression="none")
        )
        files = spark.read.text(index_dir).inputFiles()
        for uri in files:
            spark.sparkContext.addFile(uri)
        return cls(tuple(uri.rpartition("/")[2] for uri in files))

    def lookup(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the value for each key, or ``ABSENT`` if it is not indexed. Must be called inside a Spark task."""
        digests = np.fromiter(
            (xxhash.xxh64_intdigest(key, _SEED) for key in keys), np.uint64, len(keys)
        ).view(np.int64)
        query_keys = pa.array(keys, pa.large_binary())
        values = np.full(len(keys), ABSENT, np.uint8)
        for path in map(SparkFiles.get, self.file_names):
            if os.path.getsize(path):
                values |= Segment(np.memmap(path, mode="r")).lookup(digests, query_keys)
        return values


class Segment:
    """A zero-copy view of one serialised index segment."""

    def __init__(self, content: np.ndarray) -> None:
        size = int(content[:8].view("<i8")[0])
        _, digests, offsets, self._values, keys = np.split(
            content, np.cumsum([8, 8 * size, 8 * (size + 1), size])
        )
        self._digests = digests.view("<i8")
        self._keys = pa.Array.from_buffers(
            pa.large_binary(), size, [None, pa.py_buffer(offsets), pa.py_buffer(keys)]
        )

    @staticmethod
    def serialise(entries: pa.Table) -> bytes:
        """Serialise a table with ``digest``, ``key`` and ``value`` columns into the segment format."""
        entries = entries.sort_by("digest")
        offsets = np.cumsum(pc.binary_length(entries["key"]).to_numpy(), dtype=np.int64)
        header = np.concatenate(
            [[entries.num_rows], entries["digest"].to_numpy(), [0], offsets]
        ).astype("<i8")
        return b"".join(
            [
                header,
                entries["value"].to_numpy().astype(np.uint8),
                *entries["key"].to_pylist(),
            ]
        )

    def lookup(self, digests: np.ndarray, keys: pa.Array) -> np.ndarray:
        """Look up values by binary search on the digests, then compare keys to rule out hash collisions."""
        in_range = np.flatnonzero(
            (digests >= self._digests[0]) & (digests <= self._digests[-1])
        )
        starts, ends = (
            np.searchsorted(self._digests, digests[in_range], side)
            for side in ("left", "right")
        )
        range_idx, entry_idx = expand_ranges(starts, ends)
        query_idx = in_range[range_idx]
        is_match = pc.equal(keys.take(query_idx), self._keys.take(entry_idx)).to_numpy(
            zero_copy_only=False
        )
        values = np.full(len(digests), ABSENT, np.uint8)
        values[query_idx[is_match]] = self._values[entry_idx[is_match]]
        return values
