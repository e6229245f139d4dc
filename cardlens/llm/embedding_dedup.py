"""Embedding deduplication using learned binary codes, multi-index hashing and exact cosine reranking.

1. Remove exact duplicates and encode each distinct vector as a binary code (:mod:`cardlens.llm.quantisation`).
2. Use each substring of the code as the key of one hash table. Vectors that share a bucket, and whose full codes
   are within the Hamming radius, are candidate pairs. This stage shuffles only codes, not embeddings.
3. Join the candidates back to their embeddings and verify each pair by cosine similarity.

Pairs are never materialized as rows. Oversized buckets are split into blocks, and each pair of blocks is compared
as one bounded-size tile. A vector pair is counted only in the first table where it collides, and each tile emits
a link count and one spanning edge per vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from cardlens.functions.draws import DEFAULT_SEED
from cardlens.llm.components import NO_ID, find_local_components, connected_components
from cardlens.llm.quantisation import BinaryCoder, fit_coder, normalize_rows
from cardlens.runtime import join_salted, broadcast_or_checkpoint, materialize

_NO_CORE = -1
_CORE_PROBES = 2048
_VECTORS_PER_BUCKET = 32
_BUCKET_KEYS = ["label", "size", "table", "table_key"]
_TILE_KEYS = [*_BUCKET_KEYS, "first_block", "second_block"]


@dataclass(frozen=True)
class EmbeddingDeduplicator:
    """Links vectors with the same ``label`` and dimension whose cosine similarity is at least ``threshold``.

    The binary codes are trained on a seeded sample of at most ``max_training_vectors`` and tuned on it to reach
    ``recall`` for pairs exactly at the threshold. All vectors are indexed, and no pair below the threshold is linked.
    """

    threshold: float = 0.98
    recall: float = 0.995
    max_training_vectors: int = 8192
    block_size: int = 512
    seed: int = DEFAULT_SEED

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Group near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per input row.

        ``n_links`` is the number of other rows directly linked, ``component_id`` is the minimum id in the connected
        component, and ``kept`` flags the row with that id. A row is never linked if its label is null, or its
        ``embedding`` is null, empty, all zeros or contains a null or non-finite value. Ids do not affect linking:
        a repeated row counts as another duplicate, and a row with a null id gets its component's id, if any.
        """
        hashed = embeddings.select(
            "vec_id", "label", "embedding", _content_digest().alias("digest")
        )
        deduped = materialize(
            hashed.where(col("digest").isNotNull())
            .groupBy("digest", "label", "embedding")
            .agg(
                coalesce(F.min("vec_id").cast("long"), lit(NO_ID)).alias("id"),
                count("*").alias("copies"),
            )
            .withColumns(
                {"node": monotonically_increasing_id(), "size": size("embedding")}
            )
        )
        coder, cores = self._fit(deduped)
        encoded = materialize(
            deduped.select("*", self._index_entry(coder, cores)).select(
                *deduped.columns, "entry.*"
            )
        )
        edges = materialize(
            self._rerank(self._candidates(encoded, coder.radius), encoded, coder.radius)
        )
        groups = _resolve_components(encoded, edges)

        component_id = coalesce(nullif("component_id", lit(NO_ID)), "vec_id")
        return join_salted(
            materialize(hashed.select("vec_id", "digest")),
            groups,
            "digest",
            spread_by="vec_id",
        ).select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )

    def _fit(self, deduped: DataFrame) -> tuple[BinaryCoder, np.ndarray]:
        n_vectors, max_group_size = (
            deduped.groupBy("label", "size")
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        if not n_vectors:
            return BinaryCoder(
                np.zeros((1, 0)), np.zeros(0), n_tables=1, key_bits=0
            ), np.zeros((0, 1))
        sample_key = xxhash64(lit(self.seed), "digest") / 2.0**64 + 0.5
        sampled = deduped.where(
            sample_key <= (2 * self.max_training_vectors + 50) / n_vectors
        ).orderBy(sample_key)
        vectors = (
            sampled.limit(self.max_training_vectors)
            .select("embedding")
            .toArrow()["embedding"]
            .combine_chunks()
        )
        sample = max((matrix for _, matrix in _group_by_dimension(vectors)), key=len)
        key_bits = max(4, math.ceil(math.log2(max_group_size / _VECTORS_PER_BUCKET)))
        coder = fit_coder(sample, key_bits, self.threshold, self.recall, self.seed)
        return coder, self._dense_cores(sample[:_CORE_PROBES], n_vectors)

    @property
    def _core_cosine(self) -> float:
        """Cosine of half the threshold angle. Any two vectors this close to a centroid are guaranteed to link."""
        return math.cos(math.acos(self.threshold) / 2) + 1e-9

    def _dense_cores(self, sample: np.ndarray, n_vectors: int) -> np.ndarray:
        """Return the centroids of dense near-duplicate clusters (cores) large enough to fill several blocks.

        Vectors close to such a centroid all link with each other, so they are counted instead of compared pairwise.
        A cluster that covers much of the dataset then takes linear time, except for the vectors at its boundary.
        """
        min_core_size = max(4, 2 * self.block_size * len(sample) / n_vectors)
        is_similar = sample @ sample.T >= self.threshold
        unassigned = np.ones(len(sample), bool)
        centroids = []
        for seed_idx in np.argsort(-is_similar.sum(axis=1), kind="stable"):
            if (
                unassigned[seed_idx]
                and (members := is_similar[seed_idx] & unassigned).sum()
                >= min_core_size
            ):
                centroids.append(sample[members].mean(axis=0))
                unassigned &= ~members
        return normalize_rows(np.array(centroids).reshape(-1, sample.shape[1]))

    def _index_entry(self, coder: BinaryCoder, cores: np.ndarray) -> Column:
        @arrow_udf("code array<int>, core int")
        def encode(vectors: pa.Array) -> pa.Array:
            codes = np.zeros((len(vectors), coder.n_tables), np.int32)
            core = np.full(len(vectors), _NO_CORE, np.int32)
            for rows, matrix in _group_by_dimension(vectors):
                codes[rows] = coder.encode(matrix)
                if len(cores) and matrix.shape[1] == cores.shape[1]:
                    cosines = matrix @ cores.T
                    core[rows] = np.where(
                        cosines.max(axis=1) >= self._core_cosine,
                        cosines.argmax(axis=1),
                        _NO_CORE,
                    )
            code_lists = pa.FixedSizeListArray.from_arrays(
                codes.ravel(), coder.n_tables
            ).cast(pa.list_(pa.int32()))
            return pa.StructArray.from_arrays([code_lists, core], ["code", "core"])

        return encode("embedding").alias("entry")

    def _candidates(self, encoded: DataFrame, radius: int) -> DataFrame:
        """Return one row for each vector and tile in which the vector is part of a candidate pair."""
        entries = encoded.select(
            "label",
            "size",
            "node",
            "core",
            "code",
            posexplode("code").alias(*_BUCKET_KEYS[2:]),
        )

        @arrow_udf("array<struct<node: long, is_second: boolean>>")
        def select_candidates(
            tables: pa.Array, diagonal_flags: pa.Array, tiles: pa.Array
        ) -> pa.Array:
            hit_indices = []
            for table, is_diagonal, tile in zip(
                tables.to_pylist(), diagonal_flags.to_pylist(), tiles
            ):
                hit_indices.append(
                    np.unique(_candidate_pairs(tile.values, table, is_diagonal, radius))
                )
            offsets = tiles.offsets.to_numpy()
            hits = tiles.values.take(
                np.concatenate([offsets[:0], *map(np.add, hit_indices, offsets)])
            )
            members = pa.StructArray.from_arrays(
                [hits.field("node"), hits.field("is_second")], ["node", "is_second"]
            )
            return pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, hit_indices)], dtype=np.int32), members
            )

        tiles = _group_by_tile(
            self._tiled(entries), "node", "is_second", "core", "code"
        )
        return tiles.select(
            *_TILE_KEYS, inline(select_candidates("table", "is_diagonal", "members"))
        )

    def _tiled(self, entries: DataFrame) -> DataFrame:
        """Replicate each hash table entry to every tile of its block. Most buckets have one block and one tile.

        In an oversized bucket, the largest core gets dedicated blocks, which need not be compared with each other.
        """
        core_count = when(col("core") != _NO_CORE, col("count"))
        max_core_size = coalesce(F.max(core_count), lit(0))
        oversized_buckets = (
            entries.groupBy(*_BUCKET_KEYS, "core")
            .count()
            .groupBy(*_BUCKET_KEYS)
            .agg(
                F.sum("count").alias("count"),
                max_by("core", core_count).alias("main_core"),
                ceil(max_core_size / self.block_size).alias("core_blocks"),
                ceil((F.sum("count") - max_core_size) / self.block_size).alias(
                    "other_blocks"
                ),
            )
            .where(col("count") > self.block_size)
        )
        salt = xxhash64("node")
        n_rest = coalesce("other_blocks", lit(1))
        is_core = col("core") == col("main_core")
        n_partners = when(is_core, n_rest).otherwise(
            n_rest + coalesce("core_blocks", lit(0))
        )
        return (
            entries.join(
                broadcast_or_checkpoint(oversized_buckets), _BUCKET_KEYS, "left"
            )
            .withColumn(
                "block",
                when(is_core, n_rest + pmod(salt, "core_blocks")).otherwise(
                    pmod(salt, n_rest)
                ),
            )
            .withColumn(
                "partner",
                explode(when(n_partners > 0, sequence(lit(0), n_partners - 1))),
            )
            .withColumns(
                {
                    "first_block": least("block", "partner"),
                    "second_block": greatest("block", "partner"),
                    "is_second": col("block") > col("partner"),
                }
            )
        )

    def _rerank(
        self, candidates: DataFrame, encoded: DataFrame, radius: int
    ) -> DataFrame:
        """Verify candidates by cosine similarity and return one row per tile and linked vector.

        Each row has the vector's link count in that tile, plus the leader and minimum id of its local component.
        """

        def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                edges = [np.zeros((4, 0), np.int64)]
                for table, is_diagonal, tile in zip(*batch.columns):
                    members = tile.values
                    nodes, ids, copies = (
                        members.field(name).to_numpy()
                        for name in ("node", "id", "copies")
                    )
                    vectors = normalize_rows(
                        members.field("embedding")
                        .flatten()
                        .to_numpy()
                        .reshape(len(members), -1)
                    )
                    pairs = _candidate_pairs(
                        members, table.as_py(), is_diagonal.as_py(), radius
                    )
                    left, right = pairs[
                        :, (vectors @ vectors.T)[pairs[0], pairs[1]] >= self.threshold
                    ]
                    n_links = np.bincount(
                        np.append(left, right), copies[np.append(right, left)]
                    ).astype(np.int64)
                    linked, leaders, min_ids = find_local_components(
                        left, right, np.minimum(ids[left], ids[right])
                    )
                    edges.append(
                        np.stack(
                            [nodes[linked], n_links[linked], nodes[leaders], min_ids]
                        )
                    )
                yield pa.record_batch(
                    list(np.concatenate(edges, axis=1)),
                    names=["node", "n_links", "leader", "id"],
                )

        with_embeddings = candidates.join(
            encoded.select("node", "core", "code", "id", "copies", "embedding"), "node"
        )
        tiles = _group_by_tile(
            with_embeddings,
            "node",
            "is_second",
            "core",
            "code",
            "id",
            "copies",
            "embedding",
        )
        return tiles.select("table", "is_diagonal", "members").mapInArrow(
            verify_pairs, "node long, n_links long, leader long, id long"
        )


def _content_digest() -> Column:
    """Return a 128-bit hash of a row's label and embedding, or null if the row is not eligible for linking."""
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    can_link = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    hash_parts = [
        xxhash64(lit(part), "label", "embedding").alias(part)
        for part in ("high", "low")
    ]
    return when(can_link, struct(*hash_parts))


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of L2-normalized vectors for each distinct dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, normalize_rows(
            vectors.take(rows).flatten().to_numpy().reshape(-1, dim)
        )


def _group_by_tile(entries: DataFrame, *fields: str) -> DataFrame:
    """Collect each tile's entries into a ``members`` array, dropping tiles with fewer than two."""
    return (
        entries.groupBy(*_TILE_KEYS)
        .agg(collect_list(struct(*fields)).alias("members"))
        .where(size("members") > 1)
        .withColumn("is_diagonal", col("first_block") == col("second_block"))
    )


def _candidate_pairs(
    members: pa.StructArray, table: int, is_diagonal: bool, radius: int
) -> np.ndarray:
    """Return a tile's pairs within the Hamming radius that share neither a core nor a bucket in an earlier table."""
    codes = members.field("code").flatten().to_numpy().reshape(len(members), -1).T
    cores = members.field("core").to_numpy()
    is_second = members.field("is_second").to_numpy(zero_copy_only=False)
    first = np.flatnonzero(~is_second)
    second = np.flatnonzero(is_second | is_diagonal)
    distances = np.bitwise_count(codes[:, first, None] ^ codes[:, None, second])
    is_candidate = (distances.sum(axis=0, dtype=np.int16) <= radius) & distances[
        :table
    ].all(axis=0)
    is_candidate &= (cores[first, None] != cores[second]) | (cores[second] == _NO_CORE)
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if is_diagonal else is_candidate
    )
    return np.stack([first[rows], second[columns]])


def _resolve_components(encoded: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` per ``digest`` from the tile edges, cores and exact duplicates."""
    core_members = encoded.where(col("core") != _NO_CORE).select(
        "node", "id", "copies", struct("label", "core").alias("core")
    )
    cores = core_members.groupBy("core").agg(
        F.min("node").alias("leader"), F.sum("copies").alias("core_size")
    )
    core_edges = join_salted(core_members, cores, "core", spread_by="node").select(
        "node", (col("core_size") - col("copies")).alias("n_links"), "leader", "id"
    )
    edges = edges.unionByName(materialize(core_edges))
    components = connected_components(
        edges.select(col("node").alias("left"), col("leader").alias("right"), "id")
    )
    return (
        encoded.join(
            edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(components, "node", "left")
        .select(
            "digest",
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            least("id", "component_id").alias("component_id"),
        )
    )
