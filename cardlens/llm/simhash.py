"""Near-duplicate document detection using SimHash fingerprints and sharded BK-trees.

Two fingerprints within Hamming distance ``r`` match on at least ``b - r`` of any ``b`` bit blocks. Each such
combination of blocks assigns a fingerprint to a bucket (``route``), and only the trees in its own buckets are
searched. This misses no matches and scales almost linearly with the number of distinct fingerprints.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cardlens.llm.batches import text_bytes
from cardlens.llm.bk_tree import BKTree
from cardlens.llm.components import NO_ID, find_local_components, connected_components
from cardlens.llm.rows import document_key, nest_documents
from cardlens.runtime import (
    join_salted,
    broadcast_or_checkpoint,
    materialize,
    get_num_shuffle_partitions,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHARD_SIZE = 1024
MAX_BROADCAST_BYTES = 10 << 20

_BYTES_PER_NODE = 24
_SHINGLE_BATCH_SIZE = 1 << 16


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (long), ``component_id`` and ``key`` for each input row.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Texts that are null or have no words get fingerprint 0 and are
    matched as usual. IDs do not affect matching: a repeated row is just another duplicate, and a row with a null
    ID gets its component's ID, which is null only if every ID in the component is null.
    """
    hashed_df = materialize(
        docs.select(
            document_key(),
            fingerprint(text_bytes(), shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min("key.doc_id").cast("long").alias("id")
        )
    )
    links_df = _find_links(
        distinct_df.fillna({"id": NO_ID}), max_distance, shard_size, max_broadcast_bytes
    )
    groups_df = distinct_df.join(
        connected_components(links_df).withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    ).select(
        "fingerprint",
        least("id", nullif("component_id", lit(NO_ID))).alias("component_id"),
    )
    return join_salted(hashed_df, groups_df, "fingerprint", spread_by="key").select(
        "key.doc_id", "fingerprint", "component_id", "key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ID in each group, deduplicating rows with the same ID and text."""
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_keys_df = groups_df.where(
        col("doc_id").eqNullSafe(col("component_id"))
    ).select("key")
    return (
        nest_documents(docs)
        .join(canonical_keys_df, "key", "semi")
        .dropDuplicates(["key"])
        .select("document.*")
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

    The text is split on ASCII whitespace, with A to Z lowercased. Every occurrence of a shingle counts,
    and a text with fewer than ``shingle_words`` words forms a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py().lower().split(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(text)


def _simhash(words: list[bytes], shingle_words: int) -> int:
    shifted = [
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), itertools.repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(itertools.islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(digests) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _find_links(
    distinct_df: DataFrame, radius: int, shard_size: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return edges connecting fingerprints within ``radius``, as a spanning forest per search rather than all pairs."""
    n_fingerprints = distinct_df.count()
    masks = route_masks(radius, n_fingerprints / shard_size)
    trees_df = materialize(
        _build_shard_trees(
            distinct_df,
            masks,
            math.ceil(2 * n_fingerprints / shard_size) or 1,
            shard_size,
        )
    )
    # Each shard of a skewed route probes its own tree and the trees of all later shards.
    probes_df = trees_df.select(
        "route",
        explode(sequence("shard", col("n_shards") - 1)).alias("shard"),
        col("values").alias("probes"),
        col("ids").alias("probe_ids"),
    ).repartition(get_num_shuffle_partitions(distinct_df), "route", "shard")
    if n_fingerprints * len(masks) * _BYTES_PER_NODE <= max_broadcast_bytes:
        trees_df = broadcast(trees_df)

    def search_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.zeros((3, 0), np.int64)]
            for row in zip(*batch.columns):
                values, edges, ids, probe_values, probe_ids = (
                    field.values.to_numpy() for field in row
                )
                probe, node = BKTree(values, edges).search(probe_values, radius)
                pairs = np.stack(
                    [
                        probe_values[probe],
                        values[node],
                        np.minimum(probe_ids[probe], ids[node]),
                    ]
                )
                links.append(
                    np.stack(find_local_components(*pairs[:, pairs[0] != pairs[1]]))
                )
            yield pa.record_batch(
                list(np.concatenate(links, axis=1)), names=["left", "right", "id"]
            )

    return (
        probes_df.join(trees_df, ["route", "shard"])
        .select("values", "edges", "ids", "probes", "probe_ids")
        .mapInArrow(search_trees, "left long, right long, id long")
        .where(col("left") != col("right"))
    )


def route_masks(radius: int, n_routes: float) -> list[int]:
    """Return bit masks, as signed longs, such that fingerprints within ``radius`` match under at least one.

    More blocks give more and wider masks, so this uses the fewest that can fill ``n_routes`` buckets evenly.
    """
    if not 0 <= radius < 64:
        raise ValueError("the bit distance must be between 0 and 63")
    for n_blocks in range(radius + 1, 65):
        if 2 ** ((n_blocks - radius) * (64 // n_blocks)) >= 8 * n_routes:
            break
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = map(sum, itertools.combinations(blocks, n_blocks - radius))
    return np.fromiter(masks, np.uint64).view(np.int64).tolist()


def _build_shard_trees(
    distinct_df: DataFrame, masks: list[int], routes_per_mask: int, shard_size: int
) -> DataFrame:
    """Return one row per BK-tree, sharding routes that have more than ``shard_size`` fingerprints."""
    routes = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(lit(mask))), lit(routes_per_mask))
        + i * routes_per_mask
        for i, mask in enumerate(masks)
    ]
    routed_df = distinct_df.withColumn("route", explode(array(*routes)))
    skewed_df = (
        routed_df.groupBy("route")
        .agg(ceil(count("*") / shard_size).alias("n_shards"))
        .where("n_shards > 1")
    )

    @arrow_udf("values array<long>, edges array<long>, ids array<long>")
    def build_trees(shards: pa.Array) -> pa.Array:
        trees = []
        for members in shards:
            tree, indices = BKTree.build(members.values.field("fingerprint").to_numpy())
            trees.append(
                (
                    tree.values,
                    tree.edges,
                    members.values.field("id").to_numpy()[indices],
                )
            )
        return pa.array(
            trees,
            pa.struct(
                {name: pa.list_(pa.int64()) for name in ("values", "edges", "ids")}
            ),
        )

    return (
        routed_df.join(broadcast_or_checkpoint(skewed_df), "route", "left")
        .fillna({"n_shards": 1})
        .withColumn("shard", pmod(xxhash64("fingerprint"), "n_shards"))
        .groupBy("route", "shard", "n_shards")
        .agg(collect_list(struct("fingerprint", "id")).alias("members"))
        .select("route", "shard", "n_shards", build_trees("members").alias("tree"))
        .select("route", "shard", "n_shards", "tree.*")
    )
