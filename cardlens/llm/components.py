"""Connected components by iterative graph contraction in bounded-size shards.

Each shard receives the full adjacency lists of a subset of nodes and contracts each local component into a
leader. A node with different leaders in different shards links those leaders, forming the next, smaller graph.
Leaders are chosen in a new random order each round, so even a path graph converges in O(log n) rounds.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cardlens.runtime import join_salted, broadcast_or_checkpoint, materialize

LINKS_PER_SHARD = 500_000
# Sentinel for a null id in NumPy kernels; as the largest int64, it never affects a minimum.
NO_ID = np.iinfo(np.int64).max


def connected_components(
    links: DataFrame, links_per_shard: int = LINKS_PER_SHARD, depth: int = 0
) -> DataFrame:
    """Return each linked ``node`` with its ``component_id``, the minimum ``id`` of any link in its component.

    ``links`` must have non-null long columns ``left``, ``right`` and ``id``. Self-loops and duplicates are allowed.
    """
    links = materialize(links)
    n_links = links.count()
    if n_links == 0:
        return links.select(col("left").alias("node"), col("id").alias("component_id"))

    def contract_shard(shard: pa.Table) -> pa.Table:
        nodes, leaders, ids = find_local_components(
            *(shard[name].to_numpy() for name in ("left", "right", "id")), seed=depth
        )
        return pa.table({"node": nodes, "leader": leaders, "id": ids})

    node_leaders = materialize(
        _shard_links(links, math.ceil(2 * n_links / links_per_shard), links_per_shard)
        .groupBy("shard")
        .applyInArrow(contract_shard, "node long, leader long, id long")
        .groupBy("node")
        .agg(
            sort_array(collect_set(struct("leader", "id"))).alias("offers"),
            F.min("id").alias("id"),
        )
        .withColumn("leader", col("offers")[0]["leader"])
    )
    contracted = node_leaders.where(size("offers") > 1).select(
        col("leader").alias("left"), explode("offers.leader").alias("right"), "id"
    )
    if contracted.isEmpty():
        return node_leaders.select("node", col("id").alias("component_id"))
    contracted = contracted.groupBy("left", "right").agg(F.min("id").alias("id"))
    leader_components = connected_components(
        contracted, links_per_shard, depth + 1
    ).withColumnRenamed("node", "leader")
    resolved = join_salted(
        node_leaders.drop("offers"), leader_components, "leader", spread_by="node"
    )
    return materialize(
        resolved.select("node", coalesce("component_id", "id").alias("component_id"))
    )


def find_local_components(
    left: np.ndarray, right: np.ndarray, ids: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run union-find on in-memory links, returning each node with its component's leader and minimum id."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    permutation = np.random.default_rng(seed).permutation(len(nodes))
    nodes, (src, dst) = nodes[permutation], np.argsort(permutation)[endpoints].reshape(
        2, -1
    )

    parent = np.arange(len(nodes))
    lower = np.minimum(src, dst)
    upper = np.maximum(src, dst)
    while len(lower):
        np.minimum.at(parent, upper, lower)
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        lower, upper = np.minimum(parent[lower], parent[upper]), np.maximum(
            parent[lower], parent[upper]
        )
        lower, upper = lower[lower != upper], upper[lower != upper]

    min_ids = np.full(len(nodes), NO_ID)
    np.minimum.at(min_ids, parent[src], ids)
    return nodes, nodes[parent], min_ids[parent]


def _shard_links(links: DataFrame, n_shards: int, links_per_shard: int) -> DataFrame:
    """Shard both directions of every link by left node, salting high-degree nodes across several shards."""
    bidirectional = links.unionByName(
        links.select(col("right").alias("left"), col("left").alias("right"), "id")
    )
    salt_counts = bidirectional.groupBy("left").agg(
        ceil(count("*") / links_per_shard).alias("width")
    )
    salt = pmod(xxhash64("right"), coalesce("width", lit(1)))
    return bidirectional.join(
        broadcast_or_checkpoint(salt_counts.where("width > 1")), "left", "left"
    ).select(
        "left", "right", "id", pmod(F.hash("left") + salt, lit(n_shards)).alias("shard")
    )
