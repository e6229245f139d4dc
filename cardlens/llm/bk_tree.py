"""A BK-tree over 64-bit fingerprints, built and searched one level at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cardlens.llm.batches import expand_ranges

_N_DISTANCES = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between int64 values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class BKTree:
    """BK-tree rooted at node 0. ``edges[i]`` is the edge into node ``i + 1``, encoded as ``65 * parent + distance``.

    Nodes are numbered in breadth-first order, so the edges are sorted and a node's children within a
    distance range are contiguous.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> tuple[BKTree, np.ndarray]:
        """Build a tree from one or more distinct values, and return it with each node's index in ``values``."""
        indices = np.zeros(1, np.int64)
        edges = np.zeros(0, np.int64)
        pending = np.arange(1, len(values))
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = _N_DISTANCES * parents + hamming_distance(
                values[pending], values[indices[parents]]
            )
            new_edges, first_indices, child_offsets = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(indices) + child_offsets, first_indices)
            indices = np.concatenate([indices, pending[first_indices]])
            edges = np.concatenate([edges, new_edges])
            pending = np.delete(pending, first_indices)
        return cls(values[indices], edges), indices

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query index, node) pairs within Hamming distance ``radius``, as parallel arrays.

        By the triangle inequality, a query at distance ``d`` from a node can only match in subtrees with edge
        distances from ``d - radius`` to ``d + radius``. All other subtrees are pruned.
        """
        query_indices = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        matches = [np.zeros((2, 0), np.int64)]
        while len(query_indices):
            distances = hamming_distance(queries[query_indices], self.values[nodes])
            is_match = distances <= radius
            matches.append(np.stack([query_indices[is_match], nodes[is_match]]))
            starts = np.searchsorted(
                self.edges, _N_DISTANCES * nodes + np.maximum(distances - radius, 0)
            )
            ends = np.searchsorted(
                self.edges,
                _N_DISTANCES * nodes + np.minimum(distances + radius + 1, _N_DISTANCES),
            )
            range_indices, nodes = expand_ranges(starts + 1, ends + 1)
            query_indices = query_indices[range_indices]
        return tuple(np.concatenate(matches, axis=1))
