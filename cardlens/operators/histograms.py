"""Feature binning and histogram-based tree building, shared by random forests and boosting.

Each task builds partial histograms over its rows and Spark merges them. The sums are integers, so a fit does not
depend on the number of tasks or their completion order.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod

from cardlens.functions.draws import SeededRandom
from cardlens.functions.vectors import to_matrix
from cardlens.runtime import get_parallelism

BLOCK_ROWS = 1 << 16
MAX_ROWS_PER_TASK = 1_000_000

_CHUNK_ROWS = 1024
_EDGE_SAMPLE_ROWS = 10_000
_MAX_BINS = 256

# A block is a columnar batch of rows: ``bins`` (feature-major), ``label`` and a random 64-bit ``draw``.
Block = dict[str, np.ndarray]


def bin_examples(
    examples: DataFrame, n_rows: int, bins: int, seed: int, min_task_rows: int
) -> tuple[RDD, np.ndarray]:
    """Bin the examples to one byte per feature, returning an RDD of blocks and each feature's upper bin edges.

    As in MLlib, the edges are quantiles of a sample of about ``max(bins ** 2, 10_000)`` rows.
    """
    if not 2 <= bins <= _MAX_BINS:
        raise ValueError(f"bins must be between 2 and {_MAX_BINS}")
    random_bits = SeededRandom(monotonically_increasing_id(), seed=seed).bits("trees")
    training_df = examples.select("features", "label", random_bits.alias("draw"))
    sample = training_df.where(
        pmod("draw", lit(n_rows)) < max(bins * bins, _EDGE_SAMPLE_ROWS)
    ).toArrow()
    edges = np.array(
        [_compute_bin_edges(column, bins) for column in to_matrix(sample["features"]).T]
    )
    row_dtype = np.dtype(
        [("bins", np.uint8, (len(edges),)), ("label", np.uint8), ("draw", np.uint64)]
    )

    def bin_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, labels = to_matrix(batch["features"]), batch["label"].to_numpy(
                zero_copy_only=False
            )
            if not (np.isfinite(values).all() and np.isin(labels, (0, 1)).all()):
                raise ValueError(
                    "training rows need finite features and a label of 0 or 1"
                )
            rows = np.empty(batch.num_rows, row_dtype)
            rows["bins"] = np.column_stack(
                [
                    np.searchsorted(col_edges, col)
                    for col_edges, col in zip(edges, values.T)
                ]
            )
            rows["label"], rows["draw"] = labels, batch["draw"].to_numpy().view(
                np.uint64
            )
            starts = range(0, len(rows), _CHUNK_ROWS)
            yield pa.record_batch(
                {
                    "piece": [
                        rows[start : start + _CHUNK_ROWS].tobytes() for start in starts
                    ]
                }
            )

    def deserialize_blocks(chunks: Iterator[Row]) -> Iterator[Block]:
        for block_chunks in itertools.batched(chunks, BLOCK_ROWS // _CHUNK_ROWS):
            rows = np.frombuffer(b"".join(row.piece for row in block_chunks), row_dtype)
            yield {name: np.ascontiguousarray(rows[name].T) for name in row_dtype.names}

    n_partitions = _task_count(n_rows, min_task_rows, get_parallelism(examples))
    return (
        training_df.mapInArrow(bin_and_serialize, "piece binary")
        .repartition(n_partitions)
        .rdd.mapPartitions(deserialize_blocks),
        edges,
    )


def _task_count(n_rows: int, min_task_rows: int, cores: int) -> int:
    """Return a task count that bounds the rows per task.

    Every pass waits for its last task, so a count above ``cores`` is rounded up to a multiple of it.
    """
    min_tasks = math.ceil(n_rows / MAX_ROWS_PER_TASK)
    if min_tasks > cores:
        return math.ceil(min_tasks / cores) * cores
    return max(min_tasks, min(cores, math.ceil(n_rows / min_task_rows)))


def _compute_bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, using only quantiles if there are more values than bins."""
    values, counts = np.unique(column, return_counts=True)
    lower_idx = np.arange(len(values) - 1)
    if len(values) > bins:
        quantile_idx = np.searchsorted(
            counts.cumsum(), np.arange(1, bins) * len(column) / bins
        )
        # A value that spans several quantiles gets its own bin.
        frequent_idx = quantile_idx[1:][np.diff(quantile_idx) == 0]
        lower_idx = np.unique(
            np.append(quantile_idx, frequent_idx - 1).clip(0, len(values) - 2)
        )
    return np.append(
        values[lower_idx] / 2 + values[lower_idx + 1] / 2,
        np.full(bins - len(lower_idx), np.inf),
    )


@dataclass(frozen=True, eq=False)
class GrowingTree:
    """A regression tree over binned features, with nodes stored in level order.

    A row goes to node ``left`` if its bin for ``feature`` is at most ``cut``, and to ``left + 1`` otherwise;
    ``feature`` is -1 at a leaf. ``sums`` holds each node's row count, total weight and weighted target sum.
    ``tips`` are the active leaves, which may still be split, and ``tried`` holds the candidate features of each.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    sums: np.ndarray | None
    tips: np.ndarray
    tried: np.ndarray
    n_features: int
    seed: tuple[int, int]
    depth: int = 0

    @classmethod
    def planted(
        cls, n_features: int, n_candidates: int, seed: int, tree_no: int
    ) -> GrowingTree:
        """Create a tree with only a root node."""
        unset = np.full(1, -1, np.int32)
        tree_seed = (seed % 2**64, tree_no)
        candidates = _sample_features(tree_seed, 0, 1, n_features, n_candidates)
        return cls(
            unset,
            unset,
            unset,
            np.zeros((1, 3)),
            np.zeros(1, np.int32),
            candidates,
            n_features,
            tree_seed,
        )

    def outline(self) -> GrowingTree:
        """Return a copy without node statistics, which tasks do not need to traverse the tree."""
        return replace(self, sums=None)

    def means(self) -> np.ndarray:
        """Return each node's weighted mean target, or 0 for an empty node."""
        return np.divide(
            self.sums[:, 2],
            self.sums[:, 1],
            out=np.zeros(len(self.sums)),
            where=self.sums[:, 1] > 0,
        )

    def gains(self) -> np.ndarray:
        """Return the variance reduction of each node's split, or -1 for a leaf."""
        is_split = self.feature >= 0
        gains = np.full(len(self.feature), -1.0)
        gains[is_split] = (
            _split_gain(
                self.sums[self.left[is_split]], self.sums[self.left[is_split] + 1]
            )
            / self.sums[is_split, 1]
        )
        return gains

    def split(
        self,
        candidate_idx: np.ndarray,
        cut: np.ndarray,
        child_sums: np.ndarray,
        goes_on: np.ndarray,
    ) -> GrowingTree:
        """Return a copy with the :func:`find_best_splits` result applied. ``goes_on`` marks the new active leaves."""
        has_split = candidate_idx >= 0
        parents = self.tips[has_split]
        children = len(self.feature) + np.arange(2 * has_split.sum(), dtype=np.int32)
        unset = np.full_like(children, -1)
        features, cuts, lefts = (
            np.append(existing, unset)
            for existing in (self.feature, self.cut, self.left)
        )
        features[parents], cuts[parents], lefts[parents] = (
            self.tried[has_split, candidate_idx[has_split]],
            cut[has_split],
            children[::2],
        )
        sums = np.vstack([self.sums, child_sums[has_split].reshape(-1, 3)])
        sums[self.tips] = child_sums.sum(axis=1)
        active_leaves = children[goes_on[has_split].ravel()]
        depth = self.depth + 1
        candidates = _sample_features(
            self.seed, depth, len(active_leaves), self.n_features, self.tried.shape[1]
        )
        return replace(
            self,
            feature=features,
            cut=cuts,
            left=lefts,
            sums=sums,
            tips=active_leaves,
            tried=candidates,
            depth=depth,
        )


def _sample_features(
    seed: tuple[int, int], depth: int, n_leaves: int, n_features: int, n_candidates: int
) -> np.ndarray:
    shuffled = (
        np.random.default_rng([*seed, depth])
        .random((n_leaves, n_features))
        .argsort(axis=1)
    )
    return np.sort(shuffled[:, :n_candidates]).astype(np.int32)


def find_best_splits(
    sums: np.ndarray, min_leaf_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the splits that minimise squared error, given ``sums`` indexed by active leaf, candidate feature and bin.

    Returns, per leaf: the feature's index among the candidates, or -1 if no split reduces the error; the
    threshold bin; and the sums of both children.
    """
    left = sums.cumsum(axis=2)
    right = left[:, :, -1:] - left
    is_valid = np.minimum(left[..., 0], right[..., 0]) >= max(min_leaf_rows, 1)
    gains = np.where(is_valid, _split_gain(left, right), 0.0)
    n_leaves, n_candidates, bins = gains.shape
    candidate_idx, cut = np.divmod(
        gains.reshape(n_leaves, n_candidates * bins).argmax(axis=1), bins
    )
    best = (np.arange(n_leaves), candidate_idx, cut)
    exceeds_tolerance = gains[best] > 1e-20 * left[:, 0, -1, 1]
    return (
        np.where(exceeds_tolerance, candidate_idx, -1),
        cut,
        np.stack([left[best], right[best]], axis=1),
    )


def _split_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = left[..., 2] / left[..., 1] - right[..., 2] / right[..., 1]
        return np.fmax(
            mean_diff
            * mean_diff
            * left[..., 1]
            * right[..., 1]
            / (left[..., 1] + right[..., 1]),
            0.0,
        )
