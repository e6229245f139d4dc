"""Gradient boosting with log loss (Friedman 2001), using one Spark job per round.

Each tree level requires a full pass over the data, so tree construction is pipelined: every pass starts one tree,
adds a level to those in progress and completes the oldest. A tree's upper splits therefore use gradients that are
stale by a few rounds, while its final splits and all its leaf values use gradients that reflect all earlier trees.

All trees in a pass aggregate the same gradients. Rows with the same label and the same leaf in each of those trees
are grouped into a cell. Each row is aggregated once, into its cell, and each tree's histograms are summed from cells.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle

from cardlens.operators.histograms import Block, GrowingTree, find_best_splits

_TREES_PER_REFRESH = 8
_REFRESHES_PER_CHECKPOINT = 8
_MAX_RESULTS_TO_DRIVER = 32
_MAX_OVERLAY_SUMS = 1 << 20
# In-progress trees do not account for each other's updates, so a new one starts only if their total weight is
# within this limit.
_MAX_UNSEEN_STEP = 0.3

# Pack the row count (high bits) and gradient magnitude (low bits) into one integer so one addition sums both.
_GRADIENT_UNIT = 2.0**-26
_COUNT_SHIFT = 45

# A completed tree and each leaf's contribution to the margin.
Step = tuple[GrowingTree, np.ndarray]
# The cell of each row, the label of each cell, and the leaf of each cell keyed by tree index.
Overlay = tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]


def get_tree_weights(rounds: int, learning_rate: float) -> list[float]:
    """Return weight 1 for the first tree, which fits the labels as -1 and 1, and ``learning_rate`` for the rest."""
    return [1.0] + [float(learning_rate)] * (rounds - 1)


def boost(
    blocks: RDD,
    roots: Sequence[GrowingTree],
    depth: int,
    learning_rate: float,
    min_leaf_rows: int,
    bins: int,
    class_weights: np.ndarray,
) -> list[GrowingTree]:
    """Grow one tree from each root. Weighted by :func:`get_tree_weights`, their outputs sum to half the log-odds."""
    weights = get_tree_weights(len(roots), learning_rate)
    completed, growing, steps, n_refreshes = [], [], [], 0
    cached_rdds = [blocks.map(_reset_block).persist(StorageLevel.MEMORY_AND_DISK_DESER)]
    reduce_on_driver = blocks.getNumPartitions() <= _MAX_RESULTS_TO_DRIVER
    # The code is serialized by value. Pickling it every round would stall all other fits in this interpreter.
    code = cloudpickle.dumps((_compute_histograms, GrowingTree))
    try:
        while len(completed) < len(roots):
            n_started = len(completed) + len(growing)
            if (
                n_started < len(roots)
                and sum(weights[len(completed) : n_started]) <= _MAX_UNSEEN_STEP
            ):
                growing.append(roots[n_started])
            step_states, tree_states = [
                (vars(tree), outputs) for tree, outputs in steps
            ], [vars(tree.outline()) for tree in growing]
            hists_rdd = cached_rdds[-1].mapPartitions(
                partial(_run_pass, code, step_states, tree_states, bins)
            )
            hists = (
                reduce(_merge_histograms, hists_rdd.collect())
                if reduce_on_driver
                else hists_rdd.treeReduce(_merge_histograms)
            )
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            growing = [
                _grow_level(*tree_and_hist, min_leaf_rows, class_weights)
                for tree_and_hist in zip(growing, hists)
            ]
            if growing[0].depth >= depth or not len(growing[0].tips):
                steps = [
                    *steps,
                    (
                        growing[0].outline(),
                        weights[len(completed)] * growing[0].means(),
                    ),
                ]
                completed.append(growing.pop(0))
            if len(steps) == _TREES_PER_REFRESH:
                cached_rdds.append(
                    cached_rdds[-1]
                    .map(partial(_apply_steps, steps))
                    .persist(StorageLevel.MEMORY_AND_DISK_DESER)
                )
                steps, n_refreshes = [], n_refreshes + 1
                if n_refreshes % _REFRESHES_PER_CHECKPOINT == 0:
                    cached_rdds[-1].checkpoint()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return completed


def _run_pass(
    code: bytes,
    steps: Sequence[tuple[dict, np.ndarray]],
    trees: Sequence[dict],
    bins: int,
    blocks: Iterator[Block],
) -> Iterator[list[np.ndarray]]:
    """Unpickle ``code``, rebuild the trees from their field dicts and run :func:`_compute_histograms`."""
    compute_hists, tree_cls = pickle.loads(code)
    return compute_hists(
        [(tree_cls(**state), outputs) for state, outputs in steps],
        [tree_cls(**state) for state in trees],
        bins,
        blocks,
    )


def _merge_histograms(
    some: Sequence[np.ndarray], others: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [left + right for left, right in zip(some, others)]


def _reset_block(block: Block) -> Block:
    return {"bins": block["bins"], "label": block["label"]}


def _apply_steps(steps: Sequence[Step], block: Block) -> Block:
    for tree, outputs in steps:
        block = {
            **block,
            "margin": block.get("margin", 0.0)
            + outputs.take(_assign_leaves(tree, block["bins"])),
        }
    return block


def _assign_leaves(tree: GrowingTree, bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf. For small trees, evaluating every split on all rows is faster than per-row traversal."""
    leaves_by_node = dict(
        enumerate(
            np.arange(len(tree.feature), dtype=np.min_scalar_type(len(tree.feature)))
        )
    )
    feature = tree.feature.tolist()
    threshold = tree.cut.tolist()
    left = tree.left.tolist()
    for node in np.flatnonzero(tree.feature >= 0)[::-1].tolist():
        left_leaf = leaves_by_node.pop(left[node])
        right_leaf = leaves_by_node.pop(left[node] + 1)
        leaves_by_node[node] = left_leaf + (bins[feature[node]] > threshold[node]).view(
            np.uint8
        ) * (right_leaf - left_leaf)
    return np.broadcast_to(leaves_by_node[0], bins.shape[1])


def _order_leaves_frontier_first(tree: GrowingTree) -> np.ndarray:
    is_final_leaf = tree.feature < 0
    is_final_leaf[tree.tips] = False
    return np.append(tree.tips, np.flatnonzero(is_final_leaf))


def _histogram_layout(tree: GrowingTree) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's histogram slot and each slot's candidate features (arbitrary for non-frontier leaves)."""
    leaves = _order_leaves_frontier_first(tree)
    slots = np.zeros(len(tree.feature), np.intp)
    slots[leaves] = np.arange(len(leaves))
    return slots, np.pad(tree.tried, ((0, len(leaves) - len(tree.tips)), (0, 0)))


def _compute_histograms(
    steps: Sequence[Step],
    trees: Sequence[GrowingTree],
    bins: int,
    blocks: Iterator[Block],
) -> Iterator[list[np.ndarray]]:
    """Aggregate row counts and gradient magnitudes for each tree by leaf, label, candidate feature and bin."""
    layouts = [_histogram_layout(tree) for tree in trees]
    hists = [
        np.zeros((2, len(candidates), 2, candidates.shape[1], bins), np.int64)
        for _, candidates in layouts
    ]
    max_cells = _MAX_OVERLAY_SUMS // (trees[0].n_features * bins)
    for block in map(partial(_apply_steps, steps), blocks):
        label = block["label"].view(np.int8)
        n_rows = len(block["label"])
        abs_gradients = (
            2 - 2 * np.tanh((2 * label - 1) * block["margin"])
            if "margin" in block
            else np.ones(n_rows)
        )
        packed_stats = np.rint(abs_gradients / _GRADIENT_UNIT).astype(np.int64) + (
            1 << _COUNT_SHIFT
        )
        for cell, cell_labels, cell_leaves in _build_overlays(trees, block, max_cells):
            cell_hists = _cell_histograms(
                block["bins"], cell, packed_stats, len(cell_labels), bins
            )
            for tree_no, leaf in cell_leaves.items():
                slots, candidates = layouts[tree_no]
                packed_hists = _leaf_histograms(
                    cell_hists, slots.take(leaf), cell_labels, candidates
                )
                hists[tree_no][0] += packed_hists >> _COUNT_SHIFT
                hists[tree_no][1] += packed_hists & ((1 << _COUNT_SHIFT) - 1)
    yield hists


def _build_overlays(
    trees: Sequence[GrowingTree], block: Block, max_cells: int
) -> Iterator[Overlay]:
    """Group rows into cells across trees, starting a new overlay when adding a tree would exceed ``max_cells``."""
    overlay = label_overlay = (block["label"].astype(np.intp), np.arange(2), {})
    for tree_no, tree in enumerate(trees):
        leaves = _assign_leaves(tree, block["bins"])
        refined = _refine_overlay(overlay, tree_no, leaves, len(tree.feature))
        if len(refined[1]) > max_cells and overlay is not label_overlay:
            yield overlay
            refined = _refine_overlay(label_overlay, tree_no, leaves, len(tree.feature))
        overlay = refined
    yield overlay


def _refine_overlay(
    overlay: Overlay, tree_no: int, leaves: np.ndarray, n_nodes: int
) -> Overlay:
    """Split the overlay's cells by another tree's leaf assignments, dropping empty cells."""
    cell, labels, parent_leaves = overlay
    composite_key = cell * n_nodes
    composite_key += leaves
    is_used = np.zeros(len(labels) * n_nodes, bool)
    is_used[composite_key] = True
    parent, leaf = np.divmod(np.flatnonzero(is_used), n_nodes)
    cell_leaves = {
        i: tree_leaves.take(parent) for i, tree_leaves in parent_leaves.items()
    }
    return (
        (is_used.cumsum() - 1).take(composite_key),
        labels.take(parent),
        {**cell_leaves, tree_no: leaf},
    )


def _cell_histograms(
    columns: np.ndarray, cell: np.ndarray, amounts: np.ndarray, n_cells: int, bins: int
) -> np.ndarray:
    """Sum the per-row ``amounts`` by cell, feature and bin."""
    sums = np.zeros(n_cells * len(columns) * bins, np.int64)
    offsets = cell * (len(columns) * bins)
    index = np.empty_like(cell)
    for feature, column in enumerate(columns):
        np.add.at(sums[feature * bins :], np.add(offsets, column, out=index), amounts)
    return sums.reshape(n_cells, len(columns), bins)


def _leaf_histograms(
    cell_hists: np.ndarray, slots: np.ndarray, labels: np.ndarray, tried: np.ndarray
) -> np.ndarray:
    """Sum the cell histograms by leaf slot and label, keeping only each slot's candidate features (``tried``)."""
    if tried.shape[1] < cell_hists.shape[1]:
        cell_hists = cell_hists[np.arange(len(cell_hists))[:, None], tried[slots]]
    sums = np.zeros((2 * len(tried), *cell_hists.shape[1:]), np.int64)
    sum_views = list(sums)
    for index, cell_hist in zip((2 * slots + labels).tolist(), cell_hists):
        sum_views[index] += cell_hist
    return sums.reshape(len(tried), 2, *cell_hists.shape[1:])


def _grow_level(
    tree: GrowingTree, hist: np.ndarray, min_leaf_rows: int, class_weights: np.ndarray
) -> GrowingTree:
    """Return the tree grown by one level, with all node statistics recomputed from the current gradients."""
    (neg_counts, pos_counts), (neg_grad_sums, pos_grad_sums) = hist.swapaxes(1, 2)
    weight = class_weights[0] * neg_counts + class_weights[1] * pos_counts
    target = (
        class_weights[1] * pos_grad_sums - class_weights[0] * neg_grad_sums
    ) * _GRADIENT_UNIT
    bin_stats = np.stack([neg_counts + pos_counts, weight, target], axis=-1)
    sums = np.empty(tree.sums.shape)
    sums[_order_leaves_frontier_first(tree)] = bin_stats[:, 0].sum(axis=1)
    for node in np.flatnonzero(tree.feature >= 0)[::-1]:
        sums[node] = sums[tree.left[node]] + sums[tree.left[node] + 1]
    best_candidate, threshold, child_stats = find_best_splits(
        bin_stats[: len(tree.tips)], min_leaf_rows
    )
    return replace(tree, sums=sums).split(
        best_candidate,
        threshold,
        child_stats,
        goes_on=child_stats[..., 0] >= 2 * min_leaf_rows,
    )
