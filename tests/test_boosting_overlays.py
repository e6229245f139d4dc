"""Tests that trees grown concurrently share a single histogram aggregation pass."""

import numpy as np
import pytest

from cardlens.operators import boosting
from cardlens.operators.histograms import GrowingTree


@pytest.mark.parametrize("n_tried", [4, 2])
def test_single_pass_histograms_match_per_tree_histograms(monkeypatch, n_tried):
    rng, trees = np.random.default_rng(3), []
    block = {
        "bins": rng.integers(8, size=(4, 2001), dtype=np.uint8),
        "label": rng.integers(2, size=2001, dtype=np.uint8),
        "margin": rng.normal(size=2001),
    }
    for tree_idx in range(4):
        trees.append(GrowingTree.planted(4, n_tried, 1, tree_idx))
        (histograms,) = boosting._compute_histograms([], trees, 8, [block])
        trees = [
            boosting._grow_level(*tree_and_histogram, 100, np.ones(2))
            for tree_and_histogram in zip(trees, histograms)
        ]
    calls = []
    original_cell_histograms = boosting._cell_histograms
    monkeypatch.setattr(
        boosting,
        "_cell_histograms",
        lambda *args: calls.append(1) or original_cell_histograms(*args),
    )
    (single_pass_histograms,) = boosting._compute_histograms([], trees, 8, [block])
    assert len(calls) == 1
    monkeypatch.setattr(boosting, "_MAX_OVERLAY_SUMS", 1)
    (per_tree_histograms,) = boosting._compute_histograms([], trees, 8, [block])
    assert len(calls) == 1 + len(trees)
    assert all(map(np.array_equal, single_pass_histograms, per_tree_histograms))
