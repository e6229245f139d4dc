"""Tests for gradient boosting: Spark job counts and leaf values given all preceding trees."""

import numpy as np
import pyarrow as pa
import pytest

from cardlens.functions.vectors import from_matrix
from cardlens.operators import histograms
from cardlens.operators.classifiers import Boosting, TrainingSet, export_trees
from cardlens.operators.weighting import ClassWeights
from tests.support import pairwise_auc

RNG = np.random.default_rng(2)
ROWS = RNG.normal(size=(3000, 4))
LABELS = (
    ROWS[:, 0] * ROWS[:, 1] + ROWS[:, 2] + RNG.logistic(0, 0.3, len(ROWS)) > 1
).astype(int)


@pytest.fixture(scope="module")
def training(spark):
    table = pa.table(
        {"id": np.arange(len(ROWS)), "label": LABELS, "features": from_matrix(ROWS)}
    )
    return TrainingSet.of(spark.createDataFrame(table), ["id"], list("abcd"))


def test_runs_one_job_per_round_regardless_of_tree_depth(spark, training):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "deep-boosting")
    try:
        model = Boosting(rounds=30, depth=5).fit(training).model
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [tree.depth for tree in model.trees] == [5] * 30
    assert 30 < len(sc.statusTracker().getJobIdsForGroup("deep-boosting")) < 70


@pytest.mark.parametrize(("rounds", "feature_share"), [(70, 1.0), (20, 0.5)])
def test_leaf_values_match_mean_gradient_after_all_preceding_trees(
    spark, training, rounds, feature_share
):
    boosting = Boosting(
        rounds=rounds, depth=4, min_leaf_rows=20, feature_share=feature_share
    )
    model = export_trees(spark, boosting.fit(training, ClassWeights(1.0, 3.0)))
    signed_labels = 2 * LABELS - 1
    weights = 1.0 + 2 * LABELS
    log_odds = np.zeros(len(ROWS))
    assert model.n_trees == rounds
    for tree_idx, leaves in enumerate(model.leaves(ROWS)):
        targets = (
            boosting.rate * 4 * signed_labels / (1 + np.exp(signed_labels * log_odds))
            if tree_idx
            else signed_labels
        )
        for leaf in np.unique(leaves):
            in_leaf = leaves == leaf
            assert model.cover[leaf] == in_leaf.sum() >= 20
            assert model.value[leaf] == pytest.approx(
                2 * np.average(targets[in_leaf], weights=weights[in_leaf]), abs=1e-8
            )
        log_odds += model.value[leaves]
    assert pairwise_auc(LABELS, log_odds) > 0.85


def test_fit_is_independent_of_task_count(spark, training, monkeypatch):
    single_task_model = export_trees(spark, Boosting(rounds=5, depth=3).fit(training))
    monkeypatch.setattr(histograms, "MAX_ROWS_PER_TASK", 500)
    multi_task_model = export_trees(spark, Boosting(rounds=5, depth=3).fit(training))
    assert np.array_equal(single_task_model.value, multi_task_model.value)
