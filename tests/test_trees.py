"""Tests for tree models: early stopping, model loading and Shapley feature importance."""

import numpy as np
import pytest
from cardlens.operators.features import (
    FRAUD_FEATURES,
    with_churn_features,
    with_credit_features,
)
from cardlens.operators.trees import TreeEnsemble, find_early_stopping_rounds
from cardlens.plans.fraud.deployed import fraud_alert_reasons, fraud_shapley_importance
from cardlens.runtime import create_local_dataframe
from cardlens.sources.saved_models import read_saved_model
from cardlens.sources.tables import APPLICANTS, AUTHORIZATIONS, MEMBERS, SAVED_TREES
from cardlens.streaming.sql import STREAM_FRAUD_SCORING

FEATURE_NAMES = ["a", "b", "c", "d", "unused"]


def make_random_model(spark, depths, seed):
    """Build an ensemble of unbalanced trees with repeated split features and non-contiguous node IDs."""
    rng, nodes = np.random.default_rng(seed), []
    node_ids = iter(rng.permutation(100_000).tolist())

    def build_subtree(tree_no, depth, remaining_depth):
        node_id = next(node_ids)
        if remaining_depth == 0 or (depth > 1 and rng.random() < 0.3):
            split = (True, "", 0.0, node_id, node_id)
            cover = int(rng.integers(1, 500))
            value = rng.normal()
        else:
            (left_id, left_cover), (right_id, right_cover) = (
                build_subtree(tree_no, depth + 1, remaining_depth - 1) for _ in range(2)
            )
            split = (
                False,
                str(rng.choice(FEATURE_NAMES[:-1])),
                float(rng.integers(-2, 3)),
                left_id,
                right_id,
            )
            cover, value = left_cover + right_cover, 0.0
        nodes.append((node_id, "model", tree_no, depth, *split, cover, value))
        return node_id, cover

    for tree_no, max_depth in enumerate(depths, start=1):
        build_subtree(tree_no, 0, max_depth)
    return TreeEnsemble.from_nodes(
        create_local_dataframe(spark, nodes, SAVED_TREES.ddl), FEATURE_NAMES
    )


@pytest.mark.parametrize(
    ("losses", "expected"),
    [
        ([3, 2, 1], (3, 3)),
        ([3, 1, 1, 2, 0], (2, 4)),
        ([3, 1, 2, 0, 5], (4, 5)),
        ([1, 2, 3, 0], (1, 3)),
    ],
)
def test_early_stopping_with_patience_of_two(losses, expected):
    assert find_early_stopping_rounds(losses, patience=2) == expected


def test_unknown_model_error_includes_model_name(spark, small_dir):
    with pytest.raises(ValueError, match="no_such_model"):
        read_saved_model(spark, small_dir, "no_such_model")


def test_fraud_shapley_importance_ranks_informative_features_first(spark, small_dir):
    importance_pdf = (
        fraud_shapley_importance(spark, small_dir).orderBy("place").toPandas()
    )
    assert sorted(importance_pdf["feature"]) == sorted(FRAUD_FEATURES)
    assert importance_pdf["mean_abs_contribution"].is_monotonic_decreasing
    assert set(importance_pdf["feature"][:3]) <= {"v1", "v2", "v3", "v4"}
