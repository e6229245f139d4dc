"""Tests that batch scoring of small trees matches the MLlib model's probabilities."""

from dataclasses import replace

import numpy as np
import pytest

from cardlens.operators.classifiers import Boosting, Forest, TrainingSet


@pytest.mark.parametrize(
    "learner", [Forest(trees=5, depth=8, balanced=True), Boosting(rounds=6, depth=4)]
)
def test_batch_scores_match_mllib(spark, learner):
    features_expr = "array(double(id % 7), double(id % 101)) AS features"
    train_df = spark.range(900).selectExpr(
        "id", "int(id % 7 + id % 11 > 8) AS label", features_expr
    )
    classifier = learner.fit(TrainingSet.of(train_df, ["id"], ["a", "b"]))
    non_finite_df = spark.range(1).selectExpr(
        "id", "0", "array(double('nan'), double('-inf'))"
    )
    batch_scores_df = classifier.score(train_df.union(non_finite_df))
    comparison_df = (
        replace(classifier, small_trees=None)
        .score(batch_scores_df, "by_row")
        .select("score", "by_row")
    )
    assert classifier.small_trees is not None
    assert np.ptp(comparison_df.collect(), axis=1).max() < 1e-14
