"""Tests for feature scaling, training sets, classifiers and tree export. Tree counts are small for speed."""

import shutil
from dataclasses import replace

import numpy as np
import pytest

from cardlens.functions.numeric import sigmoid
from cardlens.operators.classifiers import Boosting, Forest, TrainingSet, export_trees
from cardlens.operators.features import CREDIT_FEATURES
from cardlens.operators.scaling import Scaling
from cardlens.operators.trees import model_output
from cardlens.operators.weighting import ClassCounts
from cardlens.runtime import create_local_dataframe
from cardlens.sources.tables import APPLICANTS, AUTHORIZATIONS, SAVED_TREES


@pytest.fixture(scope="module")
def noise(spark):
    """Return a training set with labels independent of the features, so a model can only memorise them."""
    rng = np.random.default_rng(9)
    rows = [
        (i, i % 2 + 1, int(rng.random() < 0.4), list(rng.normal(size=3)))
        for i in range(600)
    ]
    examples_df = create_local_dataframe(
        spark, rows, "id long, fold_no int, label int, features array<double>"
    )
    return TrainingSet.of(examples_df, ["id"], ["a", "b", "c"])


def test_scaler_uses_population_stddev_and_round_trips(spark, tmp_path):
    examples_df = create_local_dataframe(
        spark, [([x, 0.1],) for x in (1.0, 2.0, 3.0)] * 7, "features array<double>"
    )
    scaler = Scaling.fit(examples_df.repartition(3), ["x", "constant"])
    assert scaler.deviations == [pytest.approx((2 / 3) ** 0.5), 1.0]
    assert scaler.apply(examples_df).first().features == pytest.approx([-1.224745, 0])
    scaler.save(spark, str(tmp_path / "scaling.json"))
    assert Scaling.load(spark, str(tmp_path / "scaling.json")) == scaler


def test_training_set_rejects_empty_input(noise):
    with pytest.raises(ValueError, match="no usable rows"):
        TrainingSet.of(noise.examples.where("id < 0"), ["id"], noise.names)


def test_downsampled_training_set_is_stratified_and_keeps_minority_class(spark, noise):
    downsampled = TrainingSet.of(noise.examples, ["id"], noise.names, max_rows=100)
    assert (
        downsampled.counts.n_rows == 100
        and abs(downsampled.counts.positives - noise.counts.positives / 6) < 1
    )
    imbalanced_df = spark.range(1000).selectExpr(
        "id", "int(id = 7) AS label", "array(double(id)) AS features"
    )
    assert TrainingSet.of(
        imbalanced_df, ["id"], ["x"], max_rows=10
    ).counts == ClassCounts(9, 1)


def test_forest_preserves_probabilities_when_all_are_below_half(spark):
    examples_df = spark.range(2000).selectExpr(
        "id",
        "int(id % 100 < if(id % 2 = 1, 20, 2)) AS label",
        "array(double(id % 2)) AS features",
    )
    scored_df = (
        Forest(trees=20)
        .fit(TrainingSet.of(examples_df, ["id"], ["odd"]))
        .score(examples_df)
    )
    assert sorted({row.score for row in scored_df.collect()}) == pytest.approx(
        [0.02, 0.2], abs=0.01
    )


@pytest.mark.parametrize(
    "learner", [Forest(trees=5, depth=4, balanced=True), Boosting(rounds=4, depth=3)]
)
def test_exported_tree_scores_match_fitted_model(spark, noise, learner):
    classifier = learner.fit(noise)
    trees = export_trees(spark, classifier)
    probability = (
        sigmoid(model_output(trees))
        if isinstance(learner, Boosting)
        else model_output(trees.averaged())
    )
    scores_df = classifier.score(noise.examples).select("score", probability)
    assert np.ptp(scores_df.collect(), axis=1).max() < 1e-12
