"""Tests for task serialisation across boosting rounds."""

from pyspark.cloudpickle import cloudpickle

from cardlens.operators import boosting
from cardlens.operators.classifiers import Boosting, TrainingSet


def test_histogram_function_is_pickled_once_per_fit(spark, monkeypatch):
    train_df = spark.range(200).selectExpr(
        "id", "int(id % 3 = 0) AS label", "array(double(id % 6)) AS features"
    )
    training = TrainingSet.of(train_df, ["id"], ["x"])
    pickle_matches = []
    original_override = cloudpickle.Pickler.reducer_override

    def recording_override(pickler, value):
        pickle_matches.append(value is boosting._compute_histograms)
        return original_override(pickler, value)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", recording_override)
    Boosting(rounds=5, depth=2).fit(training)
    assert sum(pickle_matches) == 1
