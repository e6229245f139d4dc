"""Batch scoring and Shapley explanations for authorizations using the saved fraud models.

Models are loaded from the ``saved_trees`` table in ``model_dir``, which defaults to ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlens.functions.numeric import is_flagged, sigmoid
from cardlens.operators.examples import fraud_examples
from cardlens.operators.features import FRAUD_FEATURES
from cardlens.operators.isolation import with_anomaly_scores
from cardlens.operators.shapley import (
    contributions,
    mean_abs_contributions,
    strongest_reasons,
)
from cardlens.operators.trees import model_output
from cardlens.runtime import new_scratch_path, repartition_if_needed
from cardlens.sources.saved_models import ANOMALY_MODEL, FRAUD_MODEL, read_saved_model
from cardlens.sources.stored import StoredTable
from cardlens.sources.tables import AUTHORIZATIONS

NUM_ALERT_REASONS = 3


def fraud_anomaly_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write an anomaly score for each scorable authorization, overwriting the previous run's table."""
    forest = read_saved_model(
        spark, model_dir or data_dir, ANOMALY_MODEL, FRAUD_FEATURES
    )
    scores = with_anomaly_scores(
        _read_scorable_authorizations(spark, data_dir), forest
    ).select("auth_id", "mean_path", "anomaly_score")
    return StoredTable(
        spark, output or new_scratch_path(spark, "anomaly-scores")
    ).replace(scores)


def fraud_alert_reasons(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the top three contributing features for each flagged authorization."""
    model = read_saved_model(spark, model_dir or data_dir, FRAUD_MODEL, FRAUD_FEATURES)
    alerts = (
        _read_scorable_authorizations(spark, data_dir)
        .withColumn("score", sigmoid(model_output(model)))
        .where(is_flagged("score"))
    )
    reasons = strongest_reasons(
        alerts.select("*", contributions(model)),
        FRAUD_FEATURES,
        ["auth_id", "score"],
        NUM_ALERT_REASONS,
    )
    return reasons.select(
        "auth_id", "reason_no", "score", "feature", "feature_value", "contribution"
    )


def fraud_shapley_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank the 30 features by mean absolute Shapley contribution to the log-odds of fraud."""
    model = read_saved_model(spark, model_dir or data_dir, FRAUD_MODEL, FRAUD_FEATURES)
    return mean_abs_contributions(
        _read_scorable_authorizations(spark, data_dir).select(contributions(model)),
        FRAUD_FEATURES,
    )


def _read_scorable_authorizations(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        fraud_examples(AUTHORIZATIONS.read(spark, data_dir)).scorable, "auth_id"
    )
