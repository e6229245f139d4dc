"""Read and filter the scores logged by deployed models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cardlens.sources.tables import SCORE_LOG

# Model names are not unique across tasks, so a model is identified by this composite key.
MODEL_KEYS = ("task", "model_name")


def has_valid_score() -> Column:
    """Check that the score is a probability in [0, 1]."""
    return col("score").between(0.0, 1.0)


def is_usable() -> Column:
    """Check that the score is valid and the outcome is 0 or 1."""
    return has_valid_score() & col("outcome").isin(0, 1)


def read_usable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read log rows with a valid score and outcome, renaming ``outcome`` to ``label``."""
    return (
        SCORE_LOG.read(spark, data_dir)
        .where(is_usable())
        .withColumnRenamed("outcome", "label")
    )
