"""Daily monitoring metrics for deployed models, computed from the score log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, to_date, when

from cardlens.operators.metrics import brier_score, confusion_cells
from cardlens.runtime import new_scratch_path
from cardlens.sources.score_log import MODEL_KEYS, is_usable
from cardlens.sources.tables import SCORE_LOG
from cardlens.streaming.sinks import upsert_stream


def stream_model_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each model's daily confusion matrix (at threshold 0.5) and Brier score.

    Rows without a valid score and outcome are also counted, since an increase in them indicates a problem in itself.
    """
    keys = [*MODEL_KEYS, "score_date"]
    daily_metrics = (
        SCORE_LOG.read_stream(spark, data_dir)
        .withColumns(
            {
                "score_date": to_date("scored_at"),
                "label": when(is_usable(), col("outcome")),
            }
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            count_if(col("label").isNull()).alias("n_unusable"),
            *confusion_cells(),
            brier_score(),
        )
    )
    return upsert_stream(
        daily_metrics, output or new_scratch_path(spark, "model-monitor"), keys, every
    )
