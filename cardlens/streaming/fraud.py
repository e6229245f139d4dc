"""Streaming authorization jobs: CSV ingestion with validation, and fraud scoring with alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from cardlens.functions.numeric import is_flagged, sigmoid
from cardlens.operators.features import with_fraud_features
from cardlens.operators.trees import TreeEnsemble, model_output, with_model_features
from cardlens.operators.validation import SCORING_RULES, bad_columns, satisfies_rules
from cardlens.runtime import new_scratch_path
from cardlens.sources.authorization_csv import parse_lines, read_lines
from cardlens.sources.saved_models import FRAUD_MODEL, read_saved_model
from cardlens.sources.tables import AUTHORIZATIONS
from cardlens.streaming.sinks import append_stream

SCORED = "scored"
QUARANTINED = "quarantined"


def score_authorizations(
    authorizations: DataFrame,
    model: TreeEnsemble,
    output_dir: str,
    threshold: float = 0.5,
    every: str | None = None,
) -> DataFrame:
    """Score incoming authorizations, append them to a table partitioned by ``status``, and return that table.

    Scored rows have ``score`` and ``flagged``. Rows that fail validation are quarantined with the original record
    in ``received`` and the invalid columns in ``bad_columns``. A single sink commits both, so no row is lost.
    """
    is_scorable = col("status") == SCORED
    score = when(is_scorable, sigmoid("margin"))
    results = (
        with_model_features(with_fraud_features(authorizations), model)
        .withColumn(
            "status",
            when(satisfies_rules(SCORING_RULES), SCORED).otherwise(QUARANTINED),
        )
        .select(
            "auth_id",
            "features",
            "status",
            when(~is_scorable, struct(*authorizations.columns)).alias("received"),
            when(~is_scorable, bad_columns(SCORING_RULES)).alias("bad_columns"),
        )
        .withColumn("margin", model_output(model))
        .withColumns({"score": score, "flagged": is_flagged(score, threshold)})
    )
    return append_stream(
        results.drop("features", "margin"), output_dir, ["status"], every
    )


def watch_csv_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    file_name: Column | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each CSV file that lands in ``input_dir`` exactly once, and return all parsed lines stored so far.

    As in the batch load, the table is partitioned by ``line_status`` to separate typed rows from quarantined ones.
    """
    return append_stream(
        parse_lines(read_lines(spark.readStream, input_dir, file_name)),
        output_dir,
        ["line_status"],
        every,
    )


def stream_fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the authorization stream with the saved fraud model and return one row per scorable authorization."""
    model = read_saved_model(spark, model_dir or data_dir, FRAUD_MODEL)
    output_dir = output or new_scratch_path(spark, "fraud-scores")
    results = score_authorizations(
        AUTHORIZATIONS.read_stream(spark, data_dir), model, output_dir, every=every
    )
    return results.where(col("status") == SCORED).select("auth_id", "score", "flagged")
