"""End-to-end pipeline from authorization CSV files to fraud alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from cardlens.functions.numeric import is_flagged, sigmoid
from cardlens.operators.features import FRAUD_FEATURES, with_fraud_features
from cardlens.operators.isolation import with_anomaly_scores
from cardlens.operators.trees import model_output, with_model_features
from cardlens.sources import authorization_csv as csv
from cardlens.sources.saved_models import ANOMALY_MODEL, FRAUD_MODEL, read_saved_model
from cardlens.sources.stored import StoredTable
from cardlens.sources.tables import AUTHORIZATIONS


def score_csv_folder(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output: str,
    file_name: Column | None = None,
) -> DataFrame:
    """Ingest a directory of CSV files, score the valid rows with both saved fraud models, and return all scores.

    Writes three tables under ``output``: ``quarantine``, ``card_authorizations`` and ``scores``, so it can serve as
    the data directory of any fraud job. Reloading a file overwrites its rows in all three tables, and only files
    in the current batch are scored. To recover from an interrupted run, rerun with the same input directory.
    """
    boosted_model = read_saved_model(spark, model_dir, FRAUD_MODEL, FRAUD_FEATURES)
    anomaly_model = read_saved_model(spark, model_dir, ANOMALY_MODEL, FRAUD_FEATURES)
    files_df = csv.list_files(spark, input_dir, file_name)
    parsed_df = csv.parse_lines(csv.read_numbered_lines(spark, input_dir, file_name))
    csv.overwrite_rows_by_file(
        StoredTable(spark, f"{output}/quarantine"),
        csv.get_quarantined_lines(parsed_df),
        files_df,
    )
    auth_df = csv.overwrite_rows_by_file(
        AUTHORIZATIONS.stored(spark, output), csv.to_authorizations(parsed_df), files_df
    )

    batch_df = with_model_features(
        with_fraud_features(auth_df.join(files_df, "file_name", "semi")), boosted_model
    )
    scores_df = with_anomaly_scores(
        batch_df.withColumn("score", sigmoid(model_output(boosted_model))),
        anomaly_model,
    ).select(
        "file_name",
        "line_no",
        "auth_id",
        "amount",
        "time_s",
        "is_fraud",
        "score",
        is_flagged("score").alias("flagged"),
        "anomaly_score",
    )
    return csv.overwrite_rows_by_file(
        StoredTable(spark, f"{output}/scores"), scores_df, files_df
    )
