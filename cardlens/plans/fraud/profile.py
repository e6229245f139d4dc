"""Authorization profiling: data quality checks and fraud versus non-fraud statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from cardlens.functions.numeric import is_binary, is_finite
from cardlens.operators.features import with_fraud_features
from cardlens.operators.profiling import event_rates
from cardlens.operators.quantiles import describe, describe_columns_approx
from cardlens.operators.validation import (
    AUTHORIZATION_RULES,
    find_invalid_rows,
    count_violations,
)
from cardlens.runtime import new_scratch_path
from cardlens.sources.stored import StoredTable
from cardlens.sources.tables import AUTHORIZATIONS, COMPONENT_COLUMNS


def fraud_validation_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count null, non-finite and out-of-range values per column, and quarantine invalid rows in ``output``."""
    authorizations = AUTHORIZATIONS.read(spark, data_dir)
    quarantine = StoredTable(spark, output or new_scratch_path(spark, "quarantine"))
    invalid_rows = quarantine.replace(
        find_invalid_rows(authorizations, AUTHORIZATION_RULES)
    )
    return count_violations(
        invalid_rows, list(AUTHORIZATION_RULES), authorizations.count()
    )


def fraud_amount_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of ``amount`` by class, with exact quartiles."""
    return describe(
        AUTHORIZATIONS.read(spark, data_dir).where(is_binary("is_fraud")),
        "amount",
        ["is_fraud"],
    )


def fraud_feature_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each component and ``amount`` by class in one pass, with approximate quartiles."""
    labelled = AUTHORIZATIONS.read(spark, data_dir).where(is_binary("is_fraud"))
    summary = describe_columns_approx(
        labelled, [*COMPONENT_COLUMNS, "amount"], ["is_fraud"]
    )
    return summary.withColumnRenamed("n_rows", "n_values")


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and share of all frauds for each hour of the day."""
    valid_time_rows = AUTHORIZATIONS.read(spark, data_dir).where(
        is_finite("time_s") & (col("time_s") >= 0)
    )
    hourly_rates = event_rates(
        with_fraud_features(valid_time_rows), "is_fraud", ["hour_of_day"]
    )
    # An unpartitioned window is safe here because there are at most 24 rows.
    share = try_divide("n_events", F.sum("n_events").over(Window.partitionBy()))
    return hourly_rates.withColumn("share_of_frauds", share).withColumnsRenamed(
        {"n_events": "n_frauds", "event_rate": "fraud_rate"}
    )
