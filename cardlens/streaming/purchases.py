"""Streaming purchase aggregations that handle late-arriving and duplicate records.

No watermark is set, by design: a duplicate can arrive weeks after the original and late transactions must
still be counted, so every ``tx_id`` is retained in the state store.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cardlens.functions.numeric import all_not_null
from cardlens.operators.rfm import (
    CUSTOMER_PURCHASE_COLUMNS,
    activity_aggregates,
    recency,
)
from cardlens.runtime import new_scratch_path
from cardlens.sources.tables import TRANSACTIONS
from cardlens.streaming.sinks import upsert_stream


def deduplicate_purchase_stream(
    purchases: DataFrame,
    required_columns: Sequence[str],
    optional_columns: Sequence[str] = (),
) -> DataFrame:
    """Drop purchases with a null in ``required_columns``, then keep the first record for each ``tx_id``.

    Streaming deduplication has no map-side partial aggregation, so millions of duplicates of one purchase would
    all be shuffled to one task. To limit this skew, each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["tx_id"], return_index=True)[1])

    valid_purchases = purchases.select(
        "tx_id", *required_columns, *optional_columns
    ).where(all_not_null(*required_columns))
    return valid_purchases.mapInArrow(
        deduplicate_within_batches, valid_purchases.schema
    ).dropDuplicates(["tx_id"])


def stream_rfm_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each customer's latest purchase date, frequency and spend.

    Recency changes daily even without new purchases, so it is computed at read time rather than stored.
    """
    purchases = deduplicate_purchase_stream(
        TRANSACTIONS.read_stream(spark, data_dir), CUSTOMER_PURCHASE_COLUMNS
    )
    activity = purchases.groupBy("customer_id").agg(*activity_aggregates())
    stored_activity = upsert_stream(
        activity, output or new_scratch_path(spark, "rfm"), ["customer_id"], every
    )
    return stored_activity.select(
        "customer_id", "last_date", recency(), "frequency", "monetary"
    )


def stream_daily_category_spend(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert spend by purchase date and category, updating past dates as late transactions arrive."""
    keys = ["tx_date", "category"]
    daily_spend = (
        deduplicate_purchase_stream(
            TRANSACTIONS.read_stream(spark, data_dir),
            ["amount", "tx_date"],
            ["category"],
        )
        .groupBy(*keys)
        .agg(count("*").alias("n_transactions"), F.sum("amount").alias("total_amount"))
        .withColumn("mean_amount", col("total_amount") / col("n_transactions"))
    )
    return upsert_stream(
        daily_spend, output or new_scratch_path(spark, "daily-spend"), keys, every
    )
