"""Incrementally update a stored RFM table by merging monthly batches of posted transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, trunc

from cardlens.operators.rfm import get_customer_purchases
from cardlens.runtime import collect_bounded, new_scratch_path
from cardlens.sources.stored import StoredTable

_MERGED_BATCHES_KEY = "merged_batches"


def merged_batches(table: StoredTable) -> list[date]:
    """Return the first day of each month already merged into the table."""
    return [
        date.fromisoformat(day)
        for day in sorted(table.notes().get(_MERGED_BATCHES_KEY, {}))
    ]


def merge_new_batches(
    deliveries: DataFrame, table: StoredTable, before: date | None = None
) -> DataFrame:
    """Merge each unprocessed calendar month of ``posted_at``, oldest first, and return the updated table.

    A month's rows and its batch metadata are committed atomically, so an interruption loses at most the
    month in progress and reruns are idempotent. As a month is merged only once, pass ``before`` to
    exclude that date's month and all later ones while they are still open: late-arriving purchases in a merged
    month raise an error. Duplicate deliveries share their purchase's ``posted_at``, so they never span two months.
    """
    spark = deliveries.sparkSession
    batch_log = table.notes().get(_MERGED_BATCHES_KEY, {})
    batched_df = deliveries.withColumn(
        "last_batch", trunc(to_date("posted_at"), "month")
    )
    delivery_counts = _count_by_month(batched_df)
    _reject_late_arrivals(batched_df, delivery_counts, batch_log)
    pending_df = batched_df.where(~col("last_batch").isin(merged_batches(table)))
    if before is not None:
        pending_df = pending_df.where(col("last_batch") < before.replace(day=1))
    # Customers make few purchases a month, so pre-aggregating by month would hold nearly all rows in memory.
    purchases = get_customer_purchases(pending_df, "last_batch").select(
        "customer_id",
        col("tx_date").alias("last_date"),
        lit(1).cast("long").alias("frequency"),
        col("amount").alias("monetary"),
        lit(0).alias("n_batches"),
        "last_batch",
    )

    # Stage the deliveries in one scan; each merge then reads only its own month's partition.
    staging_path = new_scratch_path(spark, "rfm-batches")
    purchases.write.partitionBy("last_batch").parquet(staging_path)
    staged_df = spark.read.schema(purchases.schema).parquet(staging_path)
    purchase_counts = sorted(
        collect_bounded(staged_df.groupBy("last_batch").sum("frequency"), "months")
    )

    current_df = table.read() if table.exists() else staged_df.limit(0)
    for month, n_purchases in purchase_counts:
        batch_log[month.isoformat()] = {
            "deliveries": delivery_counts[month.isoformat()],
            "purchases": n_purchases,
        }
        combined_df = current_df.unionByName(
            staged_df.where(col("last_batch") == month)
        )
        current_df = table.replace(
            combined_df.groupBy("customer_id").agg(*_merge_aggregates()),
            {_MERGED_BATCHES_KEY: batch_log},
        )
    return current_df


def _count_by_month(df: DataFrame) -> dict[str, int]:
    return dict(
        collect_bounded(df.groupBy(col("last_batch").cast("string")).count(), "months")
    )


def _reject_late_arrivals(
    df: DataFrame, delivery_counts: dict[str, int], batch_log: dict[str, dict[str, int]]
) -> None:
    """Raise if an already merged month has new purchases.

    Extra deliveries may just be duplicates, so purchases are recounted for months whose delivery count changed.
    """
    changed_months = [
        month
        for month, logged in batch_log.items()
        if delivery_counts.get(month, 0) not in (0, logged["deliveries"])
    ]
    if changed_months:
        purchases = get_customer_purchases(
            df.where(col("last_batch").cast("string").isin(changed_months)),
            "last_batch",
        )
        stale_months = sorted(
            month
            for month, count in _count_by_month(purchases).items()
            if count > batch_log[month]["purchases"]
        )
        if stale_months:
            raise ValueError(
                f"the months of {', '.join(stale_months)} have gained purchases since they were merged; "
                "build the table anew, and hold open months back with 'before'"
            )


def _merge_aggregates() -> list[Column]:
    """Return the RFM merge aggregates. Rows with ``n_batches`` 0 are new purchases and together count as one batch."""
    return [
        F.max("last_date").alias("last_date"),
        F.sum("frequency").alias("frequency"),
        F.sum("monetary").alias("monetary"),
        (F.sum("n_batches") + (F.min("n_batches") == 0).cast("int"))
        .cast("int")
        .alias("n_batches"),
        F.max("last_batch").alias("last_batch"),
    ]
