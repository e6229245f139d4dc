"""Customer recency, frequency and monetary value (RFM), computed from raw purchase records.

Purchases are repartitioned by ``tx_id`` into partitions of bounded size and deduplicated. Every later aggregation
uses a map-side combine, so an account that holds a large share of the table does not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    datediff,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from cardlens.functions.binning import count_edges_below
from cardlens.functions.numeric import all_not_null
from cardlens.operators.ordering import order_rows
from cardlens.operators.quantiles import RankCuts
from cardlens.runtime import get_parallelism

AS_OF = date(2025, 1, 1)
RFM_COLUMNS = ("recency", "frequency", "monetary")
NUM_RFM_BINS = 5
DELIVERIES_PER_TASK = 250_000

# Columns that must be non-null for a purchase to be included in customer metrics.
CUSTOMER_PURCHASE_COLUMNS = ("customer_id", "amount", "tx_date")

# Purchase category values, keyed by the suffix used in output column names.
CATEGORIES = {
    "food": "식비",
    "shopping": "쇼핑",
    "transport": "교통",
    "medical": "의료",
    "culture": "문화",
    "travel": "여행",
    "misc": "기타",
}


def deduplicate_purchases(
    raw_purchases: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate purchases, dropping those with a null in any ``required`` column.

    Records with the same ``tx_id`` are exact duplicates, so ``distinct``, which needs no sort, is enough.
    Duplicates are rare, so a task holds nearly all its input rows. Repartitioning first bounds that number.
    """
    n_partitions = max(
        get_parallelism(raw_purchases),
        math.ceil(raw_purchases.count() / DELIVERIES_PER_TASK),
    )
    valid_purchases = raw_purchases.select("tx_id", *required, *optional).where(
        all_not_null(*required)
    )
    return valid_purchases.repartition(n_partitions, "tx_id").distinct()


def get_customer_purchases(raw_purchases: DataFrame, *optional: str) -> DataFrame:
    """Return deduplicated purchases that are valid for customer metrics, including any ``optional`` columns."""
    return deduplicate_purchases(raw_purchases, CUSTOMER_PURCHASE_COLUMNS, optional)


def activity_aggregates() -> list[Column]:
    """Return aggregates for a customer's ``last_date``, ``frequency`` and ``monetary`` (net of refunds)."""
    return [
        F.max("tx_date").alias("last_date"),
        count("*").alias("frequency"),
        F.sum("amount").alias("monetary"),
    ]


def recency(as_of: date = AS_OF) -> Column:
    """Return the days from ``last_date`` to ``as_of``, negative if the last purchase is after ``as_of``."""
    return datediff(lit(as_of), "last_date").alias("recency")


def compute_customer_rfm(raw_purchases: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute ``recency``, ``frequency`` and ``monetary``, returning one row per customer."""
    activity = (
        get_customer_purchases(raw_purchases)
        .groupBy("customer_id")
        .agg(*activity_aggregates())
    )
    return activity.select("customer_id", recency(as_of), "frequency", "monetary")


def compute_customer_rfm_by_category(
    raw_purchases: DataFrame,
    categories: Mapping[str, str] = CATEGORIES,
    as_of: date = AS_OF,
) -> DataFrame:
    """Extend :func:`compute_customer_rfm` with a ``spend_`` column per category and ``spend_unlisted`` for the rest.

    Category totals are conditional sums in the same aggregation, so no pivot or join is needed.
    """
    category = col("category")
    conditions = {name: category == value for name, value in categories.items()}
    conditions["unlisted"] = category.isNull() | ~category.isin(
        list(categories.values())
    )
    spend = {
        f"spend_{name}": when(cond, col("amount")).otherwise(0.0)
        for name, cond in conditions.items()
    }
    return (
        get_customer_purchases(raw_purchases, "category")
        .groupBy("customer_id")
        .agg(
            *activity_aggregates(),
            *[F.sum(amount).alias(name) for name, amount in spend.items()],
        )
        .select("customer_id", recency(as_of), "frequency", "monetary", *spend)
    )


def convert_spend_to_shares(customers: DataFrame) -> DataFrame:
    """Replace each ``spend_`` column with its ``pct_`` share of ``monetary``, or null if ``monetary`` is 0."""
    spend_cols = [name for name in customers.columns if name.startswith("spend_")]
    shares = {
        f"pct_{name.removeprefix('spend_')}": try_divide(name, "monetary") + 0.0
        for name in spend_cols
    }
    return customers.withColumns(shares).drop(*spend_cols)


def aggregate_spend_by_category(raw_purchases: DataFrame) -> DataFrame:
    """Compute the count, total amount and mean amount of deduplicated purchases per category."""
    return with_mean_amount(
        deduplicate_purchases(raw_purchases, ["amount"], ["category"])
        .groupBy("category")
        .agg(count("*").alias("n_transactions"), F.sum("amount").alias("total_amount"))
    )


def with_mean_amount(totals: DataFrame) -> DataFrame:
    """Add ``mean_amount``, the average amount per transaction, rounded half to even."""
    return totals.withColumn(
        "mean_amount", bround(col("total_amount") / col("n_transactions"))
    )


def with_rfm_scores(customers: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 (best) on each RFM metric, and add the sum as ``rfm_score``.

    Recency is scored by quintile, so equal values get equal scores. Frequency and monetary value are
    scored by rank, with ties broken by ``customer_id``, so their bins are equally sized.
    """
    cuts = RankCuts.fit(customers, RFM_COLUMNS, "customer_id", NUM_RFM_BINS)
    return _with_scores_from_bins(
        customers,
        cuts.by_value("recency"),
        cuts.by_rank("frequency"),
        cuts.by_rank("monetary"),
    )


def with_approx_rfm_scores(customers: DataFrame, rank_error: float = 1e-3) -> DataFrame:
    """Add RFM scores from approximate quintiles computed in one pass. Equal values always get equal scores."""
    levels = [i / NUM_RFM_BINS for i in range(1, NUM_RFM_BINS)]
    quintile_aggs = [
        percentile_approx(name, levels, round(1 / rank_error)).alias(name)
        for name in RFM_COLUMNS
    ]
    edges = customers.agg(*quintile_aggs).first()
    return _with_scores_from_bins(
        customers,
        *[1 + count_edges_below(name, edges[name] or []) for name in RFM_COLUMNS],
    )


def rank_customers_by_spend(customers: DataFrame) -> DataFrame:
    """Rank customers by descending spend, with their individual and cumulative shares of total spend."""
    ranked = (
        order_rows(
            customers.select("customer_id", "monetary"),
            ["monetary", "customer_id"],
            descending=["monetary"],
        )
        .with_running_totals(spend_rank=lit(1), spent=col("monetary"))
        .rows
    )
    return ranked.select(
        "customer_id",
        "monetary",
        "spend_rank",
        try_divide("monetary", "spent_total").alias("spend_share"),
        try_divide("spent", "spent_total").alias("running_share"),
    )


def _with_scores_from_bins(
    customers: DataFrame,
    recency_bin: Column,
    frequency_bin: Column,
    monetary_bin: Column,
) -> DataFrame:
    scored = customers.withColumns(
        {
            "r_score": NUM_RFM_BINS + 1 - recency_bin,
            "f_score": frequency_bin,
            "m_score": monetary_bin,
        }
    )
    return scored.withColumn(
        "rfm_score", col("r_score") + col("f_score") + col("m_score")
    )
