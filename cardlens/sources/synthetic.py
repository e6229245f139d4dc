"""Synthetic input tables of any size with a known signal, for demos, load tests and model validation.

Every column is an expression over ``spark.range``, sampled from a hash of the row's key, so the output is
deterministic on any cluster. The schemas are defined in :mod:`cardlens.sources.tables`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bround,
    col,
    date_sub,
    explode,
    expr,
    format_string,
    greatest,
    lit,
    sequence,
    substr,
    when,
)

from cardlens.functions.binning import count_edges_below, map_codes
from cardlens.functions.draws import DEFAULT_SEED, SeededRandom
from cardlens.functions.numeric import clip, total
from cardlens.sources import tables


@dataclass(frozen=True)
class Tier:
    """A customer tier: its share of all customers, mean purchase amount in KRW, and mean purchases per year."""

    share: float
    mean_amount: int
    mean_purchases: int


# VIP, active, regular and dormant customers.
TIERS = {
    "VIP": Tier(0.10, 1_500_000, 25),
    "활성": Tier(0.30, 500_000, 15),
    "일반": Tier(0.40, 200_000, 8),
    "휴면": Tier(0.20, 50_000, 2),
}

# Mean shift of each component for fraudulent payments relative to legitimate ones, in standard deviations.
FRAUD_SHIFTS = {"v1": -3.5, "v2": 3.0, "v3": -2.5, "v4": 2.8}

# Sampling probabilities for the categorical columns.
CARD_TYPES = {"일반": 0.50, "골드": 0.35, "플래티넘": 0.15}
PURCHASE_CATEGORIES = {
    "식비": 0.30,
    "쇼핑": 0.25,
    "교통": 0.15,
    "의료": 0.08,
    "문화": 0.10,
    "여행": 0.05,
    "기타": 0.07,
}
MERCHANT_CITIES = {"서울": 0.5, "부산": 0.2, "대구": 0.1, "인천": 0.1, "광주": 0.1}
EDUCATION_CODES = {1: 0.15, 2: 0.45, 3: 0.30, 4: 0.10}
MARRIAGE_CODES = {0: 0.15, 1: 0.55, 2: 0.30}
PAYMENT_STATUSES = {-2: 0.15, -1: 0.40, 0: 0.25, 1: 0.10, 2: 0.07, 3: 0.03}

# Ground-truth linear risk models: the change in event probability per unit of each SQL term.
CHURN_RISK_COEFFICIENTS = {
    "1": 0.05,
    "tenure < 12": 0.15,
    "num_products": -0.02,
    "cs_contacts": 0.03,
    "online_banking": -0.01,
    "auto_pay": -0.02,
    "utilization_rate > 0.8": 0.10,
    "least(monthly_spend / 100000, 5)": -0.005,
}
DEFAULT_RISK_COEFFICIENTS = {
    "1": 0.10,
    "mean_delay / 3": 0.25,
    "age - 21": -0.001,
    "education - 1": -0.02,
    "limit_bal / 100000": -0.005,
}


def generate_authorizations(
    spark: SparkSession,
    n_rows: int = 50_000,
    fraud_rate: float = 0.0017,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate two days of authorizations, of which exactly ``int(n_rows * fraud_rate)`` are fraudulent."""
    rng = SeededRandom("auth_id", seed=seed)
    is_fraud = col("auth_id") < int(n_rows * fraud_rate)
    components = {
        name: rng.normal(
            name, when(is_fraud, FRAUD_SHIFTS.get(name, 0.0)).otherwise(0.0)
        )
        for name in tables.COMPONENT_COLUMNS
    }
    other_columns = {
        "amount": bround(
            rng.exponential("amount", when(is_fraud, 200).otherwise(80)), 2
        ),
        "time_s": rng.uniform("time", 0, 2 * 86_400),
        "is_fraud": is_fraud,
    }
    return _cast_to_table_schema(
        spark.range(n_rows).toDF("auth_id").withColumns(components | other_columns),
        tables.AUTHORIZATIONS,
    )


def members(
    spark: SparkSession, n_rows: int = 7_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate cardholders, with churn most likely for short tenures and frequent customer service contacts."""
    rng = SeededRandom("id", seed=seed)
    profiles = spark.range(n_rows).withColumns(
        {
            "customer_id": _customer_id(),
            "age": rng.integer("age", 22, 70),
            "gender": rng.choice("gender", {"M": 0.5, "F": 0.5}),
            "tenure": rng.integer("tenure", 1, 72),
            "card_type": rng.choice("card", CARD_TYPES),
            "credit_limit": rng.integer("limit", 1_000_000, 30_000_000),
            "monthly_spend": bround(
                greatest(rng.normal("spend", 350_000, 200_000), lit(0))
            ),
            "utilization_rate": bround(rng.beta("utilization", 2, 5), 4),
            "num_products": rng.integer("products", 1, 5),
            "cs_contacts": rng.poisson("contacts", 1.5),
            "online_banking": rng.bernoulli("online", 0.7),
            "auto_pay": rng.bernoulli("auto_pay", 0.6),
        }
    )
    churned = rng.bernoulli(
        "churned", clip(_linear_risk_score(CHURN_RISK_COEFFICIENTS), 0.01, 0.95)
    )
    return _cast_to_table_schema(
        profiles.withColumn("churned", churned), tables.MEMBERS
    )


def generate_tiered_customers(spark: SparkSession, n_rows: int = 2_000) -> DataFrame:
    """Generate sequential customer IDs with a ground-truth ``tier``; the last tier gets the rounding remainder."""
    tier_boundaries = list(
        accumulate(int(n_rows * tier.share) for tier in TIERS.values())
    )[:-1]
    tier = lit(list(TIERS))[count_edges_below(col("id") + 1, tier_boundaries)]
    return spark.range(n_rows).select(
        _customer_id().alias("customer_id"), tier.alias("tier")
    )


def generate_transactions(
    customers: DataFrame, year_end: date = date(2024, 12, 31), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a year of purchases, at least one per customer from :func:`generate_tiered_customers`."""
    customer_rng = SeededRandom("customer_id", seed=seed)
    purchase_rng = SeededRandom("customer_id", "purchase_no", seed=seed)
    counts_by_tier = {
        name: customer_rng.poisson("purchases", tier.mean_purchases)
        for name, tier in TIERS.items()
    }
    n_purchases = greatest(
        *[when(col("tier") == name, count) for name, count in counts_by_tier.items()],
        lit(1),
    )
    mean_amount = map_codes(
        "tier", {name: tier.mean_amount for name, tier in TIERS.items()}
    )
    tx_date = date_sub(lit(year_end), purchase_rng.integer("day", 1, 365).cast("int"))
    purchases = customers.withColumn(
        "purchase_no", explode(sequence(lit(1), n_purchases))
    ).withColumns(
        {
            "tx_id": substr("customer_id", lit(2)).cast("bigint") * 1000
            + col("purchase_no"),
            "amount": bround(
                greatest(
                    purchase_rng.normal("amount", mean_amount, mean_amount / 2),
                    lit(1000),
                ),
                -2,
            ),
            "category": purchase_rng.choice("category", PURCHASE_CATEGORIES),
            "tx_date": tx_date,
            "merchant_city": purchase_rng.choice("city", MERCHANT_CITIES),
            "posted_at": tx_date,
        }
    )
    return _cast_to_table_schema(purchases, tables.TRANSACTIONS)


def generate_applicants(
    spark: SparkSession, n_rows: int = 30_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate credit applicants with six months of history, where late payments increase default risk."""
    rng = SeededRandom("applicant_id", seed=seed)
    credit_limit = col("limit_bal")
    attributes = {
        "limit_bal": 10_000 * rng.integer("limit", 1, 81),
        "sex": rng.integer("sex", 1, 3),
        "education": rng.choice("education", EDUCATION_CODES),
        "marriage": rng.choice("marriage", MARRIAGE_CODES),
        "age": rng.integer("age", 21, 75),
        **{name: rng.choice(name, PAYMENT_STATUSES) for name in tables.STATUS_COLUMNS},
    }
    bills = {
        name: greatest(rng.normal(name, 0.4, 0.3) * credit_limit, lit(0))
        for name in tables.BILL_COLUMNS
    }
    payments = {
        name: col(bill) * rng.uniform(name, 0.05, 1.2)
        for name, bill in zip(tables.PAYMENT_COLUMNS, bills)
    }
    mean_delay = total(greatest(name, lit(0)) for name in tables.STATUS_COLUMNS) / len(
        tables.MONTHS
    )
    applicants = (
        spark.range(n_rows)
        .toDF("applicant_id")
        .withColumns(attributes)
        .withColumns({**bills, "mean_delay": mean_delay})
        .withColumns(
            {
                **payments,
                "defaulted": rng.bernoulli(
                    "defaulted",
                    clip(_linear_risk_score(DEFAULT_RISK_COEFFICIENTS), 0.01, 0.90),
                ),
            }
        )
        .withColumns({name: bround(name) for name in (*bills, *payments)})
    )
    return _cast_to_table_schema(applicants, tables.APPLICANTS)


def write_data_folder(
    spark: SparkSession, data_dir: str, scale: float = 1.0, seed: int = DEFAULT_SEED
) -> None:
    """Write the four input tables for the end-to-end jobs. Fails if any of them already exists."""
    datasets = [
        (
            tables.AUTHORIZATIONS,
            generate_authorizations(spark, round(50_000 * scale), seed=seed),
        ),
        (tables.MEMBERS, members(spark, round(7_000 * scale), seed)),
        (
            tables.TRANSACTIONS,
            generate_transactions(
                generate_tiered_customers(spark, round(2_000 * scale)), seed=seed
            ),
        ),
        (tables.APPLICANTS, generate_applicants(spark, round(30_000 * scale), seed)),
    ]
    for table, df in datasets:
        df.write.parquet(table.path(data_dir))


def _customer_id() -> Column:
    return format_string("C%010d", col("id") + 1)


def _linear_risk_score(coefficients: dict[str, float]) -> Column:
    return total(
        expr(term).cast("double") * coefficient
        for term, coefficient in coefficients.items()
    )


def _cast_to_table_schema(df: DataFrame, table: tables.Table) -> DataFrame:
    return df.select(*[col(name).cast(dtype) for name, dtype in table.columns.items()])
