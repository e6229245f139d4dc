"""Tests that synthetic tables have the expected schemas, sizes and injected signals."""

import pytest

from cardlens.sources import synthetic, tables


def test_authorizations(spark):
    pdf = tables.AUTHORIZATIONS.check(
        synthetic.generate_authorizations(spark, 20_000, fraud_rate=0.02)
    ).toPandas()
    class_means = pdf.groupby("is_fraud").mean()
    assert pdf["is_fraud"].sum() == 400
    assert list(class_means.loc[1, "v1":"v5"]) == pytest.approx(
        [*synthetic.FRAUD_SHIFTS.values(), 0], abs=0.2
    )
    assert list(class_means["amount"]) == pytest.approx([80, 200], rel=0.15)


def test_members(spark):
    pdf = tables.MEMBERS.check(synthetic.members(spark)).toPandas()
    assert pdf["customer_id"].nunique() == 7000
    assert (pdf["tenure"].min(), pdf["tenure"].max()) == (1, 71)
    assert pdf["churned"].mean() == pytest.approx(0.05, abs=0.01)
    assert (
        pdf["churned"][pdf["tenure"] < 12].mean()
        > 4 * pdf["churned"][pdf["tenure"] >= 12].mean()
    )


def test_transactions_match_customer_tiers_regardless_of_partitioning(spark):
    customers_df = synthetic.generate_tiered_customers(spark)
    transactions_df = tables.TRANSACTIONS.check(
        synthetic.generate_transactions(customers_df)
    )
    assert sorted(transactions_df.collect()) == sorted(
        synthetic.generate_transactions(customers_df.repartition(3)).collect()
    )
    pdf = transactions_df.join(customers_df, "customer_id").toPandas()
    assert pdf["tx_id"].is_unique
    for tier_name, tier_pdf in pdf.groupby("tier"):
        tier = synthetic.TIERS[tier_name]
        n_customers = tier_pdf["customer_id"].nunique()
        assert n_customers == 2000 * tier.share
        assert len(tier_pdf) / n_customers == pytest.approx(
            tier.mean_purchases, rel=0.15
        )
        assert tier_pdf["amount"].mean() == pytest.approx(tier.mean_amount, rel=0.05)


def test_applicants(spark):
    pdf = tables.APPLICANTS.check(synthetic.generate_applicants(spark)).toPandas()
    assert (pdf["limit_bal"].min(), pdf["limit_bal"].max()) == (10_000, 800_000)
    assert (pdf["pay_amt1"] <= 1.2 * pdf["bill_amt1"] + 1).all()
    assert pdf["defaulted"].mean() == pytest.approx(0.056, abs=0.006)
    assert pdf.groupby("education")["defaulted"].mean().is_monotonic_decreasing
