"""DuckDB reference SQL for the deterministic churn queries."""

from cardlens.plans.churn.profile import TENURE_LABELS
from cardlens.plans.customers.sql import CUSTOMERS, RFM_SCORED, PURCHASES
from cardlens.plans.sql import (
    all_finite,
    double_list,
    rate_aggregates,
    tree_traversal_ctes,
)

_ATTRIBUTES = [
    "age",
    "tenure",
    "credit_limit",
    "monthly_spend",
    "utilization_rate",
    "num_products",
    "cs_contacts",
    "online_banking",
    "auto_pay",
]
_RATIOS = ["spend_per_month", "limit_util_amount", "cs_per_year"]
_FEATURES = [*_ATTRIBUTES, "gender_enc", "card_type_enc", *_RATIOS]
_CHURN_RATES = rate_aggregates("churned", "n_members", "n_churned", "churn_rate")

_DERIVED = """
derived AS (
    SELECT *,
        monthly_spend / nullif(tenure::DOUBLE + 1, 0) AS spend_per_month,
        CASE WHEN NOT isnan(utilization_rate) THEN credit_limit * utilization_rate END AS limit_util_amount,
        cs_contacts / nullif(tenure / 12 + 0.1, 0) AS cs_per_year
    FROM card_members
)"""

_SCORED = f"""{_DERIVED}, {tree_traversal_ctes("churn_boosted", "derived", "customer_id", _ATTRIBUTES + _RATIOS)},
scored AS (
    SELECT customer_id, sum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS score FROM leaves GROUP BY customer_id
)"""

CHURN_RATE_BY_CARD_TYPE = f"""
SELECT card_type, {_CHURN_RATES} FROM card_members WHERE churned IN (0, 1) GROUP BY card_type
"""

CHURN_TENURE_COHORTS = f"""
SELECT band_no, {list(TENURE_LABELS)}[band_no] AS band_label, {_CHURN_RATES}
FROM (SELECT *, least(ceil(tenure / 12), 5)::INT AS band_no FROM card_members WHERE tenure BETWEEN 1 AND 72)
WHERE churned IN (0, 1) GROUP BY band_no
"""

CHURN_AUTOPAY_RISK_RATIO = """
SELECT count(*) FILTER (auto_pay = 0) AS n_without, count(*) FILTER (auto_pay = 1) AS n_with,
    avg(churned) FILTER (auto_pay = 0) AS rate_without, avg(churned) FILTER (auto_pay = 1) AS rate_with,
    rate_without / nullif(rate_with, 0) AS risk_ratio
FROM card_members WHERE churned IN (0, 1)
"""

CHURN_SURVIVAL_CURVE = """
SELECT *, product(1 - n_churned / n_at_risk) OVER (ORDER BY tenure) AS survival
FROM (
    SELECT tenure, sum(count(*)) OVER (ORDER BY tenure DESC)::BIGINT AS n_at_risk,
        sum(churned)::BIGINT AS n_churned, sum(1 - churned)::BIGINT AS n_censored
    FROM card_members WHERE churned IN (0, 1) AND tenure >= 0 GROUP BY tenure
)
"""

CHURN_BY_RFM_SCORE = f"""
WITH {CUSTOMERS}, {RFM_SCORED}
SELECT coalesce(graded.rfm_score, 0) AS rfm_score, {_CHURN_RATES}
FROM card_members LEFT JOIN graded USING (customer_id) WHERE churned IN (0, 1) GROUP BY 1
"""

CHURN_FEATURES = f"""
WITH {_DERIVED},
encoded AS (
    SELECT *,
        if(gender IS NULL, NULL, dense_rank() OVER (ORDER BY gender NULLS LAST) - 1)::INT AS gender_enc,
        if(card_type IS NULL, NULL, dense_rank() OVER (ORDER BY card_type NULLS LAST) - 1)::INT AS card_type_enc
    FROM derived
)
SELECT customer_id, gender_enc, card_type_enc, spend_per_month, limit_util_amount, cs_per_year,
    CASE WHEN {all_finite(_FEATURES)} THEN {double_list(_FEATURES)} END AS features
FROM encoded
"""

CHURN_BATCH_SCORING = (
    f"WITH RECURSIVE {_SCORED} SELECT *, score >= 0.5 AS flagged FROM scored"
)

CHURN_BEST_ROUND = f"""
WITH RECURSIVE {_SCORED},
staged AS (
    SELECT tree_no AS round_no, churned, sum(leaf_value) OVER (PARTITION BY customer_id ORDER BY tree_no) AS margin
    FROM leaves JOIN card_members USING (customer_id) WHERE churned IN (0, 1)
),
losses AS (SELECT round_no, avg(ln(1 + exp(margin * (1 - 2 * churned)))) AS log_loss FROM staged GROUP BY round_no),
tracked AS MATERIALIZED (SELECT *, arg_min(round_no, (log_loss, round_no)) OVER (ORDER BY round_no) AS best FROM losses)
SELECT round_no, log_loss, round_no = max(best) OVER () AS is_best
FROM tracked WHERE round_no <= coalesce((SELECT min(round_no) FROM tracked WHERE round_no - best >= 50), round_no)
"""

CHURN_SPEND_AT_RISK = f"""
WITH RECURSIVE {_SCORED}, {PURCHASES},
spending AS (SELECT customer_id, sum(amount) AS spend FROM purchases GROUP BY customer_id)
SELECT card_type, count(*) AS n_members, sum(score) AS expected_churners,
    sum(coalesce(spend, 0)) AS total_spend, sum(score * coalesce(spend, 0)) AS spend_at_risk
FROM card_members JOIN scored USING (customer_id) LEFT JOIN spending USING (customer_id)
WHERE churned IS DISTINCT FROM 1 GROUP BY card_type
"""
