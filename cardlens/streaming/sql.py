"""DuckDB reference queries for each streaming job's expected output after all input is processed."""

from cardlens.plans.customers.sql import PURCHASES, RFM_VALUES
from cardlens.plans.evaluation.sql import CONFUSION_CELLS, USABLE
from cardlens.plans.fraud.sql import FEATURES, SCORABLE
from cardlens.plans.sql import tree_traversal_ctes

STREAM_FRAUD_SCORING = f"""
WITH RECURSIVE {SCORABLE}, {tree_traversal_ctes("fraud_boosted", "scorable", "auth_id", FEATURES)}
SELECT auth_id, 1 / (1 + exp(-sum(leaf_value))) AS score, score >= 0.5 AS flagged FROM leaves GROUP BY auth_id
"""

STREAM_RFM_UPSERT = f"""
WITH {PURCHASES}
SELECT customer_id, max(tx_date) AS last_date, {RFM_VALUES} FROM counted GROUP BY customer_id
"""

STREAM_DAILY_CATEGORY_SPEND = f"""
WITH {PURCHASES}
SELECT tx_date, category, count(*) AS n_transactions, sum(amount) AS total_amount, avg(amount) AS mean_amount
FROM purchases WHERE amount IS NOT NULL AND tx_date IS NOT NULL GROUP BY tx_date, category
"""

STREAM_MODEL_MONITOR = f"""
SELECT task, model_name, scored_at::DATE AS score_date, count(*) AS n_rows,
    count(*) - count(*) FILTER ({USABLE}) AS n_unusable, {CONFUSION_CELLS},
    avg((score - outcome) ** 2) FILTER ({USABLE}) AS brier
FROM score_log GROUP BY task, model_name, score_date
"""
