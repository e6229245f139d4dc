"""DuckDB reference SQL for the deterministic customer queries."""

from cardlens.operators.rfm import CATEGORIES
from cardlens.operators.segments import SEGMENT_NAMES
from cardlens.plans.sql import summary_aggregates

PURCHASES = """
purchases AS (SELECT DISTINCT ON (tx_id) * FROM card_transactions),
counted AS (SELECT * FROM purchases WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND tx_date IS NOT NULL)"""

RFM_VALUES = "(DATE '2025-01-01' - max(tx_date))::INT AS recency, count(*) AS frequency, sum(amount) AS monetary"

CUSTOMERS = f"""{PURCHASES},
customers AS (SELECT customer_id, {RFM_VALUES} FROM counted GROUP BY customer_id)"""

RFM_SCORED = """
ranked AS (
    SELECT *, count(*) OVER () - 1 AS last_position,
        row_number() OVER (ORDER BY frequency, customer_id) - 1 AS by_frequency,
        row_number() OVER (ORDER BY monetary, customer_id) - 1 AS by_monetary
    FROM customers
),
recency_edges AS (
    SELECT days[fifths // 5 + 1] + (days[(fifths + 4) // 5 + 1] - days[fifths // 5 + 1]) * (fifths % 5) / 5 AS edge
    FROM (SELECT days, unnest([1, 2, 3, 4]) * (len(days) - 1) AS fifths
          FROM (SELECT list(recency ORDER BY recency) AS days FROM customers))
),
graded AS (
    SELECT customer_id, recency, frequency, monetary,
        (5 - edges_passed)::INT AS r_score,
        greatest(1, ceil(5 * by_frequency / greatest(last_position, 1)))::INT AS f_score,
        greatest(1, ceil(5 * by_monetary / greatest(last_position, 1)))::INT AS m_score,
        r_score + f_score + m_score AS rfm_score
    FROM (SELECT *, (SELECT count(*) FROM recency_edges WHERE edge < recency) AS edges_passed FROM ranked)
)"""

_SPEND = {
    **{
        name: f"coalesce(sum(amount) FILTER (category = '{label}'), 0)"
        for name, label in CATEGORIES.items()
    },
    "unlisted": f"coalesce(sum(amount) FILTER (category IS NULL OR category NOT IN {tuple(CATEGORIES.values())}), 0)",
}
_SHARES = ", ".join(
    f"{spend} / nullif(sum(amount), 0) AS pct_{name}" for name, spend in _SPEND.items()
)

_SEGMENTED = f"""{PURCHASES},
customers AS (
    SELECT customer_id, {RFM_VALUES} FROM counted SEMI JOIN card_members USING (customer_id) GROUP BY customer_id
), {RFM_SCORED},
deviations AS (
    SELECT *,
        coalesce(nullif(stddev_pop(recency) OVER (), 0), 1) AS r_sd,
        coalesce(nullif(stddev_pop(frequency) OVER (), 0), 1) AS f_sd,
        coalesce(nullif(stddev_pop(monetary) OVER (), 0), 1) AS m_sd
    FROM graded
),
measured AS (
    SELECT *, [recency / r_sd, frequency / f_sd, monetary / m_sd] AS point,
        [sqrt(((recency - c[1]) / r_sd) ** 2 + ((frequency - c[2]) / f_sd) ** 2 + ((monetary - c[3]) / m_sd) ** 2)
         FOR c IN [[15, 25, 37500000], [25, 15, 7500000], [45, 8, 1600000], [180, 2, 100000]]] AS distances
    FROM deviations
),
segmented AS (
    SELECT *, list_min(distances) AS distance, list_position(distances, list_min(distances))::INT AS segment_no
    FROM measured
),
profiles AS (
    SELECT segment_no,
        {list(SEGMENT_NAMES)}[row_number() OVER (ORDER BY round(avg(rfm_score), 2) DESC, segment_no)] AS segment_name,
        count(*) AS n_customers, avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
        avg(monetary) AS mean_monetary, avg(rfm_score) AS mean_rfm_score,
        count(*) * (var_pop(point[1]) + var_pop(point[2]) + var_pop(point[3])) AS inertia
    FROM segmented GROUP BY segment_no
)"""

TRANSACTION_OVERVIEW = """
SELECT count(*) AS n_deliveries, count(DISTINCT tx_id) AS n_transactions, count(DISTINCT customer_id) AS n_customers,
    min(tx_date) AS first_date, max(tx_date) AS last_date
FROM card_transactions
"""

CATEGORY_SPEND = f"""
WITH {PURCHASES}
SELECT category, count(*) AS n_transactions, sum(amount) AS total_amount,
    round_even(sum(amount) / count(*), 0) AS mean_amount
FROM purchases WHERE amount IS NOT NULL GROUP BY category
"""

CUSTOMER_CATEGORY_SPEND = f"""
WITH {PURCHASES}
SELECT customer_id, {", ".join(f"{spend} AS spend_{name}" for name, spend in _SPEND.items())}
FROM counted GROUP BY customer_id
"""

RFM_CATEGORY_SHARES = f"""
WITH {PURCHASES}
SELECT customer_id, {RFM_VALUES}, {_SHARES} FROM counted GROUP BY customer_id
"""

RFM_SCORES = f"WITH {CUSTOMERS}, {RFM_SCORED} SELECT * FROM graded"

RFM_SUMMARY_STATS = f"WITH {CUSTOMERS}\n" + "\nUNION ALL\n".join(
    f"SELECT '{metric}' AS metric, count(*) AS n_customers, {summary_aggregates(f'{metric}::DOUBLE')} FROM customers"
    for metric in ("recency", "frequency", "monetary")
)

CUSTOMER_SPEND_RANKING = f"""
WITH {CUSTOMERS}
SELECT customer_id, monetary, row_number() OVER by_spend AS spend_rank,
    monetary / nullif(sum(monetary) OVER (), 0) AS spend_share,
    sum(monetary) OVER by_spend / nullif(sum(monetary) OVER (), 0) AS running_share
FROM customers WINDOW by_spend AS (ORDER BY monetary DESC, customer_id)
"""

RFM_INCREMENTAL_MERGE = f"""
WITH {PURCHASES}
SELECT customer_id, max(tx_date) AS last_date, {RFM_VALUES},
    count(DISTINCT date_trunc('month', posted_at))::INT AS n_batches,
    max(date_trunc('month', posted_at))::DATE AS last_batch
FROM counted GROUP BY customer_id
"""

SEGMENT_ASSIGNMENT = f"""
WITH {_SEGMENTED}
SELECT customer_id, segment_no, distance, rfm_score, segment_name FROM segmented JOIN profiles USING (segment_no)
"""

SEGMENT_CATEGORY_MIX = f"""
WITH {_SEGMENTED}
SELECT segment_no, sum(amount) AS monetary, {_SHARES}
FROM counted JOIN segmented USING (customer_id) GROUP BY segment_no
"""

SEGMENT_PROFILE = f"WITH {_SEGMENTED} SELECT * FROM profiles"
