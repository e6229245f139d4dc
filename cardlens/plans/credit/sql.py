"""DuckDB reference SQL for the deterministic credit queries."""

from cardlens.plans.credit.profile import EDUCATION_LABELS, LIMIT_LABELS
from cardlens.plans.sql import (
    all_finite,
    double_list,
    rate_aggregates,
    tree_traversal_ctes,
)

_STATUSES, _BILLS, _PAYMENTS = (
    [f"{prefix}{month}" for month in range(1, 7)]
    for prefix in ("pay_", "bill_amt", "pay_amt")
)
_SUMMARIES = "avg_delay, max_delay, n_delayed, avg_bill, avg_payment, pay_ratio, util_rate, payment_trend"
_FEATURES = [
    "limit_bal",
    "sex",
    "education",
    "marriage",
    "age",
    *_STATUSES,
    *_BILLS,
    *_PAYMENTS,
]
_FEATURES += _SUMMARIES.split(", ")
_DEFAULT_RATES = rate_aggregates(
    "defaulted", "n_applicants", "n_defaults", "default_rate"
)

_DERIVED = f"""
derived AS (
    SELECT *,
        list_sum(delays) / 6 AS avg_delay,
        list_max(delays) AS max_delay,
        len([delay FOR delay IN delays IF delay > 0])::INT AS n_delayed,
        ({" + ".join(_BILLS)}) / 6 AS avg_bill,
        ({" + ".join(_PAYMENTS)}) / 6 AS avg_payment,
        avg_payment / nullif(avg_bill + 1, 0) AS pay_ratio,
        avg_bill / nullif(limit_bal + 1, 0) AS util_rate,
        pay_amt1 - pay_amt6 AS payment_trend
    FROM (
        SELECT *, CASE WHEN {all_finite(_STATUSES)}
                       THEN [greatest(status, 0) FOR status IN [{", ".join(_STATUSES)}]] END AS delays
        FROM credit_applicants
    )
)"""

_WOE_CTES = f"""{_DERIVED},
cells AS (
    SELECT * FROM (SELECT defaulted, unnest({_FEATURES}) AS feature, unnest({double_list(_FEATURES)}) AS x FROM derived)
    WHERE defaulted IN (0, 1) AND x IS NOT NULL
),
edges AS (
    SELECT DISTINCT feature,
        xs[tenths // 10 + 1] + (xs[(tenths + 9) // 10 + 1] - xs[tenths // 10 + 1]) * ((tenths % 10) / 10) AS edge
    FROM (SELECT feature, xs, unnest(range(11)) * (len(xs) - 1) AS tenths
          FROM (SELECT feature, list(x ORDER BY x) AS xs FROM cells GROUP BY feature))
),
bins AS (
    SELECT feature, edge AS lower_edge, coalesce(lead(edge) OVER rising, edge) AS upper_edge,
        row_number() OVER rising = 1 AS is_first
    FROM edges WINDOW rising AS (PARTITION BY feature ORDER BY edge) QUALIFY is_first OR upper_edge > lower_edge
),
shares AS (
    SELECT bins.feature, lower_edge, upper_edge,
        sum(defaulted)::BIGINT AS n_events, sum(1 - defaulted)::BIGINT AS n_non_events,
        n_events / nullif(sum(n_events) OVER (PARTITION BY bins.feature), 0) AS pct_events,
        n_non_events / nullif(sum(n_non_events) OVER (PARTITION BY bins.feature), 0) AS pct_non_events
    FROM cells JOIN bins ON cells.feature = bins.feature AND (is_first OR x > lower_edge) AND x <= upper_edge
    GROUP BY bins.feature, lower_edge, upper_edge
),
evidence AS (
    SELECT *,
        CASE WHEN pct_non_events > 0 THEN ln(pct_non_events / (pct_events + 1e-8))
             WHEN pct_non_events = 0 AND pct_events IS NOT NULL THEN '-inf'::DOUBLE END AS woe,
        (pct_non_events - pct_events) * woe AS iv
    FROM shares
)"""

DEFAULT_RATE_BY_EDUCATION = f"""
SELECT education, (MAP {EDUCATION_LABELS})[education] AS education_label, {_DEFAULT_RATES}
FROM credit_applicants WHERE defaulted IN (0, 1) GROUP BY education
"""

DEFAULT_RATE_BY_LIMIT_BAND = f"""
SELECT band_no, {list(LIMIT_LABELS)}[band_no] AS band_label, {_DEFAULT_RATES}
FROM (
    SELECT *, CASE WHEN limit_bal <= 100000 THEN 1 WHEN limit_bal <= 300000 THEN 2
                   WHEN limit_bal <= 500000 THEN 3 ELSE 4 END AS band_no
    FROM credit_applicants WHERE limit_bal BETWEEN 1 AND 800000
)
WHERE defaulted IN (0, 1) GROUP BY band_no
"""

CREDIT_FEATURES = f"""
WITH {_DERIVED}
SELECT applicant_id, {_SUMMARIES}, CASE WHEN {all_finite(_FEATURES)} THEN {double_list(_FEATURES)} END AS features
FROM derived
"""

CREDIT_LIMIT_WOE = f"""
WITH {_WOE_CTES}
SELECT row_number() OVER (ORDER BY upper_edge)::INT AS bin_no, * EXCLUDE (feature)
FROM evidence WHERE feature = 'limit_bal'
"""

CREDIT_INFORMATION_VALUES = f"""
WITH {_WOE_CTES}
SELECT feature, coalesce(sum(n_events + n_non_events), 0)::BIGINT AS n_rows, count(n_events)::INT AS n_bins,
    sum(iv) AS iv
FROM (SELECT unnest({_FEATURES}) AS feature) LEFT JOIN evidence USING (feature) GROUP BY feature
"""

CREDIT_WOE_ENCODING = f"""
WITH {_WOE_CTES},
limits AS (SELECT * FROM bins LEFT JOIN evidence USING (feature, lower_edge, upper_edge) WHERE feature = 'limit_bal')
SELECT applicant_id, lower_edge, upper_edge, woe
FROM credit_applicants
LEFT JOIN limits ON limit_bal BETWEEN lower_edge AND upper_edge AND (is_first OR limit_bal > lower_edge)
"""

CREDIT_ORDERED_FOLDS = """
SELECT applicant_id, defaulted, row_number() OVER (PARTITION BY defaulted ORDER BY applicant_id) AS class_rank,
    ((class_rank - 1) * 5 // count(*) OVER (PARTITION BY defaulted) + 1)::INT AS fold_no
FROM credit_applicants WHERE defaulted IN (0, 1)
"""

CREDIT_BATCH_SCORING = f"""
WITH RECURSIVE {_DERIVED}, {tree_traversal_ctes("credit_forest", "derived", "applicant_id", _FEATURES)}
SELECT applicant_id, avg(leaf_value) AS default_prob, 850 - 550 * default_prob AS credit_score
FROM leaves GROUP BY applicant_id
"""
