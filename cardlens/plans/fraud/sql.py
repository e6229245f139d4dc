"""DuckDB SQL equivalents of the deterministic fraud queries."""

from cardlens.plans.sql import (
    all_finite,
    double_list,
    rate_aggregates,
    tree_traversal_ctes,
    summary_aggregates,
)

_COMPONENTS = [f"v{number}" for number in range(1, 29)]
FEATURES = [*_COMPONENTS, "amount_log", "hour_of_day"]

_DERIVED = """
derived AS (
    SELECT *,
        CASE WHEN isfinite(amount) AND amount > -1 THEN ln(1 + amount) END AS amount_log,
        CASE WHEN isfinite(time_s) THEN (floor(time_s % 86400 / 3600)::INT + 24) % 24 END AS hour_of_day
    FROM card_authorizations
)"""

SCORABLE = f"""{_DERIVED},
scorable AS (
    SELECT * FROM derived WHERE {all_finite([*_COMPONENTS, "amount", "time_s"])} AND amount >= 0 AND time_s >= 0
)"""

_STANDARDISED = f"""{SCORABLE},
cells AS (SELECT auth_id, is_fraud, unnest({double_list(FEATURES)}) AS x, unnest(range(30)) AS axis FROM scorable),
moments AS (
    SELECT axis, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_pop(x) ELSE 1 END AS sd
    FROM cells WHERE is_fraud IN (0, 1) GROUP BY axis
),
standardised AS (
    SELECT auth_id, is_fraud, CASE WHEN count(mean) > 0 THEN list((x - mean) / sd ORDER BY axis) END AS features
    FROM cells LEFT JOIN moments USING (axis) GROUP BY auth_id, is_fraud
)"""

_VIOLATION_CONDITIONS = {
    **dict.fromkeys(_COMPONENTS, "false"),
    "amount": "x < 0",
    "time_s": "x < 0",
    "is_fraud": "x NOT IN (0, 1)",
}

FRAUD_VALIDATION_COUNTS = "\nUNION ALL".join(
    f"""
SELECT '{column}' AS column_name, count(*) AS n_rows,
    count(*) FILTER (x IS NULL) AS n_null,
    count(*) FILTER (NOT isfinite(x)) AS n_not_finite,
    count(*) FILTER (isfinite(x) AND {violation}) AS n_out_of_range,
    count(*) FILTER (isfinite(x) AND NOT ({violation})) AS n_valid
FROM (SELECT {column}::DOUBLE AS x FROM card_authorizations)"""
    for column, violation in _VIOLATION_CONDITIONS.items()
)

FRAUD_AMOUNT_BY_CLASS = f"""
SELECT is_fraud, count(*) AS n_rows, {summary_aggregates("amount")}
FROM card_authorizations WHERE is_fraud IN (0, 1) AND isfinite(amount) GROUP BY is_fraud
"""

FRAUD_RATE_BY_HOUR = f"""
WITH {_DERIVED}
SELECT hour_of_day, {rate_aggregates("is_fraud", "n_rows", "n_frauds", "fraud_rate")},
    sum(is_fraud) / nullif(sum(sum(is_fraud)) OVER (), 0) AS share_of_frauds
FROM derived WHERE is_fraud IN (0, 1) AND isfinite(time_s) AND time_s >= 0 GROUP BY hour_of_day
"""

FRAUD_FEATURES = f"""
WITH {_DERIVED}
SELECT auth_id, amount_log, hour_of_day, CASE WHEN {all_finite(FEATURES)} THEN {double_list(FEATURES)} END AS features
FROM derived
"""

FRAUD_STANDARDIZED_FEATURES = f"""
WITH {_STANDARDISED}
SELECT auth_id, coalesce(is_fraud IN (0, 1), false) AS is_labelled, features FROM standardised
"""

FRAUD_CLASS_WEIGHTS = """
SELECT auth_id, is_fraud,
    CASE WHEN is_fraud = 1 THEN sum(1 - is_fraud) OVER () / sum(is_fraud) OVER () ELSE 1 END AS positive_weight,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY is_fraud)) AS balanced_weight
FROM card_authorizations WHERE is_fraud IN (0, 1)
"""

NORMAL_ROWS_IN_TIME_ORDER = """
SELECT auth_id, time_s, row_number() OVER (ORDER BY time_s, auth_id) - 1 AS row_no
FROM card_authorizations WHERE is_fraud = 0 AND isfinite(time_s)
"""

FRAUD_NEAREST_NEIGHBOURS = f"""
WITH {_STANDARDISED},
frauds AS (SELECT * FROM standardised WHERE is_fraud = 1),
distances AS (
    SELECT base.auth_id, other.auth_id AS neighbour_id, list_distance(base.features, other.features) AS distance
    FROM frauds base JOIN frauds other ON base.auth_id <> other.auth_id
)
SELECT auth_id, row_number() OVER (PARTITION BY auth_id ORDER BY distance, neighbour_id)::INT AS neighbour_no,
    neighbour_id, distance
FROM distances QUALIFY neighbour_no <= 5
"""

FRAUD_ANOMALY_BATCH_SCORING = f"""
WITH RECURSIVE {SCORABLE}, {tree_traversal_ctes("fraud_isolation", "scorable", "auth_id", FEATURES)}
SELECT auth_id,
    avg(node_depth + CASE WHEN cover <= 2 THEN cover - 1
                          ELSE 2 * (ln(cover - 1) + 0.5772156649) - 2 * (cover - 1) / cover END) AS mean_path,
    pow(2, -mean_path / (2 * (ln(255) + 0.5772156649) - 2 * 255 / 256)) AS anomaly_score
FROM leaves GROUP BY auth_id
"""
