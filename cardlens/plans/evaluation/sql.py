"""DuckDB reference SQL for the deterministic evaluation queries."""

from cardlens.plans.sql import summary_aggregates

USABLE = "outcome IN (0, 1) AND score BETWEEN 0 AND 1"

CONFUSION_CELLS = f"""
    count(*) FILTER ({USABLE} AND score >= 0.5 AND outcome = 1) AS tp,
    count(*) FILTER ({USABLE} AND score >= 0.5 AND outcome = 0) AS fp,
    count(*) FILTER ({USABLE} AND score < 0.5 AND outcome = 1) AS fn,
    count(*) FILTER ({USABLE} AND score < 0.5 AND outcome = 0) AS tn"""

_COUNTS = f"""
usable AS (SELECT * FROM score_log WHERE {USABLE}),
counts AS (
    SELECT task, model_name, score AS threshold,
        sum(outcome)::BIGINT AS n_positive, sum(1 - outcome)::BIGINT AS n_negative,
        sum(n_positive) OVER falling::BIGINT AS tp, sum(n_negative) OVER falling::BIGINT AS fp,
        sum(n_positive) OVER model::BIGINT AS positives, sum(n_negative) OVER model::BIGINT AS negatives
    FROM usable GROUP BY task, model_name, score
    WINDOW model AS (PARTITION BY task, model_name), falling AS (PARTITION BY task, model_name ORDER BY score DESC)
)"""

_ROC = f"""{_COUNTS},
corners AS (
    SELECT * FROM counts WHERE positives > 0 AND negatives > 0
    WINDOW falling AS (PARTITION BY task, model_name ORDER BY threshold DESC)
    QUALIFY coalesce(tp - lag(tp) OVER falling <> lead(tp) OVER falling - tp
                  OR fp - lag(fp) OVER falling <> lead(fp) OVER falling - fp, true)
),
roc AS (
    SELECT task, model_name, row_number() OVER (PARTITION BY task, model_name ORDER BY threshold DESC) AS point_no,
        threshold, fp / negatives AS fpr, tp / positives AS tpr
    FROM corners
    UNION ALL
    SELECT DISTINCT task, model_name, 0, NULL, 0, 0 FROM corners
)"""

_CREDIT_SCORES = """
credit AS (
    SELECT model_name, 850 - 550 * score AS points FROM score_log WHERE task = 'credit' AND score BETWEEN 0 AND 1
)"""

CLASS_BALANCE = "\nUNION ALL".join(
    f"""
SELECT '{task}' AS task, count(*) AS n_rows,
    count(*) FILTER ({label_col} = 1) AS n_positive, count(*) FILTER ({label_col} = 0) AS n_negative,
    n_rows - n_positive - n_negative AS n_unlabelled, n_positive / nullif(n_positive + n_negative, 0) AS positive_rate
FROM {table}"""
    for task, table, label_col in [
        ("fraud", "card_authorizations", "is_fraud"),
        ("churn", "card_members", "churned"),
        ("credit", "credit_applicants", "defaulted"),
    ]
)

SCORE_THRESHOLD_COUNTS = (
    f"WITH {_COUNTS} SELECT * EXCLUDE (positives, negatives) FROM counts"
)

ROC_POINTS = f"WITH {_ROC} SELECT * FROM roc"

ROC_POINTS_THINNED = f"""
WITH {_ROC},
slots AS (
    SELECT task, model_name, slot_no::INT AS slot_no, slot_no * last_point // 199 AS point_no
    FROM (SELECT *, unnest(range(200)) AS slot_no
          FROM (SELECT task, model_name, max(point_no) AS last_point FROM roc GROUP BY task, model_name))
)
SELECT task, model_name, slot_no, point_no, fpr, tpr FROM slots JOIN roc USING (task, model_name, point_no)
"""

PRECISION_RECALL_POINTS = f"""
WITH {_COUNTS}
SELECT task, model_name, row_number() OVER (PARTITION BY task, model_name ORDER BY threshold) - 1 AS point_no,
    threshold, tp / (tp + fp) AS precision_rate, tp / positives AS recall_rate
FROM counts WHERE positives > 0
UNION ALL
SELECT task, model_name, count(*), NULL, 1, 0 FROM counts WHERE positives > 0 GROUP BY task, model_name
"""

MODEL_LEADERBOARD = f"""
WITH ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY task, model_name ORDER BY score)
            + (count(*) OVER (PARTITION BY task, model_name, score) - 1) / 2 AS mid_rank,
        avg(outcome) OVER (PARTITION BY task, model_name ORDER BY score DESC) AS precision_here,
        least(greatest(score, pow(2, -52)), 1 - pow(2, -52)) AS clipped
    FROM score_log WHERE {USABLE}
),
figures AS (
    SELECT task, model_name, count(*) AS n_rows, sum(outcome)::BIGINT AS n_positive,
        (sum(mid_rank * outcome) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * (n_rows - n_positive), 0) AS auc,
        avg(precision_here) FILTER (outcome = 1) AS ap,
        avg((score - outcome) ** 2) AS brier,
        avg(-ln(if(outcome = 1, clipped, 1 - clipped))) AS log_loss
    FROM ranked GROUP BY task, model_name
)
SELECT *,
    auc IS NOT NULL AND row_number() OVER (PARTITION BY task ORDER BY auc DESC NULLS LAST, model_name) = 1 AS is_best
FROM figures
"""

FOLD_AUC_SUMMARY = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY task, model_name, fold_no ORDER BY score)
        + (count(*) OVER (PARTITION BY task, model_name, fold_no, score) - 1) / 2 AS mid_rank
    FROM score_log WHERE {USABLE} AND fold_no IS NOT NULL
),
folds AS (
    SELECT task, model_name, fold_no, count(*) AS n_rows,
        (sum(mid_rank * outcome) - sum(outcome) * (sum(outcome) + 1) / 2)
            / nullif(sum(outcome) * sum(1 - outcome), 0) AS auc
    FROM ranked GROUP BY task, model_name, fold_no
)
SELECT *, avg(auc) OVER model AS cv_mean, stddev_pop(auc) OVER model AS cv_sd
FROM folds WINDOW model AS (PARTITION BY task, model_name)
"""

CALIBRATION_BINS = f"""
SELECT task, model_name, len([tenth FOR tenth IN range(1, 10) IF tenth / 10 < score])::INT AS bin_no,
    count(*) AS n_rows, avg(score) AS mean_score, avg(outcome) AS positive_rate
FROM score_log WHERE {USABLE} GROUP BY ALL
"""

BEST_F1_THRESHOLD = f"""
WITH {_COUNTS},
rated AS (SELECT *, tp / (tp + fp) AS p, tp / positives AS r FROM counts WHERE positives > 0)
SELECT task, model_name, threshold, 2 * p * r / (p + r + 1e-8) AS f1, p AS precision_rate, r AS recall_rate,
    tp, fp, positives - tp AS fn, negatives - fp AS tn
FROM rated QUALIFY row_number() OVER (PARTITION BY task, model_name ORDER BY f1 DESC, threshold) = 1
"""

HELDOUT_THRESHOLD_CHECK = f"""
WITH usable AS (SELECT * FROM score_log WHERE {USABLE} AND fold_no IS NOT NULL),
folds AS (SELECT DISTINCT task, model_name, fold_no FROM usable),
pooled AS (
    SELECT task, model_name, folds.fold_no, score AS threshold,
        avg(outcome) OVER falling AS p, sum(outcome) OVER falling / nullif(sum(outcome) OVER pool, 0) AS r
    FROM folds JOIN usable USING (task, model_name) WHERE folds.fold_no <> usable.fold_no
    WINDOW pool AS (PARTITION BY task, model_name, folds.fold_no),
        falling AS (PARTITION BY task, model_name, folds.fold_no ORDER BY score DESC)
),
tuned AS (
    SELECT * FROM pooled WHERE r IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY task, model_name, fold_no ORDER BY 2 * p * r / (p + r + 1e-8) DESC, threshold
    ) = 1
)
SELECT task, model_name, fold_no, threshold,
    count(*) FILTER (score >= threshold AND outcome = 1) AS tp,
    count(*) FILTER (score >= threshold AND outcome = 0) AS fp,
    count(*) FILTER (score < threshold AND outcome = 1) AS fn,
    count(*) FILTER (score < threshold AND outcome = 0) AS tn,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM tuned JOIN usable USING (task, model_name, fold_no) GROUP BY task, model_name, fold_no, threshold
"""

CONFUSION_METRICS = f"""
SELECT task, model_name, {CONFUSION_CELLS},
    tp / greatest(tp + fp, 1) AS precision_rate, tp / greatest(tp + fn, 1) AS recall_rate,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM score_log WHERE {USABLE} GROUP BY task, model_name
"""

PER_CLASS_METRICS = f"""
WITH predictions AS (
    SELECT task, model_name, outcome, (score >= 0.5)::INT AS predicted, unnest([0, 1]) AS class
    FROM score_log WHERE {USABLE}
),
classes AS (
    SELECT task, model_name, if(class = 1, 'positive', 'negative') AS row_name,
        count(*) FILTER (outcome = class) AS support,
        coalesce(avg((outcome = class)::INT) FILTER (predicted = class), 0) AS precision_rate,
        coalesce(avg((predicted = class)::INT) FILTER (outcome = class), 0) AS recall_rate,
        coalesce(2 * precision_rate * recall_rate / nullif(precision_rate + recall_rate, 0), 0) AS f1,
        avg((predicted = outcome)::INT) AS accuracy
    FROM predictions GROUP BY task, model_name, class
)
SELECT * FROM classes
UNION ALL
SELECT task, model_name, 'macro', sum(support)::BIGINT, avg(precision_rate), avg(recall_rate), avg(f1), max(accuracy)
FROM classes GROUP BY task, model_name
UNION ALL
SELECT task, model_name, 'weighted', sum(support)::BIGINT, weighted_avg(precision_rate, support),
    weighted_avg(recall_rate, support), weighted_avg(f1, support), max(accuracy)
FROM classes GROUP BY task, model_name
"""

FRAUD_BUSINESS_IMPACT = f"""
WITH priced AS (
    SELECT model_name, score AS threshold, sum(count(*)) OVER falling::BIGINT AS n_alerts,
        sum(sum(at_stake)) OVER falling AS caught, sum(sum(at_stake)) OVER (PARTITION BY model_name) AS all_fraud
    FROM (SELECT *, outcome * coalesce(amount, 0)::DECIMAL(24, 2) AS at_stake FROM score_log)
    WHERE task = 'fraud' AND {USABLE} GROUP BY model_name, score
    WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC)
)
SELECT model_name, threshold, n_alerts, caught::DOUBLE AS caught_amount, (all_fraud - caught)::DOUBLE AS missed_amount,
    (5 * n_alerts)::DOUBLE AS review_cost, (caught - 5 * n_alerts)::DOUBLE AS net_benefit,
    row_number() OVER (PARTITION BY model_name ORDER BY caught - 5 * n_alerts DESC, threshold) = 1 AS is_best
FROM priced
"""

CREDIT_SCORE_SUMMARY = f"""
WITH {_CREDIT_SCORES}
SELECT model_name, count(*) AS n_rows, {summary_aggregates("points")} FROM credit GROUP BY model_name
"""

CREDIT_SCORE_HISTOGRAM = f"""
WITH {_CREDIT_SCORES},
ranges AS (
    SELECT model_name, if(min(points) = max(points), 0.5, 0) AS pad, min(points) - pad AS lo, max(points) + pad AS hi
    FROM credit GROUP BY model_name
),
bins AS (
    SELECT model_name, bin_no::INT AS bin_no, lo + bin_no * ((hi - lo) / 20) AS lower_edge,
        if(bin_no = 19, hi, lo + (bin_no + 1) * ((hi - lo) / 20)) AS upper_edge
    FROM (SELECT *, unnest(range(20)) AS bin_no FROM ranges)
)
SELECT model_name, bin_no, lower_edge, upper_edge,
    count(*) FILTER (points >= lower_edge AND (points < upper_edge OR bin_no = 19)) AS n_rows
FROM bins JOIN credit USING (model_name) GROUP BY model_name, bin_no, lower_edge, upper_edge
"""
