"""Threshold curves of scored rows, computed for every model or fold in one job.

All curves derive from :func:`threshold_counts`. Scores are never rounded or binned, and a row is predicted
positive when its score is at or above the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from cardlens.functions.numeric import ceil_div, ratio_or_zero
from cardlens.operators.ordering import (
    OrderedRows,
    best_rows,
    order_rows,
    with_best_flag,
)
from cardlens.runtime import collect_bounded, materialize

CURVE_POINTS = 200

# Keeps F1 defined where precision and recall are both 0.
_F1_EPSILON = 1e-8
_MONEY_TYPE = "decimal(27,2)"
_FOLDS_PER_PASS = 10


def class_counts() -> list[Column]:
    """Return aggregate expressions that count rows by label as ``n_positive`` and ``n_negative``."""
    label = col("label")
    return [
        count_if(label == 1).alias("n_positive"),
        count_if(label == 0).alias("n_negative"),
    ]


def threshold_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return class counts per group and distinct score, with the score renamed to ``threshold``.

    ``n_positive`` and ``n_negative`` count the rows with exactly that score, ``tp`` and ``fp`` those with
    that score or higher, and ``tp_total`` and ``fp_total`` the group's positives and negatives.
    ``threshold_rank`` is 1 at the highest of the group's ``threshold_rank_total`` thresholds.
    """
    counts = _class_counts_by_threshold(scored, by)
    return counts.with_running_totals(
        tp=col("n_positive"), fp=col("n_negative"), threshold_rank=lit(1)
    ).rows


def roc_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve, from (0, 0) to (1, 1), for each group that has both classes.

    An intermediate point is dropped if its TP and FP increments equal the next point's, since it is collinear.
    ``point_no`` indexes the group's ``n_points`` points from 0; point 0 has a null threshold.
    """
    is_first = col("previous_n_positive").isNull()
    is_retained = is_first | ~expr(
        "n_positive <=> next_n_positive AND n_negative <=> next_n_negative"
    )
    cumulative_counts = (
        _class_counts_by_threshold(scored, by)
        .with_adjacent("n_positive", "n_negative")
        .with_running_totals(
            tp=col("n_positive"), fp=col("n_negative"), kept=is_retained.cast("int")
        )
        .rows.where(is_retained & (col("tp_total") > 0) & (col("fp_total") > 0))
    )
    point = _curve_point(
        col("kept"),
        col("threshold"),
        fpr=_cumulative_share("fp"),
        tpr=_cumulative_share("tp"),
    )
    origin = _curve_point(lit(0), lit(None), fpr=lit(0.0), tpr=lit(0.0))
    points = when(is_first, array(origin, point)).otherwise(array(point))
    return cumulative_counts.select(
        *by, inline(points), (col("kept_total") + 1).alias("n_points")
    )


def precision_recall_curve(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall by ascending threshold from the output of :func:`threshold_counts`.

    Each group with at least one positive gets a final point with precision 1, recall 0 and a null threshold.
    """
    point_no = col("threshold_rank_total") - col("threshold_rank")
    point = _curve_point(
        point_no,
        col("threshold"),
        precision_rate=_precision(),
        recall_rate=_cumulative_share("tp"),
    )
    endpoint = _curve_point(
        point_no + 1, lit(None), precision_rate=lit(1.0), recall_rate=lit(0.0)
    )
    points = when(col("threshold_rank") == 1, array(point, endpoint)).otherwise(
        array(point)
    )
    n_points = (col("threshold_rank_total") + 1).alias("n_points")
    return counts.where(col("tp_total") > 0).select(*by, inline(points), n_points)


def resample_curve(curve: DataFrame, n_slots: int = CURVE_POINTS) -> DataFrame:
    """Resample each curve to exactly ``n_slots`` evenly spaced points, repeating points if it has fewer.

    ``slot_no`` s maps to point ``floor(s * (n_points - 1) / (n_slots - 1))``. The slot range is computed
    per point, so no join is needed.
    """
    point_no = col("point_no")
    last_point = col("n_points") - 1
    first_slot = ceil_div(point_no * (n_slots - 1), last_point)
    last_slot = (
        least(ceil_div((point_no + 1) * (n_slots - 1), last_point), lit(n_slots)) - 1
    )
    slot_range = when(
        first_slot <= last_slot, sequence(first_slot.cast("int"), last_slot.cast("int"))
    )
    return curve.withColumn("slot_no", explode(slot_range))


def best_f1_thresholds(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the :func:`threshold_counts` row with the highest ``f1`` per group, breaking ties by lowest threshold.

    Adds ``precision_rate``, ``recall_rate``, ``fn`` and ``tn``. Groups with no positives are excluded.
    """
    precision = _precision()
    recall = _cumulative_share("tp")
    # Skip thresholds that add only negatives, as they cannot improve F1.
    metrics = counts.where(col("n_positive") > 0).withColumns(
        {
            "f1": 2 * precision * recall / (precision + recall + _F1_EPSILON),
            "precision_rate": precision,
            "recall_rate": recall,
            "fn": col("tp_total") - col("tp"),
            "tn": col("fp_total") - col("fp"),
        }
    )
    return best_rows(metrics, "f1", "threshold", by)


def heldout_f1_thresholds(
    scored: DataFrame, by: Sequence[str] = (), fold_col: str = "fold_no"
) -> DataFrame:
    """Tune the F1 threshold on all folds but one, and compute the confusion matrix and F1 on the held-out fold.

    Per-fold counts are pivoted into columns, so the folds in a batch share a single sort of the scores.
    """
    counts = materialize(
        scored.where(col(fold_col).isNotNull())
        .groupBy(*by, fold_col, col("score").alias("threshold"))
        .agg(*class_counts())
    )
    folds = sorted(
        row[0] for row in collect_bounded(counts.select(fold_col).distinct(), "folds")
    )
    batches = list(batched(folds, _FOLDS_PER_PASS)) or [(None,)]
    candidates = reduce(
        DataFrame.unionByName,
        [_pooled_counts(counts, by, fold_col, batch) for batch in batches],
    )
    return best_f1_thresholds(
        candidates.where("hits_total + alarms_total > 0"), [*by, fold_col]
    ).select(
        *by,
        fold_col,
        "threshold",
        col("hits").alias("tp"),
        col("alarms").alias("fp"),
        expr("hits_total - hits").alias("fn"),
        expr("alarms_total - alarms").alias("tn"),
        ratio_or_zero(expr("2 * hits"), expr("hits + alarms + hits_total")).alias("f1"),
    )


def _pooled_counts(
    counts: DataFrame, by: Sequence[str], fold_col: str, heldout_folds: Sequence[object]
) -> DataFrame:
    """Return each held-out fold's TP (``hits``) and FP (``alarms``) with the other folds' pooled threshold counts."""
    aggs = {"tp": F.sum("n_positive"), "fp": F.sum("n_negative")}
    fold_structs = []
    for index, fold in enumerate(heldout_folds):
        tp_col = f"hits{index}"
        fp_col = f"alarms{index}"
        is_heldout = (col(fold_col) == fold).cast("int")
        aggs |= {
            tp_col: F.sum(col("n_positive") * is_heldout),
            fp_col: F.sum(col("n_negative") * is_heldout),
        }
        fields = [f"step_tp - step_{tp_col} AS n_positive"]
        for suffix in ("", "_total"):
            fields += [
                f"tp{suffix} - {tp_col}{suffix} AS tp{suffix}",
                f"{tp_col}{suffix} AS hits{suffix}",
            ]
            fields += [
                f"fp{suffix} - {fp_col}{suffix} AS fp{suffix}",
                f"{fp_col}{suffix} AS alarms{suffix}",
            ]
        fold_structs.append(
            struct(
                lit(fold).cast(counts.schema[fold_col].dataType).alias(fold_col),
                *map(expr, fields),
            )
        )
    increments = counts.groupBy(*by, "threshold").agg(
        *[agg.alias(f"step_{name}") for name, agg in aggs.items()]
    )
    cumulative = _order_by_threshold_desc(increments, by).with_running_totals(
        **{name: col(f"step_{name}") for name in aggs}
    )
    return cumulative.rows.where("step_tp > 0").select(
        *by, "threshold", inline(array(*fold_structs))
    )


def business_impact(
    scored: DataFrame, review_cost: Decimal, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the positives' caught and missed ``amount``, the review cost and the net benefit per threshold.

    Amounts are summed as decimals, so they are exact to the cent and ties for ``is_best`` are unaffected by
    floating-point error. Ties go to the lowest threshold. A null amount counts as 0.
    """
    positive_amount = when(col("label") == 1, col("amount").cast(_MONEY_TYPE))
    increments = scored.groupBy(*by, col("score").alias("threshold")).agg(
        count("*").alias("n_rows"),
        coalesce(F.sum(positive_amount), lit(0)).cast(_MONEY_TYPE).alias("at_stake"),
    )
    cumulative = _order_by_threshold_desc(increments, by).with_running_totals(
        n_alerts=col("n_rows"), caught=col("at_stake")
    )
    cost = col("n_alerts") * lit(review_cost)
    amount_cols = {
        "caught_amount": col("caught"),
        "missed_amount": col("caught_total") - col("caught"),
        "review_cost": cost,
        "net_benefit": col("caught") - cost,
    }
    impact = materialize(
        cumulative.rows.withColumns(amount_cols).select(
            *by, "threshold", "n_alerts", *amount_cols
        )
    )
    flagged = with_best_flag(impact, "net_benefit", "threshold", by)
    return flagged.withColumns({name: col(name).cast("double") for name in amount_cols})


def _class_counts_by_threshold(scored: DataFrame, by: Sequence[str]) -> OrderedRows:
    counts = scored.groupBy(*by, col("score").alias("threshold")).agg(*class_counts())
    return _order_by_threshold_desc(counts, by)


def _order_by_threshold_desc(df: DataFrame, by: Sequence[str]) -> OrderedRows:
    return order_rows(materialize(df), ["threshold"], by, descending=["threshold"])


def _curve_point(point_no: Column, threshold: Column, **coordinates: Column) -> Column:
    return struct(
        point_no.cast("bigint").alias("point_no"),
        threshold.cast("double").alias("threshold"),
        *[value.alias(name) for name, value in coordinates.items()],
    )


def _cumulative_share(cumulative_col: str) -> Column:
    return try_divide(cumulative_col, f"{cumulative_col}_total")


def _precision() -> Column:
    return try_divide("tp", col("tp") + col("fp"))
