"""Binary classification metrics, computed for every model or fold in a single job.

MLlib's evaluator handles one model at a time, downsamples curves to 1,000 bins and interpolates the area
under the precision-recall curve, which overestimates performance when positives are rare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    try_divide,
)

from cardlens.functions.binning import count_edges_below
from cardlens.functions.numeric import clip, is_flagged, ratio_or_zero
from cardlens.operators.curves import class_counts, threshold_counts
from cardlens.runtime import join_null_safe, broadcast_or_checkpoint, materialize

# Double-precision machine epsilon, used to clip probabilities away from 0 and 1 before taking a logarithm.
_EPSILON = 2.0**-52
_BINS_PER_LOG_ODDS = 512


def summary_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ``auc``, ``ap``, ``brier`` and ``log_loss`` per group from ``threshold_counts`` output.

    AUC gives tied pairs half credit and is null unless both classes are present. Average precision is not
    interpolated and is null if there are no positives.
    """
    positive = col("n_positive")
    negative = col("n_negative")
    score = col("threshold")
    tp = col("tp").cast("double")
    fp = col("fp").cast("double")
    n_rows = F.sum(positive + negative)
    n_positive = F.sum(positive)
    clipped = clip(score, _EPSILON, 1 - _EPSILON)
    return counts.groupBy(*by).agg(
        n_rows.alias("n_rows"),
        n_positive.alias("n_positive"),
        _share_of_pairs(negative * (tp - positive / 2)).alias("auc"),
        try_divide(F.sum(positive * tp / (tp + fp)), n_positive).alias("ap"),
        (F.sum(positive * (1 - score) ** 2 + negative * score**2) / n_rows).alias(
            "brier"
        ),
        (-F.sum(positive * log(clipped) + negative * log1p(-clipped)) / n_rows).alias(
            "log_loss"
        ),
    )


def evaluate(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`summary_metrics` directly from row-level predictions."""
    return summary_metrics(threshold_counts(predictions, by), by)


def evaluate_approx(
    predictions: DataFrame,
    by: Sequence[str],
    auc_error: float = 0.002,
    ap_error: float = 0.01,
) -> DataFrame:
    """Estimate ``auc`` and ``ap`` within the given absolute errors, usually in one pass with a small shuffle.

    Scores are counted in narrow log-odds bins, at most about 37,000 per group. The best-case and worst-case
    row orders within the bins bound each metric. If a group's scores are concentrated in so few bins that
    its bounds exceed the tolerance, it falls back to exact evaluation.
    """
    probability = clip("score", _EPSILON, 1 - _EPSILON)
    bin_no = floor(log(probability / (1 - probability)) * _BINS_PER_LOG_ODDS).alias(
        "bin_no"
    )
    bins = predictions.groupBy(*by, bin_no).agg(
        *class_counts(), (F.min("score") < F.max("score")).alias("mixed")
    )
    window = Window.partitionBy(*by).orderBy(desc("bin_no"))
    cumulative = bins.withColumns(
        {"tp": F.sum("n_positive").over(window), "fp": F.sum("n_negative").over(window)}
    )

    positive = col("n_positive")
    negative = col("n_negative")
    mixed = col("mixed").cast("double")
    tp = col("tp").cast("double")
    fp = col("fp").cast("double")
    min_tp = tp - mixed * (positive - 1)
    min_fp = fp - mixed * negative
    min_ap = try_divide(
        F.sum(positive * ratio_or_zero(min_tp, min_tp + fp)), F.sum(positive)
    )
    max_ap = try_divide(
        F.sum(positive * ratio_or_zero(tp, tp + min_fp)), F.sum(positive)
    )
    exceeds_tolerance = (
        _share_of_pairs(mixed * positive * negative / 2) > auc_error
    ) | (max_ap - min_ap > 2 * ap_error)
    estimates = materialize(
        cumulative.groupBy(*by).agg(
            F.sum(positive + negative).alias("n_rows"),
            F.sum(positive).alias("n_positive"),
            _share_of_pairs(negative * (tp - positive / 2)).alias("auc"),
            ((min_ap + max_ap) / 2).alias("ap"),
            coalesce(exceeds_tolerance, lit(False)).alias("too_wide"),
        )
    )
    accepted = estimates.where("NOT too_wide").drop("too_wide")
    fallback = estimates.where("too_wide")
    if fallback.isEmpty():
        return accepted
    exact = evaluate(
        join_null_safe(
            predictions, broadcast_or_checkpoint(fallback.select(*by)), by, "left_semi"
        ),
        by,
    )
    return accepted.unionByName(exact.select(*accepted.columns))


def fold_aucs(
    predictions: DataFrame, by: Sequence[str] = (), fold_col: str = "fold_no"
) -> DataFrame:
    """Compute ``auc`` per fold, plus each group's mean and population standard deviation of non-null AUCs."""
    fold_metrics = evaluate(
        predictions.where(col(fold_col).isNotNull()), [*by, fold_col]
    )
    group_window = Window.partitionBy(*by)
    return fold_metrics.select(
        *by,
        fold_col,
        "n_rows",
        "n_positive",
        "auc",
        avg("auc").over(group_window).alias("cv_mean"),
        stddev_pop("auc").over(group_window).alias("cv_sd"),
    )


def brier_score() -> Column:
    """Return an aggregate for the Brier score (mean squared error), for use when ranking metrics are not needed."""
    return avg((col("score") - col("label")) ** 2).alias("brier")


def confusion_cells(threshold: Column | float = 0.5) -> list[Column]:
    """Return aggregates that count ``tp``, ``fp``, ``fn`` and ``tn``, ignoring rows with a null score or label."""
    flagged = is_flagged("score", threshold)
    positive = col("label") == 1
    cells = {
        "tp": flagged & positive,
        "fp": flagged & ~positive,
        "fn": ~flagged & positive,
        "tn": ~flagged & ~positive,
    }
    return [count_if(condition).alias(name) for name, condition in cells.items()]


def confusion(
    predictions: DataFrame, by: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix and positive-class precision, recall and F1. Division by zero yields 0."""
    return (
        predictions.groupBy(*by)
        .agg(*confusion_cells(threshold))
        .withColumns(_class_metrics("tp", "fp", "fn"))
    )


def classification_report(
    predictions: DataFrame, by: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Return four metric rows per group: one per class, the ``macro`` average and the support-``weighted`` average."""
    neg_metrics = _class_metrics("tn", "fn", "fp")
    pos_metrics = _class_metrics("tp", "fp", "fn")
    n_negative = col("tn") + col("fp")
    n_positive = col("tp") + col("fn")
    n_rows = n_negative + n_positive

    def build_row(
        name: str,
        support: Column,
        neg_weight: Column | float,
        pos_weight: Column | float,
    ) -> Column:
        metrics = [
            (neg_metrics[m] * neg_weight + pos_metrics[m] * pos_weight).alias(m)
            for m in pos_metrics
        ]
        return struct(lit(name).alias("row_name"), support.alias("support"), *metrics)

    rows = array(
        build_row("negative", n_negative, 1.0, 0.0),
        build_row("positive", n_positive, 0.0, 1.0),
        build_row("macro", n_rows, 0.5, 0.5),
        build_row(
            "weighted",
            n_rows,
            ratio_or_zero(n_negative, n_rows),
            ratio_or_zero(n_positive, n_rows),
        ),
    )
    accuracy = ratio_or_zero(col("tp") + col("tn"), n_rows).alias("accuracy")
    return (
        predictions.groupBy(*by)
        .agg(*confusion_cells(threshold))
        .select(*by, inline(rows), accuracy)
    )


def calibration_curve(
    predictions: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute mean score and positive rate in equal-width, right-closed bins of [0, 1], omitting empty bins."""
    bin_no = count_edges_below("score", [i / n_bins for i in range(1, n_bins)]).alias(
        "bin_no"
    )
    return predictions.groupBy(*by, bin_no).agg(
        count("*").alias("n_rows"),
        avg("score").alias("mean_score"),
        avg("label").alias("positive_rate"),
    )


def _share_of_pairs(pair_counts: Column) -> Column:
    """Return the sum of ``pair_counts`` as a fraction of all (positive, negative) pairs."""
    return try_divide(
        F.sum(pair_counts), F.sum("n_positive").cast("double") * F.sum("n_negative")
    )


def _class_metrics(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    tp = col(tp_col)
    fp = col(fp_col)
    fn = col(fn_col)
    return {
        "precision_rate": ratio_or_zero(tp, tp + fp),
        "recall_rate": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
