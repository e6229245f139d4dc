"""Curves, metrics, thresholds and calibration of every model in the score log."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number, signum

from cardlens.functions.numeric import credit_score
from cardlens.operators import curves, metrics
from cardlens.operators.calibration import calibrated, fit_platt
from cardlens.operators.profiling import histogram
from cardlens.operators.quantiles import describe
from cardlens.runtime import broadcast_or_checkpoint
from cardlens.sources.score_log import MODEL_KEYS, has_valid_score, read_usable_scores
from cardlens.sources.tables import SCORE_LOG

REVIEW_COST = Decimal(5)


def score_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives at every distinct score threshold for each model."""
    return _read_threshold_counts(spark, data_dir).select(
        *MODEL_KEYS, "threshold", "n_positive", "n_negative", "tp", "fp"
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, dropping redundant points."""
    return curves.roc_curve(read_usable_scores(spark, data_dir), MODEL_KEYS).drop(
        "n_points"
    )


def roc_points_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each model's ROC curve to exactly 200 points for reporting."""
    resampled_df = curves.resample_curve(
        curves.roc_curve(read_usable_scores(spark, data_dir), MODEL_KEYS)
    )
    return resampled_df.select(*MODEL_KEYS, "slot_no", "point_no", "fpr", "tpr")


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curve."""
    return curves.precision_recall_curve(
        _read_threshold_counts(spark, data_dir), MODEL_KEYS
    ).drop("n_points")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC, average precision, Brier score and log loss per model, flagging the best AUC per task."""
    auc_rank = row_number().over(
        Window.partitionBy("task").orderBy(desc_nulls_last("auc"), "model_name")
    )
    metrics_df = metrics.summary_metrics(
        _read_threshold_counts(spark, data_dir), MODEL_KEYS
    )
    return metrics_df.withColumn("is_best", col("auc").isNotNull() & (auc_rank == 1))


def model_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC within 0.002 and average precision within 0.01, without sorting its scores."""
    estimates_df = metrics.evaluate_approx(
        read_usable_scores(spark, data_dir), MODEL_KEYS
    )
    return estimates_df.withColumnsRenamed({"auc": "approx_auc", "ap": "approx_ap"})


def fold_auc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC per validation fold, with the mean and standard deviation across folds."""
    return metrics.fold_aucs(read_usable_scores(spark, data_dir), MODEL_KEYS).drop(
        "n_positive"
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted with observed event rates in ten score bins per model."""
    return metrics.calibration_curve(read_usable_scores(spark, data_dir), MODEL_KEYS)


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw scores to calibrated probabilities with Platt scaling, for models where a slope can be fitted."""
    scores_df = read_usable_scores(spark, data_dir)
    probability = calibrated("score", col("slope"), col("intercept"))
    return scores_df.join(fit_platt(scores_df, MODEL_KEYS), list(MODEL_KEYS)).select(
        "score_id",
        *MODEL_KEYS,
        "slope",
        "intercept",
        probability.alias("calibrated_score"),
    )


def platt_calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ten calibration bins before and after Platt scaling, identified by ``stage``."""
    scores_df = read_usable_scores(spark, data_dir)
    calibrated_score = calibrated("score", col("slope"), col("intercept")).alias(
        "after"
    )
    unpivoted_df = scores_df.join(
        fit_platt(scores_df, MODEL_KEYS), list(MODEL_KEYS)
    ).unpivot(
        [*MODEL_KEYS, "label"],
        [col("score").alias("before"), calibrated_score],
        "stage",
        "score",
    )
    return metrics.calibration_curve(unpivoted_df, [*MODEL_KEYS, "stage"])


def heldout_calibration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC and Brier score per model and fold, before and after calibration fitted on the other folds."""
    keys = [*MODEL_KEYS, "fold_no"]
    scores_df = (
        read_usable_scores(spark, data_dir)
        .where(col("fold_no").isNotNull())
        .select(*keys, "label", "score")
    )
    metrics_df = broadcast_or_checkpoint(metrics.evaluate(scores_df, keys))
    fold_pairs_df = scores_df.withColumnRenamed("fold_no", "own_fold").join(
        metrics_df.select(*keys), list(MODEL_KEYS)
    )
    platt_params_df = fit_platt(
        fold_pairs_df.where(col("own_fold") != col("fold_no")), keys
    )
    # A sigmoid preserves, reverses or flattens the ranking, so the calibrated AUC follows from the slope's sign.
    calibrated_auc = 0.5 + signum("slope") * (col("auc") - 0.5)
    return (
        scores_df.join(platt_params_df, keys)
        .withColumn("score", calibrated("score", col("slope"), col("intercept")))
        .groupBy(*keys, "slope", "intercept")
        .agg(metrics.brier_score().alias("calibrated_brier"))
        .join(metrics_df, keys)
        .withColumn("calibrated_auc", calibrated_auc)
        .select(
            *keys,
            "n_rows",
            "slope",
            "intercept",
            "auc",
            "calibrated_auc",
            "brier",
            "calibrated_brier",
        )
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alert threshold that maximizes F1 for each model."""
    best_df = curves.best_f1_thresholds(
        _read_threshold_counts(spark, data_dir), MODEL_KEYS
    )
    return best_df.select(
        *MODEL_KEYS,
        "threshold",
        "f1",
        "precision_rate",
        "recall_rate",
        "tp",
        "fp",
        "fn",
        "tn",
    )


def heldout_threshold_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each held-out fold at the alert threshold tuned on the other folds."""
    return curves.heldout_f1_thresholds(read_usable_scores(spark, data_dir), MODEL_KEYS)


def confusion_metrics(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute each model's confusion matrix, precision, recall and F1 at the given threshold."""
    return metrics.confusion(read_usable_scores(spark, data_dir), MODEL_KEYS, threshold)


def per_class_metrics(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, their macro and weighted averages, and accuracy."""
    return metrics.classification_report(
        read_usable_scores(spark, data_dir), MODEL_KEYS, threshold
    )


def fraud_business_impact(
    spark: SparkSession, data_dir: str, review_cost: Decimal = REVIEW_COST
) -> DataFrame:
    """Compare caught and missed fraud amounts with review costs at every alert threshold of each fraud model."""
    fraud_scores_df = read_usable_scores(spark, data_dir).where(col("task") == "fraud")
    return curves.business_impact(fraud_scores_df, review_cost, ["model_name"])


def credit_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each credit model's scores on the 300 to 850 scale."""
    return describe(
        _read_credit_scores(spark, data_dir), "credit_score", ["model_name"]
    )


def credit_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of each credit model's scores on the 300 to 850 scale."""
    return histogram(
        _read_credit_scores(spark, data_dir), "credit_score", by=["model_name"]
    )


def _read_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_counts(read_usable_scores(spark, data_dir), MODEL_KEYS)


def _read_credit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = SCORE_LOG.read(spark, data_dir).where(
        (col("task") == "credit") & has_valid_score()
    )
    return scores_df.select("model_name", credit_score("score").alias("credit_score"))
