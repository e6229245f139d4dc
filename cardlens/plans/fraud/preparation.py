"""Training data preparation for authorizations: features, scaling, class weights, splits and oversampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cardlens.functions.numeric import is_binary, is_finite
from cardlens.functions.vectors import feature_array
from cardlens.operators.examples import fraud_examples
from cardlens.operators.features import (
    FRAUD_DERIVED,
    FRAUD_FEATURES,
    with_fraud_features,
)
from cardlens.operators.imbalance import SAMPLING_RATIO
from cardlens.operators.neighbours import nearest_neighbours
from cardlens.operators.ordering import order_rows
from cardlens.operators.resampling import (
    adasyn,
    adasyn_with_bases,
    labelled_neighbours,
    positive_examples,
    smote,
)
from cardlens.operators.sampling import with_random_row_number, with_test_flag
from cardlens.operators.scaling import Scaling
from cardlens.operators.weighting import ClassCounts
from cardlens.runtime import new_scratch_path
from cardlens.sources.tables import AUTHORIZATIONS


def fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30 fraud model features for each authorization."""
    derived = with_fraud_features(AUTHORIZATIONS.read(spark, data_dir))
    features = when(is_finite(*FRAUD_FEATURES), feature_array(FRAUD_FEATURES))
    return derived.select("auth_id", *FRAUD_DERIVED, features.alias("features"))


def fraud_standardized_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the scaling on labelled rows, keep it as ``scaling.json`` and apply it to all scorable rows."""
    examples = fraud_examples(AUTHORIZATIONS.read(spark, data_dir))
    scaler = Scaling.fit(examples.usable, FRAUD_FEATURES)
    scaler.save(
        spark, f"{output or new_scratch_path(spark, 'fraud-scaling')}/scaling.json"
    )
    features = when(lit(scaler.n_rows > 0), scaler.scaled())
    return examples.scorable.select(
        "auth_id", is_binary("label").alias("is_labelled"), features.alias("features")
    )


def fraud_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratio and balanced class weights for labelled rows; both give the classes equal total weight."""
    labelled = _read_labels(spark, data_dir)
    counts = ClassCounts.of(labelled, "is_fraud")
    return labelled.withColumns(
        {
            "positive_weight": counts.ratio_weights().column("is_fraud"),
            "balanced_weight": counts.balanced_weights().column("is_fraud"),
        }
    )


def fraud_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled authorizations to an exact stratified 80/20 split, so both sets contain frauds."""
    return with_test_flag(_read_labels(spark, data_dir), "auth_id", "is_fraud")


def fraud_shuffled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all authorizations in a reproducible random order."""
    return with_random_row_number(
        AUTHORIZATIONS.read(spark, data_dir).select("auth_id", "is_fraud"), "auth_id"
    )


def normal_rows_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based row numbers by time to non-fraud authorizations (the anomaly detection baseline)."""
    non_fraud = AUTHORIZATIONS.read(spark, data_dir).where(
        (col("is_fraud") == 0) & is_finite("time_s")
    )
    ranked = (
        order_rows(non_fraud.select("auth_id", "time_s"), ["time_s", "auth_id"])
        .with_rank()
        .rows
    )
    return ranked.select("auth_id", "time_s", (col("rank") - 1).alias("row_no"))


def fraud_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fraud's five nearest neighbours among the other frauds."""
    usable = fraud_examples(AUTHORIZATIONS.read(spark, data_dir)).usable
    frauds = positive_examples(
        Scaling.fit(usable, FRAUD_FEATURES).apply(usable), "auth_id"
    )
    return nearest_neighbours(frauds, frauds, "auth_id")


def fraud_nearest_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fraud's five approximate nearest neighbours across both classes; most match an exact search."""
    examples = _read_standardised_examples(spark, data_dir)
    neighbours = labelled_neighbours(
        positive_examples(examples, "auth_id"), examples, "auth_id", exact=False
    )
    neighbour_is_fraud = col("neighbour_label").alias("neighbour_is_fraud")
    return neighbours.select(
        "auth_id", "neighbour_no", "neighbour_id", neighbour_is_fraud, "distance"
    )


def fraud_smote_rebalance(
    spark: SparkSession, data_dir: str, exact_neighbours: bool = True
) -> DataFrame:
    """Return all usable authorizations, standardised, plus enough SMOTE frauds to balance the classes."""
    examples = _read_standardised_examples(spark, data_dir)
    original = examples.withColumnsRenamed({"auth_id": "row_id"}).withColumn(
        "is_synthetic", lit(False)
    )
    synthetic = smote(examples, "auth_id", exact=exact_neighbours)
    synthetic = synthetic.withColumns({"is_synthetic": lit(True), "label": lit(1)})
    return original.unionByName(synthetic, allowMissingColumns=True).select(
        "is_synthetic",
        "row_id",
        col("label").alias("is_fraud"),
        "base_id",
        "neighbour_id",
        "gap",
        "features",
    )


def fraud_smote_rebalance_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes with SMOTE on approximate neighbours, for when exact search is too expensive."""
    return fraud_smote_rebalance(spark, data_dir, exact_neighbours=False)


def fraud_adasyn_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ADASYN frauds to reach a 1:10 class ratio, concentrated around hard-to-classify examples."""
    return adasyn(
        _read_standardised_examples(spark, data_dir), "auth_id", SAMPLING_RATIO
    )


def fraud_adasyn_rebalance_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ADASYN with approximate neighbours.

    Rows with ``copy_no`` 0 are the original frauds and list the neighbours used to compute their hardness.
    """
    bases, synthetic = adasyn_with_bases(
        _read_standardised_examples(spark, data_dir),
        "auth_id",
        SAMPLING_RATIO,
        exact=False,
    )
    return synthetic.unionByName(
        bases.withColumn("copy_no", lit(0)), allowMissingColumns=True
    ).select(
        "base_id", "copy_no", "hardness", "near_ids", "neighbour_id", "gap", "features"
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        AUTHORIZATIONS.read(spark, data_dir)
        .where(is_binary("is_fraud"))
        .select("auth_id", "is_fraud")
    )


def _read_standardised_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    usable = fraud_examples(AUTHORIZATIONS.read(spark, data_dir)).prepared().usable
    return Scaling.fit(usable, FRAUD_FEATURES).apply(usable)
