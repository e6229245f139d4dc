"""Tests that splits, folds, permutations and samples are exact in size, unbiased and independent of partitioning."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from cardlens.operators.sampling import (
    sample_rows,
    with_random_folds,
    with_random_row_number,
    with_split_name,
    with_test_flag,
)
from cardlens.plans.fraud.preparation import fraud_shuffled_rows, fraud_stratified_split


def labelled(spark, n_rows, n_positives):
    return spark.range(n_rows).selectExpr("id", f"int(id < {n_positives}) AS label")


@pytest.mark.parametrize(
    ("n_rows", "positives", "test_rows", "test_positives"),
    [
        (7000, 349, 1400, 70),
        (101, 3, 21, 1),
        (4, 2, 1, 1),
        (9, 0, 2, 0),
        (1, 1, 1, 1),
        (0, 0, 0, 0),
    ],
)
def test_split_has_exact_size_and_class_counts(
    spark, n_rows, positives, test_rows, test_positives
):
    rows = with_test_flag(labelled(spark, n_rows, positives), "id").collect()
    assert len(rows) == n_rows
    assert sum(row.is_test for row in rows) == test_rows
    assert sum(row.label for row in rows if row.is_test) == test_positives


def test_split_rejects_null_labels(spark):
    with pytest.raises(ValueError, match="null"):
        with_test_flag(
            spark.range(4).selectExpr("id", "nullif(id % 2, 0) AS label"), "id"
        )


def test_named_splits_are_within_one_row_of_target_size(spark):
    ratios = {
        "train": Fraction(3, 5),
        "calibrate": Fraction(1, 5),
        "test": Fraction(1, 5),
    }
    sizes = Counter(
        with_split_name(labelled(spark, 503, 17), "id", ratios)
        .select("label", "split_name")
        .collect()
    )
    for label, class_size in ((0, 486), (1, 17)):
        assert all(
            abs(sizes[label, name] - ratio * class_size) < 1
            for name, ratio in ratios.items()
        )


def test_class_smaller_than_fold_count_is_spread_across_folds(spark):
    positive_rows = (
        with_random_folds(labelled(spark, 20, 3), "id").where("label = 1").collect()
    )
    assert len({row.fold_no for row in positive_rows}) == 3


@pytest.mark.parametrize(
    "operator",
    [
        with_test_flag,
        with_random_folds,
        with_random_row_number,
        lambda df, key: sample_rows(df, key, 50),
    ],
)
def test_result_is_independent_of_partitioning_and_row_order(spark, operator):
    df = labelled(spark, 1003, 41)
    repartitioned_df = df.repartition(5, "label").sortWithinPartitions(
        "id", ascending=False
    )
    assert sorted(operator(df, "id").collect()) == sorted(
        operator(repartitioned_df, "id").collect()
    )


@pytest.mark.parametrize(("n_rows", "size"), [(50_000, 1000), (7, 1000), (0, 10)])
def test_sample_has_exact_size(spark, n_rows, size):
    sample = sample_rows(spark.range(n_rows), "id", size).collect()
    assert sorted(row.sample_no for row in sample) == list(
        range(1, min(size, n_rows) + 1)
    )
    assert len({row.id for row in sample}) == len(sample)


def test_fraud_split_is_exact_and_uncorrelated_with_id(spark, data_dir):
    split_pdf = fraud_stratified_split(spark, data_dir).toPandas()
    test_pdf = split_pdf[split_pdf["is_test"]]
    assert len(test_pdf) == math.ceil(len(split_pdf) / 5)
    assert (
        abs(test_pdf["is_fraud"].sum() - len(test_pdf) * split_pdf["is_fraud"].mean())
        <= 0.5
    )
    assert abs(split_pdf["auth_id"].corr(split_pdf["is_test"])) < 4 / math.sqrt(
        len(split_pdf)
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_shuffle_is_permutation_uncorrelated_with_id(spark, request, folder):
    shuffled_pdf = fraud_shuffled_rows(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert sorted(shuffled_pdf["row_no"]) == list(range(len(shuffled_pdf)))
    assert abs(
        shuffled_pdf["auth_id"].rank().corr(shuffled_pdf["row_no"])
    ) < 4 / math.sqrt(len(shuffled_pdf))
