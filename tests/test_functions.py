"""Tests for column expressions, using small inputs with known results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from cardlens.functions.binning import bin_number, map_codes
from cardlens.functions.draws import SeededRandom
from cardlens.functions.numeric import (
    ceil_div,
    clip,
    credit_score,
    floor_div,
    is_binary,
    is_finite,
    sql_double,
)
from cardlens.operators.features import (
    with_churn_features,
    with_credit_features,
    with_fraud_features,
    with_label_codes,
)
from cardlens.runtime import create_local_dataframe
from cardlens.sources.tables import BILL_COLUMNS, PAYMENT_COLUMNS, STATUS_COLUMNS


def evaluate_expression(spark, values, data_type, expression):
    return [
        row[0]
        for row in create_local_dataframe(
            spark, [(x,) for x in values], f"x {data_type}"
        )
        .select(expression)
        .collect()
    ]


def test_bins_are_right_closed(spark):
    bin_expr = bin_number("x", (0, 12, 24, 36, 48, 72))
    assert evaluate_expression(
        spark, [0, 1, 12, 13, 72, 73, None], "int", bin_expr
    ) == [None, 1, 1, 2, 5, None, None]


def test_unmapped_codes_are_null(spark):
    assert evaluate_expression(
        spark, [1, 5, None], "int", map_codes("x", {1: "one"})
    ) == ["one", None, None]
    assert evaluate_expression(spark, [1], "int", map_codes("x", {})) == [None]


def test_predicates_are_never_null(spark):
    values = [0.0, 1.0, 2.0, math.nan, math.inf, -math.inf, None]
    assert (
        evaluate_expression(spark, values, "double", is_finite("x"))
        == [True] * 3 + [False] * 4
    )
    assert (
        evaluate_expression(spark, values, "double", is_binary("x"))
        == [True] * 2 + [False] * 5
    )


def test_clip_preserves_null(spark):
    assert evaluate_expression(
        spark, [-1.0, 0.5, 2.0, None], "double", clip("x", 0.0, 1.0)
    ) == [0.0, 0.5, 1.0, None]


def test_integer_division_is_exact_beyond_double_precision(spark):
    assert evaluate_expression(
        spark, [2**62 + 1], "bigint", floor_div(col("x"), 2)
    ) == [2**61]
    assert evaluate_expression(
        spark, [2**62 + 1], "bigint", ceil_div(col("x"), 2)
    ) == [2**61 + 1]


@pytest.mark.parametrize(
    "value", [0.1 + 0.2, 5e-324, -1.7976931348623157e308, math.inf]
)
def test_double_literals_round_trip_through_sql(spark, value):
    assert evaluate_expression(spark, [0], "int", expr(sql_double(value))) == [value]


def test_credit_score_scale(spark):
    assert evaluate_expression(spark, [0.0, 0.5, 1.0], "double", credit_score("x")) == [
        850,
        575,
        300,
    ]


def test_hour_of_day_wraps_across_days_and_negative_times(spark):
    times = [0.0, 3599.9, 3600.0, 86399.0, 86400.0, -12.5, -1e-20, math.nan]
    features_df = with_fraud_features(
        create_local_dataframe(
            spark, [(t, 1.0) for t in times], "time_s double, amount double"
        )
    )
    assert [row.hour_of_day for row in features_df.collect()] == [
        0,
        0,
        1,
        23,
        0,
        23,
        23,
        None,
    ]


def test_churn_ratios(spark):
    schema = "tenure int, credit_limit long, monthly_spend long, utilization_rate double, cs_contacts int"
    members_df = create_local_dataframe(
        spark, [(3, 1000, 480, 0.25, 7), (-1, 1, 1, math.nan, None)], schema
    )
    valid_row, invalid_row = with_churn_features(members_df).collect()
    assert valid_row[-3:] == pytest.approx((120.0, 250.0, 20.0))
    assert invalid_row[-3:] == (None, None, None)


def test_credit_summary_features(spark):
    values = [-2, -1, 0, 1, 2, 3, *range(100, 700, 100), *range(60, 0, -10), 10_000]
    schema = ", ".join(
        f"{name} int"
        for name in (*STATUS_COLUMNS, *BILL_COLUMNS, *PAYMENT_COLUMNS, "limit_bal")
    )
    features = with_credit_features(
        create_local_dataframe(spark, [values], schema)
    ).first()[len(values) :]
    assert features == pytest.approx((1, 3, 3, 350, 35, 35 / 351, 350 / 10_001, 50))


@pytest.mark.parametrize("max_inlined", [100, 1])
def test_label_encoding_uses_code_point_order(spark, max_inlined):
    texts = ["b", "", "\U0001f600", "Ａ", "B", "b", None]
    encoded_df = with_label_codes(
        create_local_dataframe(spark, [(t,) for t in texts], "text string"),
        {"code": "text"},
        max_inlined,
    )
    assert encoded_df.count() == len(texts)
    assert dict(encoded_df.collect()) == {
        "": 0,
        "B": 1,
        "b": 2,
        "Ａ": 3,
        "\U0001f600": 4,
        None: None,
    }


def test_random_columns_have_expected_moments_and_are_uncorrelated(spark):
    rng = SeededRandom("id")
    cases = [
        (rng.uniform("a", 2, 4), 3, 1 / 3),
        (rng.integer("b", 1, 5), 2.5, 1.25),
        (rng.bernoulli("c", 0.7), 0.7, 0.21),
        (rng.exponential("d", 2.0), 2, 4),
        (rng.normal("e", 5.0, 2.0), 5, 4),
        (rng.beta("f", 2, 5), 2 / 7, 10 / 392),
        (rng.poisson("g", 1.5), 1.5, 1.5),
        (rng.choice("h", {10: 0.25, 20: 0.75}), 17.5, 18.75),
    ]
    columns, means, variances = zip(*cases)
    sample = np.array(spark.range(40_000).select(*columns).collect(), dtype=float)
    assert sample.mean(axis=0) == pytest.approx(means, rel=0.02)
    assert sample.var(axis=0) == pytest.approx(variances, rel=0.05)
    assert np.abs(np.corrcoef(sample.T) - np.eye(len(cases))).max() < 0.02
