"""Tests for ranks, running totals, quantiles and binning against pandas and NumPy."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit
from cardlens.operators.ordering import best_rows, order_rows, top_rows, with_best_flag
from cardlens.operators.quantiles import (
    MAX_CANDIDATES,
    RankCuts,
    describe,
    describe_columns_approx,
    quantile_edges,
    quantiles,
    with_quantile_bin,
)
from cardlens.plans.fraud.profile import fraud_feature_quartiles_approx
from cardlens.runtime import create_local_dataframe
from tests.support import run_sql


@pytest.fixture(scope="module")
def skewed():
    """Return a pandas DataFrame with a hot group key, a null group key and about half of the values tied."""
    rng = np.random.default_rng(1)
    return pd.DataFrame(
        {
            "group": rng.choice(["hot", "cold", None], 6000, p=[0.8, 0.15, 0.05]),
            "value": np.where(rng.random(6000) < 0.5, 1.0, rng.normal(size=6000)),
            "id": rng.permutation(6000),
        }
    )


def test_running_totals_and_lag_lead_span_bucket_boundaries(spark, skewed):
    ordered = order_rows(
        spark.createDataFrame(skewed), ["value", "id"], ["group"], descending=["value"]
    )
    actual = (
        ordered.with_adjacent("id")
        .with_running_totals(rank=lit(1), ids=col("id"))
        .rows.toPandas()
    )

    expected = skewed.sort_values(["value", "id"], ascending=[False, True])
    grouped_ids = expected.groupby("group", dropna=False)["id"]
    expected = expected.assign(
        previous_id=grouped_ids.shift(1),
        next_id=grouped_ids.shift(-1),
        rank=grouped_ids.cumcount() + 1,
        ids=grouped_ids.cumsum(),
        rank_total=grouped_ids.transform("size"),
        ids_total=grouped_ids.transform("sum"),
    )
    pd.testing.assert_frame_equal(
        actual.set_index("id").sort_index(), expected.set_index("id").sort_index()
    )


def test_buckets_are_balanced_with_skewed_groups_and_values(spark, skewed):
    bucketed_df = order_rows(
        spark.createDataFrame(skewed), ["value", "id"], ["group"]
    ).frame
    sizes = [row["count"] for row in bucketed_df.groupBy("_bucket").count().collect()]
    assert len(sizes) >= 4
    assert max(sizes) < 2.5 * len(skewed) / len(sizes)


@pytest.mark.parametrize("max_candidates", [MAX_CANDIDATES, 0])
def test_quantiles_per_group(spark, skewed, max_candidates):
    levels = [Fraction(0), Fraction(1, 3), Fraction(998, 1000), Fraction(1)]
    actual = dict(
        quantiles(
            spark.createDataFrame(skewed), "value", levels, ["group"], max_candidates
        ).collect()
    )
    assert set(actual) == {"hot", "cold", None}
    for group, group_quantiles in actual.items():
        values = skewed["value"][skewed["group"].map(lambda name: name == group)]
        assert group_quantiles == pytest.approx(
            np.quantile(values, np.array(levels, dtype=float)), abs=1e-12
        )


def test_describe_is_exact_beyond_sketch_accuracy_and_scans_input_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    values = np.random.default_rng(3).lognormal(size=400_002).round(4)
    df = spark.createDataFrame(pd.DataFrame({"x": values})).mapInArrow(
        count_rows_read, "x double"
    )
    (summary,) = describe(df, "x").collect()
    assert summary[:3] == pytest.approx(
        (len(values), values.mean(), values.std(ddof=1))
    )
    assert summary[3:] == pytest.approx(
        np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), abs=1e-12
    )
    assert rows_read.value == 2 * len(values)


def test_describe_returns_zero_count_without_finite_values(spark):
    assert describe(
        create_local_dataframe(spark, [(np.nan,), (None,)], "x double"), "x"
    ).collect() == [(0, *7 * [None])]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e6, 1e6) | st.sampled_from([0.0, -0.0, 1.0]),
        min_size=1,
        max_size=40,
    )
)
def test_describe_matches_numpy(spark, values):
    rows = [(value,) for value in [*values, None, np.nan, np.inf]]
    summary = describe(create_local_dataframe(spark, rows, "x double"), "x").first()
    assert summary.n_rows == len(values)
    assert summary[3:] == pytest.approx(
        np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), abs=1e-9
    )


def test_approximate_quartiles_are_within_rank_error_bound(spark):
    values = np.random.default_rng(2).exponential(size=120_000)
    summary = describe_columns_approx(
        spark.createDataFrame(pd.DataFrame({"x": values})), ["x"]
    ).first()
    assert (summary.n_rows, summary.min_value, summary.max_value) == (
        len(values),
        values.min(),
        values.max(),
    )
    ranks = [
        (values <= quartile).mean() for quartile in (summary.q1, summary.q2, summary.q3)
    ]
    assert ranks == pytest.approx([0.25, 0.5, 0.75], abs=0.001)


def test_duplicate_quantile_edges_are_merged(spark):
    df = create_local_dataframe(
        spark,
        [(x, 7, None) for x in (1, 1, 1, 1, 2, 3)],
        "x int, constant int, absent int",
    )
    assert quantile_edges(df, df.columns, 4) == {"x": [1, 1.75, 3], "constant": [7, 7]}
    assert [row.bin_no for row in with_quantile_bin(df, "x", 4).collect()] == [
        1,
        1,
        1,
        1,
        2,
        2,
    ]
    with pytest.raises(ValueError, match="too many equal values"):
        with_quantile_bin(df, "x", 4, merge_ties=False)


@pytest.mark.parametrize("expected", [[1], [1, 5], [1, 1, 2, 3, 4, 5, 5]])
def test_rank_bins_break_ties_by_key_and_differ_from_ntile(spark, expected):
    df = spark.range(len(expected)).withColumn("x", lit(3))
    cuts = RankCuts.fit(df, ["x"], "id", 5)
    assert df.select(cuts.by_rank("x"), cuts.by_value("x")).collect() == [
        (bin_no, 1) for bin_no in expected
    ]


def test_best_rows_breaks_ties_and_skips_nulls(spark):
    rows = [("a", 1, 0.5), ("a", 2, 0.9), ("a", 3, 0.9), (None, 1, 0.1), ("b", 1, None)]
    df = create_local_dataframe(spark, rows, "group string, id int, metric double")
    expected = {("a", 2, 0.9), (None, 1, 0.1)}
    assert set(best_rows(df, "metric", "id", ["group"]).collect()) == expected
    assert set(with_best_flag(df, "metric", "id", ["group"]).collect()) == {
        (*row, row in expected) for row in rows
    }
    assert top_rows(df, [desc("metric"), desc("id")], 2).select(
        "place", "id"
    ).collect() == [(1, 3), (2, 2)]


def test_approximate_quartiles_per_feature_and_class_are_within_rank_error_bound(
    spark, data_dir
):
    auth_pdf = run_sql(data_dir, "FROM card_authorizations").to_pandas()
    rows = fraud_feature_quartiles_approx(spark, data_dir).collect()
    assert len({(row.is_fraud, row.column_name) for row in rows}) == len(rows) == 2 * 29
    for row in rows:
        values = auth_pdf[row.column_name][auth_pdf["is_fraud"] == row.is_fraud]
        values = np.sort(values[np.isfinite(values)])
        expected = len(values), values.mean(), values.std(ddof=1), values[0], values[-1]
        assert (
            row.n_values,
            row.mean_value,
            row.sd_value,
            row.min_value,
            row.max_value,
        ) == pytest.approx(expected)
        for level, estimate in zip((0.25, 0.5, 0.75), (row.q1, row.q2, row.q3)):
            rank_bounds = (
                np.floor((level - 0.001) * len(values)),
                np.ceil((level + 0.001) * len(values)) + 1,
            )
            lower_bound, upper_bound = values[
                np.clip(rank_bounds, 1, len(values)).astype(int) - 1
            ]
            assert lower_bound <= estimate <= upper_bound
