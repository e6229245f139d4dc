"""Tests for nearest-neighbour search and oversampling against a brute-force reference."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from cardlens.functions.vectors import squared_distance_lower_bounds
from cardlens.plans.fraud import preparation
from cardlens.plans.fraud.sql import FRAUD_STANDARDIZED_FEATURES
from cardlens.runtime import create_local_dataframe
from tests.support import to_matrix, run_sql, brute_force_neighbours


def make_examples(spark, vectors, labels=None):
    labels = [0] * len(vectors) if labels is None else labels
    rows = [
        (row_id, label, list(vector))
        for row_id, (label, vector) in enumerate(zip(labels, vectors))
    ]
    return create_local_dataframe(
        spark, rows, "id long, label int, features array<double>"
    )


def group_neighbours_by_query(neighbours_df):
    neighbours = defaultdict(list)
    for row in neighbours_df.orderBy("neighbour_no").collect():
        neighbours[row[0]].append((row.distance, row.neighbour_id))
        assert row.neighbour_no == len(neighbours[row[0]])
    return neighbours


@pytest.mark.parametrize("scale", [1e-25, 1.0, 1e9])
def test_single_precision_lower_bounds_never_exceed_squared_distance(scale):
    rng = np.random.default_rng(8)
    vectors = scale * (rng.normal(size=(400, 30)) + rng.choice([0, 1e4], (400, 1)))
    lower_bounds = np.vstack(
        [block for _, block in squared_distance_lower_bounds(vectors, vectors)]
    )
    assert (lower_bounds <= np.square(vectors[:, None] - vectors).sum(axis=2)).all()


class NeighbourReference:
    """Valid labelled authorizations, standardised by DuckDB, with the exact nearest neighbours of each fraud row."""

    def __init__(self, data_dir):
        query = f"FROM ({FRAUD_STANDARDIZED_FEATURES}) JOIN card_authorizations USING (auth_id) WHERE is_labelled"
        self.folder = data_dir
        self.rows = run_sql(data_dir, query).to_pandas().set_index("auth_id")
        fraud_pdf = self.rows[self.rows["is_fraud"] == 1]
        self.n_frauds, self.n_normals = len(fraud_pdf), len(self.rows) - len(fraud_pdf)
        self.among_frauds, self.among_all = (
            brute_force_neighbours(
                fraud_pdf.index,
                to_matrix(fraud_pdf["features"]),
                pdf.index,
                to_matrix(pdf["features"]),
            )
            for pdf in (fraud_pdf, self.rows)
        )

    def recall(self, exact_neighbours, pairs):
        """Return the fraction of distinct (query, neighbour) pairs within the query's fifth-nearest distance."""
        vectors = self.rows["features"]
        return np.mean(
            [
                np.linalg.norm(vectors[a] - vectors[b])
                <= exact_neighbours[a][-1][0] + 1e-9
                for a, b in set(pairs)
            ]
        )

    def assert_interpolated(self, synthetic_pdf, exact=True):
        base, neighbour = (
            to_matrix(self.rows["features"][synthetic_pdf[name]])
            for name in ("base_id", "neighbour_id")
        )
        gap = synthetic_pdf[["gap"]].to_numpy()
        assert ((gap >= 0) & (gap < 1)).all()
        assert np.allclose(
            to_matrix(synthetic_pdf["features"]),
            base + gap * (neighbour - base),
            rtol=0,
            atol=1e-9,
        )
        pairs = list(zip(synthetic_pdf["base_id"], synthetic_pdf["neighbour_id"]))
        assert self.recall(self.among_frauds, pairs) >= 0.9
        for base_id, neighbour_id in pairs if exact else ():
            assert neighbour_id in [
                expected_id for _, expected_id in self.among_frauds[base_id]
            ]


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def usable(request):
    return NeighbourReference(request.getfixturevalue(request.param))


def test_smote_balances_classes(spark, usable):
    result_pdf = preparation.fraud_smote_rebalance(spark, usable.folder).toPandas()
    original_pdf = result_pdf[~result_pdf["is_synthetic"]]
    synthetic_pdf = result_pdf[result_pdf["is_synthetic"]]
    assert sorted(original_pdf["row_id"]) == sorted(usable.rows.index)
    assert original_pdf[["base_id", "neighbour_id", "gap"]].isna().all(axis=None)
    assert sorted(synthetic_pdf["row_id"]) == list(
        range(1, usable.n_normals - usable.n_frauds + 1)
    )
    assert result_pdf["is_fraud"].mean() == 0.5
    assert synthetic_pdf["base_id"].nunique() > 0.5 * usable.n_frauds
    usable.assert_interpolated(synthetic_pdf)


def test_adasyn_allocates_synthetic_rows_by_hardness(spark, data_dir):
    reference = NeighbourReference(data_dir)
    synthetic_pdf = preparation.fraud_adasyn_rebalance(spark, data_dir).toPandas()
    hardness_by_id = {
        base_id: sum(
            int(reference.rows["is_fraud"][neighbour_id] == 0)
            for _, neighbour_id in neighbours
        )
        for base_id, neighbours in reference.among_all.items()
    }
    rows_per_hardness = Fraction(
        reference.n_normals // 10 - reference.n_frauds, sum(hardness_by_id.values())
    )
    expected = [
        (base_id, i + 1, hardness)
        for base_id, hardness in hardness_by_id.items()
        for i in range(round(rows_per_hardness * hardness))
    ]
    assert sorted(
        zip(
            synthetic_pdf["base_id"],
            synthetic_pdf["copy_no"],
            synthetic_pdf["hardness"],
        )
    ) == sorted(expected)
    reference.assert_interpolated(synthetic_pdf)


def test_approximate_neighbours_have_correct_labels_and_exact_distances(spark, usable):
    result_pdf = preparation.fraud_nearest_neighbours_approx(
        spark, usable.folder
    ).toPandas()
    assert Counter(result_pdf["auth_id"]) == dict.fromkeys(usable.among_all, 5)
    assert list(result_pdf["neighbour_is_fraud"]) == list(
        usable.rows["is_fraud"][result_pdf["neighbour_id"]]
    )
    base, neighbour = (
        to_matrix(usable.rows["features"][result_pdf[name]])
        for name in ("auth_id", "neighbour_id")
    )
    assert list(result_pdf["distance"]) == pytest.approx(
        np.linalg.norm(base - neighbour, axis=1), abs=1e-9
    )
    assert (
        usable.recall(
            usable.among_all, zip(result_pdf["auth_id"], result_pdf["neighbour_id"])
        )
        >= 0.9
    )


def test_approximate_smote_balances_classes(spark, usable):
    result_pdf = preparation.fraud_smote_rebalance_approx(
        spark, usable.folder
    ).toPandas()
    assert result_pdf["is_fraud"].mean() == 0.5
    usable.assert_interpolated(result_pdf[result_pdf["is_synthetic"]], exact=False)


def test_approximate_adasyn_allocates_synthetic_rows_by_hardness(spark, usable):
    result_pdf = preparation.fraud_adasyn_rebalance_approx(
        spark, usable.folder
    ).toPandas()
    base_pdf = result_pdf[result_pdf["copy_no"] == 0].set_index("base_id")
    synthetic_pdf = result_pdf[result_pdf["copy_no"] > 0]
    assert sorted(base_pdf.index) == sorted(usable.among_all)
    assert list(base_pdf["hardness"]) == [
        (usable.rows["is_fraud"][ids] == 0).sum() for ids in base_pdf["near_ids"]
    ]
    assert (
        usable.recall(usable.among_all, base_pdf["near_ids"].explode().items()) >= 0.9
    )
    rows_per_hardness = Fraction(
        max(usable.n_normals // 10 - usable.n_frauds, 0),
        int(base_pdf["hardness"].sum()) or 1,
    )
    expected_counts = {
        base_id: round(rows_per_hardness * hardness)
        for base_id, hardness in base_pdf["hardness"].items()
    }
    assert Counter(synthetic_pdf["base_id"]) == Counter(expected_counts)
    if len(synthetic_pdf):
        usable.assert_interpolated(synthetic_pdf, exact=False)
