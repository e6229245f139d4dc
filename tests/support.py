"""Comparison helpers and brute-force reference implementations of the library's distributed algorithms."""

import itertools
import math
from pathlib import Path

import duckdb
import numpy as np


def run_sql(data_dir, statement):
    """Run a DuckDB statement over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def simulate_executor_loss(spark, monkeypatch):
    """Simulate executor loss by dropping all shuffle outputs and cached blocks after each patched action."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def with_executor_loss(action):
        def wrapper(*args, **kwargs):
            result = action(*args, **kwargs)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            return result

        return wrapper

    dataframe_cls = type(spark.range(0))
    for name in ("checkpoint", "collect", "count", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, with_executor_loss(getattr(dataframe_cls, name))
        )


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if value is None:
        return (0, 0)
    return (1, value)


def _close(left, right, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def to_matrix(column):
    """Convert a pandas column of vectors to a NumPy matrix."""
    return np.array(column.tolist(), dtype=float)


def pairwise_distances(left, right):
    """Return the pairwise Euclidean distances between the rows of two matrices."""
    return np.array([np.sqrt(np.square(right - row).sum(axis=1)) for row in left])


def standardise_columns(values):
    """Centre each column and divide it by its population standard deviation, or by 1 if it is constant."""
    values = np.asarray(values, dtype=float)
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), 1
    )


def pairwise_auc(labels, scores):
    """Compute ROC AUC as the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def fit_logistic_newton(features, targets, weights=None, penalty=0.0):
    """Fit weighted logistic regression by Newton's method; return the coefficients, then the unpenalised intercept."""
    design = np.column_stack([features, np.ones(len(targets))])
    weights = np.ones(len(targets)) if weights is None else weights
    ridge = np.diag([penalty] * (design.shape[1] - 1) + [0.0])

    def loss(params):
        return (
            weights @ (np.logaddexp(0, design @ params) - targets * (design @ params))
            + params @ ridge @ params / 2
        )

    solution = np.zeros(design.shape[1])
    for _ in range(100):
        probabilities = np.exp(-np.logaddexp(0, -design @ solution))
        hessian = (
            design.T * weights * probabilities * (1 - probabilities)
        ) @ design + ridge
        step = np.linalg.solve(
            hessian, design.T @ (weights * (probabilities - targets)) + ridge @ solution
        )
        while loss(solution - step) > loss(solution) + 1e-9:
            step /= 2
        solution -= step
    return solution


def fit_platt_parameters(labels, scores):
    """Fit Platt scaling with smoothed targets on all rows and return the slope and intercept."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    n_positives = (labels == 1).sum()
    n_negatives = (labels == 0).sum()
    targets = np.where(
        labels == 1, (n_positives + 1) / (n_positives + 2), 1 / (n_negatives + 2)
    )
    slope, intercept = fit_logistic_newton(standardise_columns(scores), targets)
    return slope / scores.std(), intercept - slope * scores.mean() / scores.std()


def brute_force_neighbours(query_ids, queries, candidate_ids, candidates, k=5):
    """Return each query's exact k nearest neighbours as (distance, id) pairs, excluding the query itself."""
    return {
        query_id: sorted(
            (distance, other_id)
            for distance, other_id in zip(row, candidate_ids)
            if other_id != query_id
        )[:k]
        for query_id, row in zip(query_ids, pairwise_distances(queries, candidates))
    }


def reference_silhouettes(points, clusters):
    """Compute each point's silhouette coefficient directly from the definition."""
    clusters, silhouettes = np.asarray(clusters), []
    cluster_masks = {cluster: clusters == cluster for cluster in set(clusters)}
    for distances, own_cluster in zip(pairwise_distances(points, points), clusters):
        if cluster_masks[own_cluster].sum() == 1:
            silhouettes.append(0.0)
            continue
        a = distances[cluster_masks[own_cluster]].sum() / (
            cluster_masks[own_cluster].sum() - 1
        )
        b = min(
            distances[mask].mean()
            for cluster, mask in cluster_masks.items()
            if cluster != own_cluster
        )
        silhouettes.append((b - a) / max(a, b))
    return np.array(silhouettes)


def reference_kmeans(points, centroids, max_iterations=300):
    """Run k-means from the given centroids and return the final centroids and zero-based cluster assignments."""
    centroids = np.array(centroids, dtype=float)
    assignments = None
    for _ in range(max_iterations + 1):
        previous = assignments
        assignments = pairwise_distances(centroids, points).argmin(axis=0)
        if np.array_equal(previous, assignments):
            break
        for cluster in np.unique(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    return centroids, assignments


def coalition_value(model, row, feature_mask):
    """Return a tree model's expected output given the features in ``feature_mask``, marginalising over the rest."""

    def evaluate_node(node):
        if model.feature[node] < 0:
            return model.value[node]
        left, right = model.left[node], model.right[node]
        goes_right = row[model.feature[node]] > model.threshold[node]
        right_weight = np.where(
            feature_mask[model.feature[node]],
            goes_right,
            model.cover[right] / model.cover[node],
        )
        return (1 - right_weight) * evaluate_node(left) + right_weight * evaluate_node(
            right
        )

    return sum(evaluate_node(root) for root in model.roots)


def reference_shapley_values(model, row):
    """Compute exact Shapley values for one row by enumerating all feature subsets."""
    n_features = len(row)
    subsets = np.array(list(itertools.product([False, True], repeat=n_features))).T
    subset_values = coalition_value(model, row, subsets) + np.zeros(2**n_features)
    weight_by_size = np.array(
        [
            1 / (n_features * math.comb(n_features - 1, size))
            for size in range(n_features)
        ]
    )
    return np.array(
        [
            weight_by_size[subsets.sum(axis=0)[~mask]]
            @ (subset_values[mask] - subset_values[~mask])
            for mask in subsets
        ]
    )
