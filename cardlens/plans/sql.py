"""DuckDB SQL fragments shared across packages."""

from __future__ import annotations

from collections.abc import Iterable


def all_finite(columns: Iterable[str]) -> str:
    """Build a predicate checking that none of the columns is null, NaN or infinite."""
    return " AND ".join(f"isfinite({column}::DOUBLE)" for column in columns)


def double_list(columns: Iterable[str]) -> str:
    """Build a list expression of the columns cast to ``DOUBLE``."""
    return "[" + ", ".join(f"{column}::DOUBLE" for column in columns) + "]"


def rate_aggregates(
    label_column: str, rows_alias: str, events_alias: str, rate_alias: str
) -> str:
    """Build aggregates for row count, event count and event rate."""
    return f"count(*) AS {rows_alias}, sum({label_column})::BIGINT AS {events_alias}, avg({label_column}) AS {rate_alias}"


def summary_aggregates(column: str) -> str:
    """Build aggregates for mean, sample standard deviation, min, max and interpolated quartiles."""
    return f"""
    avg({column}) AS mean_value, stddev_samp({column}) AS sd_value, min({column}) AS min_value,
    quantile_cont({column}, 0.25) AS q1, quantile_cont({column}, 0.5) AS q2, quantile_cont({column}, 0.75) AS q3,
    max({column}) AS max_value"""


def tree_traversal_ctes(
    model_name: str, source_table: str, key: str, features: Iterable[str]
) -> str:
    """Build recursive CTEs ending in ``leaves``, which holds the leaf each row reaches in each tree."""
    features = list(features)
    return f"""
nodes AS (SELECT *, list_position({features}, feature) AS axis FROM saved_trees WHERE model_name = '{model_name}'),
vectors AS (SELECT {key}, {double_list(features)} AS vector FROM {source_table}),
walk({key}, node_id) AS (
    SELECT {key}, unnest((SELECT list(node_id) FROM nodes WHERE node_depth = 0)) FROM vectors
    UNION ALL
    SELECT {key}, CASE WHEN vector[axis] > threshold AND NOT isnan(vector[axis]) THEN right_id ELSE left_id END
    FROM walk JOIN nodes USING (node_id) JOIN vectors USING ({key})
    WHERE NOT is_leaf
),
leaves AS (SELECT * FROM walk JOIN nodes USING (node_id) WHERE is_leaf)"""
