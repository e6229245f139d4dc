"""Row-level data quality checks on numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    map_filter,
    map_from_arrays,
)

from cardlens.functions.numeric import is_finite, quoted
from cardlens.runtime import create_local_dataframe
from cardlens.sources.tables import COMPONENT_COLUMNS

# Maps each validated column to the SQL predicate that its finite values must satisfy.
Rules = Mapping[str, str]

SCORING_RULES: Rules = {
    **dict.fromkeys(COMPONENT_COLUMNS, "true"),
    "amount": "amount >= 0",
    "time_s": "time_s >= 0",
}
AUTHORIZATION_RULES: Rules = {**SCORING_RULES, "is_fraud": "is_fraud IN (0, 1)"}

VIOLATION_TYPES = ("null", "not_finite", "out_of_range")


def satisfies_rules(rules: Rules) -> Column:
    """Return a predicate that is true when every validated column is finite and in range. It is never null."""
    return is_finite(*rules) & expr(
        " AND ".join(f"({rule})" for rule in rules.values())
    )


def bad_columns(rules: Rules) -> Column:
    """Return a map from each invalid column in the row to its violation type, one of :data:`VIOLATION_TYPES`."""
    violation_exprs = ", ".join(
        f"CASE WHEN {quoted(name)} IS NULL THEN 'null'"
        f" WHEN NOT abs(double({quoted(name)})) < double('inf') THEN 'not_finite'"
        f" WHEN NOT ({rule}) THEN 'out_of_range' END"
        for name, rule in rules.items()
    )
    violations_by_column = map_from_arrays(
        lit(list(rules)), expr(f"array({violation_exprs})")
    )
    return map_filter(violations_by_column, lambda _, violation: violation.isNotNull())


def find_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return each row that fails validation once, with its violations in ``bad_columns``."""
    return df.where(~satisfies_rules(rules)).withColumn(
        "bad_columns", bad_columns(rules)
    )


def count_violations(
    invalid_df: DataFrame, columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Count violations by type and valid values for each validated column of a table with ``n_rows`` rows.

    ``invalid_df`` is the result of :func:`find_invalid_rows`, so the source table is not scanned again.
    """
    counts_df = (
        invalid_df.select(explode("bad_columns").alias("column_name", "problem"))
        .groupBy("column_name")
        .agg(
            *[
                count_if(col("problem") == violation).alias(f"n_{violation}")
                for violation in VIOLATION_TYPES
            ]
        )
    )
    columns_df = create_local_dataframe(
        invalid_df.sparkSession,
        [(name, n_rows) for name in columns],
        "column_name string, n_rows bigint",
    )
    n_valid = (
        col("n_rows") - col("n_null") - col("n_not_finite") - col("n_out_of_range")
    )
    return (
        columns_df.join(counts_df, "column_name", "left")
        .fillna(0)
        .withColumn("n_valid", n_valid)
    )
