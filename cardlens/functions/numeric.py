"""Numeric column expressions that are safe on dirty data and under ANSI mode."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    exp,
    expr,
    lit,
    nanvl,
    try_divide,
    when,
)

ColumnOrName = Column | str

LOWEST_CREDIT_SCORE = 300
HIGHEST_CREDIT_SCORE = 850


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """Format ``value`` as a SQL double literal that round-trips exactly."""
    return f"double('{float(value)!r}')"


def is_finite(*columns: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite, otherwise false. Never returns null."""
    conditions = [
        f"{name} IS NOT NULL AND abs(double({name})) < double('inf')"
        for name in map(quoted, columns)
    ]
    return expr(" AND ".join(conditions))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null, in a form that supports Parquet predicate pushdown."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def is_binary(value: ColumnOrName) -> Column:
    """Return true for 0 and 1, otherwise false. Never returns null."""
    value = as_column(value)
    return value.isNotNull() & value.isin(0, 1)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return nanvl(as_column(value), lit(None).cast("double"))


def total(columns: Iterable[Column]) -> Column:
    """Sum columns row-wise, returning null if any is null and 0 if there are no columns."""
    return reduce(operator.add, columns, lit(0))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def floor_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide non-negative integers and round down, without casting to double."""
    return call_function("div", numerator, lit(denominator))


def ceil_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide non-negative integers and round up, without casting to double."""
    return floor_div(numerator + denominator - 1, denominator)


def clip(value: ColumnOrName, lower: float, upper: float) -> Column:
    """Clip ``value`` to ``[lower, upper]``, preserving nulls."""
    value = as_column(value)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def sigmoid(log_odds: ColumnOrName) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-as_column(log_odds)))


def is_flagged(score: ColumnOrName, threshold: Column | float = 0.5) -> Column:
    """Check whether a score is at or above the alert threshold."""
    return as_column(score) >= threshold


def credit_score(
    default_probability: ColumnOrName,
    min_score: int = LOWEST_CREDIT_SCORE,
    max_score: int = HIGHEST_CREDIT_SCORE,
) -> Column:
    """Map a probability of default linearly to an unrounded credit score. Higher scores mean lower risk."""
    return max_score - (max_score - min_score) * as_column(default_probability)
