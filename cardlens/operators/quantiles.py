"""Exact quantiles and summary statistics for numeric columns.

Spark's ``percentile`` holds every distinct value of a group in one buffer, and ``summary`` does not
interpolate. These operators instead find the two order statistics around each quantile in two passes: a quantile
sketch bounds them, and then only the values within those bounds are sorted. If there are still too many for one
task, they fall back to range partitioning (:mod:`cardlens.operators.ordering`).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    lit,
    percentile_approx,
    posexplode,
    raise_error,
    sort_array,
    stddev_samp,
    struct,
    transform,
    when,
    zip_with,
)

from cardlens.functions.binning import bin_number, count_edges_below
from cardlens.functions.numeric import ceil_div, floor_div, is_finite, total
from cardlens.functions.vectors import feature_array
from cardlens.operators.ordering import order_rows
from cardlens.runtime import (
    collect_bounded,
    join_null_safe,
    create_local_dataframe,
    broadcast_or_checkpoint,
)

QUARTILES = {"q1": Fraction(1, 4), "q2": Fraction(1, 2), "q3": Fraction(3, 4)}
SUMMARY_COLUMNS = (
    "n_rows",
    "mean_value",
    "sd_value",
    "min_value",
    *QUARTILES,
    "max_value",
)
MAX_CANDIDATES = 2_000_000

_SKETCH_ACCURACY = 10_000
_VALUE, _IS_FINITE = "_value", "_is_finite"


def quantiles(
    df: DataFrame,
    column: str,
    levels: Sequence[Fraction],
    by: Sequence[str] = (),
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Compute a ``quantiles`` array from each group's finite values, with one element per level.

    Level ``p`` interpolates linearly at zero-based position ``(n - 1) * p``. Positions use integer arithmetic,
    because even a last-bit rounding error in a bin edge moves all values tied at that edge to another bin.
    ``max_candidates`` limits the number of values sorted in one task. It affects the plan, never the result.
    """
    return _compute_summaries(df, column, levels, by, max_candidates).select(
        *by, "quantiles"
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per finite ``value``, with ``column_no`` as the index into ``columns``."""
    unpivoted = df.select(
        *keep, posexplode(feature_array(columns)).alias("column_no", "value")
    )
    return unpivoted.where(is_finite("value"))


def quantile_edges(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Compute the distinct edges of ``n_bins`` equal-frequency bins per column. Ties may yield fewer bins.

    A constant column gets one bin with equal edges. Columns with no finite values are omitted.
    """
    levels = [Fraction(i, n_bins) for i in range(n_bins + 1)]
    column_quantiles = quantiles(
        unpivot_columns(df, columns), "value", levels, ["column_no"]
    )
    edges = {}
    for row in collect_bounded(column_quantiles, "columns", len(columns)):
        distinct_edges = sorted(set(row.quantiles))
        edges[columns[row.column_no]] = (
            distinct_edges if len(distinct_edges) > 1 else distinct_edges * 2
        )
    return edges


def with_quantile_bin(
    df: DataFrame, column: str, n_bins: int, merge_ties: bool = True
) -> DataFrame:
    """Add a one-based ``bin_no``. Merge bins with duplicate edges, or raise if ``merge_ties`` is false."""
    edges = quantile_edges(df, [column], n_bins).get(column)
    if edges and not merge_ties and len(set(edges)) <= n_bins:
        raise ValueError(
            f"{column} has too many equal values for {n_bins} bins; bin it by rank instead"
        )
    bin_no = bin_number(column, edges, include_lowest=True) if edges else lit(None)
    return df.withColumn("bin_no", bin_no.cast("int"))


@dataclass(frozen=True)
class RankCuts:
    """Rank-based boundaries of equal-frequency bins for each column, with ties broken by ``key``."""

    key: str
    last_rows: Mapping[str, Sequence[Row]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], key: str, n_bins: int
    ) -> RankCuts:
        """Find the last row of every bin except the highest. ``df`` is read several times but never sorted."""

        def get_positions(n_rows: Column) -> Column:
            return array(
                *[floor_div((n_rows - 1) * i, n_bins) for i in range(1, n_bins)]
            )

        ranking = order_rows(
            unpivot_columns(df, columns, keep=[key]), ["value", key], by=["column_no"]
        )
        boundaries = collect_bounded(
            ranking.at_positions(get_positions), "bin boundaries", len(columns) * n_bins
        )
        return cls(
            key,
            {
                name: [row for row in boundaries if row.column_no == i]
                for i, name in enumerate(columns)
            },
        )

    def by_rank(self, name: str) -> Column:
        """Return the one-based bin number by rank. Equal values can fall in different bins."""
        value, key = col(name), col(self.key)
        is_above = [
            (value > row.value) | ((value == row.value) & (key > row[self.key]))
            for row in self.last_rows[name]
        ]
        return 1 + total(condition.cast("int") for condition in is_above)

    def by_value(self, name: str) -> Column:
        """Return a fitted row's bin: 1 plus the number of inner quantiles below its value. Equal values share a bin."""
        return 1 + count_edges_below(name, [row.value for row in self.last_rows[name]])


def describe(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each group's finite values."""
    return (
        _compute_summaries(df, column, list(QUARTILES.values()), by, MAX_CANDIDATES)
        .select("*", *_quartile_columns())
        # With no grouping columns, this aggregation returns a row even if there are no finite values.
        .groupBy(*by)
        .agg(*[F.max(name).alias(name) for name in SUMMARY_COLUMNS])
        .fillna(0, ["n_rows"])
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run :func:`describe` on several columns in the same passes, returning one row per ``column_name``."""
    names = create_local_dataframe(
        df.sparkSession, enumerate(columns), "column_no int, column_name string"
    )
    summaries = describe(unpivot_columns(df, columns), "value", ["column_no"])
    return (
        names.join(summaries, "column_no", "left")
        .drop("column_no")
        .fillna(0, ["n_rows"])
    )


def describe_columns_approx(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = 2e-4,
) -> DataFrame:
    """Compute exact moments, min and max, plus quartiles within ``rank_error`` of their true rank, in one pass."""
    levels = [float(level) for level in QUARTILES.values()]
    approx_quartiles = percentile_approx("value", levels, round(1 / rank_error)).alias(
        "quantiles"
    )
    return (
        unpivot_columns(df, columns, by)
        .groupBy(*by, "column_no")
        .agg(*_moments("value"), approx_quartiles)
        .select(
            "*",
            lit(list(columns))[col("column_no")].alias("column_name"),
            *_quartile_columns(),
        )
        .select(*by, "column_name", *SUMMARY_COLUMNS)
    )


def _compute_summaries(
    df: DataFrame,
    column: str,
    levels: Sequence[Fraction],
    by: Sequence[str],
    max_candidates: int,
) -> DataFrame:
    """Compute the moments and ``quantiles`` of each group with at least one finite value."""
    numerators = lit([level.numerator for level in levels])
    denominators = lit([level.denominator for level in levels])

    def get_positions(n_rows: Column) -> Column:
        def get_floor_and_ceil(numerator: Column, denominator: Column) -> Column:
            scaled = (n_rows - 1) * numerator
            return array(floor_div(scaled, denominator), ceil_div(scaled, denominator))

        return flatten(zip_with(numerators, denominators, get_floor_and_ceil))

    def interpolate(numerator: Column, level_index: Column) -> Column:
        lower, upper = (
            get("found", 2 * level_index + offset)[_VALUE] for offset in (0, 1)
        )
        remainder = ((col("n_rows") - 1) * numerator) % denominators[level_index]
        return lower + (upper - lower) * (remainder / denominators[level_index])

    # The flag doubles as a join key when there are no grouping columns.
    keys = [*by, _IS_FINITE]
    values = df.select(
        *by,
        is_finite(column).alias(_IS_FINITE),
        col(column).cast("double").alias(_VALUE),
    )
    bound_levels = [
        min(max(level + sign * 2 / _SKETCH_ACCURACY, 0.0), 1.0)
        for level in levels
        for sign in (-1, 1)
    ]
    bounds = percentile_approx(_VALUE, bound_levels, _SKETCH_ACCURACY).alias(
        "_brackets"
    )
    group_stats = broadcast_or_checkpoint(
        values.where(_IS_FINITE).groupBy(*keys).agg(*_moments(_VALUE), bounds)
    )

    # Each requested interval spans four times the rank error, and each bound may be off by one more.
    if group_stats.where(
        col("n_rows") / _SKETCH_ACCURACY * 6 * len(levels) > max_candidates
    ).isEmpty():
        order_stats = _select_values_at_ranks(
            join_null_safe(values, group_stats, keys), keys, len(levels), get_positions
        )
    else:
        n_values = group_stats.agg(F.sum("n_rows")).first()[0]
        order_stats = order_rows(
            values.where(_IS_FINITE), [_VALUE], keys, n_rows=n_values
        ).at_positions(get_positions)
    collected = order_stats.groupBy(*keys).agg(
        sort_array(collect_list(struct("slot", _VALUE))).alias("found")
    )
    return join_null_safe(collected, group_stats, keys).withColumn(
        "quantiles", transform(numerators, interpolate)
    )


def _select_values_at_ranks(
    values: DataFrame,
    keys: Sequence[str],
    n_intervals: int,
    positions_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return the value at each zero-based position from ``positions_fn``, indexed by ``slot``.

    Positions must lie within or directly next to one of the group's sketch intervals. Each distinct value inside an
    interval is aggregated separately. Values between two intervals are aggregated together, so only their count,
    min and max are shuffled.
    """
    value = col(_VALUE)
    position = col("_position")
    intervals = [
        (col("_brackets")[2 * i], col("_brackets")[2 * i + 1])
        for i in range(n_intervals)
    ]
    n_lower_reached = total((value >= lower).cast("int") for lower, _ in intervals)
    n_upper_exceeded = total((value > upper).cast("int") for _, upper in intervals)
    value_at_position = (
        when(position == col("_through") - 1, col("_highest"))
        .when(
            expr("_lowest = _highest OR _position = _through - _size"), col("_lowest")
        )
        .otherwise(raise_error("the quantile sketch broke its error bound"))
    )
    return (
        values.groupBy(
            *keys,
            "n_rows",
            n_upper_exceeded,
            when(n_lower_reached > n_upper_exceeded, value),
        )
        .agg(
            count("*").alias("_size"),
            F.min(value).alias("_lowest"),
            F.max(value).alias("_highest"),
        )
        .withColumn(
            "_through",
            F.sum("_size").over(Window.partitionBy(*keys).orderBy("_lowest")),
        )
        .select("*", posexplode(positions_fn(col("n_rows"))).alias("slot", "_position"))
        .where("_position >= _through - _size AND _position < _through")
        .select(*keys, "slot", value_at_position.alias(_VALUE))
    )


def _moments(column: str) -> list[Column]:
    value = col(column).cast("double")
    return [
        count(value).alias("n_rows"),
        avg(value).alias("mean_value"),
        stddev_samp(value).alias("sd_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def _quartile_columns() -> list[Column]:
    return [col("quantiles")[index].alias(name) for index, name in enumerate(QUARTILES)]
