"""Ranks, running totals and order statistics without sorting a whole group in one task.

A window over an entire table, or over a heavily skewed group, runs on one core. These operators
range-partition the rows into buckets with fixed boundaries, apply the window within each bucket, and add
the totals of the preceding buckets as an offset. Bucket assignment depends only on a row's values, so
it is deterministic when a partition is recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from cardlens.functions.draws import DEFAULT_SEED, SeededRandom
from cardlens.runtime import (
    join_null_safe,
    broadcast_or_checkpoint,
    get_num_shuffle_partitions,
)

RANDOM_COLUMN = "_draw"

_BUCKET_COLUMN = "_bucket"
_BUCKETS_PER_TASK = 4
_ROWS_PER_BUCKET = 2_000_000
_MAX_BUCKET_BITS = 16
_SAMPLED_ROWS_PER_BUCKET = 16


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each ``by`` group. Create with :func:`order_rows` or :func:`order_randomly`.

    Each method scans the rows once, without shuffling them, to compute per-bucket aggregates.
    """

    frame: DataFrame
    order: tuple[str, ...]
    by: tuple[str, ...]
    descending: frozenset[str] = frozenset()

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with any added columns, excluding internal ones."""
        return self.frame.drop(_BUCKET_COLUMN, RANDOM_COLUMN)

    def with_running_totals(self, **values: Column) -> OrderedRows:
        """Add each value's inclusive running total as ``name`` and its group total as ``name_total``.

        The sort order must have no ties, and the values must be non-null.
        """
        running_window = self._within_bucket().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partial = self.frame.withColumns(
            {name: F.sum(value).over(running_window) for name, value in values.items()}
        )
        offsets = broadcast_or_checkpoint(
            self._offsets(values).drop(*[f"_{name}_within" for name in values])
        )
        joined = join_null_safe(partial, offsets, self._part)
        totals = joined.withColumns(
            {name: col(name) + col(f"_{name}_before") for name in values}
        )
        return replace(self, frame=totals.drop(*[f"_{name}_before" for name in values]))

    def with_rank(self, name: str = "rank") -> OrderedRows:
        """Add the one-based row number within each group as ``name`` and the group size as ``name_total``."""
        return self.with_running_totals(**{name: lit(1)})

    def with_adjacent(self, *columns: str) -> OrderedRows:
        """Add the lag and lead of the given non-null columns as ``previous_name`` and ``next_name``.

        The lag is null on a group's first row, and the lead on its last. The sort order must have no ties.
        """
        sort_key = _sort_key(self.order, self.descending)
        within_bucket = self._within_bucket()
        across_buckets = self._across_buckets()
        shifted_cols = {}
        boundary_aggs = []
        boundary_cols = {}
        coalesced_cols = {}
        for prefix, shift_fn, boundary_fn in (
            ("previous", lag, max_by),
            ("next", lead, min_by),
        ):
            for name in columns:
                output_col = f"{prefix}_{name}"
                temp_col = f"_{prefix}_{name}"
                shifted_cols[output_col] = shift_fn(name).over(within_bucket)
                boundary_aggs.append(boundary_fn(name, sort_key).alias(temp_col))
                boundary_cols[temp_col] = shift_fn(temp_col).over(across_buckets)
                coalesced_cols[output_col] = coalesce(output_col, temp_col)
        boundaries = broadcast_or_checkpoint(
            self.frame.groupBy(*self._part)
            .agg(*boundary_aggs)
            .withColumns(boundary_cols)
        )
        joined = join_null_safe(
            self.frame.withColumns(shifted_cols), boundaries, self._part
        )
        return replace(
            self, frame=joined.withColumns(coalesced_cols).drop(*boundary_cols)
        )

    def at_positions(self, positions_fn: Callable[[Column], Column]) -> DataFrame:
        """Return the sort column values at the given zero-based positions in each group. Ties are allowed.

        ``positions_fn`` maps the group size to an array of positions, and may refer to the ``by`` columns.
        The result has the ``by`` and sort columns, ``slot`` (the index into that array) and ``n_rows``
        (the group size). Only the distinct values of buckets containing a requested position are shuffled.
        """
        local_positions = transform(
            positions_fn(col("n_total")), lambda position: position - col("_n_before")
        )
        target_buckets = broadcast_or_checkpoint(
            self._offsets({"n": lit(1)})
            .withColumn("_positions", local_positions)
            .where(
                exists(
                    "_positions",
                    lambda position: (position >= 0) & (position < col("_n_within")),
                )
            )
        )
        value_counts = (
            join_null_safe(self.frame, target_buckets.select(*self._part), self._part)
            .groupBy(*self._part, *self.order)
            .agg(count("*").alias("_copies"))
            .withColumn("_through", F.sum("_copies").over(self._within_bucket()))
        )
        return (
            join_null_safe(value_counts, target_buckets, self._part)
            .select("*", posexplode("_positions").alias("slot", "_position"))
            .where("_position >= _through - _copies AND _position < _through")
            .select(*self.by, *self.order, "slot", col("n_total").alias("n_rows"))
        )

    @property
    def _part(self) -> list[str]:
        return [_BUCKET_COLUMN, *self.by]

    def _within_bucket(self) -> WindowSpec:
        sort_exprs = [
            desc(name) if name in self.descending else asc(name) for name in self.order
        ]
        return Window.partitionBy(*self._part).orderBy(*sort_exprs)

    def _across_buckets(self) -> WindowSpec:
        """Return a window over one row per bucket, so its size is bounded regardless of group size."""
        return Window.partitionBy(*self.by).orderBy(_BUCKET_COLUMN)

    def _offsets(self, values: Mapping[str, Column]) -> DataFrame:
        """Sum each value within each bucket, over the preceding buckets, and over the whole group."""
        preceding_window = self._across_buckets().rowsBetween(
            Window.unboundedPreceding, -1
        )
        group_window = self._across_buckets().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums, offsets = [], {}
        for name, value in values.items():
            bucket_sum_col = f"_{name}_within"
            sums.append(F.sum(value).alias(bucket_sum_col))
            offsets[f"_{name}_before"] = coalesce(
                F.sum(bucket_sum_col).over(preceding_window), lit(0)
            )
            offsets[f"{name}_total"] = F.sum(bucket_sum_col).over(group_window)
        return self.frame.groupBy(*self._part).agg(*sums).withColumns(offsets)


def order_rows(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    descending: Collection[str] = (),
    n_rows: int | None = None,
) -> OrderedRows:
    """Order each ``by`` group by the ``order`` columns. Descending columns must be numeric and non-null.

    Bucket boundaries come from a bounded sample of the combined group and sort keys, so a large group spans
    many buckets. They affect only how work is distributed, never the result. ``df`` is read several times,
    so pass a table scan or a materialized DataFrame. Passing ``n_rows``, if known, saves one read.
    """
    keyed = df.withColumn("_key", _sort_key([*by, *order], descending))
    levels = _build_search_tree(
        keyed.select("_key"), df.count() if n_rows is None else n_rows
    )
    # Binary search with one projection per tree level. A higher-order function would be several times slower.
    projections, node = [], lit(0)
    for depth, boundaries in enumerate(levels):
        goes_right = when(col("_key") > get(boundaries, node), 1).otherwise(0)
        projections.append((2 * node + goes_right).alias(f"_node{depth}"))
        node = col(f"_node{depth}")
    bucketed = keyed.select("*", *projections).select(
        *df.columns, node.alias(_BUCKET_COLUMN)
    )
    return OrderedRows(bucketed, tuple(order), tuple(by), frozenset(descending))


def order_randomly(
    df: DataFrame,
    key: str,
    stream: str,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> OrderedRows:
    """Order each ``by`` group randomly. The order depends only on the unique ``key``, stream and seed."""
    rand = SeededRandom(key, seed=seed).bits(stream)
    bucketed = df.withColumns(
        {RANDOM_COLUMN: rand, _BUCKET_COLUMN: shiftright(rand, 64 - _bucket_bits(df))}
    )
    return OrderedRows(bucketed, (RANDOM_COLUMN, key), tuple(by))


def top_rows(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in the given order, with a one-based row number in ``place``.

    Each task keeps only its local top ``limit`` rows, and the window processes at most ``limit`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(row_number.alias("place"), "*")


def best_rows(
    df: DataFrame, metric: str, tie_break: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the highest non-null ``metric`` per group, breaking ties by lowest ``tie_break``."""
    best = min_by(
        struct(*df.columns), _sort_key([metric, tie_break], descending=[metric])
    )
    best_per_group = (
        df.where(col(metric).isNotNull()).groupBy(*by).agg(best.alias("_best"))
    )
    return best_per_group.where(col("_best").isNotNull()).select("_best.*")


def with_best_flag(
    df: DataFrame, metric: str, tie_break: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_best``, true where ``tie_break`` matches that of the group's :func:`best_rows` result."""
    best_per_group = best_rows(df.select(*by, metric, tie_break), metric, tie_break, by)
    flags = broadcast_or_checkpoint(
        best_per_group.select(*by, tie_break, lit(True).alias("is_best"))
    )
    return join_null_safe(df, flags, [*by, tie_break], "left").fillna(
        False, ["is_best"]
    )


def _sort_key(columns: Sequence[str], descending: Collection[str]) -> Column:
    fields = [-col(name) if name in descending else col(name) for name in columns]
    return (
        fields[0]
        if len(fields) == 1
        else struct(*[field.alias(name) for field, name in zip(fields, columns)])
    )


def _bucket_bits(df: DataFrame, n_rows: int = 0) -> int:
    n_buckets = max(
        _BUCKETS_PER_TASK * get_num_shuffle_partitions(df), n_rows // _ROWS_PER_BUCKET
    )
    return min((n_buckets - 1).bit_length(), _MAX_BUCKET_BITS)


def _build_search_tree(keys: DataFrame, n_rows: int) -> list[Column]:
    """Build one literal array of sampled boundaries per tree level: the median, then Q1 and Q3, and so on."""
    n_bits = _bucket_bits(keys, n_rows)
    fraction = min(1.0, (_SAMPLED_ROWS_PER_BUCKET << n_bits) / max(n_rows, 1))
    sample = keys.sample(fraction, seed=DEFAULT_SEED).agg(
        sort_array(collect_list("_key")).alias("keys")
    )
    levels = [
        f"to_json(transform(sequence(1L, {2 << depth}, 2), odd -> get(keys, int(odd * size(keys) div {2 << depth}))))"
        for depth in range(n_bits)
    ]
    return [
        from_json(lit(bounds), sample.schema["keys"].dataType)
        for bounds in sample.selectExpr(*levels).first()
    ]
