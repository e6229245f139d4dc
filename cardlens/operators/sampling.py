"""Splits, folds, permutations and samples with exact sizes.

``randomSplit`` and ``sampleBy`` match the requested sizes only on average, which can leave a test set with no
rows of a rare class. These operators collect each class's boundary rows in a seeded random order and
compare every row against them, so the table itself is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from cardlens.functions.binning import map_codes
from cardlens.functions.draws import DEFAULT_SEED, SeededRandom
from cardlens.functions.numeric import ceil_div, floor_div, total
from cardlens.operators.ordering import (
    RANDOM_COLUMN,
    order_rows,
    order_randomly,
    top_rows,
)
from cardlens.runtime import collect_bounded

TEST_FRACTION = Fraction(1, 5)
NUM_FOLDS = 5

_MAX_CLASSES = 100


def is_test_row(
    df: DataFrame,
    key: str,
    label: str = "label",
    share: Fraction = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a predicate that selects exactly ``ceil(share * n)`` rows, stratified by class.

    It references only ``key`` and ``label``, and is false for labels that do not occur in ``df``.
    """
    counts = _count_rows_by_class(df, label)
    return _within_quota(
        df,
        key,
        label,
        _allocate_quotas(math.ceil(share * sum(counts.values())), counts),
        "split",
        seed,
    )


def stratified_sample(
    df: DataFrame, key: str, size: int, label: str = "label", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``min(size, n)`` rows: one per class, with the rest allocated proportionally."""
    counts = _count_rows_by_class(df, label)
    if size < len(counts):
        raise ValueError(f"{size} rows cannot stand for {len(counts)} classes")
    if size >= sum(counts.values()):
        return df
    extra_quotas = _allocate_quotas(
        size - len(counts), {name: n_rows - 1 for name, n_rows in counts.items()}
    )
    return df.where(
        _within_quota(
            df,
            key,
            label,
            {name: 1 + n for name, n in extra_quotas.items()},
            "bound",
            seed,
        )
    )


def with_test_flag(
    df: DataFrame,
    key: str,
    label: str = "label",
    share: Fraction = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add an ``is_test`` column computed by :func:`is_test_row`."""
    return df.withColumn("is_test", is_test_row(df, key, label, share, seed))


def with_split_name(
    df: DataFrame,
    key: str,
    shares: Mapping[str, Fraction],
    label: str = "label",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign a random stratified ``split_name``. Each split gets its share of every class to within one row."""
    if sum(shares.values()) != 1:
        raise ValueError("the shares must add up to 1")
    split_index = _random_split_index(
        df, key, label, _split_boundaries(list(shares.values())), "parts", seed
    )
    return df.withColumn("split_name", lit(list(shares))[split_index])


def with_random_folds(
    df: DataFrame,
    key: str,
    label: str = "label",
    folds: int = NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign a random stratified ``fold_no`` from 1 to ``folds``. Per-class fold sizes differ by at most one."""
    fold_index = _random_split_index(
        df, key, label, _split_boundaries([Fraction(1, folds)] * folds), "folds", seed
    )
    return df.withColumn("fold_no", fold_index + 1)


def with_ordered_folds(
    df: DataFrame, key: str, label: str = "label", folds: int = NUM_FOLDS
) -> DataFrame:
    """Split each class into ``folds`` contiguous ranges in key order, adding ``class_rank`` and ``fold_no``."""
    ranked = order_rows(df, [key], by=[label]).with_rank("class_rank").rows
    fold_no = floor_div((col("class_rank") - 1) * folds, col("class_rank_total")) + 1
    return ranked.withColumn("fold_no", fold_no.cast("int")).drop("class_rank_total")


def with_random_row_number(
    df: DataFrame, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``row_no``, a reproducible random permutation of 0 to n - 1."""
    ranked = order_randomly(df, key, "shuffle", seed=seed).with_rank("row_no").rows
    return ranked.withColumn("row_no", col("row_no") - 1).drop("row_no_total")


def sample_rows(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``min(size, n)`` rows without replacement, adding a one-based ``sample_no``."""
    rand = SeededRandom(key, seed=seed).uniform("sample")
    # Keep the rows with the smallest random values. Prefiltering stops every task from sending its own
    # ``size`` candidates. The probability that fewer than ``size`` rows pass the filter is below 1e-20.
    threshold = (size + 10 * math.sqrt(size) + 100) / max(df.count(), 1)
    return top_rows(
        df.where(rand < threshold), [rand, col(key)], size
    ).withColumnRenamed("place", "sample_no")


def _count_rows_by_class(df: DataFrame, label: str) -> dict[int, int]:
    counts = dict(collect_bounded(df.groupBy(label).count(), "classes", _MAX_CLASSES))
    if None in counts:
        raise ValueError(
            f"{label} is null in {counts[None]} rows; leave them out before splitting"
        )
    return counts


def _within_quota(
    df: DataFrame,
    key: str,
    label: str,
    quotas: Mapping[int, int],
    stream: str,
    seed: int,
) -> Column:
    if not quotas:
        return lit(False)
    quota = map_codes(label, quotas)
    return quota.isNotNull() & (
        _random_split_index(df, key, label, lambda _: array(quota), stream, seed) == 0
    )


def _allocate_quotas(sample_size: int, counts: Mapping[int, int]) -> dict[int, int]:
    """Allocate ``sample_size`` across classes by the largest remainder method. Ties go to the higher label."""
    n_rows = sum(counts.values())
    quotas = {label: sample_size * count // n_rows for label, count in counts.items()}
    by_remainder = sorted(
        counts,
        key=lambda label: (sample_size * counts[label] % n_rows, label),
        reverse=True,
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _split_boundaries(shares: Sequence[Fraction]) -> Callable[[Column], Column]:
    cumulative = list(accumulate(shares))[:-1]
    return lambda n_rows: array(
        *[ceil_div(n_rows * share.numerator, share.denominator) for share in cumulative]
    )


def _random_split_index(
    df: DataFrame,
    key: str,
    label: str,
    positions_fn: Callable[[Column], Column],
    stream: str,
    seed: int,
) -> Column:
    """Return each row's zero-based split index, splitting each randomly ordered class before the given positions."""
    boundaries = order_randomly(
        df.select(key, label), key, stream, [label], seed
    ).at_positions(positions_fn)
    rand = SeededRandom(key, seed=seed).bits(stream)

    def is_at_or_after(bound: Mapping[str, object]) -> Column:
        at_or_after = (rand > bound[RANDOM_COLUMN]) | (
            (rand == bound[RANDOM_COLUMN]) & (col(key) >= bound[key])
        )
        return (col(label).eqNullSafe(bound[label]) & at_or_after).cast("int")

    return total(
        is_at_or_after(bound)
        for bound in collect_bounded(boundaries, "class boundaries", 10 * _MAX_CLASSES)
    )
