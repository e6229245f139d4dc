"""Deterministic random columns that depend only on a row's key, a seed and a stream name.

``rand(seed)`` depends on partitioning and row order, so a task retry can produce different values.
Hashing the key keeps the values stable across retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    cos,
    lit,
    log1p,
    pmod,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    xxhash64,
)

from cardlens.functions.binning import count_edges_below
from cardlens.functions.numeric import ColumnOrName

DEFAULT_SEED = 42
_MANTISSA_BITS = 53


class SeededRandom:
    """Reproducible random values for the rows identified by ``key``. Different streams are independent."""

    def __init__(self, *key: ColumnOrName, seed: int = DEFAULT_SEED) -> None:
        self._key = key
        self._seed = seed

    def bits(self, stream: str) -> Column:
        """Sample a uniform 64-bit integer."""
        return xxhash64(lit(f"{self._seed}:{stream}"), *self._key)

    def uniform(self, stream: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly from ``[low, high)``."""
        standard_uniform = shiftrightunsigned(
            self.bits(stream), 64 - _MANTISSA_BITS
        ) / float(1 << _MANTISSA_BITS)
        return low + (high - low) * standard_uniform

    def integer(self, stream: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``[low, high)``."""
        return low + pmod(self.bits(stream), lit(high - low))

    def bernoulli(self, stream: str, probability: Column | float) -> Column:
        """Return 1 with the given probability, otherwise 0."""
        return (self.uniform(stream) < probability).cast("int")

    def exponential(self, stream: str, mean: Column | float = 1.0) -> Column:
        """Sample from an exponential distribution with the given mean."""
        return -log1p(-self.uniform(stream)) * mean

    def normal(
        self, stream: str, mean: Column | float = 0.0, sd: Column | float = 1.0
    ) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(self.exponential(f"{stream}:radius", 2.0))
        return (
            radius * cos(self.uniform(f"{stream}:angle", 0.0, 2 * math.pi)) * sd + mean
        )

    def beta(self, stream: str, a: int, b: int) -> Column:
        """Sample from a beta distribution with integer parameters, as the a-th smallest of ``a + b - 1`` uniforms."""
        uniforms = [self.uniform(f"{stream}:{index}") for index in range(a + b - 1)]
        return sort_array(array(*uniforms))[a - 1]

    def poisson(self, stream: str, mean: float) -> Column:
        """Sample from a Poisson distribution using inverse transform sampling."""
        support = range(math.ceil(mean + 8 * math.sqrt(mean) + 8))
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in support
        )
        uniform_sample = self.uniform(stream)
        return size(
            F.filter(
                lit(list(accumulate(pmf))), lambda cdf_value: cdf_value < uniform_sample
            )
        )

    def choice(self, stream: str, probabilities: Mapping[Any, float]) -> Column:
        """Sample a key from a mapping of keys to their probabilities."""
        edges = list(accumulate(probabilities.values()))[:-1]
        return lit(list(probabilities))[count_edges_below(self.uniform(stream), edges)]
