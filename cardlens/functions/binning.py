"""Binning and code-to-label mapping. Bins are right-closed, unlike those of MLlib's ``Bucketizer``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, map_from_arrays, when

from cardlens.functions.numeric import ColumnOrName, as_column, total


def count_edges_below(value: ColumnOrName, edges: Iterable[Column | float]) -> Column:
    """Count the bin edges strictly less than ``value``."""
    value = as_column(value)
    return total((value > edge).cast("int") for edge in edges)


def bin_number(
    value: ColumnOrName, edges: Sequence[float], include_lowest: bool = False
) -> Column:
    """Return the 1-based index of the bin ``(edges[i-1], edges[i]]`` containing ``value``, or null if out of range."""
    value = as_column(value)
    meets_lower_bound = value >= edges[0] if include_lowest else value > edges[0]
    return when(
        meets_lower_bound & (value <= edges[-1]),
        count_edges_below(value, edges[1:-1]) + 1,
    )


def map_codes(code: ColumnOrName, labels: Mapping[Any, Any]) -> Column:
    """Map each code to its label, returning null for unmapped codes."""
    if not labels:
        return lit(None)
    return map_from_arrays(lit(list(labels)), lit(list(labels.values())))[
        as_column(code)
    ]
