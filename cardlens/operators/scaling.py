"""Feature standardisation using the mean and population standard deviation.

MLlib's ``StandardScaler`` divides by the sample standard deviation and always outputs zero for a feature
that was constant during fitting, which hides any variation in that feature in new data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, posexplode, stddev_pop, when

from cardlens.functions.numeric import sql_double
from cardlens.sources.documents import read_json, write_json

# Unrolling a longer vector makes the generated method too large for the JVM to compile.
_MAX_UNROLLED = 8


@dataclass(frozen=True)
class Scaling:
    """Fitted mean and standard deviation of each element of ``features``. Constant features use a scale of 1."""

    names: list[str]
    means: list[float]
    deviations: list[float]
    n_rows: int

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str]) -> Scaling:
        """Compute statistics for all features in one pass. Empty input yields an identity scaler."""
        # Detect constant features from min and max: merging partial variances can leave a small rounding error.
        stddev = when(F.min("value") < F.max("value"), stddev_pop("value"))
        stats_df = (
            df.select(posexplode("features").alias("axis", "value"))
            .groupBy("axis")
            .agg(
                count("*").alias("n_rows"),
                avg("value").alias("mean"),
                stddev.alias("deviation"),
            )
        )
        stats = sorted(stats_df.take(len(names) + 1))
        if not stats:
            return cls(list(names), [0.0] * len(names), [1.0] * len(names), 0)
        if len(stats) != len(names):
            raise ValueError(f"expected vectors of {len(names)} features")
        return cls(
            list(names),
            [row.mean for row in stats],
            [row.deviation or 1.0 for row in stats],
            stats[0].n_rows,
        )

    def expressions(self, input_exprs: Sequence[str]) -> list[str]:
        """Build SQL expressions that standardise the features, given one input SQL expression per feature."""
        return [
            f"(({expr}) - {sql_double(mean)}) / {sql_double(stddev)}"
            for expr, mean, stddev in zip(
                input_exprs, self.means, self.deviations, strict=True
            )
        ]

    def scaled(self) -> Column:
        """Return an expression for the standardised ``features`` array."""
        if len(self.names) <= _MAX_UNROLLED:
            elements = self.expressions(
                [f"features[{i}]" for i in range(len(self.names))]
            )
            return F.expr(f"array({', '.join(elements)})")
        means, stddevs = (
            ", ".join(map(sql_double, values))
            for values in (self.means, self.deviations)
        )
        return F.expr(
            f"transform(features, (x, axis) -> (x - array({means})[axis]) / array({stddevs})[axis])"
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the ``features`` column with its standardised values."""
        return df.withColumn("features", self.scaled())

    def scale_points(self, points: Sequence[Sequence[float]]) -> np.ndarray:
        """Standardise a small set of points on the driver, such as segment centroids in original units."""
        return (np.asarray(points, dtype=float) - self.means) / self.deviations

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted scaler as JSON."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaling:
        """Load a scaler written by :meth:`save`."""
        return cls(**read_json(spark, path))
