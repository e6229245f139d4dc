"""Class weights for training on imbalanced data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when


@dataclass(frozen=True)
class ClassWeights:
    """Sample weights for the negative and positive classes."""

    negative: float = 1.0
    positive: float = 1.0

    def column(self, label_col: str = "label") -> Column:
        """Return each row's sample weight based on its label."""
        return when(col(label_col) == 1, self.positive).otherwise(self.negative)


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for the negative (label 0) and positive (label 1) classes."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame, label_col: str = "label") -> ClassCounts:
        """Count both classes in one pass."""
        return cls(
            *df.agg(
                count_if(col(label_col) == 0), count_if(col(label_col) == 1)
            ).first()
        )

    @property
    def n_rows(self) -> int:
        """The number of labelled rows."""
        return self.negatives + self.positives

    @property
    def positive_rate(self) -> float | None:
        """The fraction of labelled rows that are positive, or ``None`` if no rows are labelled."""
        return self.positives / self.n_rows if self.n_rows else None

    def ratio_weights(self) -> ClassWeights:
        """Return a weight of 1 for negatives and the negative-to-positive ratio for positives."""
        return ClassWeights(1.0, self.negatives / max(self.positives, 1))

    def balanced_weights(self) -> ClassWeights:
        """Return weights that give each class a total weight of half the row count."""
        weight_per_class = self.n_rows / 2
        return ClassWeights(
            weight_per_class / max(self.negatives, 1),
            weight_per_class / max(self.positives, 1),
        )
