"""Class balance of the fraud, churn and credit labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardlens.operators.profiling import label_balance
from cardlens.sources.tables import APPLICANTS, AUTHORIZATIONS, MEMBERS

_LABELS = {
    "fraud": (AUTHORIZATIONS, "is_fraud"),
    "churn": (MEMBERS, "churned"),
    "credit": (APPLICANTS, "defaulted"),
}


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, negative and unlabelled rows in the fraud, churn and credit tables."""
    balance_dfs = [
        label_balance(table.read(spark, data_dir), label_col).select(
            lit(task).alias("task"), "*"
        )
        for task, (table, label_col) in _LABELS.items()
    ]
    return reduce(DataFrame.unionByName, balance_dfs)
