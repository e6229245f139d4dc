"""The issuer's input tables and their declared schemas.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory of files. A job's
output directory can also be used as a data directory if the job publishes the table as the stored table ``<name>``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cardlens.sources.documents import get_path_metadata, exists
from cardlens.sources.stored import StoredTable

# Month 1 is the most recent.
MONTHS = range(1, 7)
STATUS_COLUMNS = tuple(f"pay_{month}" for month in MONTHS)
BILL_COLUMNS = tuple(f"bill_amt{month}" for month in MONTHS)
PAYMENT_COLUMNS = tuple(f"pay_amt{month}" for month in MONTHS)
COMPONENT_COLUMNS = tuple(f"v{i}" for i in range(1, 29))


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong data type."""


@dataclass(frozen=True)
class Table:
    """A table's name and the SQL type of each column."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def path(self, data_dir: str) -> str:
        """Return the table's Parquet path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def check(self, df: DataFrame) -> DataFrame:
        """Return ``df`` if its schema is valid, or raise ``SchemaError`` listing every missing or mistyped column."""
        actual_types = dict(df.dtypes)
        errors = [
            (
                f"{column} is {actual_types[column]}, expected {dtype}"
                if column in actual_types
                else f"{column} is missing"
            )
            for column, dtype in self.columns.items()
            if actual_types.get(column) != dtype
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return df

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table and validate its schema."""
        stored_table = self.stored(spark, data_dir)
        return self.check(
            stored_table.read()
            if stored_table.exists()
            else spark.read.parquet(self.path(data_dir))
        )

    def stored(self, spark: SparkSession, output_dir: str) -> StoredTable:
        """Return the ``StoredTable`` for this table in a job's output directory."""
        return StoredTable(spark, self.path(output_dir).removesuffix(".parquet"))

    def version(self, spark: SparkSession, data_dir: str) -> dict[str, Any]:
        """Return the input's path metadata, which a job records to detect stale results later."""
        path = self.path(data_dir)
        return get_path_metadata(
            spark,
            (
                path.removesuffix(".parquet")
                if self.stored(spark, data_dir).exists()
                else path
            ),
        )

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 10_000
    ) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream with the declared schema."""
        if not exists(spark, self.path(data_dir)):
            raise FileNotFoundError(self.path(data_dir))
        # The file source requires a directory unless the path is a glob, so use a glob to support single files too.
        glob_pattern = self.path(data_dir).removesuffix(".parquet") + ".{parquet}"
        return (
            spark.readStream.schema(self.ddl)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(glob_pattern)
        )


TRANSACTIONS = Table(
    "card_transactions",
    {
        "tx_id": "bigint",
        "customer_id": "string",
        "amount": "double",
        "category": "string",
        "tx_date": "date",
        "merchant_city": "string",
        "posted_at": "timestamp_ntz",
    },
)

MEMBERS = Table(
    "card_members",
    {
        "customer_id": "string",
        "age": "int",
        "gender": "string",
        "tenure": "int",
        "card_type": "string",
        "credit_limit": "bigint",
        "monthly_spend": "bigint",
        "utilization_rate": "double",
        "num_products": "int",
        "cs_contacts": "int",
        "online_banking": "int",
        "auto_pay": "int",
        "churned": "int",
    },
)

AUTHORIZATIONS = Table(
    "card_authorizations",
    {
        "auth_id": "bigint",
        **dict.fromkeys(COMPONENT_COLUMNS, "double"),
        "amount": "double",
        "time_s": "double",
        "is_fraud": "int",
    },
)

AUTH_FILE_LINES = Table(
    "auth_file_lines",
    {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
)

APPLICANTS = Table(
    "credit_applicants",
    {
        "applicant_id": "bigint",
        "limit_bal": "bigint",
        "sex": "int",
        "education": "int",
        "marriage": "int",
        "age": "int",
        **dict.fromkeys(STATUS_COLUMNS, "int"),
        **dict.fromkeys(BILL_COLUMNS + PAYMENT_COLUMNS, "bigint"),
        "defaulted": "int",
    },
)

SCORE_LOG = Table(
    "score_log",
    {
        "score_id": "bigint",
        "case_id": "bigint",
        "task": "string",
        "model_name": "string",
        "fold_no": "int",
        "score": "double",
        "outcome": "int",
        "amount": "double",
        "scored_at": "timestamp_ntz",
    },
)

SAVED_TREES = Table(
    "saved_trees",
    {
        "node_id": "bigint",
        "model_name": "string",
        "tree_no": "int",
        "node_depth": "int",
        "is_leaf": "boolean",
        "feature": "string",
        "threshold": "double",
        "left_id": "bigint",
        "right_id": "bigint",
        "cover": "bigint",
        "leaf_value": "double",
    },
)
