"""Parquet result tables with atomic overwrite and upsert.

Overwriting a Parquet directory deletes it first, so a job that fails midway loses the table. Instead, each
write creates a new part directory, followed by a versioned commit record listing the parts that make up
the table. Nothing is ever deleted: parts not referenced by the latest commit are left to the storage
retention policy. Assumes a single writer per table.
"""

from __future__ import annotations

import operator
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cardlens.sources.documents import exists, read_json, write_json

MAX_PARTS = 16


class StoredTable:
    """A versioned Parquet table at ``path``, backed by a commit log."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._partition_by = list(partition_by)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return exists(self._spark, self._commit_path(1))

    def notes(self) -> dict[str, Any]:
        """Return the metadata committed by the last :meth:`replace`."""
        return self._latest()["notes"]

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        commit = self._latest()
        if not commit["parts"]:
            raise FileNotFoundError(f"no table has been written to {self._path}")
        return self._merged(commit)

    def replace(
        self, df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df``, record ``notes`` in the same commit, and return the stored rows."""
        return self._write(df, self._latest()["version"], [], [], notes or {})

    def upsert(
        self, df: DataFrame, keys: Sequence[str], max_parts: int = MAX_PARTS
    ) -> DataFrame:
        """Upsert ``df``, replacing all stored rows with matching ``keys``, and return the updated table.

        Only ``df`` is written; superseded rows are filtered out at read time (merge-on-read). Once the table
        has more than ``max_parts`` parts, it is compacted into one.
        """
        last_commit = self._latest()
        table = self._write(
            df, last_commit["version"], last_commit["parts"], keys, last_commit["notes"]
        )
        return (
            self.replace(table, last_commit["notes"])
            if len(last_commit["parts"]) >= max_parts
            else table
        )

    def _write(
        self,
        df: DataFrame,
        base_version: int,
        retained_parts: Sequence[str],
        keys: Sequence[str],
        notes: Mapping[str, Any],
    ) -> DataFrame:
        version = base_version + 1
        part = f"part-{version:08d}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*self._partition_by).parquet(f"{self._path}/{part}")
        commit = {
            "version": version,
            "parts": [*retained_parts, part],
            "keys": list(keys),
            "notes": notes,
            "schema": df.schema.jsonValue(),
        }
        write_json(self._spark, self._commit_path(version), commit, replace=False)
        return self._merged(commit)

    def _merged(self, commit: Mapping[str, Any]) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        keys = commit["keys"]
        base, *deltas = (
            self._spark.read.schema(schema)
            .parquet(f"{self._path}/{part}")
            .withColumn("_part_no", lit(part_no))
            for part_no, part in enumerate(commit["parts"])
        )
        if not deltas:
            return base.select(*schema.names)
        updates = reduce(DataFrame.unionByName, deltas)
        latest_part_by_key = (
            updates.groupBy(*keys)
            .agg(F.max("_part_no").alias("_part_no"))
            .alias("newest")
        )
        is_superseded = reduce(
            operator.and_,
            [col(f"stored.{key}").eqNullSafe(col(f"newest.{key}")) for key in keys],
            col("stored._part_no") < col("newest._part_no"),
        )
        all_rows = base.unionByName(updates).alias("stored")
        return all_rows.join(latest_part_by_key, is_superseded, "left_anti").select(
            *schema.names
        )

    def _latest(self) -> dict[str, Any]:
        """Find the latest commit by exponential then binary search, relying on contiguous version numbers."""

        def is_missing(version: int) -> bool:
            return not exists(self._spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return {"version": 0, "parts": [], "notes": {}}
        first_missing = bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
        )
        return read_json(self._spark, self._commit_path(first_missing - 1))

    def _commit_path(self, version: int) -> str:
        return f"{self._path}/_commits/{version:08d}.json"
