"""Spark runtime helpers: shared storage, checkpointing, joins, bounded collects and concurrency."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_COLLECTED_ROWS = 100_000
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_CONCURRENT_CALLS = 8

Name = TypeVar("Name", bound=Hashable)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A machine's own temporary folder would be lost along with an executor, so a missing setting is an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/cardlens/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse, such as in an iterative fit, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def get_num_shuffle_partitions(df: DataFrame) -> int:
    """Return the partition count to use for large tables.

    ``spark.sql.shuffle.partitions`` is the lower bound, since executors may still be starting up.
    """
    return max(
        get_parallelism(df),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` across all cores before work that is much more expensive than a shuffle.

    A table with at least one input file per core already has enough parallelism and is returned unchanged.
    """
    parallelism = get_parallelism(df)
    # ``DataFrame.inputFiles`` fetches each name from the JVM separately, and only the count is needed.
    return (
        df
        if len(df._jdf.inputFiles()) >= parallelism
        else df.repartition(parallelism, *keys)
    )


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` rather than truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def broadcast_or_checkpoint(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize one side of a join: broadcast it if small enough, otherwise checkpoint it for a shuffle join."""
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_BROADCAST_BYTES:
        return materialize(df)
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join treating null keys as equal, as ``groupBy`` does. Only the left key columns are kept."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_salted(
    df: DataFrame, lookup: DataFrame, *keys: str, spread_by: str
) -> DataFrame:
    """Left-join ``df`` to ``lookup`` (one row per key), salting the join keys to handle skew.

    The salt is a hash of ``spread_by``, and each lookup row is replicated only for the salts that occur
    with its key. ``df`` is read twice, so pass a materialized DataFrame.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(get_num_shuffle_partitions(df)))
    )
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, calls: Mapping[Name, Callable[[], Any]]
) -> dict[Name, Any]:
    """Run independent calls in a thread pool and return their results keyed by name.

    A model fit runs many short Spark jobs in sequence, so concurrent fits improve executor utilisation.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(call))
            for name, call in calls.items()
        }
        try:
            return {name: future.result() for name, future in futures.items()}
        finally:
            pool.shutdown(cancel_futures=True)
