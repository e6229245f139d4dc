"""Streaming sinks with exactly-once semantics across job restarts."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardlens.sources.stored import StoredTable

# State is unbounded without a watermark, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


def append_stream(
    df: DataFrame,
    output_dir: str,
    partition_by: Sequence[str],
    every: str | None = None,
) -> DataFrame:
    """Append a stream to a Parquet table, exactly once, and return the table when the query terminates.

    The query stops after processing all available input, unless ``every`` sets a trigger interval (``"1 minute"``).
    """
    table_path = f"{output_dir}/table"
    writer = (
        df.writeStream.format("parquet")
        .option("path", table_path)
        .partitionBy(*partition_by)
    )
    _await_termination(_start_query(writer, output_dir, every))
    return df.sparkSession.read.schema(df.schema).parquet(table_path)


def upsert_stream(
    aggregates: DataFrame,
    output_dir: str,
    keys: Sequence[str],
    every: str | None = None,
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into a stored table; terminates like :func:`append_stream`.

    Each micro-batch contains full aggregate values rather than deltas, so replaying it after a restart is idempotent.
    """
    spark = aggregates.sparkSession
    table = StoredTable(spark, f"{output_dir}/table")

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df, keys)

    with _state_store_defaults(spark):
        query = _start_query(
            aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch),
            output_dir,
            every,
        )
    _await_termination(query)
    return (
        table.read() if table.exists() else spark.createDataFrame([], aggregates.schema)
    )


def _start_query(
    writer: DataStreamWriter, output_dir: str, every: str | None
) -> StreamingQuery:
    configured_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    ).start()


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, so that a query can copy them at startup."""
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
