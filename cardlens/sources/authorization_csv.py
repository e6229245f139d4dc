"""Ingestion and per-line validation of authorization CSV files (``V1,..,V28,Amount,Time,Class``).

Files are read as text because Spark's CSV reader accepts ``NaN`` and ``1.5d`` as numbers, treats commas
after an unmatched quote as field content, and does not report why a line was rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_count,
    replace,
    shiftright,
    split,
    struct,
    translate,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from cardlens.runtime import (
    create_local_dataframe,
    broadcast_or_checkpoint,
    materialize,
)
from cardlens.sources.stored import StoredTable
from cardlens.sources.tables import COMPONENT_COLUMNS

FIELDS = (*COMPONENT_COLUMNS, "amount", "time_s", "is_fraud")

ACCEPTED = "accepted"
SKIPPED = "skipped"

# Spaces, carriage returns and double quotes around a field are ignored.
_PADDING = ' \r"'
_PAD = f"[{_PADDING}]*+"
_NUMBER = rf"{_PAD}[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+{_PAD}"
_BLANK_OR_HEADER = rf"\A{_PAD}(?:\z|V1{_PAD}(?:,|\z))"
_ALL_NUMBERS = rf"\A{_NUMBER}(?:,{_NUMBER}){{{len(FIELDS) - 1}}}\z"


def read_lines(
    reader: DataFrameReader | DataStreamReader,
    input_dir: str,
    file_name: Column | None = None,
) -> DataFrame:
    """Read each line as ``file_name`` and ``raw_line``, using ``spark.read`` or ``spark.readStream``.

    Pass ``file_name`` to identify the source by another expression, such as a partition column.
    """
    return reader.text(input_dir, lineSep="\n").select(
        _file_name_column(file_name), col("value").alias("raw_line")
    )


def read_numbered_lines(
    spark: SparkSession, input_dir: str, file_name: Column | None = None
) -> DataFrame:
    """Read lines as :func:`read_lines` does, adding a one-based ``line_no``.

    Files that share a ``file_name`` are numbered consecutively in path order. Large files are still read in
    parallel: each block is numbered independently, then offset by the line count of the preceding blocks.
    """
    block_keys = ["file_name", "file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(input_dir, lineSep="\n").select(
            _file_name_column(file_name),
            col("value").alias("raw_line"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("row_no"),
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy(*block_keys)
    )
    block_stats = lines.groupBy(*block_keys).agg(
        count("*").alias("n_lines"), F.max("row_no").alias("last_row")
    )
    offsets = broadcast_or_checkpoint(
        block_stats.select(
            *block_keys, (cumulative_lines - col("last_row")).alias("shift")
        )
    )
    return lines.join(offsets, block_keys).selectExpr(
        "file_name", "row_no + shift AS line_no", "raw_line"
    )


def list_files(
    spark: SparkSession, input_dir: str, file_name: Column | None = None
) -> DataFrame:
    """Return the ``file_name`` of every file in ``input_dir``, including empty files, which yield no lines."""
    listing = [
        (uri, uri.rpartition("/")[2]) for uri in spark.read.text(input_dir).inputFiles()
    ]
    files = create_local_dataframe(spark, listing, "file_path string, file_name string")
    return files.select(struct("*").alias("_metadata")).select(
        _file_name_column(file_name)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``line_status`` and either typed values (if accepted) or the raw text.

    Blank lines and headers are ``skipped``. Invalid lines are rejected for the first reason that applies:
    ``field_count``, ``not_number`` (a field is not a finite decimal), ``negative`` (amount or time) or
    ``bad_label`` (neither 0 nor 1).
    """
    line, values = col("raw_line"), col("values")
    numbers = split(translate(line, _PADDING, ""), ",").cast("array<double>")
    amount, time_s, label = (
        values[FIELDS.index(name)] for name in ("amount", "time_s", "is_fraud")
    )
    has_overflow = greatest(array_max(values), -array_min(values)) == float("inf")
    status = (
        when(line.rlike(_BLANK_OR_HEADER), SKIPPED)
        .when(
            values.isNull() & (regexp_count(line, lit(",")) != len(FIELDS) - 1),
            "field_count",
        )
        .when(values.isNull() | has_overflow, "not_number")
        .when((amount < 0) | (time_s < 0), "negative")
        .when((label != 0) & (label != 1), "bad_label")
        .otherwise(ACCEPTED)
    )
    is_accepted = col("line_status") == ACCEPTED
    return (
        lines.withColumn("values", when(line.rlike(_ALL_NUMBERS), numbers))
        .withColumn("line_status", status)
        .select(
            *lines.drop("raw_line").columns,
            when(is_accepted, F.slice(values, 1, len(COMPONENT_COLUMNS))).alias("v"),
            when(is_accepted, amount).alias("amount"),
            when(is_accepted, time_s).alias("time_s"),
            when(is_accepted, label.cast("int")).alias("is_fraud"),
            when(~is_accepted, line).alias("raw_line"),
            "line_status",
        )
    )


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the accepted lines as typed authorization rows."""
    return parsed.where(col("line_status") == ACCEPTED).select(
        "file_name", "v", "amount", "time_s", "is_fraud"
    )


def to_authorizations(parsed: DataFrame) -> DataFrame:
    """Accepted, numbered lines as rows of ``card_authorizations``, followed by ``file_name`` and ``line_no``.

    ``auth_id`` counts on from a 63-bit hash of the file name, so it depends on no other file and no earlier load.
    Among 100,000 files of 100,000 lines, the chance that any two ranges of ids overlap is one in 10,000.
    """
    return parsed.where(col("line_status") == ACCEPTED).select(
        (shiftright(xxhash64("file_name"), 1) + col("line_no")).alias("auth_id"),
        *[col("v")[index].alias(name) for index, name in enumerate(COMPONENT_COLUMNS)],
        "amount",
        "time_s",
        "is_fraud",
        "file_name",
        "line_no",
    )


def get_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name, raw text and ``reason``."""
    rejected = parsed.where(~col("line_status").isin(ACCEPTED, SKIPPED))
    return rejected.select("file_name", "raw_line", col("line_status").alias("reason"))


def count_lines_by_status(parsed: DataFrame) -> DataFrame:
    """Count lines by file and status, excluding skipped lines."""
    data_lines = parsed.where(col("line_status") != SKIPPED)
    return data_lines.groupBy("file_name", "line_status").agg(
        count("*").alias("n_lines")
    )


def ingest_folder(
    spark: SparkSession,
    input_dir: str,
    table_path: str,
    file_name: Column | None = None,
) -> DataFrame:
    """Ingest a directory of CSV files and return all parsed lines stored so far.

    The table is partitioned by ``line_status``, so accepted and quarantined rows are stored separately
    but written in one pass and committed atomically. Reloading a file replaces its previous rows in
    every partition, even if the file is now empty. See :func:`get_accepted_rows` and
    :func:`get_quarantined_lines`.
    """
    parsed = parse_lines(read_lines(spark.read, input_dir, file_name))
    table = StoredTable(spark, table_path, partition_by=["line_status"])
    return overwrite_rows_by_file(
        table, parsed, list_files(spark, input_dir, file_name)
    )


def overwrite_rows_by_file(
    table: StoredTable, updates: DataFrame, files: DataFrame
) -> DataFrame:
    """Replace all stored rows for ``files`` with ``updates`` and return the updated table.

    Usually only ``updates`` is written. The whole table is rewritten if a file that had rows now has none.
    """
    if table.exists():
        empty_files = broadcast_or_checkpoint(
            files.subtract(updates.select("file_name"))
        )
        if (
            not empty_files.isEmpty()
            and not table.read().join(empty_files, "file_name", "semi").isEmpty()
        ):
            return table.replace(
                table.read()
                .join(files, "file_name", "anti")
                .select(*updates.columns)
                .union(updates)
            )
    return table.upsert(updates, ["file_name"])


def _file_name_column(file_name: Column | None) -> Column:
    if file_name is None:
        file_name = url_decode(
            replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
        )
    return file_name.alias("file_name")
