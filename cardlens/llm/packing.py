"""Pack token pieces into as few training sequences as possible.

Only the length histogram is collected to the driver, and only the resulting plan is sent to the executors. Both
are bounded by the sequence capacity. Pieces are matched to the plan by their rank in length order, so packing is
global and independent of the input partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from cardlens.llm.packing_plan import GROUPS, Placement, plan_packing
from cardlens.operators.ordering import order_rows
from cardlens.runtime import (
    collect_bounded,
    create_local_dataframe,
    broadcast_or_checkpoint,
    new_scratch_path,
)


def pack(pieces: DataFrame, capacity: int, n_groups: int = GROUPS) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset``, packing each sequence contiguously.

    Requires ``doc_id``, ``piece`` and ``length``; other columns are passed through. Pieces of null or zero length
    use no capacity and get a null ``sequence_id`` and ``offset``. A length above ``capacity`` raises an error.
    Pieces of equal length are assigned in a seeded random order. Duplicate rows are placed separately.
    """
    # Use Parquet rather than a checkpoint for column pruning: planning rereads the lengths but never the tokens.
    scratch_path = new_scratch_path(pieces.sparkSession, "pieces")
    pieces.drop("sequence_id", "offset").write.parquet(scratch_path)
    staged_df = pieces.sparkSession.read.parquet(scratch_path).select(
        coalesce(col("length").cast("long"), lit(0)).alias("length"),
        xxhash64("doc_id", "piece").alias("draw"),
        struct("*").alias("row"),
    )
    histogram = dict(
        collect_bounded(
            staged_df.groupBy("length").count(), "distinct lengths", capacity + 1
        )
    )

    plan_rows = []
    first_rank = 1 + histogram.pop(0, 0)
    for placement in sorted(plan_packing(histogram, capacity, n_groups)):
        plan_rows.append((*placement, first_rank))
        first_rank += placement.copies * placement.n_sequences
    schema = ", ".join(f"{name} long" for name in (*Placement._fields, "first_rank"))
    plan_df = broadcast_or_checkpoint(
        create_local_dataframe(pieces.sparkSession, plan_rows, schema)
    )

    return (
        order_rows(staged_df, ["length", "draw"])
        .with_rank()
        .rows.join(plan_df, "length", "left")
        .where("length = 0 OR rank - first_rank BETWEEN 0 AND copies * n_sequences - 1")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div copies AS sequence_id",
            "offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, token ``ids`` and ``pieces`` for attention masking."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_df.where(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )
