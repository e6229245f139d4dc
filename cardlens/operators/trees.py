"""Array-based representation of tree ensembles, with batch scoring.

The same representation covers models loaded from a node table, MLlib models and isolation forests. Models
are size-checked and serialized in the task closure, so scoring needs no shuffle. Scoring uses Arrow UDFs
because thousands of nested ``CASE`` branches would be too large for the JVM to compile.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cardlens.functions.vectors import feature_array, to_matrix
from cardlens.runtime import collect_bounded

MAX_NODES = 2_000_000
EARLY_STOPPING_ROUNDS = 50


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A tree ensemble stored as parallel arrays indexed by node. Its output is the sum of the leaf values reached.

    A row goes ``right`` if its feature value exceeds the threshold and ``left`` otherwise, including when
    the value is missing. ``feature`` indexes ``feature_names`` and is -1 for leaf nodes.
    """

    feature_names: tuple[str, ...]
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    value: np.ndarray

    @classmethod
    def from_nodes(
        cls, nodes_df: DataFrame, feature_names: Sequence[str] | None = None
    ) -> TreeEnsemble:
        """Load one model from its node table rows. ``feature_names`` defaults to the sorted split features."""
        columns = [
            "tree_no",
            "node_id",
            "is_leaf",
            "feature",
            "threshold",
            "left_id",
            "right_id",
        ]
        table = (
            nodes_df.select(*columns, "cover", "leaf_value")
            .limit(MAX_NODES + 1)
            .toArrow()
        )
        if not 0 < table.num_rows <= MAX_NODES:
            raise ValueError(f"a tree model must have between 1 and {MAX_NODES} nodes")
        table = table.sort_by("node_id")
        arrays = {name: table[name].to_numpy() for name in table.column_names}

        is_split = ~arrays["is_leaf"]
        names = tuple(
            sorted(set(arrays["feature"][is_split]))
            if feature_names is None
            else feature_names
        )
        feature = np.full(table.num_rows, -1, dtype=np.int32)
        feature[is_split] = [names.index(name) for name in arrays["feature"][is_split]]
        left, right = (
            np.searchsorted(arrays["node_id"], arrays[side]).astype(np.int32)
            for side in ("left_id", "right_id")
        )
        roots = np.setdiff1d(
            np.arange(table.num_rows, dtype=np.int32), [left[is_split], right[is_split]]
        )
        roots = roots[np.argsort(arrays["tree_no"][roots])]
        cover = arrays["cover"].astype(float)
        return cls(
            names,
            roots,
            feature,
            arrays["threshold"],
            left,
            right,
            cover,
            arrays["leaf_value"],
        )

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return len(self.roots)

    def first(self, n_trees: int) -> TreeEnsemble:
        """Return the model truncated to its first ``n_trees`` trees."""
        return replace(self, roots=self.roots[:n_trees])

    def averaged(self) -> TreeEnsemble:
        """Return a model that averages the tree outputs, as in a random forest."""
        return replace(self, value=self.value / self.n_trees)

    def levels(self) -> Iterator[np.ndarray]:
        """Yield the node indices at each depth, starting from the roots."""
        nodes = self.roots
        while len(nodes):
            yield nodes
            split_nodes = nodes[self.feature[nodes] >= 0]
            nodes = np.concatenate([self.left[split_nodes], self.right[split_nodes]])

    def tree_outputs(self, feature_matrix: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, yield the leaf value for every row of the feature matrix."""
        return (self.value[leaves] for leaves in self.leaves(feature_matrix))

    def leaves(self, feature_matrix: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, yield the leaf node index for every row of the feature matrix."""
        columns = np.ascontiguousarray(feature_matrix.T)
        for root in self.roots:
            leaf_nodes = []
            leaf_positions = self._leaf_below(root, columns, leaf_nodes)
            yield np.broadcast_to(
                np.array(leaf_nodes, np.intp).take(leaf_positions), len(feature_matrix)
            )

    def _leaf_below(
        self, node: np.int32, columns: np.ndarray, leaf_nodes: list[np.int32]
    ) -> np.ndarray:
        """Append the subtree's leaves to ``leaf_nodes`` and return each row's index into it (uint8 if it fits)."""
        if self.feature[node] < 0:
            leaf_nodes.append(node)
            return (np.uint8 if len(leaf_nodes) <= 256 else np.uint32)(
                len(leaf_nodes) - 1
            )
        left = self._leaf_below(self.left[node], columns, leaf_nodes)
        right = self._leaf_below(self.right[node], columns, leaf_nodes)
        return left + (columns[self.feature[node]] > self.threshold[node]).view(
            np.uint8
        ) * (right - left)


def with_model_features(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Assemble the model's input columns into a ``features`` array column."""
    return df.withColumn("features", feature_array(model.feature_names))


def model_output(model: TreeEnsemble) -> Column:
    """Return the raw prediction: the sum of the leaf values for each row's ``features``."""

    @arrow_udf("double")
    def sum_leaf_values(features: pa.Array) -> pa.Array:
        return pa.array(sum(model.tree_outputs(to_matrix(features))))

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every filter on its output.
    return sum_leaf_values.asNondeterministic()("features")


def recompute_node_covers(model: TreeEnsemble, examples_df: DataFrame) -> TreeEnsemble:
    """Return the model with each node's cover (row count) recomputed from ``examples_df`` in a single pass."""

    def count_rows_per_leaf(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(model.cover), np.int64)
        for batch in batches:
            for leaves in model.leaves(to_matrix(batch["features"])):
                np.add.at(counts, leaves, 1)
        yield pa.record_batch(
            {"node": np.flatnonzero(counts), "n_rows": counts[counts > 0]}
        )

    counts_df = examples_df.select("features").mapInArrow(
        count_rows_per_leaf, "node long, n_rows long"
    )
    cover = np.zeros(len(model.cover))
    for node, n_rows in collect_bounded(
        counts_df.groupBy("node").sum("n_rows"), "leaves", len(cover)
    ):
        cover[node] = n_rows
    for nodes in reversed(list(model.levels())):
        split_nodes = nodes[model.feature[nodes] >= 0]
        cover[split_nodes] = (
            cover[model.left[split_nodes]] + cover[model.right[split_nodes]]
        )
    return replace(model, cover=cover)


def staged_log_loss(examples_df: DataFrame, model: TreeEnsemble) -> list[float]:
    """Compute the mean log loss after each boosting round in a single pass over ``examples_df``."""

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            neg_label_sign = 1.0 - 2.0 * batch["label"].to_numpy()
            margin, losses = np.zeros(batch.num_rows), []
            for output in model.tree_outputs(to_matrix(batch["features"])):
                margin += output
                losses.append(np.logaddexp(0.0, neg_label_sign * margin).sum())
            row_counts = np.full(model.n_trees, batch.num_rows)
            yield pa.record_batch(
                {
                    "round_no": np.arange(model.n_trees) + 1,
                    "loss": losses,
                    "n_rows": row_counts,
                }
            )

    sums_df = examples_df.select("features", "label").mapInArrow(
        sum_losses, "round_no long, loss double, n_rows long"
    )
    means_df = sums_df.groupBy("round_no").agg(F.sum("loss") / F.sum("n_rows"))
    return [
        loss
        for _, loss in sorted(
            collect_bounded(means_df, "boosting rounds", model.n_trees)
        )
    ]


def find_early_stopping_rounds(
    losses: Sequence[float], patience: int = EARLY_STOPPING_ROUNDS
) -> tuple[int, int]:
    """Return the best round (earliest on ties) and the stopping round for ``patience``, both 1-based."""
    best_round = 1
    for round_no, loss in enumerate(losses, start=1):
        if loss < losses[best_round - 1]:
            best_round = round_no
        elif round_no - best_round >= patience:
            return best_round, round_no
    return best_round, len(losses)
