"""Load and publish deployed tree models, stored one row per node in the ``saved_trees`` table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardlens.operators.trees import MAX_NODES, TreeEnsemble
from cardlens.runtime import collect_bounded, create_local_dataframe
from cardlens.sources.tables import SAVED_TREES

FRAUD_MODEL = "fraud_boosted"
ANOMALY_MODEL = "fraud_isolation"
CHURN_MODEL = "churn_boosted"
CREDIT_MODEL = "credit_forest"

# Each model has its own node id range so it can be replaced independently.
_FIRST_NODE_IDS = {
    name: 1 + index * MAX_NODES
    for index, name in enumerate(
        [FRAUD_MODEL, ANOMALY_MODEL, CHURN_MODEL, CREDIT_MODEL]
    )
}


def read_saved_model(
    spark: SparkSession,
    data_dir: str,
    name: str,
    feature_names: Sequence[str] | None = None,
) -> TreeEnsemble:
    """Load a model by name. ``feature_names`` defaults to its split features, sorted by code point."""
    nodes = SAVED_TREES.read(spark, data_dir).where(col("model_name") == name)
    try:
        return TreeEnsemble.from_nodes(nodes, feature_names)
    except ValueError as error:
        raise ValueError(f"cannot load the saved model {name!r}: {error}") from error


def read_category_encodings(
    spark: SparkSession, data_dir: str, name: str
) -> dict[str, list[str]]:
    """Return the category labels, ordered by code, for each encoded feature the model splits on."""
    nodes = SAVED_TREES.read(spark, data_dir).where(col("model_name") == name)
    if "text_codes" not in nodes.columns:
        return {}
    return dict(
        collect_bounded(
            nodes.select("feature", "text_codes").dropna().distinct(),
            "encoded features",
        )
    )


def publish_models(
    spark: SparkSession,
    model_dir: str,
    models: Mapping[str, TreeEnsemble],
    category_encodings: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Atomically upsert ``models`` into the ``saved_trees`` table in ``model_dir`` and return their stored nodes.

    Nodes that split on an encoded feature store its category labels in ``text_codes``.
    """
    model_dfs = [
        model_to_dataframe(spark, model, name, _FIRST_NODE_IDS[name])
        for name, model in models.items()
    ]
    encodings = create_local_dataframe(
        spark,
        (category_encodings or {}).items(),
        "feature string, text_codes array<string>",
    )
    nodes = (
        reduce(DataFrame.union, model_dfs)
        .join(encodings, "feature", "left")
        .select(*SAVED_TREES.columns, "text_codes")
    )
    return (
        SAVED_TREES.stored(spark, model_dir)
        .upsert(nodes, ["model_name"])
        .where(col("model_name").isin(*models))
    )


def model_to_dataframe(
    spark: SparkSession, model: TreeEnsemble, name: str, first_id: int = 1
) -> DataFrame:
    """Convert a model to ``saved_trees`` rows, with node ids starting at ``first_id``."""
    nodes = np.arange(len(model.feature))
    is_leaf = model.feature < 0
    tree_no, depth = np.zeros((2, len(nodes)), dtype=np.int32)
    tree_no[model.roots] = np.arange(model.n_trees) + 1
    for level, level_nodes in enumerate(model.levels()):
        split_nodes = level_nodes[~is_leaf[level_nodes]]
        tree_no[model.left[split_nodes]] = tree_no[model.right[split_nodes]] = tree_no[
            split_nodes
        ]
        depth[level_nodes] = level
    columns = {
        "node_id": first_id + nodes,
        "model_name": [name] * len(nodes),
        "tree_no": tree_no,
        "node_depth": depth,
        "is_leaf": is_leaf,
        "feature": np.where(is_leaf, "", np.array(model.feature_names)[model.feature]),
        "threshold": np.where(is_leaf, 0.0, model.threshold),
        "left_id": first_id + np.where(is_leaf, nodes, model.left),
        "right_id": first_id + np.where(is_leaf, nodes, model.right),
        "cover": model.cover.astype(np.int64),
        "leaf_value": np.where(is_leaf, model.value, 0.0),
    }
    return spark.createDataFrame(pa.table(columns).filter(tree_no > 0), SAVED_TREES.ddl)
