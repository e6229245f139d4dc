"""Binary classifiers as MLlib models: logistic regression, random forest and boosted trees.

Each learner is a small settings object whose ``fit`` takes a :class:`TrainingSet` and returns a
:class:`Classifier`, so that jobs can treat them alike.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, lit, shiftleft

from cardlens.functions.draws import DEFAULT_SEED
from cardlens.functions.numeric import clip, quoted, sigmoid
from cardlens.functions.vectors import to_matrix
from cardlens.operators.boosting import boost, get_tree_weights
from cardlens.operators.forests import grow_forest
from cardlens.operators.histograms import GrowingTree, bin_examples
from cardlens.operators.sampling import stratified_sample
from cardlens.operators.scaling import Scaling
from cardlens.operators.trees import TreeEnsemble
from cardlens.operators.weighting import ClassCounts, ClassWeights
from cardlens.runtime import create_local_dataframe, materialize, new_scratch_path

_VECTOR_COLUMN = "_vector"
_WEIGHT_COLUMN = "_weight"
_SMALL_SET_TASKS = 8
_MIN_ROWS_PER_TASK = 2_500
_MIN_ROWS_PER_SHORT_TASK = 20_000
_MIN_ROWS_PER_LEVEL = 30_000
_MIN_ROWS_PER_ROUND = 200_000
_MAX_ROWS_PER_TASK = 250_000
_DEEPEST_TREE = 30
_SMALL_TREE_NODES = 512


@dataclass(frozen=True)
class TrainingSet:
    """Examples laid out for the many passes of a fit, one of ``side_by_side`` like fits that share the cores."""

    examples: DataFrame
    names: tuple[str, ...]
    counts: ClassCounts
    side_by_side: int = 1

    def __post_init__(self) -> None:
        if not self.counts.n_rows:
            raise ValueError("there are no usable rows to train on")

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        key: Sequence[str],
        names: Sequence[str],
        max_rows: int | None = None,
    ) -> TrainingSet:
        """Checkpoint the examples in key order, in partitions sized by their number alone.

        All rows are kept, unless ``max_rows`` asks for a seeded sample that is stratified by label.

        Random draws are seeded by partition and row position, so a fixed layout makes fits repeatable.
        The checkpoint also keeps the upstream plan out of every one of a fit's thousands of tasks.
        """
        counts = ClassCounts.of(examples)
        if max_rows is not None and counts.n_rows > max_rows:
            return cls.of(
                stratified_sample(examples, key[0], max_rows), key, names, None
            )
        tasks = max(
            min(_SMALL_SET_TASKS, math.ceil(counts.n_rows / _MIN_ROWS_PER_TASK)),
            counts.n_rows // _MAX_ROWS_PER_TASK + 1,
        )
        return cls(
            materialize(examples.repartition(tasks, *key).sortWithinPartitions(*key)),
            tuple(names),
            counts,
        )

    def where(self, condition: Column) -> TrainingSet:
        """The subset that meets ``condition``, with its own class counts."""
        subset = self.examples.where(condition)
        return replace(self, examples=subset, counts=ClassCounts.of(subset))

    def for_short_passes(self) -> DataFrame:
        """The examples in fewer partitions, if a pass would otherwise consist mostly of starting tasks."""
        return self.examples.coalesce(
            self.counts.n_rows // self.task_rows(_MIN_ROWS_PER_SHORT_TASK) + 1
        )

    def task_rows(self, at_least: int) -> int:
        """The rows that make a task worth starting: more than ``at_least`` if other fits keep the cores busy."""
        return at_least * self.side_by_side


@dataclass(frozen=True)
class Classifier:
    """A fitted MLlib model, with the scaling that its input needs, if any.

    ``small_trees`` holds the model's trees once more if they are small. Testing whole batches at all their splits
    is then much faster than MLlib's walk, row by row.
    """

    model: Model
    names: tuple[str, ...]
    scaling: Scaling | None = None
    small_trees: TreeEnsemble | None = None

    def score(self, examples: DataFrame, into: str = "score") -> DataFrame:
        """Add the probability of the positive class."""
        features = self.scaling.scaled() if self.scaling else col("features")
        if self.small_trees:
            summed = examples.withColumn(
                into, _sum_leaf_values(self.small_trees, features)
            )
            if isinstance(self.model, GBTClassificationModel):
                return summed.withColumn(into, sigmoid(2 * col(into)))
            return summed.withColumn(
                into, clip(col(into) / self.small_trees.n_trees, 0.0, 1.0)
            )
        vectors = examples.withColumn(_VECTOR_COLUMN, array_to_vector(features))
        return with_probability(self.model, vectors, into).drop(_VECTOR_COLUMN)

    def as_pipeline(self, derived: Mapping[str, str]) -> PipelineModel:
        """Feature derivation, scaling and model as one saveable pipeline that takes raw rows.

        ``derived`` gives the SQL of each feature that is not a raw column. Only built-in stages are used,
        so any Spark application can load the result. Apply it with :func:`with_probability`.
        """
        inputs = [derived.get(name, quoted(name)) for name in self.names]
        values = self.scaling.expressions(inputs) if self.scaling else inputs
        columns = [f"_feature_{axis}" for axis in range(len(values))]
        prepared = ", ".join(
            f"{value} AS {column}" for value, column in zip(values, columns)
        )
        return PipelineModel(
            [
                SQLTransformer(statement=f"SELECT *, {prepared} FROM __THIS__"),
                VectorAssembler(inputCols=columns, outputCol=_VECTOR_COLUMN),
                self.model,
            ]
        )

    def coefficients(self) -> dict[str, float]:
        """A logistic model's coefficient per feature, and its ``intercept``."""
        return {
            **dict(zip(self.names, self.model.coefficients.toArray().tolist())),
            "intercept": self.model.intercept,
        }

    def importances(self) -> list[tuple[str, float]]:
        """A tree model's features with their share of the split gain, largest first, ties by name."""
        shares = zip(self.names, self.model.featureImportances.toArray().tolist())
        return sorted(shares, key=lambda entry: (-entry[1], entry[0]))


def with_probability(model: Model, df: DataFrame, into: str = "score") -> DataFrame:
    """Apply a model or pipeline, keeping only the input columns and the positive class's probability."""
    predicted = model.transform(df)
    if "probability" in predicted.columns:
        return predicted.select(
            *df.columns, vector_to_array("probability")[1].alias(into)
        )
    return predicted.select(*df.columns, clip("prediction", 0.0, 1.0).alias(into))


@dataclass(frozen=True)
class Logistic:
    """Logistic regression that minimises half the squared coefficients plus ``c`` times the summed log loss."""

    c: float = 1.0
    balanced: bool = False
    standardise: bool = True
    max_iterations: int = 500
    tolerance: float = 1e-7

    def fit(
        self, training: TrainingSet, weights: ClassWeights | None = None
    ) -> Classifier:
        """Fit the model, and the scaling too unless ``standardise`` is off."""
        scaling = (
            Scaling.fit(training.examples, training.names) if self.standardise else None
        )
        weights = _resolve_class_weights(training, self.balanced, weights)
        counts = training.counts
        # MLlib averages the loss over the weights instead of summing it.
        penalty = 1 / (
            self.c
            * (
                weights.negative * counts.negatives
                + weights.positive * counts.positives
            )
        )
        learner = LogisticRegression(
            featuresCol=_VECTOR_COLUMN,
            weightCol=_WEIGHT_COLUMN,
            family="binomial",
            regParam=penalty,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        examples = training.for_short_passes()
        model = learner.fit(
            _to_mllib_instances(
                scaling.apply(examples) if scaling else examples, weights
            )
        )
        return Classifier(model, training.names, scaling)


@dataclass(frozen=True)
class Forest:
    """A random forest that tries the square root of the number of features at each split."""

    trees: int = 100
    depth: int = _DEEPEST_TREE
    balanced: bool = False
    bins: int = 32
    seed: int = DEFAULT_SEED

    def fit(
        self, training: TrainingSet, weights: ClassWeights | None = None
    ) -> Classifier:
        """Fit regression trees to the 0/1 label.

        Their splits are those of the Gini criterion and their leaves are probabilities. MLlib's forest
        classifier merges sibling leaves that predict the same class, which on a rare label erases the model.
        """
        roots = _init_trees(
            training, self.trees, self.depth, math.isqrt(len(training.names)), self.seed
        )
        by_label = np.array(
            astuple(_resolve_class_weights(training, self.balanced, weights))
        )
        task_rows = training.task_rows(_MIN_ROWS_PER_LEVEL)
        blocks, edges = bin_examples(
            training.examples, training.counts.n_rows, self.bins, self.seed, task_rows
        )
        trees = grow_forest(blocks, roots, self.depth, self.bins, by_label)
        return _build_tree_classifier(
            training, RandomForestRegressionModel, trees, edges, [1.0] * self.trees
        )


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees under log loss.

    Each tree sees all training rows, and each split a random ``feature_share`` of the features. As in MLlib, the
    first tree has its full weight and only the later ones are shrunk by ``rate``.
    """

    rounds: int = 200
    depth: int = 6
    rate: float = 0.05
    min_leaf_rows: int = 1
    feature_share: float = 1.0
    balanced: bool = False
    bins: int = 32
    seed: int = DEFAULT_SEED

    def fit(
        self, training: TrainingSet, weights: ClassWeights | None = None
    ) -> Classifier:
        """Fit all rounds, checkpointing the running predictions to the shared folder along the way."""
        if not 0 < self.rate <= 1:
            raise ValueError("rate must be above 0 and at most 1")
        n_tried = math.ceil(self.feature_share * len(training.names))
        roots = _init_trees(training, self.rounds, self.depth, n_tried, self.seed)
        by_label = np.array(
            astuple(_resolve_class_weights(training, self.balanced, weights))
        )
        task_rows = training.task_rows(_MIN_ROWS_PER_ROUND)
        blocks, edges = bin_examples(
            training.examples, training.counts.n_rows, self.bins, self.seed, task_rows
        )
        trees = boost(
            blocks,
            roots,
            self.depth,
            self.rate,
            self.min_leaf_rows,
            self.bins,
            by_label,
        )
        return _build_tree_classifier(
            training,
            GBTClassificationModel,
            trees,
            edges,
            get_tree_weights(self.rounds, self.rate),
        )


Learner = Logistic | Forest | Boosting


def slowest_first_key(learner: Learner) -> bool:
    """A sort key for fits that queue for their turn: boosting takes longest by far, so it should start first."""
    return not isinstance(learner, Boosting)


def export_trees(spark: SparkSession, classifier: Classifier) -> TreeEnsemble:
    """A fitted boosted model, whose leaves add up to log-odds, or forest, whose leaves are to be averaged.

    PySpark does not expose tree nodes, so they are read from the model's saved form. Only this and
    :func:`_import_trees` know that layout.
    """
    model = classifier.model
    folder = new_scratch_path(spark, "trees")
    model.save(folder)
    output = col("prediction")
    if isinstance(model, GBTClassificationModel):
        # MLlib's boosting margin is half the log-odds.
        output = 2 * output * lit(model.treeWeights)[col("treeID")]

    def unique(node: str) -> Column:
        return shiftleft(col("treeID").cast("bigint"), 32) + col(node)

    nodes = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
    return TreeEnsemble.from_nodes(
        nodes.select(
            (col("treeID") + 1).alias("tree_no"),
            unique("id").alias("node_id"),
            (col("leftChild") < 0).alias("is_leaf"),
            get(lit(list(classifier.names)), "split.featureIndex").alias("feature"),
            get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
            unique("leftChild").alias("left_id"),
            unique("rightChild").alias("right_id"),
            col("rawCount").alias("cover"),
            output.alias("leaf_value"),
        ),
        classifier.names,
    )


def _build_tree_classifier(
    training: TrainingSet,
    kind: type[Model],
    trees: Sequence[GrowingTree],
    edges: np.ndarray,
    weights: Sequence[float],
) -> Classifier:
    model = _import_trees(training.examples.sparkSession, kind, trees, edges, weights)
    sizes = np.array([len(tree.feature) for tree in trees])
    if sizes.mean() > _SMALL_TREE_NODES:
        return Classifier(model, training.names)
    roots = sizes.cumsum() - sizes
    by_tree = [
        (
            tree.feature,
            edges[tree.feature, tree.cut],
            root + tree.left,
            tree.sums[:, 0],
            weight * tree.means(),
        )
        for tree, root, weight in zip(trees, roots, weights)
    ]
    feature, threshold, left, cover, value = map(np.concatenate, zip(*by_tree))
    ensemble = TreeEnsemble(
        training.names, roots, feature, threshold, left, left + 1, cover, value
    )
    return Classifier(model, training.names, small_trees=ensemble)


def _sum_leaf_values(trees: TreeEnsemble, features: Column) -> Column:
    @arrow_udf("double")
    def summed_leaves(vectors: pa.Array) -> pa.Array:
        # As in MLlib, NaN counts as above every threshold.
        return pa.array(sum(trees.tree_outputs(np.fmin(to_matrix(vectors), np.inf))))

    return summed_leaves.asNondeterministic()(features)


def _import_trees(
    spark: SparkSession,
    kind: type[Model],
    trees: Sequence[GrowingTree],
    edges: np.ndarray,
    weights: Sequence[float],
) -> Model:
    """Grown trees as an MLlib model of the given kind, by way of its saved form. Node impurities are not kept."""
    folder = new_scratch_path(spark, "trees")

    def metadata(name: str, params: Mapping[str, int], **more: int) -> str:
        about = {
            "class": f"org.apache.spark.ml.{name}",
            "uid": f"trees_{uuid.uuid4().hex[:12]}",
            "timestamp": 0,
        }
        settings = {
            "paramMap": {"featuresCol": _VECTOR_COLUMN, **params},
            "defaultParamMap": {"impurity": "variance"},
        }
        return json.dumps({**about, "sparkVersion": version, **settings, **more})

    def nodes_of(tree_no: int, tree: GrowingTree) -> pa.Table:
        shape = {
            "left": tree.left,
            "feature": tree.feature,
            "threshold": edges[tree.feature, tree.cut],
        }
        figures = {
            **dict(zip(("n_rows", "weight", "target"), tree.sums.T)),
            "mean": tree.means(),
            "gain": tree.gains(),
        }
        ids = np.arange(len(tree.feature), dtype=np.int32)
        return pa.table(
            {"treeID": np.full_like(ids, tree_no), "id": ids, **shape, **figures}
        )

    node = """struct(
        id, mean AS prediction, 0D AS impurity, array(weight, target, target * mean) AS impurityStats,
        bigint(n_rows) AS rawCount, gain, left AS leftChild, if(left < 0, -1, left + 1) AS rightChild,
        struct(
            feature AS featureIndex, if(left < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
            -1 AS numCategories
        ) AS split
    ) AS nodeData"""
    version = spark.version
    name = f"{kind.__module__.removeprefix('pyspark.ml.')}.{kind.__name__}"
    nodes = pa.concat_tables(
        nodes_of(*numbered) for numbered in enumerate(trees)
    ).combine_chunks()
    spark.createDataFrame(nodes).selectExpr("treeID", node).write.parquet(
        f"{folder}/data"
    )
    each = [
        (no, metadata("regression.DecisionTreeRegressionModel", {}), weight)
        for no, weight in enumerate(weights)
    ]
    create_local_dataframe(spark, each, "_1 int, _2 string, _3 double").coalesce(
        1
    ).write.parquet(f"{folder}/treesMetadata")
    # A forest divides its trees' sum by this setting, not by the number of trees that it holds.
    params = {"numTrees": len(trees)} if kind is RandomForestRegressionModel else {}
    whole = metadata(name, params, numFeatures=len(edges), numTrees=len(trees))
    create_local_dataframe(spark, [(whole,)], "value string").coalesce(1).write.text(
        f"{folder}/metadata"
    )
    return kind.read().session(spark).load(folder)


def _init_trees(
    training: TrainingSet, n_trees: int, depth: int, n_tried: int, seed: int
) -> list[GrowingTree]:
    if min(n_trees, depth, n_tried) < 1:
        raise ValueError(
            "a tree model needs at least one tree, one level and one feature per split"
        )
    return [
        GrowingTree.planted(len(training.names), n_tried, seed, tree_no)
        for tree_no in range(n_trees)
    ]


def _resolve_class_weights(
    training: TrainingSet, balanced: bool, given: ClassWeights | None
) -> ClassWeights:
    return given or (training.counts.balanced_weights() if balanced else ClassWeights())


def _to_mllib_instances(examples: DataFrame, weights: ClassWeights) -> DataFrame:
    return examples.select(
        "label",
        array_to_vector("features").alias(_VECTOR_COLUMN),
        weights.column().alias(_WEIGHT_COLUMN),
    )
