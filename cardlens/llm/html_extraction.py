"""Main content extraction: classify a page's text blocks with a decision tree over shallow text features.

The features are the word count and link density of each block and of the blocks before and after it
(Kohlschütter et al., 2010), plus a few hints from the markup. The tree is trained on a small table of
labelled blocks and compiled into a Spark expression. Pages are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from cardlens.llm.batches import text_bytes
from cardlens.llm.html_blocks import Block, extract_text_blocks
from cardlens.runtime import collect_bounded, create_local_dataframe

MAX_LABELLED_BLOCKS = 100_000

_OWN_FEATURES = Block._fields[1:]
_NEIGHBOUR_OFFSETS = {"previous": -1, "next": 1}
_NEIGHBOUR_FEATURES = ("n_words", "link_density")
FEATURES = (
    *_OWN_FEATURES,
    *(f"{side}_{name}" for side in _NEIGHBOUR_OFFSETS for name in _NEIGHBOUR_FEATURES),
)

_FIELD_TYPES = {"text": pa.string(), "link_density": pa.float64()}
_BLOCKS_TYPE = pa.list_(
    pa.struct({name: _FIELD_TYPES.get(name, pa.int32()) for name in Block._fields})
)
_MAIN_CONTENT_MARKER = "¶"


@dataclass(frozen=True)
class BlockTree:
    """A decision tree node: a leaf predicting ``is_main``, or a split routing ``feature <= threshold`` to ``low``."""

    is_main: bool
    feature: str | None = None
    threshold: float = 0.0
    low: BlockTree | None = None
    high: BlockTree | None = None

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and ``text`` (the main content blocks joined by newlines) per input row.

        The full ``html`` is parsed, however long or malformed. ``text`` is empty if ``html`` is null or has no main
        content. Ids and URLs are passed through unchanged, so they may be null or duplicated.
        """
        blocks = col("blocks")
        main_blocks = F.filter(
            blocks,
            lambda block, index: self.decision(_block_features(blocks, block, index)),
        )
        return pages.select(
            "page_id", "url", _parse_page_blocks().alias("blocks")
        ).select("page_id", "url", array_join(main_blocks["text"], "\n").alias("text"))

    def decision(self, features: Mapping[str, Column]) -> Column:
        """Compile the tree into a boolean column that is true if a block with these features is main content."""
        if self.feature is None:
            return lit(self.is_main)
        is_low = features[self.feature] <= self.threshold
        return when(is_low, self.low.decision(features)).otherwise(
            self.high.decision(features)
        )


def fit_block_tree(labelled: DataFrame, max_depth: int = 10) -> BlockTree:
    """Fit a decision tree using Gini impurity on the ``FEATURES`` columns and a boolean ``is_main`` label.

    Rows with nulls are dropped, and more than ``MAX_LABELLED_BLOCKS`` rows raises an error. Tied splits resolve to
    the first feature and lowest threshold. A tied leaf predicts main content, so an empty table keeps every block.
    """
    rows = collect_bounded(
        labelled.select(*FEATURES, "is_main").dropna(),
        "labelled blocks",
        MAX_LABELLED_BLOCKS,
    )
    training_data = np.array(rows, dtype=float).reshape(-1, len(FEATURES) + 1)
    return _grow_tree(training_data[:, :-1], training_data[:, -1], max_depth)


def build_block_table(pages: DataFrame) -> DataFrame:
    """Return one row per block for labelling, with ``page_id``, ``place``, ``text`` and the ``FEATURES``."""
    return _explode_block_features(
        pages.select("page_id", _parse_page_blocks().alias("blocks"))
    )


def load_bundled_labels(spark: SparkSession) -> DataFrame:
    """Load the bundled hand-labelled pages in the :func:`build_block_table` schema, plus an ``is_main`` label.

    Each page is added a second time with only its main content, so the tree also learns pages without boilerplate.
    """
    source = (
        resources.files(__package__).joinpath("labelled_pages.html").read_text("utf-8")
    )
    pages = [extract_text_blocks(page) for page in source.split("<!DOCTYPE html>")]
    pages += [
        [block for block in page if block.text.startswith(_MAIN_CONTENT_MARKER)]
        for page in pages
    ]
    rows = [
        (page_id, [block._asdict() for block in page])
        for page_id, page in enumerate(pages)
    ]
    blocks = create_local_dataframe(
        spark,
        rows,
        f"page_id long, blocks {from_arrow_type(_BLOCKS_TYPE).simpleString()}",
    )
    return _explode_block_features(blocks).withColumn(
        "is_main", col("text").startswith(_MAIN_CONTENT_MARKER)
    )


def _parse_page_blocks() -> Column:
    @arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def split_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            (
                extract_text_blocks(page.as_py().decode(errors="replace"))
                for page in pages
            ),
            _BLOCKS_TYPE,
        )

    return split_pages(text_bytes("html"))


def _block_features(blocks: Column, block: Column, index: Column) -> dict[str, Column]:
    """Return the ``FEATURES`` of the block at ``index``. Neighbour features default to 0 at page boundaries."""
    features = {name: block[name] for name in _OWN_FEATURES}
    for side, offset in _NEIGHBOUR_OFFSETS.items():
        for name in _NEIGHBOUR_FEATURES:
            features[f"{side}_{name}"] = coalesce(
                get(blocks, index + offset)[name], lit(0)
            )
    return features


def _explode_block_features(pages: DataFrame) -> DataFrame:
    def build_feature_struct(block: Column, index: Column) -> Column:
        features = [
            value.alias(name)
            for name, value in _block_features(col("blocks"), block, index).items()
        ]
        return struct(index.alias("place"), block["text"].alias("text"), *features)

    return pages.select("page_id", inline(transform("blocks", build_feature_struct)))


def _grow_tree(features: np.ndarray, labels: np.ndarray, max_depth: int) -> BlockTree:
    leaf = BlockTree(is_main=bool(2 * labels.sum() >= len(labels)))
    if max_depth == 0 or len(np.unique(labels)) < 2:
        return leaf
    order = np.argsort(features.T, axis=1, kind="stable")
    values = np.take_along_axis(features.T, order, axis=1)
    n_low = np.arange(1, len(labels))
    n_main_low = np.cumsum(labels[order], axis=1)[:, :-1]
    n_high = len(labels) - n_low
    n_main_high = labels.sum() - n_main_low
    impurity = n_main_low * (1 - n_main_low / n_low) + n_main_high * (
        1 - n_main_high / n_high
    )
    impurity[values[:, 1:] == values[:, :-1]] = np.inf
    if np.isinf(impurity.min()):
        return leaf
    feature_idx, split_idx = np.unravel_index(impurity.argmin(), impurity.shape)
    threshold = float(values[feature_idx, split_idx : split_idx + 2].mean())
    is_low = features[:, feature_idx] <= threshold
    low, high = (
        _grow_tree(features[mask], labels[mask], max_depth - 1)
        for mask in (is_low, ~is_low)
    )
    return BlockTree(leaf.is_main, FEATURES[feature_idx], threshold, low, high)
