"""Detect and remove benchmark contamination in training documents, using one FM-index per shard.

Each task indexes its documents one shard at a time, runs a backward search for every benchmark window (word
n-gram), locates the occurrences and merges them into removal spans. The corpus is never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from cardlens.llm.batches import expand_ranges, batch_by_bytes, text_bytes
from cardlens.llm.fm_index import FMIndex
from cardlens.llm.rows import unnest_with_text
from cardlens.llm.spans import replace_spans
from cardlens.llm.words import Words, split_words
from cardlens.runtime import materialize

WINDOW_WORDS = 10
SHARD_WORDS = 1 << 19
PART_BYTES = 16 << 20

_BYTES_PER_WORD = 4
_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": _RANGES_TYPE,
        "runs": _RANGES_TYPE,
    }
)


@dataclass(frozen=True)
class Windows:
    """N-grams for one search pass. Window ``i`` spans ``lengths[i]`` symbols from ``starts[i]`` in item ``items[i]``."""

    vocabulary: pa.Array
    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items with ``item_id`` and ``text``, split into sliding windows of ``window_words`` words.

    A shorter item forms a single window, and a text that is null or has no words produces none. Items with a
    null id still match, but are omitted from the reported ids. Windows are sent to every executor, so a benchmark
    larger than ``part_bytes`` is split into parts of about that size, each requiring one pass over the corpus.
    """

    items: DataFrame
    window_words: int = WINDOW_WORDS
    part_bytes: int = PART_BYTES

    def parts(self) -> Iterator[Windows]:
        """Yield the windows for each part of the benchmark."""
        items = self.items.select(
            col("item_id").cast("string"), text_bytes().alias("text")
        ).distinct()
        total_bytes = items.agg(
            F.sum(octet_length("text") + zeroifnull(octet_length("item_id")))
        ).first()[0]
        n_parts = (total_bytes or 0) // self.part_bytes + 1
        for part in range(n_parts):
            rows = items.where(
                pmod(xxhash64("item_id", "text"), lit(n_parts)) == part
            ).collect()
            words = split_words([bytes(row.text) for row in rows])
            vocabulary = words.values.unique()
            lengths = np.minimum(np.diff(words.bounds), self.window_words)
            item_indices, starts = expand_ranges(
                words.bounds[:-1], words.bounds[1:] - np.maximum(lengths - 1, 0)
            )
            window_arrays = (
                array.astype(np.int32)
                for array in (starts, lengths[item_indices], item_indices)
            )
            yield Windows(
                vocabulary,
                words.numbers(vocabulary),
                *window_arrays,
                [row.item_id for row in rows],
            )


def find_contamination(
    docs: DataFrame, benchmark: Benchmark, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Report benchmark matches for each input row: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A word counts as a
    hit if it is inside a matched window. ``item_ids`` lists the distinct matching items, sorted as strings, and
    ``spans`` lists the maximal runs of matched words, as code point offsets. A null text has no words. Rows are
    evaluated independently, so null and duplicate ids have no effect. Larger shards suit larger benchmarks and
    give the same result.
    """
    results = _search_documents(docs.select("doc_id", "text"), benchmark, shard_words)
    return results.select("document.doc_id", "found.*").drop("runs")


def decontaminate(
    docs: DataFrame, benchmark: Benchmark, max_hit_share: float = 0.0
) -> DataFrame:
    """Drop documents whose matched word fraction exceeds ``max_hit_share``, and remove matched spans from the rest.

    By default, any match drops the document. Removed spans are replaced with a newline; clean documents are unchanged.
    """
    retained_docs = _search_documents(docs, benchmark, SHARD_WORDS).where(
        col("found.n_hit") <= max_hit_share * col("found.n_words")
    )
    return unnest_with_text(
        retained_docs, replace_spans(col("document.text"), col("found.spans"), "\n")
    )


def _search_documents(
    docs: DataFrame, benchmark: Benchmark, shard_words: int
) -> DataFrame:
    """Return each ``document`` with its matches in ``found``, accumulated across all benchmark parts."""
    results = docs.select(
        struct("*").alias("document"),
        lit(None).cast(from_arrow_type(_MATCH_RESULT_TYPE)).alias("found"),
    )
    for part, windows in enumerate(benchmark.parts()):
        results = (materialize(results) if part else results).withColumn(
            "found", _match_column(windows, shard_words)
        )
    return results


def _match_column(windows: Windows, shard_words: int) -> Column:
    @arrow_udf(from_arrow_type(_MATCH_RESULT_TYPE))
    def search_shards(texts: pa.Array, prev_results: pa.Array) -> pa.Array:
        results = []
        for shard in batch_by_bytes(texts, _BYTES_PER_WORD * shard_words):
            results += _find_matches(
                shard,
                prev_results.slice(len(results), len(shard)).to_pylist(),
                windows,
                shard_words,
            )
        return pa.array(results, _MATCH_RESULT_TYPE)

    # Mark the UDF as nondeterministic so that filter pushdown does not run the search twice.
    return search_shards.asNondeterministic()(text_bytes("document.text"), "found")


def _find_matches(
    texts: Sequence[bytes],
    prev_results: list[dict | None],
    windows: Windows,
    shard_words: int,
) -> Iterator[tuple]:
    words = split_words(texts)
    # Out-of-vocabulary words cannot be part of a match, so they all map to symbol 0.
    symbols = words.numbers(windows.vocabulary)
    is_hit = np.zeros(len(symbols), bool)
    items_by_doc = defaultdict(set)
    max_window_length = int(windows.lengths.max(initial=0))
    # Only very long documents span multiple shards. Shards overlap by one window to catch matches at the boundary.
    for offset in range(0, len(symbols), shard_words):
        index = FMIndex(
            symbols[offset : offset + shard_words + max_window_length],
            len(windows.vocabulary) + 1,
        )
        phrases, starts, ends, phrase_items = _find_occurrences(index, windows)
        starts, ends = starts + offset, ends + offset
        doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
        within_doc = ends <= words.bounds[doc_indices + 1]
        is_hit[expand_ranges(starts[within_doc], ends[within_doc])[1]] = True
        for matched_doc, phrase in np.unique(
            np.stack([doc_indices[within_doc], phrases[within_doc]], axis=1), axis=0
        ).tolist():
            items_by_doc[matched_doc] |= phrase_items[phrase]

    for doc_index, (hits, prev_result) in enumerate(
        zip(np.split(is_hit, words.bounds[1:-1]), prev_results)
    ):
        if prev_result and prev_result["runs"]:
            items_by_doc[doc_index].update(prev_result["item_ids"])
            for run in prev_result["runs"]:
                hits[run["start"] : run["end"]] = True
        if doc_index in items_by_doc:
            runs = np.flatnonzero(np.diff(hits, prepend=False, append=False)).reshape(
                -1, 2
            )
            ranges = (
                list(map(tuple, bounds.tolist()))
                for bounds in (
                    _to_char_spans(texts[doc_index], words, doc_index, runs),
                    runs,
                )
            )
            yield len(hits), int(hits.sum()), sorted(
                items_by_doc[doc_index] - {None}
            ), *ranges
        else:
            yield len(hits), 0, [], [], []


def _find_occurrences(
    index: FMIndex, windows: Windows
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[set]]:
    """Return each match's phrase index, start and end, plus item ids per phrase. Identical windows share a phrase."""
    start_rows, end_rows = index.search(
        windows.symbols, windows.starts, windows.lengths
    )
    items_by_phrase = defaultdict(set)
    for window in np.flatnonzero(start_rows < end_rows):
        phrase_key = start_rows[window], end_rows[window], windows.lengths[window]
        items_by_phrase[phrase_key].add(windows.item_ids[windows.items[window]])
    start_rows, end_rows, lengths = (
        np.array(list(items_by_phrase), np.int64).reshape(-1, 3).T
    )
    phrases, rows = expand_ranges(start_rows, end_rows)
    starts = index.locate(rows)
    return phrases, starts, starts + lengths[phrases], list(items_by_phrase.values())


def _to_char_spans(
    text: bytes, words: Words, doc_index: int, runs: np.ndarray
) -> np.ndarray:
    """Convert word ranges in document ``doc_index`` to code point ranges."""
    word_starts, word_ends = words.byte_ranges(doc_index)
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    byte_spans = np.stack([word_starts[runs[:, 0]], word_ends[runs[:, 1] - 1]], axis=1)
    return byte_spans - np.searchsorted(continuation_offsets, byte_spans)
