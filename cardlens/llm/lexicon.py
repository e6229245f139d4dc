"""Exact corpus word counts, split into a frequent-word vocabulary for the network and a table of rare words.

Given ``N`` rare tokens and ``T`` distinct rare words, a word seen ``n`` times has probability
``(n - 1) / N + T / N * s``, where ``s`` is its probability under a byte bigram model. One occurrence is
discounted so that a token cannot inflate its own probability and out-of-vocabulary gibberish has no advantage.

The rare-word table grows with the corpus, so it stays distributed and is joined without broadcasting.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, lit, xxhash64

from cardlens.llm.batches import (
    VECTOR_SLICES_SCHEMA,
    batch_by_bytes,
    sum_vector_slices,
    to_vector_slices,
)
from cardlens.llm.words import split_words
from cardlens.runtime import materialize

_BATCH_BYTES = 4 << 20
_N_PAIRS = 256 * 256
_BOUNDARY = b" "


@dataclass(frozen=True)
class ByteBigramModel:
    """Language model for unseen words, with a log-probability per byte bigram and a constant term per word."""

    per_pair: np.ndarray
    per_word: float

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return the log-probability of each word as an unseen rare token. Words must be non-empty."""
        bigrams, offsets = _byte_pairs(words)
        return np.add.reduceat(self.per_pair.take(bigrams), offsets) + self.per_word


@dataclass(frozen=True)
class Lexicon:
    """The ``frequent`` words and their ``counts``, plus a model of the remaining ``n_rare`` tokens.

    ``gains`` has one row per rare word seen more than once: its ``word_hash`` (xxhash64) and its ``gain`` in
    log-probability over the byte bigram model (``speller``) alone.
    """

    frequent: pa.Array
    counts: list[int]
    n_rare: int
    speller: ByteBigramModel
    gains: DataFrame


def build_lexicon(texts: DataFrame, vocab_size: int) -> Lexicon:
    """Build a lexicon from the verbatim words of a binary ``text`` column, breaking frequency ties by byte order."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_by_bytes(batch["text"], _BATCH_BYTES):
                words = split_words(chunk, verbatim=True).values
                distinct_words, counts = words.value_counts().flatten()
                yield pa.record_batch(
                    {"word": distinct_words.cast(pa.binary()), "n": counts}
                )
                # The empty word is a sentinel for the total token count, so it sorts first by frequency.
                yield pa.record_batch({"word": [b""], "n": [len(words)]})

    counts_df = materialize(
        texts.mapInArrow(count, "word binary, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    top_rows = _most_frequent(counts_df, vocab_size + 1) or [Row(word=b"", n=0)]
    (total, *frequent), cutoff = top_rows, top_rows[-1]
    counts = [row.n for row in frequent]
    n_rare = total.n - sum(counts)
    rare = counts_df.where(
        (col("n") < cutoff.n)
        | ((col("n") == cutoff.n) & (col("word") > lit(cutoff.word)))
    )
    model = _fit_byte_bigram_model(rare, n_rare)

    @arrow_udf("double")
    def compute_gain(words: pa.Array, n: pa.Array) -> pa.Array:
        return pa.array(
            np.logaddexp(
                0, np.log((n.to_numpy() - 1) / n_rare) - model.log_probabilities(words)
            )
        )

    gains = rare.where("n > 1").select(
        xxhash64("word").alias("word_hash"), compute_gain("word", "n").alias("gain")
    )
    return Lexicon(
        pa.array([bytes(row.word) for row in frequent], pa.large_binary()),
        counts,
        n_rare,
        model,
        gains,
    )


def _most_frequent(counts_df: DataFrame, limit: int) -> list[Row]:
    # Find the cutoff count first so that each partition does not have to send a full vocabulary of candidates.
    min_count, n_words = 0, 0
    for min_count, n_tied in (
        counts_df.groupBy("n").count().orderBy(desc("n")).take(limit)
    ):
        n_words += n_tied
        if n_words >= limit:
            break
    return counts_df.where(col("n") >= min_count).orderBy(desc("n"), "word").take(limit)


def _fit_byte_bigram_model(rare: DataFrame, n_rare: int) -> ByteBigramModel:
    """Fit byte bigram probabilities on the distinct rare words, smoothed towards the unigram distribution."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_PAIRS)
        for batch in batches:
            counts += np.bincount(_byte_pairs(batch["word"])[0], minlength=_N_PAIRS)
        yield to_vector_slices(counts)

    bigrams = sum_vector_slices(
        rare.select("word").mapInArrow(count, VECTOR_SLICES_SCHEMA), _N_PAIRS
    ).reshape(256, 256)
    unigrams = bigrams.sum(axis=1) + 1
    transition_probs = (bigrams + unigrams / unigrams.sum()) / unigrams[:, None]
    return ByteBigramModel(
        np.log(transition_probs).ravel(),
        math.log(unigrams[ord(_BOUNDARY)] / (n_rare + 1)),
    )


def _byte_pairs(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams of all words, including word boundaries, and each word's start offset."""
    terminated_words = pc.binary_join_element_wise(
        words.cast(pa.binary()), b"", _BOUNDARY
    )
    lengths = pc.binary_length(terminated_words).to_numpy()
    byte_values = np.frombuffer(
        terminated_words.buffers()[2] or b"", np.uint8, lengths.sum()
    ).astype(np.uint16)
    return np.roll(byte_values, 1) << 8 | byte_values, np.cumsum(lengths) - lengths
