"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character 1- to 3-grams. Each language is
clustered with spherical k-means, so different registers and scripts get separate centroids. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if that similarity is too low.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    lit,
    row_number,
    xxhash64,
)

from cardlens.functions.draws import DEFAULT_SEED
from cardlens.llm.batches import (
    VECTOR_SLICES_SCHEMA,
    sum_vector_slices,
    text_bytes,
    to_vector_slices,
)
from cardlens.runtime import (
    collect_bounded,
    create_local_dataframe,
    get_num_shuffle_partitions,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_RELATIVE_COSINE = 0.5

_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_LONGEST_NGRAM = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_STEPS = 10
_PREDICTION_TYPE = pa.struct(
    {"language": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageCentroids:
    """Fitted language identifier. ``centroids`` has one column per entry of ``languages`` and ``scatter``.

    Texts with few distinct n-grams have low similarity to every centroid. The rejection threshold is therefore
    relative to ``sqrt(n / (n + scatter))``, the language's expected cosine for a text with ``n`` distinct n-grams.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    scatter: np.ndarray

    def identify(
        self, docs: DataFrame, min_relative_cosine: float = MIN_RELATIVE_COSINE
    ) -> DataFrame:
        """Return ``doc_id``, ``language``, ``score`` (cosine similarity, 0 to 1) and ``rejected`` for each row.

        Predictions use the full ``text`` and no other column. Texts scoring below ``min_relative_cosine`` times
        the expected cosine are rejected but still report the nearest language. Ties are broken by language name.
        Null texts and texts without letters are rejected as ``und`` with score 0, as are all texts if the model
        has no centroids.
        """
        return docs.select(
            "doc_id", self._verdict(min_relative_cosine).alias("v")
        ).select("doc_id", "v.*")

    def keep_recognised(
        self, docs: DataFrame, min_relative_cosine: float = MIN_RELATIVE_COSINE
    ) -> DataFrame:
        """Filter out the documents that :meth:`identify` rejects."""
        return docs.where(~self._verdict(min_relative_cosine)["rejected"])

    def judge(
        self, text: bytes, min_relative_cosine: float = MIN_RELATIVE_COSINE
    ) -> tuple[str, float, bool]:
        """Return ``(language, score, rejected)`` for a single UTF-8 text."""
        features, weights = _tfidf_vector(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = weights @ self.centroids.take(features, axis=0)
        nearest = cosines.argmax()
        score = min(float(cosines[nearest]), 1.0)
        expected_cosine = (
            len(features) / (len(features) + self.scatter[nearest])
        ) ** 0.5
        return (
            self.languages[nearest],
            score,
            bool(score < min_relative_cosine * expected_cosine),
        )

    def _verdict(self, min_relative_cosine: float) -> Column:
        @arrow_udf("language string, score double, rejected boolean")
        def predict_language(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.judge(text.as_py(), min_relative_cosine) for text in texts],
                _PREDICTION_TYPE,
            )

        return predict_language(text_bytes())


def fit_languages(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    max_texts_per_language: int = 1000,
    seed: int = DEFAULT_SEED,
) -> LanguageCentroids:
    """Fit a language identifier on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Document frequencies are computed over all remaining rows. Centroids are fitted on a seeded sample of at most
    ``max_texts_per_language`` distinct texts per language. Raises if there are more than ``MAX_LANGUAGES`` languages.
    """
    valid_df = labelled.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(col("lang").cast("string"), text_bytes().alias("text"))
    idf = _inverse_document_frequencies(valid_df.select("text"))

    def fit_centroids(texts: pa.Table) -> pa.Table:
        vectors = [
            _tfidf_vector(text.as_py(), idf) for text in texts.sort_by("draw")["text"]
        ]
        centroids, cosines = _spherical_kmeans(vectors, centroids_per_language)
        feature_counts = np.array([len(features) for features, _ in vectors])
        scatter = np.median(feature_counts * (1 / np.clip(cosines, 1e-3, 1) ** 2 - 1))
        return pa.table(
            {
                "lang": texts["lang"][:1],
                "centroids": [centroids.tobytes()],
                "scatter": [float(scatter)],
            }
        )

    sample_df = _sample_per_language(valid_df, max_texts_per_language, seed)
    fitted_df = sample_df.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, centroids binary, scatter double"
    )
    centroids, languages, scatter = [np.zeros((0, _N_FEATURES), np.float32)], [], []
    for row in sorted(fitted_df.collect()):
        centroids.append(
            np.frombuffer(row.centroids, np.float32).reshape(-1, _N_FEATURES)
        )
        languages += [row.lang] * len(centroids[-1])
        scatter += [row.scatter] * len(centroids[-1])
    return LanguageCentroids(
        idf, np.concatenate(centroids).T.copy(), tuple(languages), np.array(scatter)
    )


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    def count_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(_N_FEATURES, np.int64)
        n_texts = 0
        for batch in batches:
            n_texts += batch.num_rows
            for text in batch["text"]:
                frequencies[_ngram_counts(text.as_py())[0]] += 1
        yield to_vector_slices(np.append(frequencies, n_texts))

    counts = sum_vector_slices(
        texts.mapInArrow(count_frequencies, VECTOR_SLICES_SCHEMA), _N_FEATURES + 1
    )
    frequencies, n_texts = counts[:-1], counts[-1]
    # Scale smoothing with the corpus so that unseen n-gram weights, and hence rejection, are stable across sizes.
    smoothing = 1 + n_texts / 100
    return (1 + np.log((n_texts + smoothing) / (frequencies + smoothing))).astype(
        np.float32
    )


def _sample_per_language(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language, pre-filtering to keep the shuffle small."""
    hashed = df.withColumn("draw", xxhash64(lit(seed), "text") / 2.0**64 + 0.5)
    counts = collect_bounded(
        hashed.groupBy("lang").agg(approx_count_distinct("draw")),
        "languages",
        MAX_LANGUAGES,
    )
    rates = [(lang, (2 * sample_size + 50) / max(count, 1)) for lang, count in counts]
    return (
        hashed.join(
            broadcast(
                create_local_dataframe(
                    df.sparkSession, rates, "lang string, share double"
                )
            ),
            "lang",
        )
        .where("draw <= share")
        .dropDuplicates(["lang", "draw"])
        .repartition(get_num_shuffle_partitions(df), "lang")
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(col("place") <= sample_size)
    )


def _ngram_counts(text: bytes) -> SparseVector:
    """Count hashed n-grams of the lower-cased letters, with a single boundary marker before and after each word."""
    characters = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
    )
    is_letter = np.strings.isalpha(characters.view("<U1"))
    if not is_letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = (characters * is_letter + 1)[
        np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
    ]
    hashes = [codes * _HASH_MULTIPLIER]
    for offset in range(1, _LONGEST_NGRAM):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + codes[offset:])
            * _HASH_MULTIPLIER
        )
    features, counts = np.unique(
        np.concatenate(hashes) >> (32 - _FEATURE_BITS), return_counts=True
    )
    return features.astype(np.int64), counts


def _tfidf_vector(text: bytes, idf: np.ndarray) -> SparseVector:
    features, counts = _ngram_counts(text)
    weights = (1 + np.log(counts.astype(np.float32))) * idf[features]
    return features, weights / np.sqrt(weights @ weights)


def _spherical_kmeans(
    vectors: list[SparseVector], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` unit centroids and each vector's cosine similarity to its assigned centroid.

    Centroids are initialised from the first vectors. Similarities are leave-one-out, to estimate those of unseen texts.
    """
    labels = np.arange(min(k, len(vectors)))
    for _ in range(_KMEANS_STEPS):
        centroids, _ = _compute_centroids(vectors, labels)
        previous_labels = labels
        labels = np.array(
            [
                (centroids[:, features] @ weights).argmax()
                for features, weights in vectors
            ]
        )
        if np.array_equal(previous_labels, labels):
            break
    centroids, norms = _compute_centroids(vectors, labels)
    dots = np.array(
        [
            norms[label] * centroids[label, idx] @ weights
            for (idx, weights), label in zip(vectors, labels)
        ]
    )
    leave_one_out_norms = np.sqrt(np.maximum(norms[labels] ** 2 - 2 * dots + 1, 1))
    return centroids[np.unique(labels)], (dots - 1) / leave_one_out_norms


def _compute_centroids(
    vectors: list[SparseVector], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's unit centroid and the norm of its vector sum. Vectors without a label are ignored."""
    sums = np.zeros((labels.max() + 1, _N_FEATURES), np.float32)
    for (features, weights), label in zip(vectors, labels):
        sums[label, features] += weights
    norms = np.linalg.norm(sums, axis=1)
    return sums / np.maximum(norms, 1e-9)[:, None], norms
