"""Document scoring by masked pseudo-likelihood, using a window network trained on the same corpus.

Each token is masked in turn and predicted from its left and right context, and the conditional log-probabilities
are summed. Tokens are verbatim words and punctuation runs, and the most frequent ones form the network's
vocabulary. Out-of-vocabulary tokens are predicted as a single "rare" class, then scored within that class using
corpus counts (:mod:`cardlens.llm.lexicon`).

Counting and training use every document. Each task trains a replica of the network on its partition, and Spark
averages the weights. This is repeated over disjoint shards of the corpus to keep the replicas from diverging.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from cardlens.functions.draws import DEFAULT_SEED
from cardlens.llm.batches import (
    VECTOR_SLICES_SCHEMA,
    batch_by_bytes,
    sum_vector_slices,
    text_bytes,
    to_vector_slices,
)
from cardlens.llm.lexicon import ByteBigramModel, build_lexicon
from cardlens.llm.window_network import PADDING, WindowNetwork
from cardlens.llm.words import Words, split_words
from cardlens.runtime import materialize

_RARE_TOKEN_ID = 1
_BATCH_BYTES = 1 << 20
# Cap on the argument of exp(), to avoid overflowing a double.
_MAX_EXPONENT = 709.0
_PREDICTION_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_words": pa.int64(),
        "log_likelihood": pa.float64(),
        "rare": pa.list_(pa.binary()),
    }
)


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model and the rare-word ``gains`` from its lexicon."""

    predictor: TokenPredictor
    gains: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_words``, ``log_likelihood`` and ``pseudo_perplexity`` for each row.

        The log-likelihood (natural log) is summed over all tokens. Perplexity is normalised per word (Salazar et al.,
        2020), so padding a text with predictable punctuation cannot lower it. Lower values mean the text is more like
        the corpus. A punctuation-only text counts as one word, and perplexity is capped at 8e307 to avoid overflow.

        Texts are not truncated, and context windows never cross documents. Null texts and texts without tokens get
        log-likelihood 0 and a null perplexity. IDs are passed through, so they may be null or duplicated.
        """
        predictions_df = materialize(
            docs.select(
                "doc_id", self.predictor.prediction(text_bytes()).alias("prediction")
            )
            .select(
                "doc_id", "prediction.*", monotonically_increasing_id().alias("row")
            )
            .withColumn("rare", transform("rare", lambda word: xxhash64(word)))
        )
        # Only rare-word hashes are shuffled. Words frequent enough to skew the join are in the network's vocabulary.
        row_gains_df = (
            predictions_df.select("row", explode("rare").alias("word_hash"))
            .join(self.gains.hint("shuffle_hash"), "word_hash")
            .groupBy("row")
            .agg(F.sum("gain").alias("gain"))
        )
        loss_per_word = least(
            -col("log_likelihood") / greatest("n_words", lit(1)), lit(_MAX_EXPONENT)
        )
        return (
            predictions_df.join(row_gains_df.hint("shuffle_hash"), "row", "left")
            .withColumn("log_likelihood", col("log_likelihood") + zeroifnull("gain"))
            .select("doc_id", "n_tokens", "n_words", "log_likelihood")
            .withColumn(
                "pseudo_perplexity", when(col("n_tokens") > 0, exp(loss_per_word))
            )
        )


@dataclass(frozen=True)
class TokenPredictor:
    """The fixed-size part of the model that is sent to executors. Token IDs for ``vocabulary`` start at 2."""

    network: WindowNetwork
    weights: np.ndarray
    vocabulary: pa.Array
    speller: ByteBigramModel

    def prediction(self, text: Column) -> Column:
        """Return a UTF-8 text's counts, ``rare`` words and log-likelihood, treating all rare words as unseen."""

        @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
        def pseudo_likelihood(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._predict(chunk) for chunk in batch_by_bytes(texts, _BATCH_BYTES)]
            )

        return pseudo_likelihood(text)

    def trained_on(
        self, texts: DataFrame, learning_rate: float, seed: int
    ) -> TokenPredictor:
        """Return the predictor after one pass over a binary ``text`` column, averaging task weights by token count."""

        def train_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng(seed)
            weights = self.weights.copy()
            squared_grads = np.ones_like(self.weights)
            n_tokens = 0
            for batch in batches:
                for chunk in batch_by_bytes(batch["text"], _BATCH_BYTES):
                    token_ids, positions = self._token_stream(
                        split_words(chunk, verbatim=True)
                    )
                    self.network.train(
                        weights, squared_grads, token_ids, learning_rate, rng
                    )
                    n_tokens += len(positions)
            if n_tokens:
                yield to_vector_slices(
                    np.append(n_tokens * weights.astype(np.float64), n_tokens)
                )

        sums = sum_vector_slices(
            texts.mapInArrow(train_partition, VECTOR_SLICES_SCHEMA),
            len(self.weights) + 1,
        )
        return (
            replace(self, weights=np.float32(sums[:-1] / sums[-1]))
            if sums[-1]
            else self
        )

    def _predict(self, texts: Sequence[bytes]) -> pa.StructArray:
        words = split_words(texts, verbatim=True)
        token_ids, positions = self._token_stream(words)
        log_probs = self.network.log_probabilities(self.weights, token_ids)[positions]
        rare_indices = np.flatnonzero(token_ids[positions] == _RARE_TOKEN_ID)
        rare_words = words.values.take(rare_indices).cast(pa.binary())
        log_probs[rare_indices] += self.speller.log_probabilities(rare_words)

        n_tokens = np.diff(words.bounds)
        columns = [
            n_tokens,
            n_tokens - np.diff(np.searchsorted(words.punctuation, words.bounds)),
            np.bincount(
                np.repeat(np.arange(len(texts)), n_tokens), log_probs, len(texts)
            ).astype(np.float64),
            pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, words.bounds).astype(np.int32), rare_words
            ),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))

    def _token_stream(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs, with ``radius`` padding tokens after each text, and each word's position."""
        n_texts = len(words.bounds) - 1
        padding_offsets = np.repeat(
            self.network.radius * np.arange(n_texts), np.diff(words.bounds)
        )
        positions = np.arange(len(padding_offsets)) + padding_offsets
        token_ids = np.full(
            len(positions) + self.network.radius * n_texts, PADDING, np.int32
        )
        token_ids[positions] = words.numbers(self.vocabulary) + _RARE_TOKEN_ID
        return token_ids, positions


def fit_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    epochs: int = 1,
    rounds_per_epoch: int = 3,
    learning_rate: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> MaskedModel:
    """Train on the ``text`` of all documents, averaging weights across tasks ``rounds_per_epoch`` times per epoch.

    Null and empty texts are ignored, and texts are not deduplicated. Frequency ties in the vocabulary are broken
    by byte order. The weights depend on the seed and on the input partitioning.
    """
    texts = docs.select(text_bytes().alias("text"))
    lexicon = build_lexicon(texts, network.n_tokens - 2)
    weights = network.initial_weights(
        np.array([0, lexicon.n_rare, *lexicon.counts]), seed
    )
    predictor = TokenPredictor(network, weights, lexicon.frequent, lexicon.speller)
    for epoch in range(epochs):
        shard_col = pmod(xxhash64(lit(seed + epoch), "text"), lit(rounds_per_epoch))
        for shard_id in range(rounds_per_epoch):
            decayed_rate = learning_rate / (1 + shard_id + epoch) ** 0.5
            predictor = predictor.trained_on(
                texts.where(shard_col == shard_id), decayed_rate, seed + epoch
            )
    return MaskedModel(predictor, lexicon.gains)
