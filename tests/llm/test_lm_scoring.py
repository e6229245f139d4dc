"""Tests for the window network against a reference implementation, and for scoring held-out and corrupted text."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from cardlens.llm import queries
from cardlens.llm.lm_scoring import fit_masked_model
from cardlens.llm.window_network import WindowNetwork
from tests.llm.support import documents, read_table_rows, with_conflicting_columns
from tests.support import simulate_executor_loss, pairwise_auc

TINY_NETWORK = WindowNetwork(
    radius=2, embedding_size=3, hidden_size=5, n_frequent=3, n_classes=3, class_size=4
)


def scored(spark, model, texts):
    """Score the texts and return a pandas DataFrame in input order."""
    return (
        model.score(documents(spark, list(enumerate(texts))))
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )


@pytest.fixture(scope="module")
def weights():
    return np.random.default_rng(0).normal(
        size=len(TINY_NETWORK.initial_weights(np.ones(2), 0))
    )


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_masked_model(
        queries.read_table(spark, data_dir, "documents")
        .where("doc_id % 5 > 0")
        .repartition(2)
    )


def test_batched_log_probabilities_match_per_token_reference(weights):
    tokens = np.random.default_rng(1).integers(0, TINY_NETWORK.n_tokens, 5000)
    embeddings, hidden_weights, class_weights, token_weights = TINY_NETWORK._layers(
        weights
    )
    padded, expected = np.pad(tokens, 2), []
    for i, token in enumerate(tokens):
        hidden = np.tanh(
            embeddings[padded[[i, i + 1, i + 3, i + 4]]].ravel() @ hidden_weights
        )
        hidden[0] = 1
        class_scores = np.exp(class_weights @ hidden)
        token_scores = np.exp(token_weights @ hidden)
        scores = np.append(
            class_scores[:3],
            class_scores[3:, None]
            * token_scores
            / token_scores.sum(axis=1, keepdims=True),
        )
        expected.append(math.log(scores[token] / scores.sum()) if token else 0)
    assert TINY_NETWORK.log_probabilities(weights, tokens) == pytest.approx(expected)


def test_gradient_matches_finite_differences(weights):
    rows = TINY_NETWORK.rows(
        np.random.default_rng(2).integers(0, TINY_NETWORK.n_tokens, 150)
    )
    gradient = np.zeros_like(weights)
    TINY_NETWORK.evaluate(weights, rows, gradient)
    numerical_gradient = [
        (
            TINY_NETWORK.evaluate(weights - step, rows).sum()
            - TINY_NETWORK.evaluate(weights + step, rows).sum()
        )
        / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_scores_combine_network_probabilities_with_discounted_rare_word_counts(
    spark, small_dir, monkeypatch
):
    texts = [row["text"] or "" for row in read_table_rows(small_dir, "documents")]
    simulate_executor_loss(spark, monkeypatch)
    trained_model = fit_masked_model(
        documents(spark, list(enumerate(texts[:150]))), TINY_NETWORK
    )

    tokens_per_doc = [
        re.findall(rb"[0-9A-Za-z\x80-\xff]+|[!-/:-@\[-`{-~]+", text.encode())
        for text in texts
    ]
    counts = Counter(token for tokens in tokens_per_doc[:150] for token in tokens)
    words_by_frequency = sorted(counts, key=lambda word: (-counts[word], word))
    vocab = {
        word: token_id
        for token_id, word in enumerate(
            words_by_frequency[: TINY_NETWORK.n_tokens - 2], 2
        )
    }
    rare_words = words_by_frequency[len(vocab) :]
    n_rare = sum(counts[word] for word in rare_words)
    byte_counts = Counter(b" ".join([*rare_words, b""]))
    bigram_counts = Counter(pairwise(b" ".join([b"", *rare_words, b""])))
    n_bytes = byte_counts.total()

    def compute_rare_word_log_prob(word):
        bigram_prob = math.prod(
            (bigram_counts[first, second] + (byte_counts[second] + 1) / (n_bytes + 256))
            / (byte_counts[first] + 1)
            for first, second in pairwise(b" " + word + b" ")
        )
        return math.log(
            max(counts[word] - 1, 0) / n_rare
            + (len(rare_words) + 1) / (n_rare + 1) * bigram_prob
        )

    expected = [
        TINY_NETWORK.log_probabilities(
            trained_model.predictor.weights,
            np.array([vocab.get(word, 1) for word in tokens], int),
        ).sum()
        + sum(compute_rare_word_log_prob(word) for word in tokens if word not in vocab)
        for tokens in tokens_per_doc
    ]
    assert scored(spark, trained_model, texts).log_likelihood.tolist() == pytest.approx(
        expected, rel=1e-5
    )
    assert trained_model.gains.count() == sum(counts[word] > 1 for word in rare_words)


def test_distributed_training_learns_word_order(spark):
    rng = random.Random(0)

    def generate_sentence():
        nouns = ["cat", "dog", "bird", "fish"]
        return f"the {rng.choice(nouns)} {rng.choice(['sees', 'hears'])} a {rng.choice(nouns)} ."

    docs_df = documents(
        spark,
        [(i, " ".join(generate_sentence() for _ in range(100))) for i in range(400)],
    )
    trained_model = fit_masked_model(docs_df.repartition(4))
    unseen_text = " ".join(generate_sentence() for _ in range(30))
    # Synthetic corruption: shuffle the word order.
    shuffled_text = " ".join(rng.sample(unseen_text.split(), 180))
    original_score, shuffled_score = scored(
        spark, trained_model, [unseen_text, shuffled_text]
    ).eval("log_likelihood / n_tokens")
    assert original_score > -0.7 and shuffled_score < -3


def test_held_out_documents_score_higher_than_scrambled_text(spark, model, data_dir):
    rng = random.Random(1)
    texts = [
        row["text"]
        for row in read_table_rows(data_dir, "documents")
        if row["doc_id"] % 5 == 0
    ]
    # Synthetic corruption: shuffle the characters within each word.
    scrambled = [
        " ".join("".join(rng.sample(word, len(word))) for word in text.split())
        for text in texts
    ]
    original_scores, scrambled_scores = (
        scored(spark, model, texts + scrambled).log_likelihood.to_numpy().reshape(2, -1)
    )
    assert np.mean(original_scores > scrambled_scores) > 0.97


def test_padding_with_predictable_symbols_increases_perplexity(spark, model, data_dir):
    clean_ids = {
        row["doc_id"]
        for row in read_table_rows(data_dir, "labels")
        if row["quality"] == 1 and row["doc_id"] % 5 == 0
    }
    texts = [
        row["text"]
        for row in read_table_rows(data_dir, "documents")
        if row["doc_id"] in clean_ids
    ]
    # Synthetic corruption: append the same punctuation to every word.
    padded = [" ".join(f"{word}!!" for word in text.split()) for text in texts]
    original_perplexity, padded_perplexity = (
        scored(spark, model, texts + padded).pseudo_perplexity.to_numpy().reshape(2, -1)
    )
    assert np.mean(original_perplexity < padded_perplexity) > 0.97


@pytest.mark.xfail(
    strict=True,
    reason="junk that is easy to predict gets a low perplexity, not a high one",
)
def test_low_quality_documents_have_higher_perplexity(spark, model, data_dir):
    scores_df = model.score(queries.read_table(spark, data_dir, "documents"))
    labelled_scores = (
        scores_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert (
        pairwise_auc(1 - labelled_scores.quality, labelled_scores.pseudo_perplexity)
        > 0.75
    )


def test_scoring_handles_edge_cases(spark, model):
    rows = [
        (1, None),
        (2, " \n"),
        (None, "The end."),
        (3, "é😀 of " * 400_000),
        *2 * [(4, "The\tend .")],
    ]
    rows += [(5, "?!"), (6, "x" * 100_000)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    short, null_text, blank, long, *duplicates, punctuation_only, one_word = (
        model.score(docs_df).orderBy("doc_id").collect()
    )
    assert null_text[1:] == blank[1:] == (0, 0, 0.0, None)
    assert (short[1:3], long[1:3], punctuation_only[1:3]) == (
        (3, 2),
        (800_000, 800_000),
        (1, 0),
    )
    assert all(
        math.isfinite(row.pseudo_perplexity)
        for row in (long, punctuation_only, one_word)
    )
    assert [row.log_likelihood for row in duplicates] == pytest.approx(
        2 * [short.log_likelihood], rel=1e-5
    )
    assert short.pseudo_perplexity == pytest.approx(math.exp(-short.log_likelihood / 2))
