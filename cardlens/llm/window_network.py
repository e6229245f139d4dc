"""A small neural network that predicts a masked token from its left and right context.

Context embeddings are concatenated and passed through one tanh layer. The output is a class-factored softmax over
a token's class and its index within that class, so each prediction is exactly normalised at the cost of two small
softmaxes. The most frequent tokens are singleton classes and need only the first. Token 0 pads the context
windows at document boundaries and is never predicted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PADDING = 0

_ROW_TOKENS = 64
_ROWS_PER_BATCH = 64


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Weights are stored in one flat float32 vector so they are easy to average."""

    radius: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    n_frequent: int = 16
    n_classes: int = 48
    class_size: int = 85

    @property
    def n_tokens(self) -> int:
        """The vocabulary size, including the padding token."""
        return self.n_frequent + self.n_classes * self.class_size

    def initial_weights(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that predict the unigram distribution of ``counts`` regardless of context."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        embeddings, w_hidden, w_class, w_member = self._layers(weights)
        embeddings[:] = rng.normal(0, 0.5, embeddings.shape)
        w_hidden[:] = rng.normal(0, len(w_hidden) ** -0.5, w_hidden.shape)
        smoothed = np.pad(counts, (0, self.n_tokens - len(counts))) + 0.01
        by_class = smoothed[self.n_frequent :].reshape(self.n_classes, -1)
        w_class[:, 0] = np.log(
            np.append(smoothed[: self.n_frequent], by_class.sum(axis=1))
            / smoothed.sum()
        )
        w_member[:, :, 0] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        return weights

    def log_probabilities(self, weights: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token given its context, or 0 for padding."""
        rows = self.rows(tokens)
        batches = (
            rows[start : start + _ROWS_PER_BATCH]
            for start in range(0, len(rows), _ROWS_PER_BATCH)
        )
        return np.concatenate([self.evaluate(weights, batch) for batch in batches])[
            : len(tokens)
        ]

    def train(
        self,
        weights: np.ndarray,
        grad_sq_sum: np.ndarray,
        tokens: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Run one AdaGrad epoch over shuffled mini-batches, updating ``weights`` and ``grad_sq_sum`` in place."""
        rows = rng.permutation(self.rows(tokens))
        gradient = np.empty_like(weights)
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            gradient.fill(0)
            self.evaluate(weights, rows[start : start + _ROWS_PER_BATCH], gradient)
            grad_sq_sum += np.square(gradient)
            gradient /= np.sqrt(grad_sq_sum)
            gradient *= learning_rate
            weights -= gradient

    def rows(self, tokens: np.ndarray) -> np.ndarray:
        """Split tokens into fixed-length rows, each with ``radius`` extra context tokens on both sides."""
        padded = np.pad(
            tokens, (self.radius, self.radius + _ROW_TOKENS - len(tokens) % _ROW_TOKENS)
        )
        return sliding_window_view(padded, _ROW_TOKENS + 2 * self.radius)[::_ROW_TOKENS]

    def evaluate(
        self, weights: np.ndarray, rows: np.ndarray, gradient: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the log-probability of each target token in ``rows``.

        If given, ``gradient`` must be zeroed and receives the gradient of the total negative log-likelihood.
        """
        embeddings, w_hidden, w_class, w_member = self._layers(weights)
        targets = rows[:, self.radius : -self.radius].ravel()
        # Sort by token so each class's targets are contiguous and need only one matrix multiplication.
        order = np.argsort(
            targets.astype(np.min_scalar_type(self.n_tokens)), kind="stable"
        )
        order = order[np.count_nonzero(targets == PADDING) :]
        tokens = targets[order]
        rare_slice = slice(np.searchsorted(tokens, self.n_frequent), None)
        target_class, target_member = np.divmod(
            tokens[rare_slice] - self.n_frequent, self.class_size
        )
        tokens[rare_slice] = self.n_frequent + target_class
        class_slices = list(_iter_value_slices(target_class))
        shifted_rows = [
            rows[:, i : i + _ROW_TOKENS]
            for i in range(2 * self.radius + 1)
            if i != self.radius
        ]
        context = np.stack(
            [shifted.ravel()[order] for shifted in shifted_rows], axis=1
        ).ravel()

        inputs = embeddings.take(context, axis=0).reshape(len(order), len(w_hidden))
        hidden = np.tanh(inputs @ w_hidden)
        hidden[:, 0] = 1  # Constant bias unit for the output layers
        rare_hidden = hidden[rare_slice]
        class_logits = w_class @ hidden.T
        member_logits = np.empty((self.class_size, len(rare_hidden)), weights.dtype)
        for class_id, class_slice in class_slices:
            np.matmul(
                w_member[class_id],
                rare_hidden[class_slice].T,
                out=member_logits[:, class_slice],
            )

        log_probs = np.zeros(len(targets))
        compute_gradient = gradient is not None
        log_probs[order] = _log_softmax(class_logits, tokens, compute_gradient)
        log_probs[order[rare_slice]] += _log_softmax(
            member_logits, target_member, compute_gradient
        )
        if compute_gradient:
            grad_embeddings, grad_w_hidden, grad_w_class, grad_w_member = self._layers(
                gradient
            )
            grad_w_class[:], grad_hidden = (
                class_logits @ hidden,
                class_logits.T @ w_class,
            )
            grad_rare_hidden = grad_hidden[rare_slice]
            for class_id, class_slice in class_slices:
                grad_w_member[class_id] = (
                    member_logits[:, class_slice] @ rare_hidden[class_slice]
                )
                grad_rare_hidden[class_slice] += (
                    member_logits[:, class_slice].T @ w_member[class_id]
                )
            grad_hidden *= 1 - np.square(hidden)
            grad_w_hidden[:] = inputs.T @ grad_hidden
            # Use flat indices because np.add.at is only fast on 1-D arrays.
            flat_indices = (
                np.arange(embeddings.size)
                .reshape(embeddings.shape)
                .take(context, axis=0)
            )
            np.add.at(
                grad_embeddings.reshape(-1),
                flat_indices.ravel(),
                (grad_hidden @ w_hidden.T).ravel(),
            )
        return log_probs

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.n_tokens, self.embedding_size),
            (2 * self.radius * self.embedding_size, self.hidden_size),
            (self.n_frequent + self.n_classes, self.hidden_size),
            (self.n_classes, self.class_size, self.hidden_size),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in self._shapes[:-1]])
        )
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]


def _iter_value_slices(sorted_values: np.ndarray) -> Iterator[tuple[int, slice]]:
    start = 0
    for value, count in enumerate(np.bincount(sorted_values).tolist()):
        if count:
            yield value, slice(start, start + count)
            start += count


def _log_softmax(
    logits: np.ndarray, targets: np.ndarray, compute_gradient: bool
) -> np.ndarray:
    """Return the log-probability of each column's target.

    ``logits`` is always overwritten. With ``compute_gradient``, it holds the cross-entropy gradient on return.
    """
    target_indices = targets, np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[target_indices]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_gradient:
        logits *= 1 / sum_exp
        logits[target_indices] -= 1
    return target_logits - np.log(sum_exp)
