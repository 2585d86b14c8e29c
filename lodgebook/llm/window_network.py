"""A small neural network that predicts the class of a masked token from its left and right context."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture: embeddings of ``reach`` tokens on each side, one hidden layer, and a softmax output.

    Weights are stored as one flat vector so they are easy to transfer and average. A batch of windows is an array with
    one row per window position and one column per masked token.
    """

    n_inputs: int
    n_classes: int
    reach: int = 2
    width: int = 12
    n_hidden: int = 32

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.width, self.n_inputs),
            (self.n_hidden, 2 * self.reach * self.width),
            (self.n_hidden, 1),
            (self.n_classes, self.n_hidden),
            (self.n_classes, 1),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        shapes = self._shapes()
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def initial_weights(self, class_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that predict the smoothed class priors regardless of the input."""
        weights = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        embeddings, hidden_weights, _, _, output_bias = self._layers(weights)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
        )
        output_bias[:, 0] = np.log((class_counts + 1) / (class_counts + 1).sum())
        return weights

    def _forward(
        self, weights: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers(weights)
        )
        context = embeddings.take(windows, axis=1).reshape(-1, windows.shape[1])
        hidden = hidden_weights @ context
        hidden += hidden_bias
        np.tanh(hidden, out=hidden)
        logits = output_weights @ hidden
        logits += output_bias
        logits -= logits.max(axis=0)
        return context, hidden, logits

    def log_probabilities(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each masked token's target class, given its window."""
        logits = self._forward(weights, windows)[2]
        target_logits = logits[targets, np.arange(len(targets))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def gradient(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood with respect to the weights."""
        _, hidden_weights, _, output_weights, _ = self._layers(weights)
        context, hidden, grad_logits = self._forward(weights, windows)
        np.exp(grad_logits, out=grad_logits)
        grad_logits *= 1 / grad_logits.sum(axis=0)
        grad_logits[targets, np.arange(len(targets))] -= 1
        grad_hidden = output_weights.T @ grad_logits
        grad_hidden *= 1 - hidden * hidden
        grad_context = (hidden_weights.T @ grad_hidden).reshape(self.width, -1)
        grads = [
            *(
                np.bincount(windows.ravel(), grad_feature, self.n_inputs)
                for grad_feature in grad_context
            ),
            grad_hidden @ context.T,
            grad_hidden.sum(axis=1),
            grad_logits @ hidden.T,
            grad_logits.sum(axis=1),
        ]
        return np.concatenate(
            [grad.ravel() for grad in grads], dtype=weights.dtype
        ) / len(targets)


class Adagrad:
    """Gradient descent with per-weight learning rates scaled by accumulated squared gradients (Duchi et al., 2011)."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self.weights = weights.copy()
        self._rate = learning_rate
        self._squares = np.full_like(weights, 1e-6)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one gradient descent update to the weights."""
        self._squares += gradient * gradient
        self.weights -= self._rate * gradient / np.sqrt(self._squares)
