"""A small neural network that predicts a word from its left and right context.

Context embeddings are concatenated and passed through one ReLU layer. A softmax predicts the word's
class, and a short binary code identifies the word within it (Oda et al., "Neural Machine
Translation via Binary Code Prediction"). This gives every word its own probability, at a cost
logarithmic in the vocabulary size. The target word is never an input.

All weights are views of one flat array, which is what tasks exchange.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Keeps odds within float32 range.
_MAX_LOG_FACTOR = 40


@dataclass(frozen=True)
class Architecture:
    """Network dimensions.

    ``inputs`` is the number of embeddings, ``turns`` the binary code length in bits, and ``reach``
    the number of context words on each side.
    """

    inputs: int = 4096
    classes: int = 32
    turns: int = 16
    reach: int = 2
    embedding: int = 8
    hidden: int = 24

    @property
    def offsets(self) -> list[int]:
        return [offset for offset in range(-self.reach, self.reach + 1) if offset]

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.inputs, self.embedding),
            (self.hidden, 2 * self.reach * self.embedding),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
            (self.hidden, self.turns),
        ]


class Codes(NamedTuple):
    """Each word's class and, for each bit of its code, the prior odds against that bit's value.

    The sign of the odds encodes the bit value. The odds are 0 if no word takes the other branch.
    """

    classes: np.ndarray
    odds: np.ndarray

    def take(self, word_ids: np.ndarray) -> "Codes":
        return Codes(self.classes.take(word_ids), self.odds.take(word_ids, axis=0))


def encode(
    class_ids: np.ndarray, counts: np.ndarray, num_bits: int
) -> tuple[Codes, np.ndarray]:
    """Return each word's code and the total count of all words sharing that code.

    Words must be sorted by class. The bits encode rank within the class, least significant first.
    """
    class_starts = class_ids.searchsorted(class_ids)
    ranks = np.arange(len(class_ids)) - class_starts
    branches = (class_starts + ranks % (1 << depth) for depth in range(num_bits + 1))
    subtree_counts = np.column_stack(
        [np.bincount(branch, counts)[branch] for branch in branches]
    )
    signs = 1 - 2 * (ranks[:, None] >> np.arange(num_bits) & 1)
    odds = signs * (subtree_counts[:, :-1] / subtree_counts[:, 1:] - 1)
    return Codes(class_ids, odds.astype(np.float32)), subtree_counts[:, -1]


class WindowNetwork:
    """Context window model. Each target word has one column of activations and one row of odds."""

    def __init__(self, architecture: Architecture, weights: np.ndarray):
        self.architecture = architecture
        self.weights = weights.astype(np.float32)
        shapes = architecture.shapes
        params = np.split(
            self.weights, np.cumsum([math.prod(shape) for shape in shapes])[:-1]
        )
        (
            self.embeddings,
            self.inner,
            self.inner_bias,
            self.outer,
            self.outer_bias,
            self.turns,
        ) = (param.reshape(shape) for param, shape in zip(params, shapes, strict=True))

    @classmethod
    def untrained(
        cls, architecture: Architecture, class_priors: np.ndarray
    ) -> "WindowNetwork":
        """Initialize a network that predicts the unigram distribution regardless of context."""
        network = cls(architecture, np.zeros(sum(map(math.prod, architecture.shapes))))
        rng = np.random.default_rng(0)
        network.embeddings[:] = rng.normal(0, 0.3, network.embeddings.shape)
        network.inner[:] = rng.normal(
            0, network.inner.shape[1] ** -0.5, network.inner.shape
        )
        network.outer_bias[:, 0] = np.log(class_priors)
        return network

    def log_probabilities(self, contexts: np.ndarray, targets: Codes) -> np.ndarray:
        """Return the log-probability of each target given its row of context inputs."""
        _, hidden, logits = self._forward(contexts)
        target_logits = logits[targets.classes, np.arange(len(contexts))]
        bit_losses = np.log(1 + np.abs(self._odds(hidden, targets)))
        return (
            target_logits
            - np.log(np.exp(logits).sum(axis=0))
            - np.einsum("ij->i", bit_losses)
        )

    def gradient(self, contexts: np.ndarray, targets: Codes) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, flattened like the weights."""
        window, hidden, logits = self._forward(contexts)
        d_logits = np.exp(logits, out=logits)
        d_logits /= d_logits.sum(axis=0)
        d_logits[targets.classes, np.arange(len(contexts))] -= 1
        d_bits = self._odds(hidden, targets)
        d_bits /= 1 + np.abs(d_bits)
        d_hidden = self.outer.T @ d_logits + self.turns @ d_bits.T
        d_hidden *= hidden > 0
        embedding_dim = self.architecture.embedding
        input_ids = contexts.T.ravel()
        d_window = (self.inner.T @ d_hidden).reshape(-1, embedding_dim, len(contexts))
        d_embeddings = np.zeros(self.embeddings.shape[::-1], np.float32)
        for component in range(embedding_dim):
            np.add.at(
                d_embeddings[component], input_ids, d_window[:, component].ravel()
            )
        d_inner = d_hidden @ window, d_hidden.sum(axis=1)
        grads = (
            d_embeddings.T,
            *d_inner,
            d_logits @ hidden.T,
            d_logits.sum(axis=1),
            hidden @ d_bits,
        )
        return np.concatenate([grad.ravel() for grad in grads]) / len(contexts)

    def _odds(self, hidden: np.ndarray, targets: Codes) -> np.ndarray:
        """Return the targets' signed odds conditioned on their contexts."""
        factors = hidden.T @ self.turns
        factors.clip(-_MAX_LOG_FACTOR, _MAX_LOG_FACTOR, out=factors)
        factors *= np.copysign(np.float32(1), targets.odds)
        return np.multiply(np.exp(factors, out=factors), targets.odds, out=factors)

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        window = self.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = self.inner @ window.T
        hidden += self.inner_bias
        np.maximum(hidden, 0, out=hidden)
        logits = self.outer @ hidden
        logits += self.outer_bias
        logits -= logits.max(axis=0)
        return window, hidden, logits


class RMSProp:
    """Optimizer that divides each weight's step by the root mean square of its recent gradients."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self._weights, self._rate = weights, learning_rate
        self._squares = np.zeros_like(weights)
        self._steps = 0

    def take(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._squares += (gradient * gradient - self._squares) * max(
            1 / self._steps, 0.01
        )
        self._weights -= self._rate * gradient / (np.sqrt(self._squares) + 1e-4)
