"""Second-order factorization machine for binary classification (Rendle, "Factorization Machines").

Each feature has a linear weight and a short vector of latent factors. Pairwise interactions are
the inner products of those vectors. Since ``2 * sum over pairs = (sum)^2 - sum of squares``, all
interactions can be computed in one pass over a row's features.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cabledger.llm.text import segment_sums


class SparseRows(NamedTuple):
    """CSR matrix: row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_idx: np.ndarray) -> "SparseRows":
        sizes = self.bounds[row_idx + 1] - self.bounds[row_idx]
        bounds = np.append(0, sizes.cumsum())
        entry_idx = np.arange(bounds[-1]) + np.repeat(
            self.bounds[row_idx] - bounds[:-1], sizes
        )
        return SparseRows(self.features[entry_idx], self.values[entry_idx], bounds)


@dataclass(frozen=True)
class FactorizationMachine:
    """Binary classifier with one ``parameters`` row per feature: its weight, then its factors."""

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        num_features: int,
        rank: int = 8,
        epochs: int = 5,
        learning_rate: float = 0.1,
        l2_penalty: float = 0.02,
    ) -> "FactorizationMachine":
        """Minimize the logistic loss for labels in [0, 1] using mini-batch AdaGrad."""
        rng = np.random.default_rng(0)
        parameters = np.zeros((num_features, 1 + rank), np.float32)
        seen_features = np.unique(rows.features)
        parameters[seen_features, 1:] = rng.normal(0, 0.01, (len(seen_features), rank))
        model = cls(parameters)
        squared_grad_sums = np.ones_like(parameters)
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for batch in np.split(order, np.arange(16, len(order), 16)):
                active_features, gradient = model._gradient(
                    rows.take(batch), labels[batch]
                )
                gradient += l2_penalty * parameters[active_features]
                squared_grad_sums[active_features] += gradient * gradient
                parameters[active_features] -= (
                    learning_rate
                    * gradient
                    / np.sqrt(squared_grad_sums[active_features])
                )
        return model

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return the sum of the linear terms and all pairwise interactions for each row."""
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(self.log_odds(rows).astype(np.float64))

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=0) * rows.values[:, None]
        sums = segment_sums(terms, rows.bounds)
        sum_of_squares = segment_sums(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.bounds
        )
        return (
            sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2,
            terms,
            sums,
        )

    def _gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features present in ``rows`` and the gradient of the summed loss for each."""
        log_odds, terms, sums = self._forward(rows)
        row_idx = np.repeat(np.arange(len(labels)), np.diff(rows.bounds))
        entry_grads = sums[row_idx] - terms
        entry_grads[:, 0] = 1
        entry_grads *= ((_sigmoid(log_odds) - labels)[row_idx] * rows.values)[:, None]
        active_features, inverse_idx = np.unique(rows.features, return_inverse=True)
        gradient = [
            np.bincount(inverse_idx, column, len(active_features))
            for column in entry_grads.T
        ]
        return active_features, np.stack(gradient, axis=1, dtype=np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))
