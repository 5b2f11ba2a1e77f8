"""Estimate the accuracy of noisy labelers and train a classifier on their aggregated votes.

Both fits take a table with one row per distinct vote pattern and its count. That table is a
sufficient statistic for the likelihood, and its size does not grow with the corpus.
A vote is 1 for positive, -1 for negative and 0 for abstain.
"""

import numpy as np

# Prior on labeler accuracy, as pseudo-counts: 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_TOLERANCE = 1e-8


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, known_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each pattern's probability of being positive.

    Uses expectation-maximization, assuming independent labeler errors (Dawid and Skene).
    ``known_positive`` patterns are fixed as positive, and other patterns with no positive vote as
    negative. A labeler that performs worse than chance is ignored rather than inverted.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    has_positive_vote = (votes > 0).any(axis=1)
    num_votes = counts @ (votes != 0)
    while True:
        posterior = _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
        posterior = np.where(known_positive, 1.0, posterior * has_positive_vote)
        num_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        prev_accuracies = accuracies
        accuracies = np.maximum(
            (num_correct + _PRIOR_RIGHT) / (num_votes + _PRIOR_VOTES), 0.5
        )
        if np.abs(accuracies - prev_accuracies).max() < _TOLERANCE:
            return accuracies, posterior


def fit_logistic(
    features: np.ndarray, soft_labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression coefficients to soft labels using damped Newton steps."""
    l2_penalty = 0.1
    coefficients = np.zeros(features.shape[1])
    while True:
        predicted = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (predicted - soft_labels))
            + l2_penalty * coefficients
        )
        hessian = features.T * (weights * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(
            hessian + l2_penalty * np.eye(len(coefficients)), gradient
        )
        coefficients -= step / max(1.0, np.abs(features @ step).max(initial=0))
        if np.abs(step).max() < _TOLERANCE:
            return coefficients


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2
