"""Logistic regression for small in-memory datasets."""

from __future__ import annotations

import numpy as np

_LASSO, _RIDGE = 0.1, 0.03
_MAX_STEPS = 60
_STEP_SIZES = 0.5 ** np.arange(20)
_TOLERANCE = 1e-4


def probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the sigmoid of each row's weighted sum."""
    return np.exp(-np.logaddexp(0, -(features * weights).sum(axis=1)))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, n_terms: int
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net model with projected Newton steps and return its weights and final loss.

    The first ``n_terms`` weights are constrained to be non-negative, so adding harmless words to a
    text cannot offset a harmful one.
    """
    is_term = np.arange(features.shape[1]) < n_terms

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = _LASSO * weights[is_term].sum() + _RIDGE / 2 * weights @ weights
        return (np.logaddexp(0, logits) - labels * logits).sum() + penalty

    lower_bounds = np.where(is_term, 0, -np.inf)
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probs, current_loss = probabilities(features, weights), loss(weights)
        gradient = features.T @ (probs - labels) + _LASSO * is_term + _RIDGE * weights
        is_free = (weights > lower_bounds + _TOLERANCE) | (gradient < 0)
        x_free = features[:, is_free]
        hessian = (x_free.T * (probs * (1 - probs))) @ x_free + _RIDGE * np.eye(
            is_free.sum()
        )
        direction = np.zeros_like(weights)
        direction[is_free] = np.linalg.solve(hessian, gradient[is_free])

        candidates = (
            np.maximum(weights - size * direction, lower_bounds) for size in _STEP_SIZES
        )
        next_weights = next(
            (w for w in candidates if loss(w) < current_loss - _TOLERANCE), None
        )
        if next_weights is None:
            break
        weights = next_weights
    return weights, loss(weights)
