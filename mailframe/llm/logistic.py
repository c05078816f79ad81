"""Logistic regression for small in-memory datasets, such as a bounded sample or aggregated pattern counts."""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def logit(probability: np.ndarray | float) -> np.ndarray:
    """Convert probabilities to log odds."""
    return np.log(probability) - np.log1p(-probability)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float,
    sample_weight: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit weights to `targets` in [0, 1], L2-regularized toward `prior`. Each row counts as `sample_weight` observations."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.sum(sample_weight * (np.logaddexp(0, logits) - targets * logits))
        return log_loss + l2_penalty / 2 * np.sum((weights - prior) ** 2)

    weights, current_loss = prior.astype(np.float64), compute_loss(prior)
    while True:
        predictions = sigmoid(features @ weights)
        gradient = features.T @ (
            sample_weight * (predictions - targets)
        ) + l2_penalty * (weights - prior)
        scaled_features = (
            features * np.sqrt(sample_weight * predictions * (1 - predictions))[:, None]
        )
        newton_step = np.linalg.solve(
            scaled_features.T @ scaled_features + l2_penalty * np.eye(len(weights)),
            gradient,
        )
        while (new_loss := compute_loss(weights - newton_step)) > current_loss:
            newton_step /= 2
        weights = weights - newton_step
        if current_loss - new_loss <= _TOLERANCE * (1 + current_loss):
            return weights
        current_loss = new_loss
