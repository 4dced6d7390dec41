"""Shared training utilities for the small classifiers: bounded sampling, logistic regression and Adam."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows without nulls, selected by hash so that the sample is deterministic."""
    return df.dropna().orderBy(F.xxhash64(*df.columns)).limit(limit)


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit logistic regression weights on a few dense features using Newton's method with step halving.

    L2 regularisation shrinks the weights toward ``prior`` (zero by default), so a feature absent from the
    training data keeps its prior weight. To fit an intercept, include a column of ones.
    """
    prior = np.zeros(features.shape[1]) if prior is None else prior

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return np.sum(
            np.logaddexp(0, logits) - labels * logits
        ) + l2_penalty / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(100):
        probabilities = sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(len(prior))
        step = np.linalg.solve(
            hessian,
            features.T @ (probabilities - labels) + l2_penalty * (weights - prior),
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights


class Adam:
    """Adam optimiser with per-weight learning rates (Kingma and Ba, 2015). Updates the weight arrays in place."""

    def __init__(self, weights: list[np.ndarray], rate: float) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._rate = rate
        self._steps = 0

    def step(self, gradients: list[np.ndarray]) -> None:
        """Apply one optimisation step, given a gradient for each weight array."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
