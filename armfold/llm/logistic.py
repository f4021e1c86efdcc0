"""Logistic regression on a small table of features."""

from __future__ import annotations

import numpy as np


class LogisticModel:
    """Weights over standardised features; the first weight is the intercept."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray):
        self.mean, self.scale, self.weights = mean, scale, weights

    def predict(self, features: np.ndarray) -> np.ndarray:
        margin = self.weights[0] + ((features - self.mean) / self.scale) @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 30) -> LogisticModel:
    """Fit by Newton's method with a squared penalty on all weights but the intercept.

    With one class only, or no rows, every prediction is the share of ones (0 without rows).
    """
    n, width = features.shape
    if n == 0 or labels.min() == labels.max():
        share = float(labels.mean()) if n else 0.0
        return LogisticModel(np.zeros(width), np.ones(width), np.r_[80 * share - 40, np.zeros(width)])
    mean, scale = features.mean(axis=0), features.std(axis=0)
    scale = np.where(scale > 0, scale, 1.0)
    x = np.c_[np.ones(n), (features - mean) / scale]
    shrink = np.r_[1e-6, np.full(width, penalty)]
    weights = np.zeros(width + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -40, 40)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(shrink)
        step = np.linalg.solve(hessian, x.T @ (labels - p) - shrink * weights)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return LogisticModel(mean, scale, weights)
