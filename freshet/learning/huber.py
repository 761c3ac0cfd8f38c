"""Regression under the Huber loss, for one station's record inside a task."""

import numpy as np

_MAX_ITERATIONS = 2000
_TOLERANCE = 1e-12


def mean_loss(residuals: np.ndarray, delta: float) -> float:
    """The mean Huber loss: quadratic up to ``delta`` and linear beyond it."""
    size = np.abs(residuals)
    return float(
        np.where(size <= delta, size * size / 2, delta * (size - delta / 2)).mean()
    )


def fit(
    features: np.ndarray, target: np.ndarray, delta: float, ridge: float = 0.0
) -> np.ndarray:
    """The weights that minimise the summed loss plus ``ridge / 2`` times their squared length.

    Each step takes the better of two moves. Reweighted least squares always descends but can crawl;
    Newton's move may overshoot, but ends on the optimum once it has the outliers right.
    """
    penalty = ridge * np.eye(features.shape[1])

    def objective(weights: np.ndarray) -> float:
        loss = len(target) * mean_loss(target - features @ weights, delta)
        return loss + weights @ penalty @ weights / 2

    def solve(row_weights: np.ndarray, pull: np.ndarray) -> np.ndarray:
        return np.linalg.lstsq((features.T * row_weights) @ features + penalty, pull)[0]

    weights = solve(np.ones(len(target)), features.T @ target)
    best = objective(weights)
    for _ in range(_MAX_ITERATIONS):
        residuals = target - features @ weights
        pull = features.T @ np.clip(residuals, -delta, delta) - penalty @ weights
        damping = delta / np.maximum(np.abs(residuals), delta)
        moves = [
            weights + solve(row_weights, pull)
            for row_weights in (damping, damping == 1)
        ]
        scores = [objective(move) for move in moves]
        if not min(scores) < best * (1 - _TOLERANCE):
            break
        weights, best = moves[int(np.argmin(scores))], min(scores)
    return weights
