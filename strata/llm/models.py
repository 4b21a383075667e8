"""Small numeric models that the classifiers share."""

from __future__ import annotations

import numpy as np


def isotonic_steps(scores: np.ndarray, positives: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing positive rates over ascending scores by pooling adjacent
    violators: the pools' mean scores and rates, for linear interpolation."""
    pools: list[list[float]] = []  # score sum, positives, count
    for s, p, n in zip(scores, positives, counts):
        pools.append([s * n, p, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    table = np.array(pools, dtype=float).reshape(-1, 3)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


def logistic_line(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through weighted 0/1 labels."""
    x = np.column_stack([scores, np.ones_like(scores)])
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - 1e-3 * fit
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.clip(np.linalg.solve(curve, slope), -5, 5)
        fit += step
        if np.abs(step).max() < 1e-8:
            break
    return float(fit[0]), float(fit[1])
