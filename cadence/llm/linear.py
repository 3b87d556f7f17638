"""A logistic model over sparse rows, fitted in numpy on a bounded sample."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_logistic(
    rows: np.ndarray, cols: np.ndarray, values: np.ndarray, target: np.ndarray, n_cols: int, penalty: float = 1e-5, batch: int | None = None
) -> tuple[np.ndarray, float]:
    """Weights and intercept for ``target`` probabilities (300 steps of Adam, L2 ``penalty``).

    ``rows``, ``cols`` and ``values`` list the non-zero entries.  Rows likelier 1
    and rows likelier 0 get the same total weight.  Each step uses all rows, or
    about ``batch`` of them in turn.
    """
    high = target >= 0.5
    share = np.where(high, 0.5 / max(high.sum(), 1), 0.5 / max((~high).sum(), 1))
    turns = -(-len(target) // batch) if batch and len(target) else 1
    parts = []
    for turn in range(turns):
        own = slice(None) if turns == 1 else rows % turns == turn
        parts.append((rows[own] // turns, cols[own], values[own], target[turn::turns], share[turn::turns] * turns))
    w, m, v = np.zeros(n_cols + 1), np.zeros(n_cols + 1), np.zeros(n_cols + 1)
    for step in range(1, 301):
        row, col, value, y, weight = parts[step % turns]
        z = np.bincount(row, value * w[col], len(y)) + w[-1]
        error = (sigmoid(z) - y) * weight
        grad = np.append(np.bincount(col, value * error[row], n_cols) + penalty * w[:-1], error.sum())
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
