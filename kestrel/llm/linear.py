"""Logistic regression on bounded samples, fitted with numpy."""

from __future__ import annotations

import numpy as np


def sigmoid(z):
    return 1.0 / (1.0 + np.exp(-np.clip(z, -30, 30)))


def fit_dense(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, l2: float = 1e-3, steps: int = 25):
    """Weights and bias by Newton's method on dense features.

    ``weight`` scales each row's loss. Every step solves one linear system of
    the number of features, so this suits up to a few hundred columns.
    """
    n, d = x.shape
    a = np.hstack([x, np.ones((n, 1), x.dtype)]).astype(np.float64)
    w = np.ones(n) if weight is None else weight.astype(np.float64)
    w = w / max(w.sum(), 1e-12)
    ridge = np.full(d + 1, l2)
    ridge[-1] = 1e-9
    beta = np.zeros(d + 1)
    for _ in range(steps):
        p = sigmoid(a @ beta)
        grad = a.T @ (w * (p - y)) + ridge * beta
        curve = (a * (w * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ a
        curve[np.diag_indices(d + 1)] += ridge + 1e-10
        step = np.linalg.solve(curve, grad)
        size = np.abs(step).max()
        beta -= step * min(1.0, 5.0 / max(size, 1e-12))
        if size < 1e-6:
            break
    return beta[:-1], float(beta[-1])


def fit_sparse(
    index: np.ndarray, starts: np.ndarray, scale: np.ndarray, y: np.ndarray, l2: float = 1e-4, steps: int = 200
):
    """Weights and bias on 0/1 features that are multiplied by ``scale``.

    Row ``i`` has the features ``index[starts[i]:starts[i + 1]]``. Both classes
    weigh the same in the loss, so a rare class isn't scored too low. Accelerated
    gradient steps whose length follows from the largest row norms.
    """
    n, d = len(y), len(scale)
    weight = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    row = np.repeat(np.arange(n), np.diff(starts))
    value = scale[index]
    norm = np.bincount(row, weights=value * value, minlength=n)
    rate = 1.0 / (0.25 * (np.quantile(norm, 0.99) + 1.0) + l2)
    w, b = np.zeros(d), 0.0
    ahead, ahead_b, t = w.copy(), b, 1.0
    for _ in range(steps):
        z = np.bincount(row, weights=value * ahead[index], minlength=n) + ahead_b
        miss = (sigmoid(z) - y) * weight
        grad = np.bincount(index, weights=value * miss[row], minlength=d) + l2 * ahead
        new_w, new_b = ahead - rate * grad, ahead_b - rate * miss.sum()
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        pull = (t - 1) / t_next
        ahead, ahead_b = new_w + pull * (new_w - w), new_b + pull * (new_b - b)
        w, b, t = new_w, new_b, t_next
    return w, float(b)
