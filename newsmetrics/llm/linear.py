"""Small linear models that are fitted on bounded samples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def squared_hinge_svm(x: np.ndarray, y: np.ndarray, cost: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights (the last one is the bias) of a linear SVM with squared hinge loss; y is -1 or 1."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        active = y * (x @ w) < 1
        part = x[active]
        new = np.linalg.solve(ridge + cost * part.T @ part, cost * part.T @ y[active])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w


@dataclass
class Bowl:
    """The loss of many rows near ``centre``, by its slope and curvature there."""

    centre: np.ndarray
    slope: np.ndarray
    curve: np.ndarray


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, more: Bowl | None = None, rounds: int = 40) -> np.ndarray:
    """Weights (the last one is the bias) of a logistic regression; y is 0 or 1.

    ``more`` adds the loss of rows that are not at hand.
    """
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = sigmoid(x @ w)
        slope = x.T @ (p - y) + penalty * w
        curve = (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + np.diag(penalty)
        if more is not None:
            slope += more.slope + more.curve @ (w - more.centre)
            curve += more.curve
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-7:
            break
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))
