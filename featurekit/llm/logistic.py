"""Logistic regression on sparse rows: fitted to a bounded sample, applied inside tasks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SparseMatrix:
    """A matrix of ``height`` rows, as the ``row``, ``column`` and ``value`` of each entry."""

    height: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of every row."""
        return np.bincount(self.row, weights[self.column] * self.value, self.height)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Probabilities from log odds, without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    rows: SparseMatrix, width: int, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """The weights and intercept with the least summed log loss plus an L2 penalty."""
    penalties = np.append(np.full(width, penalty), 1e-3)

    def loss_and_gradient(point: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = rows.times(point) + point[-1]
        errors = sigmoid(log_odds) - targets
        gradient = np.bincount(rows.column, errors[rows.row] * rows.value, width)
        loss = (
            np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
            + penalties @ point**2 / 2
        )
        return loss, np.append(gradient, errors.sum()) + penalties * point

    point = _minimise_lbfgs(loss_and_gradient, np.zeros(width + 1))
    return point[:-1], float(point[-1])


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Platt scaling: the slope and intercept that turn held-out scores into log odds.

    Targets are smoothed by the class sizes, so few or perfectly separated rows stay uncertain.
    """
    positives = labels.sum()
    targets = np.where(
        labels, 1 - 1 / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    rows = SparseMatrix(
        len(scores), np.arange(len(scores)), np.zeros(len(scores), int), scores
    )
    (slope,), intercept = fit_logistic(rows, 1, targets, 1e-3)
    return float(slope), intercept


def _minimise_lbfgs(
    function: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    steps: int = 40,
) -> np.ndarray:
    """Limited-memory BFGS with backtracking, for a strictly convex function."""
    value, gradient = function(point)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        if np.abs(gradient).max() < 1e-4:
            break
        direction, shares = -gradient, []
        for move, change in reversed(history):
            shares.append(move @ direction / (move @ change))
            direction = direction - shares[-1] * change
        if history:
            move, change = history[-1]
            direction *= move @ change / (change @ change)
        else:
            direction /= np.linalg.norm(gradient)
        for (move, change), share in zip(history, reversed(shares)):
            direction += (share - change @ direction / (move @ change)) * move
        while (trial := function(point + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction /= 2
        if trial[0] >= value:
            break
        history = [
            *history[1 - _LBFGS_HISTORY_SIZE :],
            (direction, trial[1] - gradient),
        ]
        point, (value, gradient) = point + direction, trial
    return point
