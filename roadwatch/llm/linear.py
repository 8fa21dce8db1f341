"""Linear models over hashed text features, fitted with numpy on a bounded
sample and applied inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(x):
    return 0.5 * (1.0 + np.tanh(0.5 * np.asarray(x, dtype=float)))


def minimise(loss: Loss, x: np.ndarray, steps: int = 60, memory: int = 8) -> np.ndarray:
    """Minimises a smooth function with L-BFGS.  ``loss`` returns the value
    and the gradient."""
    value, gradient = loss(x)
    moves: list[tuple[np.ndarray, np.ndarray, float]] = []
    for _ in range(steps):
        direction = -gradient
        weights = []
        for move, change, scale in reversed(moves):
            weights.append(scale * (move @ direction))
            direction = direction - weights[-1] * change
        if moves:
            move, change, _ = moves[-1]
            direction = direction * (move @ change) / (change @ change)
        for (move, change, scale), weight in zip(moves, reversed(weights), strict=True):
            direction = direction + move * (weight - scale * (change @ direction))
        slope = gradient @ direction
        if slope > -1e-10:
            break
        step = 1.0 if moves else 1.0 / max(1.0, np.abs(gradient).sum())
        for _ in range(30):
            new_value, new_gradient = loss(x + step * direction)
            if new_value <= value + 1e-4 * step * slope:
                break
            step /= 2
        else:
            break
        move, change = step * direction, new_gradient - gradient
        if move @ change > 1e-12:
            moves = [*moves, (move, change, 1.0 / (move @ change))][-memory:]
        done = value - new_value < 1e-7 * max(1.0, abs(value))
        x, value, gradient = x + move, new_value, new_gradient
        if done:
            break
    return x


class SparseRows:
    """Rows of (feature, value) pairs with products in both directions."""

    def __init__(self, features: Sequence[Sequence[int]], values: Sequence[Sequence[float]] | None, width: int):
        lengths = np.array([len(row) for row in features], dtype=np.int64)
        self.width = width
        self.row = np.repeat(np.arange(len(features)), lengths)
        self.feature = np.concatenate([np.asarray(f, dtype=np.int64) for f in features] or [np.empty(0, np.int64)])
        self.value = (
            np.ones(len(self.feature))
            if values is None
            else np.concatenate([np.asarray(v, dtype=float) for v in values] or [np.empty(0)])
        )
        self.height = len(features)

    def subset(self, rows: np.ndarray) -> SparseRows:
        """The rows where the mask is true, in order."""
        keep = rows[self.row]
        part = object.__new__(SparseRows)
        part.width, part.height = self.width, int(rows.sum())
        part.row = (np.cumsum(rows) - 1)[self.row[keep]]
        part.feature, part.value = self.feature[keep], self.value[keep]
        return part

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.feature], minlength=self.height)

    def dot_transposed(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(self.feature, self.value * rows[self.row], minlength=self.width)
