"""Ordinal regression with a cumulative logit link (McCullagh, 1980), on sparse features.

Each row is scored with a single weight vector. The probability that its grade is at least k is
``sigmoid(score - threshold_k)``, where the thresholds increase with k.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_RELATIVE_TOLERANCE = 1e-4
# Weak L2 regularization keeps the thresholds finite when a grade has no training examples.
_THRESHOLD_PENALTY = 1e-3


class SparseRows(NamedTuple):
    """A CSR matrix in which row ``i`` starts at ``offsets[i]``. Rows must be non-empty."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.add.reduceat(
            weights.take(self.columns) * self.values, self.offsets[:-1]
        )


def fit_cumulative_link(
    features: SparseRows, grades: np.ndarray, top_grade: int, width: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``width`` weights and ``top_grade`` thresholds by L2-regularized maximum likelihood."""
    row_lengths = np.diff(features.offsets)

    def to_thresholds(raw: np.ndarray) -> np.ndarray:
        """Map unconstrained parameters to increasing thresholds using softplus increments."""
        return np.cumsum(np.concatenate([raw[:1], np.logaddexp(0, raw[1:])]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, raw = params[:width], params[width:]
        bounds = np.r_[-np.inf, to_thresholds(raw), np.inf]
        scores = features.dot(weights)
        lower = bounds[grades] - scores
        upper = bounds[grades + 1] - scores
        # Factor the likelihood sigmoid(upper) - sigmoid(lower) to avoid catastrophic cancellation.
        gap = np.maximum(-np.expm1(lower - upper), 1e-300)
        loss = (np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap)).sum()
        grad_lower = _sigmoid(lower) + 1 / gap - 1
        grad_upper = _sigmoid(upper) - 1 / gap

        grad_scores = np.repeat(-grad_lower - grad_upper, row_lengths)
        grad_weights = np.bincount(
            features.columns, grad_scores * features.values, width
        )
        grad_bounds = np.bincount(
            np.r_[grades, grades + 1], np.r_[grad_lower, grad_upper], len(bounds)
        )
        grad_raw = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.r_[1, _sigmoid(raw[1:])]
        grad_penalty = np.concatenate([penalty * weights, _THRESHOLD_PENALTY * raw])
        return (
            loss + grad_penalty @ params / 2,
            np.concatenate([grad_weights, grad_raw]) + grad_penalty,
        )

    fitted = _minimize(objective, np.zeros(width + top_grade))
    return fitted[:width], to_thresholds(fitted[width:])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search until the loss plateaus over recent iterations."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = deque([np.inf], maxlen=_LBFGS_HISTORY_SIZE)
    while losses[0] - loss > _RELATIVE_TOLERANCE * _LBFGS_HISTORY_SIZE * loss:
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step

        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        losses.append(loss)
        params, (loss, gradient) = params + direction, trial
    return params
