"""Utilities for fitting small models to bounded samples of labelled rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def bounded_sample(labelled_df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample: the first ``max_rows`` distinct rows without nulls, ordered by hash."""
    return (
        labelled_df.dropna()
        .distinct()
        .orderBy(xxhash64(*labelled_df.columns))
        .limit(max_rows)
    )


def dot(x: np.ndarray, y: np.ndarray) -> float:
    """Compute a single-threaded dot product. On a busy machine, waking BLAS threads costs far more than the sum."""
    return np.einsum("i,i", x, y)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_iter: int = 60,
) -> np.ndarray:
    """Minimise a convex ``objective`` that returns its value and gradient, using L-BFGS initialised at zero."""
    params = np.zeros(num_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_iter):
        step = -_inverse_hessian_times(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * dot(
            gradient, step
        ):
            step /= 2
        gradient_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if dot(step, gradient_delta) < 1e-7:
            break
        history.append((step, gradient_delta))
    return params


def _inverse_hessian_times(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(dot(gradient, gradient) ** 0.5, 1)
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(dot(step, result) / dot(step, gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= dot(step, gradient_delta) / dot(gradient_delta, gradient_delta)
    for step, gradient_delta in history:
        result += step * (
            alphas.pop() - dot(gradient_delta, result) / dot(step, gradient_delta)
        )
    return result


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to log-probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


class SparseBinaryMatrix:
    """A sparse binary matrix built from the active feature indices of each row."""

    def __init__(self, rows: Sequence[Sequence[int]], width: int):
        self.shape = len(rows), width
        self._rows = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
        self._features = np.fromiter(chain.from_iterable(rows), np.intp)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this matrix by ``weights``, which has one row per feature."""
        return np.column_stack(
            [
                np.bincount(self._rows, column[self._features], self.shape[0])
                for column in weights.T
            ]
        )

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        """Multiply the transpose of this matrix by ``errors``, which has one row per sample."""
        return np.column_stack(
            [
                np.bincount(self._features, column[self._rows], self.shape[1])
                for column in errors.T
            ]
        )


def fit_logistic(
    features: SparseBinaryMatrix,
    labels: np.ndarray,
    num_classes: int,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an L2-regularised multinomial logistic regression and return its weights (features x classes) and biases."""
    targets = np.eye(num_classes)[labels]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params.reshape(-1, num_classes)
        log_probs = log_softmax(features.times(weights[:-1]) + weights[-1])
        errors = np.exp(log_probs) - targets
        gradient = np.vstack(
            [features.transposed_times(errors), errors.sum(axis=0)]
        ).ravel()
        return (
            l2_penalty / 2 * dot(params, params) - (log_probs * targets).sum(),
            gradient + l2_penalty * params,
        )

    fitted_params = minimize(objective, (features.shape[1] + 1) * num_classes).reshape(
        -1, num_classes
    )
    return fitted_params[:-1], fitted_params[-1]
