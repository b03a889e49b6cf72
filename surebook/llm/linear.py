"""Logistic regression on a bounded sample of sparse rows.

Classifier chains and co-training fit dozens of small models. Fitting them locally is fast, whereas MLlib would run a
Spark job per iteration. Sampling and corpus scoring still run in Spark.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

_MAX_ITERATIONS = 80
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class Examples:
    """A sparse matrix of ``size`` rows and ``width`` features in coordinate (COO) format."""

    size: int
    width: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls,
        row_lengths: Sequence[int],
        feature_indices: np.ndarray,
        n_features: int,
        values: np.ndarray | None = None,
    ):
        """Build a matrix from per-row entry counts and feature indices in row-major order. Values default to 1."""
        row_indices = np.repeat(
            np.arange(len(row_lengths), dtype=np.int32),
            np.asarray(row_lengths, np.int64),
        )
        values = (
            np.ones(len(feature_indices), np.float32)
            if values is None
            else values.astype(np.float32)
        )
        return cls(
            len(row_lengths),
            n_features,
            row_indices,
            feature_indices.astype(np.int32),
            values,
        )

    @classmethod
    def of_lists(cls, feature_lists: pa.ListArray, n_features: int):
        """Build a multi-hot matrix from each row's list of feature indices."""
        return cls.of(
            feature_lists.value_lengths().to_numpy(),
            feature_lists.flatten().to_numpy(),
            n_features,
        )

    @classmethod
    def of_matrix(cls, matrix: np.ndarray):
        """Convert a dense matrix to COO format."""
        n_rows, n_features = matrix.shape
        return cls.of(
            [n_features] * n_rows,
            np.tile(np.arange(n_features), n_rows),
            n_features,
            matrix.ravel(),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each row, ``X @ weights``."""
        return np.bincount(self.rows, weights[self.features] * self.values, self.size)

    def totals(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each feature, ``X.T @ row_weights``."""
        return np.bincount(
            self.features, row_weights[self.rows] * self.values, self.width
        )

    def only(self, feature_indices: np.ndarray) -> "Examples":
        """Select the given features and reindex them in the order given."""
        index_map = np.full(self.width, -1, np.int32)
        index_map[feature_indices] = np.arange(len(feature_indices))
        selected = np.flatnonzero(index_map[self.features] >= 0)
        return Examples(
            self.size,
            len(feature_indices),
            self.rows[selected],
            index_map[self.features[selected]],
            self.values[selected],
        )

    def scaled(self, factors: np.ndarray) -> "Examples":
        """Return a matrix with each feature multiplied by its scale factor."""
        return replace(
            self, values=(self.values * factors[self.features]).astype(np.float32)
        )

    def beside(self, other: "Examples") -> "Examples":
        """Concatenate horizontally, appending the features of ``other`` to each row."""
        array_pairs = zip(
            (self.rows, self.features, self.values),
            (other.rows, other.features + self.width, other.values),
        )
        return Examples(
            self.size, self.width + other.width, *map(np.concatenate, array_pairs)
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature and a bias term."""

    weights: np.ndarray
    bias: float

    def log_odds(self, examples: Examples) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        return examples.times(self.weights) + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    examples: Examples,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    ridge: float,
    offsets: np.ndarray | None = None,
) -> LinearModel:
    """Minimise the weighted cross-entropy with targets between 0 and 1, plus a ridge penalty on the weights.

    Rows with a sample weight of 0 are ignored. The bias gets a pseudo-count of 0.5 per class, so it stays finite on
    single-class data and empty input gives a probability of 0.5. If given, ``offsets`` are fixed per-row baseline
    log-odds that replace the bias.
    """

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        log_odds = examples.times(weights) + (bias if offsets is None else offsets)
        residuals = sample_weights * (sigmoid(log_odds) - targets)
        log_loss = (
            sample_weights * (np.logaddexp(0, log_odds) - targets * log_odds)
        ).sum()
        penalty = ridge * _dot(weights, weights) / 2 + np.logaddexp(0, bias) - bias / 2
        weight_gradient = examples.totals(residuals) + ridge * weights
        return log_loss + penalty, np.append(
            weight_gradient,
            residuals.sum() + sigmoid(bias) - 0.5 if offsets is None else 0,
        )

    fitted_params = _minimise(loss_and_gradient, np.zeros(examples.width + 1))
    return LinearModel(fitted_params[:-1], float(fitted_params[-1]))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(gradient).max() < 1e-3:
            break
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ) + 1e-9:
            step = step / 2
        if _dot(step, trial[1] - gradient) <= 0:
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / np.sqrt(_dot(gradient, gradient))
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, gradient) / _dot(step, grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    gradient = gradient * _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for step, grad_delta in history:
        gradient = (
            gradient
            + (alphas.pop() - _dot(grad_delta, gradient) / _dot(step, grad_delta))
            * step
        )
    return gradient


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without ``@``, whose BLAS threading overhead dominates on a busy machine."""
    return np.einsum("i,i", a, b)
