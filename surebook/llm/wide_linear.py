"""Sparse logistic regression over a full vocabulary, with a per-feature L2 penalty.

With hundreds of thousands of features, training time is dominated by passes over the sample. Newton's method with
conjugate gradients (Newton-CG) converges in few passes and stores no step history.
"""

from collections.abc import Callable

import numpy as np

from surebook.llm.linear import Examples, LinearModel, sigmoid

# Stop when a full Newton step would reduce the loss by less than this. The loss is summed over all rows.
_MIN_IMPROVEMENT = 1e-4
# The conjugate gradient solver stops when the squared residual falls to this fraction of the squared gradient.
_RESIDUAL_TOLERANCE = 0.25
# Common words co-occur, so preconditioning works better with the penalties plus only a fraction of the Hessian diagonal.
_DIAGONAL_SHARE = 0.02
# Sums are computed in blocks that fit in the CPU cache.
_BLOCK_ENTRIES = 1 << 17

MatVec = Callable[[np.ndarray], np.ndarray]


class OccurrenceMatrix:
    """Sparse binary feature matrix. ``times`` sums weights by row and ``totals`` by feature, as in ``Examples``.

    Pass a thread pool's ``map`` as ``map_fn`` to parallelise the work. This does not affect the results.
    """

    def __init__(self, examples: Examples, map_fn: Callable = map):
        nonzero = examples.values != 0
        rows = examples.rows[nonzero]
        features = examples.features[nonzero]
        self.width = examples.width
        self.times = _make_group_sum(features, rows, examples.size, map_fn)
        self.totals = _make_group_sum(rows, features, examples.width, map_fn)


def fit_sparse_logistic(
    occurrences: OccurrenceMatrix,
    dense_features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalties: np.ndarray,
) -> LinearModel:
    """Fit a logistic regression by minimising the weighted cross-entropy.

    The features are those of ``occurrences`` followed by the columns of ``dense_features``, which must be in [0, 1].
    ``l2_penalties`` holds a positive penalty for each feature. Rows with a sample weight of 0 are ignored. The bias
    gets a pseudo-count of 0.5 per class, so it stays finite when the data contains only one class.
    """
    dense_matrix = np.column_stack(
        [
            np.vstack([dense_features, np.zeros(dense_features.shape[1])]),
            np.ones(len(targets) + 1),
        ]
    )
    targets, sample_weights, l2_penalties = (
        np.append(targets, 0.5),
        np.append(sample_weights, 1),
        np.append(l2_penalties, 0),
    )

    def matvec(coefs: np.ndarray) -> np.ndarray:
        return np.append(occurrences.times(coefs[: occurrences.width]), 0) + np.einsum(
            "ij,j", dense_matrix, coefs[occurrences.width :]
        )

    def rmatvec(row_weights: np.ndarray) -> np.ndarray:
        return np.append(
            occurrences.totals(row_weights[:-1]),
            np.einsum("ij,i", dense_matrix, row_weights),
        )

    def loss(coefs: np.ndarray, log_odds: np.ndarray) -> float:
        cross_entropy = (
            sample_weights * (np.logaddexp(0, log_odds) - targets * log_odds)
        ).sum()
        return cross_entropy + np.einsum("i,i,i", l2_penalties, coefs, coefs) / 2

    def newton_step(
        coefs: np.ndarray, log_odds: np.ndarray
    ) -> tuple[np.ndarray, float]:
        neg_gradient = (
            rmatvec(sample_weights * (targets - sigmoid(log_odds)))
            - l2_penalties * coefs
        )
        curvature = sample_weights * sigmoid(log_odds) * sigmoid(-log_odds)
        diagonal = _DIAGONAL_SHARE * rmatvec(curvature) + l2_penalties
        step = _solve_conjugate_gradient(
            lambda v: rmatvec(curvature * matvec(v)) + l2_penalties * v,
            diagonal,
            neg_gradient,
        )
        return step, np.einsum("i,i", neg_gradient, step) / 2

    coefs, log_odds = np.zeros(len(l2_penalties)), np.zeros(len(targets))
    while True:
        step, expected_decrease = newton_step(coefs, log_odds)
        if not expected_decrease > _MIN_IMPROVEMENT:
            return LinearModel(coefs[:-1], float(coefs[-1]))
        log_odds_delta = matvec(step)
        current_loss = loss(coefs, log_odds)
        while (
            loss(coefs + step, log_odds + log_odds_delta)
            > current_loss - 1e-4 * expected_decrease
        ):
            step, log_odds_delta, expected_decrease = (
                step / 2,
                log_odds_delta / 2,
                expected_decrease / 2,
            )
        coefs, log_odds = coefs + step, log_odds + log_odds_delta


def _solve_conjugate_gradient(
    matvec: MatVec, diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` by conjugate gradients, preconditioned by ``diagonal``.

    ``matvec`` must be positive definite and ``diagonal`` must be positive.
    """
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = rhs / diagonal
    initial_norm_sq = norm_sq = np.einsum("i,i", residual, direction)
    while norm_sq > _RESIDUAL_TOLERANCE * initial_norm_sq:
        product = matvec(direction)
        step_size = norm_sq / np.einsum("i,i", direction, product)
        solution += step_size * direction
        residual -= step_size * product
        preconditioned = residual / diagonal
        prev_norm_sq = norm_sq
        norm_sq = np.einsum("i,i", residual, preconditioned)
        direction = preconditioned + norm_sq / prev_norm_sq * direction
    return solution


def _make_group_sum(
    indices: np.ndarray, group_ids: np.ndarray, num_groups: int, map_fn: Callable
) -> MatVec:
    """Build a function that sums ``weights[indices]`` by group. Sorting once makes each call a gather and a sum."""
    indices = indices[np.argsort(group_ids, kind="stable")].astype(np.intp)
    group_sizes = np.bincount(group_ids, minlength=num_groups)
    nonempty_groups = np.flatnonzero(group_sizes)
    starts = (np.cumsum(group_sizes) - group_sizes)[nonempty_groups]
    split_points = np.flatnonzero(np.diff(starts // _BLOCK_ENTRIES)) + 1
    offsets = (part - part[:1] for part in np.split(starts, split_points))
    blocks = list(zip(np.split(indices, starts[split_points]), offsets))

    def sum_by_group(weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(num_groups)
        sums[nonempty_groups] = np.concatenate(
            [
                *map_fn(
                    lambda block: np.add.reduceat(weights.take(block[0]), block[1]),
                    blocks,
                )
            ]
        )
        return sums

    return sum_by_group
