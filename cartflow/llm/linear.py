"""Solvers for linear classifiers on a bounded, sparse training set."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Indicators(NamedTuple):
    """A sparse binary matrix in CSR format: row ``i`` has ones at ``columns[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    columns: np.ndarray

    @classmethod
    def from_lists(cls, index_lists: pa.Array | pa.ChunkedArray) -> "Indicators":
        lengths = pc.list_value_length(index_lists).to_numpy()
        return cls(
            np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]),
            pc.list_flatten(index_lists).to_numpy(),
        )

    def row(self, index: int) -> np.ndarray:
        return self.columns[self.offsets[index] : self.offsets[index + 1]]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ weights``."""
        sums = np.zeros(len(self.offsets) - 1)
        for row_slice, offsets, columns in self._slices():
            non_empty = offsets[:-1] < offsets[1:]
            sums[row_slice][non_empty] = np.add.reduceat(
                weights.take(columns), offsets[:-1][non_empty]
            )
        return sums

    def transposed_times(self, values: np.ndarray, num_columns: int) -> np.ndarray:
        """Compute the transposed matrix-vector product ``X.T @ values``."""
        sums = np.zeros(num_columns)
        for row_slice, offsets, columns in self._slices():
            sums += np.bincount(
                columns, np.repeat(values[row_slice], np.diff(offsets)), num_columns
            )
        return sums

    def _slices(self, chunk_size: int = 2048):
        """Yield rows in chunks to avoid allocating temporary arrays as large as the matrix."""
        for start in range(0, len(self.offsets) - 1, chunk_size):
            offsets = self.offsets[start : start + chunk_size + 1]
            yield slice(start, start + chunk_size), offsets - offsets[0], self.columns[
                offsets[0] : offsets[-1]
            ]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_logistic(
    rows: Indicators, scales: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit logistic regression with an L2 ``penalty`` on indicators scaled by ``scales``. Labels may be probabilities.

    Returns the log-odds coefficients of the unscaled indicators, and the intercept. A pseudocount of 0.5 per class
    keeps the intercept finite for single-class data, and 0 for empty data.
    """

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercept = params[:-1], params[-1]
        margins = rows.times(weights * scales) + intercept
        errors = sigmoid(margins) - labels
        loss = (
            _log_loss(margins, labels).sum()
            + _log_loss(intercept, 0.5)
            + penalty * weights @ weights / 2
        )
        gradient = (
            rows.transposed_times(errors, len(scales)) * scales + penalty * weights
        )
        return loss, np.append(gradient, errors.sum() + sigmoid(intercept) - 0.5)

    params = _minimize_lbfgs(loss_and_gradient, np.zeros(len(scales) + 1))
    return params[:-1] * scales, float(params[-1])


def fit_hinge(
    rows: Indicators,
    scales: np.ndarray,
    labels: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    epochs: int = 100,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM on indicators scaled by ``scales``.

    Uses dual coordinate descent with shrinking (Hsieh et al., "A Dual Coordinate Descent Method for Large-scale
    Linear SVM", ICML 2008). Stops when no row violates optimality by more than ``tolerance``, or after ``epochs``.
    Returns the coefficients of the unscaled indicators, and the intercept, fitted as the weight of a constant feature.
    """
    signs = np.where(labels > 0, 1.0, -1.0).tolist()
    squared_scales = np.square(scales)
    hessian_diag = (rows.times(squared_scales) + 1).tolist()
    duals = [0.0] * len(signs)
    weights = np.zeros(len(scales))
    intercept = 0.0
    rng = np.random.default_rng(0)
    active_set = range(len(signs))
    for _ in range(epochs):
        max_violation, updated_rows = 0.0, []
        for row in rng.permutation(active_set).tolist():
            columns = rows.row(row)
            gradient = signs[row] * (float(weights.take(columns).sum()) + intercept) - 1
            new_dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if new_dual != duals[row]:
                step = (new_dual - duals[row]) * signs[row]
                weights[columns] += step * squared_scales.take(columns)
                duals[row], intercept, max_violation = (
                    new_dual,
                    intercept + step,
                    max(max_violation, abs(gradient)),
                )
                updated_rows.append(row)
        if max_violation <= tolerance and len(active_set) == len(signs):
            break
        active_set = updated_rows if max_violation > tolerance else range(len(signs))
    return weights, intercept


def fit_platt_scaling(
    margins: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds, given the class counts at each margin.

    Platt scaling smooths the labels, which keeps the result finite for perfectly separable classes.
    """
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    counts = positives + negatives

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params[0] * margins + params[1]
        errors = counts * sigmoid(logits) - targets
        return (counts * np.logaddexp(0, logits) - targets * logits).sum(), np.array(
            [errors @ margins, errors.sum()]
        )

    slope, intercept = _minimize_lbfgs(
        loss_and_gradient, np.array([1.0, 0.0]), tolerance=1e-12
    )
    return float(slope), float(intercept)


def _log_loss(margins: np.ndarray, labels: np.ndarray | float) -> np.ndarray:
    return np.logaddexp(0, margins) - labels * margins


def _minimize_lbfgs(
    objective: Callable,
    params: np.ndarray,
    tolerance: float = 1e-8,
    max_iter: int = 300,
) -> np.ndarray:
    """Minimize a smooth convex objective that returns (loss, gradient), using L-BFGS with backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=10)
    for _ in range(max_iter):
        direction = _newton_direction(gradient, history)
        while (trial := objective(params - direction))[
            0
        ] > loss - 1e-4 * gradient @ direction:
            direction /= 2
        step = -direction
        grad_diff = trial[1] - gradient
        improvement = loss - trial[0]
        params, (loss, gradient) = params + step, trial
        if improvement <= tolerance * abs(loss):
            break
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    return params


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from ``history``, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
