"""Cumulative-link ordinal regression (McCullagh, "Regression Models for Ordinal Data", 1980).

All grades share one weight vector and differ only in their threshold:
P(grade > k) = sigmoid(features . weights - thresholds[k]).
"""

from dataclasses import dataclass

import numpy as np

# Learning rate and moment decay rates of the Adam optimiser.
_RATE, _MEAN_DECAY, _SQUARE_DECAY = 0.2, 0.9, 0.99
_MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with `values` at (`rows`, `columns`)."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by `vector`."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by `vector`."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def exceedance(margins: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each margin (rows) and each threshold k (columns)."""
    return 0.5 + 0.5 * np.tanh((margins[:, None] - thresholds) / 2)


def fit_ordinal(
    features: SparseMatrix, grades: np.ndarray, l1: float, steps: int = 400
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds by maximising the L1-regularised log-likelihood of `grades`.

    Weights are constrained to be non-negative, so a feature is either evidence for a higher grade or unused.
    """
    n_samples, n_features = features.shape
    n_thresholds = int(grades.max(initial=0))
    parameters = np.concatenate([np.zeros(n_features), 1.0 + np.arange(n_thresholds)])
    weights = parameters[:n_features]
    thresholds = parameters[n_features:]
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, steps + 1 if n_thresholds else 0):
        probs = exceedance(
            features.times(weights), np.concatenate([[-np.inf], thresholds, [np.inf]])
        )
        p_at_least = probs[np.arange(n_samples), grades]
        p_above = probs[np.arange(n_samples), grades + 1]
        likelihood = np.maximum(p_at_least - p_above, 1e-15)
        lower = p_at_least * (1 - p_at_least) / likelihood
        upper = p_above * (1 - p_above) / likelihood
        threshold_grad = (
            np.bincount(grades, lower, n_thresholds + 1)[1:]
            - np.bincount(grades, upper, n_thresholds + 1)[:-1]
        )
        gradient = np.concatenate(
            [features.transposed_times(upper - lower) + l1, threshold_grad]
        )
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - _MEAN_DECAY**step)
            / (np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-9)
        )
        parameters -= _RATE * min(1, 4 * (1 - step / steps)) * direction
        np.maximum(weights, 0, out=weights)
        gaps = _MIN_THRESHOLD_GAP * np.arange(n_thresholds)
        thresholds[:] = np.maximum.accumulate(thresholds - gaps) + gaps
    return weights, thresholds
