"""Regularized least squares computed from a table's moments.

Count, means and covariances are sufficient statistics for a linear fit and its squared error. Spark aggregates them
once per fold or segment, after which each penalty and fold only requires solving a system with one row per feature.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 2000
_TOLERANCE = 1e-10

# Standardized features are treated as collinear along directions whose relative variance is below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Fit:
    """Fitted linear model parameters: ``prediction = intercept + weights @ ((x - means) / scales)``."""

    intercept: float
    weights: np.ndarray
    means: np.ndarray
    scales: np.ndarray
    converged: bool


@dataclass(frozen=True)
class Moments:
    """Count, means, population covariances and min/max of the features and the target, which is the last column."""

    n: int
    means: np.ndarray
    covariance: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def from_columns(cls, columns: Sequence[Mapping]) -> "Moments":
        """Build moments from per-column summaries.

        Each summary holds the column's ``covariances`` with itself and the following columns, wrapping around.
        """
        n_columns = len(columns)
        covariance = np.zeros((n_columns, n_columns))
        for index, column in enumerate(columns):
            paired_indices = (index + np.arange(len(column["covariances"]))) % n_columns
            covariance[index, paired_indices] = covariance[paired_indices, index] = (
                column["covariances"]
            )
        means, mins, maxs = (
            np.array([column[name] for column in columns])
            for name in ("mean", "low", "high")
        )
        return cls._exact_constants(columns[0]["n"], means, covariance, mins, maxs)

    @classmethod
    def _exact_constants(cls, n, means, covariance, mins, maxs) -> "Moments":
        is_nonconstant = mins < maxs
        return cls(
            n,
            np.where(is_nonconstant, means, mins),
            covariance * np.outer(is_nonconstant, is_nonconstant),
            mins,
            maxs,
        )

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        delta = other.means - self.means
        self_weight = self.n / n
        other_weight = other.n / n
        covariance = (
            self_weight * self.covariance
            + other_weight * other.covariance
            + self_weight * other_weight * np.outer(delta, delta)
        )
        mins = np.minimum(self.lows, other.lows)
        maxs = np.maximum(self.highs, other.highs)
        return self._exact_constants(
            n, self.means + other_weight * delta, covariance, mins, maxs
        )

    def fit(
        self,
        l1: float = 0.0,
        l2: float = 0.0,
        max_iterations: int = MAX_ITERATIONS,
        scaled: bool = True,
    ) -> Fit:
        """Minimize ``mse / 2 + l1 * sum(|w|) + l2 / 2 * sum(w^2)`` on features standardized with these moments.

        If ``scaled`` is False, penalties apply in the original feature units. The returned weights are always on the
        standardized scale.
        """
        if not np.isfinite(self.covariance).all():
            raise ValueError("The values are too large to fit: their squares overflow.")
        stddevs = np.sqrt(np.diag(self.covariance)[:-1])
        nonconstant = np.flatnonzero(stddevs > 0)
        scales = np.where(stddevs > 0, stddevs, 1.0)
        solver_scales = scales if scaled else np.ones(len(scales))
        gram = (self.covariance[:-1, :-1] / np.outer(solver_scales, solver_scales))[
            np.ix_(nonconstant, nonconstant)
        ]
        gram += l2 * np.eye(len(nonconstant))
        target_cov = (self.covariance[:-1, -1] / solver_scales)[nonconstant]

        weights, converged = np.zeros(len(scales)), True
        if l1:
            weights[nonconstant], converged = _run_coordinate_descent(
                gram, target_cov, l1, max_iterations
            )
        else:
            weights[nonconstant] = np.linalg.lstsq(
                gram, target_cov, rcond=_COLLINEARITY_TOLERANCE
            )[0]
        return Fit(
            float(self.means[-1]),
            weights * (scales / solver_scales),
            self.means[:-1],
            scales,
            converged,
        )

    def mse(self, fit: Fit) -> float:
        """Return the mean squared error of ``fit`` on the rows these moments summarize."""
        slopes = fit.weights / fit.scales
        residual_coefs = np.append(-slopes, 1.0)
        bias = self.means[-1] - fit.intercept - slopes @ (self.means[:-1] - fit.means)
        return float(
            max(residual_coefs @ self.covariance @ residual_coefs, 0.0) + bias**2
        )

    def r2(self, mse: float) -> float:
        """Return R-squared for the given MSE. For a constant target, return 1 if the predictions are exact, else 0."""
        variance = self.covariance[-1, -1]
        return float(1 - mse / variance if variance else mse == 0)


def _run_coordinate_descent(
    gram: np.ndarray, target_cov: np.ndarray, l1: float, max_iterations: int
) -> tuple[np.ndarray, bool]:
    """Run coordinate descent, with an active-set step per sweep to avoid slow convergence on collinear features."""
    weights = np.zeros(len(target_cov))
    tolerance = _TOLERANCE * np.abs(target_cov).max(initial=l1)
    for _ in range(max_iterations):
        for j, row in enumerate(gram):
            rho = target_cov[j] - row @ weights + row[j] * weights[j]
            weights[j] = (rho - min(max(rho, -l1), l1)) / row[j]
        _solve_active_set(weights, gram, target_cov, l1)
        neg_gradient = target_cov - gram @ weights
        kkt_violation = np.where(
            weights == 0,
            np.abs(neg_gradient) - l1,
            np.abs(neg_gradient - l1 * np.sign(weights)),
        )
        if (kkt_violation <= tolerance).all():
            return weights, True
    return weights, False


def _solve_active_set(
    weights: np.ndarray, gram: np.ndarray, target_cov: np.ndarray, l1: float
) -> None:
    """Jointly optimize the non-zero weights in place, removing any that reach zero from the active set."""
    while len(active := np.flatnonzero(weights)):
        active_weights = weights[active]
        neg_gradient = (target_cov - gram @ weights)[active] - l1 * np.sign(
            active_weights
        )
        step = np.linalg.solve(
            gram[np.ix_(active, active)]
            + _COLLINEARITY_TOLERANCE * np.eye(len(active)),
            neg_gradient,
        )
        overshoot = -step / active_weights
        weights[active] += step / max(overshoot.max(), 1.0)
        if overshoot.max() < 1:
            return
        weights[active[overshoot.argmax()]] = 0.0
