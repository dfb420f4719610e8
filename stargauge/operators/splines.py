"""Linear algebra for penalised natural cubic splines. Matrix sizes depend only on the number of knots.

Between adjacent knots, a spline is a cubic in the local coordinate ``s``, which runs from 0 to 1. Fitting therefore
needs only per-interval power sums of ``s``, which :mod:`stargauge.operators.trends` computes with Spark. The method
follows Wood, *Generalized Additive Models* (2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.polynomial import Polynomial

_PENALTY_GRID_SIZE = 4000


@dataclass(frozen=True)
class SplineFit:
    """A fitted spline. ``spread @ spread.T`` is the covariance matrix of its ``coefficients``."""

    knots: np.ndarray
    pieces: np.ndarray
    coefficients: np.ndarray
    spread: np.ndarray
    penalty: float

    def at(self, x: float) -> tuple[float, float]:
        """Return the fitted value and standard error at ``x``."""
        interval = int(np.searchsorted(self.knots[1:-1], x, side="right"))
        start, end = self.knots[interval : interval + 2]
        basis = ((x - start) / (end - start)) ** np.arange(4) @ self.pieces[interval]
        return float(basis @ self.coefficients), float(
            np.linalg.norm(basis @ self.spread)
        )


def fit_spline(
    knots: np.ndarray,
    power_sums: np.ndarray,
    y_power_sums: np.ndarray,
    y_sum_squares: float,
) -> SplineFit:
    """Fit a spline, choosing the penalty that minimises the generalised cross-validation (GCV) score.

    Row ``j`` of ``power_sums`` holds the sums of ``s**0`` to ``s**6`` over interval ``j``. Row ``j`` of
    ``y_power_sums`` holds the sums of ``y * s**0`` to ``y * s**3``.
    """
    basis = _natural_basis(knots)
    exponents = np.add.outer(np.arange(4), np.arange(4))
    gram = np.einsum("jak,jab,jbl->kl", basis, power_sums[:, exponents], basis)
    n = power_sums[:, 0].sum()
    ols_residual_dof = power_sums[:, 0].sum() - len(knots)

    # Transform to an orthonormal basis with a diagonal penalty, so that each coefficient shrinks independently.
    whitening = np.linalg.inv(np.linalg.cholesky(gram)).T
    _, singular_values, vt = np.linalg.svd(_curvature_matrix(knots, basis) @ whitening)
    transform = whitening @ vt.T
    roughness = np.append(singular_values[:-2] ** 2, [0.0, 0.0])
    ols_coefs = np.einsum("jak,ja->k", basis, y_power_sums) @ transform

    penalties = np.geomspace(
        1e-5 / roughness[0], 1e5 / roughness[-3], _PENALTY_GRID_SIZE
    )
    shrinkage = np.outer(penalties, roughness) / (1 + np.outer(penalties, roughness))
    ols_rss = (
        max(y_sum_squares - ols_coefs @ ols_coefs, 0.0) if ols_residual_dof else 0.0
    )
    rss = ols_rss + ((shrinkage * ols_coefs) ** 2).sum(axis=1)
    residual_dof = ols_residual_dof + shrinkage.sum(axis=1)
    best_index = int(np.argmin(n * rss / residual_dof**2))

    filter_factors = 1 - shrinkage[best_index]
    covariance_factor = transform * np.sqrt(
        filter_factors * rss[best_index] / residual_dof[best_index]
    )
    return SplineFit(
        knots,
        basis,
        transform @ (filter_factors * ols_coefs),
        covariance_factor,
        float(penalties[best_index]),
    )


def _natural_basis(knots: np.ndarray) -> np.ndarray:
    """Combine B-splines into a basis with zero curvature at both ends, indexed ``[interval, power of s, function]``.

    B-splines stay between 0 and 1 regardless of knot spacing, which matters when one extremely popular item
    makes the last interval a million times wider than the first.
    """
    basis = _b_splines(knots)
    constraints = np.stack([[0, 0, 2, 0] @ basis[0], [0, 0, 2, 6] @ basis[-1]])
    dependent = [1, len(knots)]
    free = np.delete(np.arange(len(knots) + 2), dependent)
    return basis[:, :, free] - basis[:, :, dependent] @ np.linalg.solve(
        constraints[:, dependent], constraints[:, free]
    )


def _b_splines(knots: np.ndarray) -> np.ndarray:
    """Compute cubic B-splines as polynomials in ``s`` using the Cox-de Boor recursion."""
    padded_knots = np.pad(knots, 3, mode="edge")
    basis = np.zeros((len(knots) - 1, 4, len(knots) + 2))
    for interval, (start, width) in enumerate(zip(knots, np.diff(knots))):
        active_splines = {interval + 3: Polynomial([1.0])}
        for degree in range(1, 4):
            next_splines = dict.fromkeys(
                range(interval + 3 - degree, interval + 4), Polynomial([0.0])
            )
            for index, spline in active_splines.items():
                low = padded_knots[index]
                high = padded_knots[index + degree]
                next_splines[index] += (
                    spline * Polynomial([start - low, width]) / (high - low)
                )
                next_splines[index - 1] += (
                    spline * Polynomial([high - start, -width]) / (high - low)
                )
            active_splines = next_splines
        for index, spline in active_splines.items():
            basis[interval, : len(spline.coef), index] = spline.coef
    return basis


def _curvature_matrix(knots: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Build the matrix ``D`` such that ``norm(D @ coefficients)**2`` is the integrated squared second derivative."""
    mean_and_slope = np.array([[0, 0, 2, 3], [0, 0, 0, np.sqrt(3)]])
    return np.vstack(
        [
            mean_and_slope @ segment / width**1.5
            for segment, width in zip(basis, np.diff(knots))
        ]
    )
