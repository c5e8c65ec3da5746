"""Brute-force NumPy reference implementations of the estimators, following their definitions."""

from typing import NamedTuple

import numpy as np


class Units(NamedTuple):
    """Outcomes, treatments and covariates, aligned by position."""

    y: np.ndarray
    d: np.ndarray
    x: np.ndarray


def inverse_variances(units: Units) -> np.ndarray:
    non_constant_mask = np.ptp(units.x, axis=0) > 0
    variances = units.x.var(axis=0, ddof=1)
    return np.diag(
        [
            1 / v if non_constant else 0
            for v, non_constant in zip(variances, non_constant_mask, strict=True)
        ]
    )


def inverse_covariance(units: Units) -> np.ndarray:
    return np.linalg.inv(np.atleast_2d(np.cov(units.x.T)))


def inverse_arm_covariance(units: Units) -> np.ndarray:
    covariances = [
        np.atleast_2d(np.cov(units.x[units.d == arm].T, ddof=0)) for arm in (0, 1)
    ]
    return np.linalg.inv(sum(covariances) / 2)


def squared_distances(units: Units, weights: np.ndarray, blocks=None) -> np.ndarray:
    """Return pairwise squared distances, set to infinity within an arm and across blocks."""
    diffs = units.x[:, None] - units.x[None]
    sq_distances = np.einsum("ijk,kl,ijl->ij", diffs, weights, diffs)
    sq_distances[units.d[:, None] == units.d[None]] = np.inf
    if blocks is not None:
        sq_distances[[[a is None or a != b for b in blocks] for a in blocks]] = np.inf
    return sq_distances


def match_shares(sq_distances: np.ndarray, neighbors: int = 1) -> np.ndarray:
    """Return a matrix whose row i holds the weights of unit i's matches, or zeros if unmatched."""
    cutoff = np.sort(sq_distances, axis=1)[:, [neighbors - 1]]
    is_match = (sq_distances <= cutoff * (1 + 1e-9)) & np.isfinite(sq_distances)
    return is_match / np.maximum(is_match.sum(axis=1, keepdims=True), 1)


def compute_unit_effects(units: Units, match_weights: np.ndarray) -> np.ndarray:
    return (2 * units.d - 1) * (units.y - match_weights @ units.y)


def matching_estimate(units: Units, match_weights: np.ndarray) -> tuple[float, float]:
    effects = compute_unit_effects(units, match_weights)
    ate = effects.mean()
    pair_effects = (2 * units.d - 1)[:, None] * (units.y[:, None] - units.y[None])
    sigma2 = (match_weights * (pair_effects - ate) ** 2).sum(axis=1).mean() / 2
    weight_sums = match_weights.sum(axis=0)
    sq_weight_sums = (match_weights**2).sum(axis=0)
    variance_sum = (
        (effects - ate) ** 2
        + (weight_sums**2 + 2 * weight_sums - sq_weight_sums) * sigma2
    ).sum()
    return ate, np.sqrt(variance_sum) / len(effects)


def bias_adjusted_estimate(
    units: Units, match_weights: np.ndarray
) -> tuple[float, float]:
    effects = compute_unit_effects(units, match_weights)
    variances = np.zeros(len(units.y))
    for arm in (0, 1):
        in_arm = units.d == arm
        match_indices = np.nonzero(match_weights[in_arm])[1]
        slopes = fit_least_squares(units.y[match_indices], units.x[match_indices])[0][
            1:
        ]
        effects[in_arm] -= (
            (2 * arm - 1) * (units.x - match_weights @ units.x)[in_arm] @ slopes
        )
        variances[in_arm] = effects[in_arm].var()
    return effects.mean(), np.sqrt(
        ((1 + match_weights.sum(axis=0)) ** 2 * variances).sum()
    ) / len(effects)


def fit_least_squares(
    y: np.ndarray, regressors: np.ndarray, scale=1.0
) -> tuple[np.ndarray, ...]:
    """Return coefficients and classical and HC0 standard errors, with rows multiplied by `scale`."""
    z = np.column_stack([np.ones(len(y)), regressors]) * np.reshape(scale, (-1, 1))
    z_pinv = np.linalg.pinv(z)
    coefficients = z_pinv @ (y * scale)
    residuals = y * scale - z @ coefficients
    variance = residuals @ residuals / (len(y) - z.shape[1])
    classical_se = np.sqrt(variance * (z_pinv**2).sum(axis=1))
    return coefficients, classical_se, np.sqrt(z_pinv**2 @ residuals**2)


def fit_interacted_regression(units: Units) -> tuple[np.ndarray, ...]:
    interactions = units.d[:, None] * (units.x - units.x.mean(axis=0))
    return fit_least_squares(units.y, np.column_stack([units.d, units.x, interactions]))


def fit_logit(
    units: Units, ridge: float = 0.0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit a logistic regression and return coefficients, standard errors and propensity scores."""
    z = np.column_stack([np.ones(len(units.d)), units.x])
    penalty = np.diag([0] + [ridge] * units.x.shape[1])
    coefficients = np.zeros(z.shape[1])
    for _ in range(500):
        scores = (1 + np.tanh(z @ coefficients / 2)) / 2
        covariance = np.linalg.inv(z.T * (scores * (1 - scores)) @ z + penalty)
        coefficients += (
            covariance @ (z.T @ (units.d - scores) - penalty @ coefficients) / 4
        )
    return coefficients, np.sqrt(np.diag(covariance)), scores


def inverse_propensity_weights(units: Units, scores: np.ndarray) -> np.ndarray:
    return 1 / np.where(units.d == 1, scores, 1 - scores)
