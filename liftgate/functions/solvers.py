"""Small dense linear algebra solvers that fit models from statistics aggregated by Spark."""

from __future__ import annotations

import sys

import numpy as np
from numpy.typing import ArrayLike
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Newton's method converges quadratically, so the error after a step this small is about 1e-12.
STEP_TOLERANCE = 1e-6
MAX_LOCAL_STEPS = 100


class NotConvergedError(RuntimeError):
    """Raised when a fit does not converge within its iteration limit."""


def with_intercept(features: np.ndarray) -> np.ndarray:
    """Prepend a column of ones and return the design matrix in column-major order."""
    design = np.ones((len(features), features.shape[1] + 1), order="F")
    design[:, 1:] = features
    return design


def cross_products(block: np.ndarray) -> np.ndarray:
    """Return the flattened Gram matrix of an intercept and the block's columns."""
    design = with_intercept(block)
    return (design.T @ design).ravel()


def ridge_fit(products: list[float], outcomes: int, penalty: float) -> dict[str, list]:
    """Fit a linear model per outcome, minimizing squared errors plus ``penalty`` * squared slopes.

    ``products`` are the :func:`cross_products` of the predictors followed by the outcomes.
    """
    num_columns = int(len(products) ** 0.5 + 0.5)
    gram = np.reshape(products, (num_columns, num_columns))
    dim = num_columns - outcomes
    xx = gram[:dim, :dim]
    xy = gram[:dim, dim:]
    yy = gram[dim:, dim:]
    coefficients = np.linalg.solve(xx + penalty * np.diag(_penalty_mask(dim)), xy)
    squared_errors = np.diag(yy - coefficients.T @ (2 * xy - xx @ coefficients)).clip(
        min=0
    )
    return {
        "coefficients": coefficients.T.tolist(),
        "squared_errors": squared_errors.tolist(),
    }


def logistic_sums(block: np.ndarray) -> np.ndarray:
    """Sum the log loss, gradient and Hessian over a block of label, log odds and predictors."""
    return _logistic_sums(block[:, 0], block[:, 1], with_intercept(block[:, 2:]))


def _logistic_sums(
    label: np.ndarray, log_odds: np.ndarray, design: np.ndarray
) -> np.ndarray:
    min_odds = np.exp(-np.abs(log_odds))
    min_prob = min_odds / (1 + min_odds)
    prob = np.where(log_odds < 0, min_prob, 1 - min_prob)
    hessian = (design.T * (min_prob * (1 - min_prob))) @ design
    loss = (np.log1p(min_odds) + log_odds.clip(min=0) - label * log_odds).sum()
    return np.concatenate([[loss], (prob - label) @ design, hessian.ravel()])


def newton_step(
    sums: list[float],
    coefficients: list[float],
    fallback: list[float],
    objective: float,
) -> dict:
    """Return a penalized logistic fit's next state, given :func:`logistic_sums` at ``coefficients``.

    ``fallback`` holds the best coefficients so far and ``objective`` their objective value. If the
    new ones are worse, the fit backtracks halfway, which ensures convergence from any start.
    """
    beta = np.array(coefficients)
    dim = len(coefficients)
    loss = sums[0]
    gradient = np.array(sums[1 : dim + 1])
    hessian = np.reshape(sums[dim + 1 :], (dim, dim))
    penalty_mask = _penalty_mask(dim)
    current_objective = loss + penalty_mask @ beta**2 / 2
    if current_objective > objective * (1 + 1e-10):
        return _make_newton_state(
            (beta + fallback) / 2, fallback, objective, loss, settled=False
        )
    step = np.linalg.solve(
        hessian + np.diag(penalty_mask + 1e-12), gradient + penalty_mask * beta
    )
    predicted_loss = loss - step @ (gradient - hessian @ step / 2)
    return _make_newton_state(
        beta - step,
        beta,
        current_objective,
        predicted_loss,
        np.abs(step).max() < STEP_TOLERANCE,
    )


def logistic_fit(block: np.ndarray, base_rate: float) -> dict:
    """Fit a logistic model by iterating :func:`newton_step` on one block of label and predictors.

    Starts from an intercept-only model that predicts ``base_rate``. If the block has only one
    class, that initial state is returned, marked as not converged.
    """
    initial_beta = np.zeros(block.shape[1])
    initial_beta[0] = np.log(base_rate / (1 - base_rate))
    state = _make_newton_state(
        initial_beta, initial_beta, np.inf, np.nan, settled=False
    )
    label = block[:, 0]
    design = with_intercept(block[:, 1:])
    for _ in range(MAX_LOCAL_STEPS if 0 < label.mean() < 1 else 0):
        beta = state["coefficients"]
        sums = _logistic_sums(label, design @ beta, design)
        state = newton_step(sums, beta, state["fallback"], state["objective"])
        if state["settled"]:
            break
    return state


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each centroid, zeroing out rounding noise."""
    squared = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )
    return np.where(squared > 1e-10, squared, 0.0)


def fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> np.ndarray:
    """Return the k-means centroids of a small set of weighted points.

    Uses k-means++ initialization (Arthur and Vassilvitskii, 2007) followed by Lloyd's algorithm.
    Returns fewer than ``num_clusters`` centroids if there are fewer distinct points.
    """
    rng = np.random.default_rng(seed)
    centroids = points[:0]
    sampling_weights = weights
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(points, centroids).min(axis=1)
    for _ in range(MAX_LOCAL_STEPS):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        membership = np.eye(len(centroids))[assignments].T * weights
        sizes = membership.sum(axis=1, keepdims=True)
        previous = centroids
        centroids = np.where(sizes, membership @ points / sizes.clip(min=1), centroids)
        if np.array_equal(centroids, previous):
            break
    return centroids


def raking_weights(control: list[int], treated: list[int]) -> list[float]:
    """Return per-cell control weights that match the treated arm's binary covariate marginals.

    Bit ``k`` of a cell's index is its ``k``-th covariate. The log weights are additive in the
    covariates and are found by Newton's method, because iterative proportional fitting converges
    slowly when covariates are nearly collinear.
    """
    covariates = (
        np.arange(len(control))[:, None] >> np.arange(len(control).bit_length() - 1) & 1
    )
    design = with_intercept(covariates)
    fitted = np.multiply(control, sum(treated) / sum(control))
    for _ in range(MAX_LOCAL_STEPS):
        step = design @ np.linalg.solve(
            (design.T * fitted) @ design, (treated - fitted) @ design
        )
        fitted *= np.exp(step / max(np.abs(step).max(), 1.0))
        if np.abs(step).max() < STEP_TOLERANCE:
            return (fitted / control).tolist()
    raise NotConvergedError(
        f"The raking weights did not settle in {MAX_LOCAL_STEPS} steps"
    )


def _penalty_mask(dim: int) -> np.ndarray:
    """Return a mask with 0 for the intercept and 1 for each slope."""
    return np.minimum(np.arange(dim), 1.0)


def _make_newton_state(
    beta: ArrayLike, fallback: ArrayLike, objective: float, loss: float, settled: bool
) -> dict:
    return {
        "coefficients": list(map(float, beta)),
        "fallback": list(map(float, fallback)),
        "objective": float(objective),
        "loss": float(loss),
        "settled": bool(settled),
    }
