"""Bootstrap, permutation and Bayesian statistics, computed from an experiment's counts.

With a binary outcome the counts are sufficient statistics: resampling an arm is a binomial draw, and
permuting arm assignments is a hypergeometric one. The cost does not grow with the number of users.
"""

from __future__ import annotations

import sys

import numpy as np
from numpy.typing import ArrayLike
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Log odds, in standard deviations from the mode, at which a Beta posterior is tabulated.
_GRID = np.linspace(-9.0, 9.0, 181)

# Number of posteriors tabulated per block, chosen so that their grids fit in the CPU cache.
_BLOCK_ROWS = 256


def bootstrap_lift(
    n_c: int, x_c: int, n_t: int, x_t: int, draws: int = 20_000
) -> list[float]:
    """Return the lift's bootstrap standard error and 95% interval. The counts seed the RNG."""
    rng = np.random.default_rng([n_c, x_c, n_t, x_t])
    control_rates = rng.binomial(n_c, x_c / n_c, draws) / n_c
    lifts = rng.binomial(n_t, x_t / n_t, draws) / n_t - control_rates
    return [lifts.std(), *np.quantile(lifts, [0.025, 0.975], method="inverted_cdf")]


def permutation_p_value(n_c: int, x_c: int, n_t: int, x_t: int) -> float:
    """Return the exact fraction of assignments whose absolute lift is at least the observed one."""
    users, successes = n_c + n_t, x_c + x_t
    mean = successes * n_t / users
    half_width = 40 + 10 * (mean * (n_c / users) * (1 - successes / users)) ** 0.5
    low = max(0, successes - n_c, int(mean - half_width))
    high = min(successes, n_t, int(mean + half_width))
    support = np.arange(low, high + 1, dtype=float)
    x = support[:-1]
    pmf_ratios = (successes - x) * (n_t - x) / ((x + 1) * (n_c - successes + x + 1))
    log_weights = np.concatenate([[0.0], np.cumsum(np.log(pmf_ratios))])
    weights = np.exp(log_weights - log_weights.max())
    # The lift is proportional to x * users - successes * n_t. Integer arithmetic keeps ties exact.
    observed = abs(x_t * users - successes * n_t)
    lower_cutoff = (successes * n_t - observed) // users
    upper_cutoff = -((-successes * n_t - observed) // users)
    tail_weight = weights[(support <= lower_cutoff) | (support >= upper_cutoff)].sum()
    return min(1.0, tail_weight / weights.sum())


def posterior_chances(
    n_c: ArrayLike, x_c: ArrayLike, n_t: ArrayLike, x_t: ArrayLike, margin: ArrayLike
) -> np.ndarray:
    """Return each experiment's posterior probabilities that the lift exceeds 0 and ``margin``.

    The wider posterior's CDF is integrated over the narrower posterior on a log-odds grid, where
    even a posterior concentrated near 0 or 1 is smooth.
    """
    experiments = np.column_stack([n_c, x_c, n_t, x_t, margin]).astype(float)
    blocks = np.split(experiments, range(_BLOCK_ROWS, len(experiments), _BLOCK_ROWS))
    return np.concatenate(
        [_exceedance_probabilities(*block.T[:, :, None]) for block in blocks]
    )


def _exceedance_probabilities(
    n_c: np.ndarray,
    x_c: np.ndarray,
    n_t: np.ndarray,
    x_t: np.ndarray,
    margin: np.ndarray,
) -> np.ndarray:
    control_is_narrower = _posterior_variance(n_c, x_c) <= _posterior_variance(n_t, x_t)
    control = np.stack([n_c, x_c])
    treated = np.stack([n_t, x_t])
    log_odds, mass = _tabulate_posterior(
        *np.where(control_is_narrower, control, treated)
    )
    wider_posterior = _tabulate_posterior(
        *np.where(control_is_narrower, treated, control)
    )
    rates = 1 / (1 + np.exp(-log_odds))
    shifts = (0, np.where(control_is_narrower, margin, -margin))
    prob_below = np.column_stack(
        [np.vecdot(_interpolate_cdf(rates + s, *wider_posterior), mass) for s in shifts]
    )
    return np.where(control_is_narrower, 1 - prob_below, prob_below).clip(0, 1)


def _tabulate_posterior(
    users: np.ndarray, successes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an evenly spaced log-odds grid per row, and the posterior mass at each grid point."""
    a, b = 1 + successes, 1 + (users - successes)
    log_odds = np.log(a / b) + _GRID * (1 / a + 1 / b) ** 0.5
    odds = np.exp(log_odds)
    log_density = -a * np.log1p(1 / odds) - b * np.log1p(odds)
    mass = np.exp(log_density - log_density.max(axis=1, keepdims=True))
    return log_odds, mass / mass.sum(axis=1, keepdims=True)


def _interpolate_cdf(
    rates: np.ndarray, log_odds: np.ndarray, mass: np.ndarray
) -> np.ndarray:
    """Interpolate each row's tabulated CDF at that row's rates."""
    rates = rates.clip(1e-300, 1 - 1e-16)
    grid_min = log_odds[:, :1]
    grid_max = log_odds[:, -1:]
    positions = ((np.log(rates / (1 - rates)) - grid_min) / (grid_max - grid_min)).clip(
        0, 1
    ) * (len(_GRID) - 1)
    cells = np.minimum(positions.astype(int), len(_GRID) - 2)
    cdf = mass.cumsum(axis=1) - mass / 2
    low, high = (np.take_along_axis(cdf, cells + offset, axis=1) for offset in (0, 1))
    return low + (high - low) * (positions - cells)


def _posterior_variance(users: np.ndarray, successes: np.ndarray) -> np.ndarray:
    return (successes + 1) * (users - successes + 1) / ((users + 2) ** 2 * (users + 3))
