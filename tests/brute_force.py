"""Slow, in-memory pandas reference implementations of estimators that SQL cannot express."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from liftgate.sources.readers import table_path
from liftgate.sources.schemas import FEATURES


def load_users(data_dir: str, table_name: str = "experiment_users") -> pd.DataFrame:
    """Load users, add ``t``, ``y`` and ``variant``, and replace non-finite features with NaN."""
    users = pd.read_parquet(table_path(data_dir, table_name))
    users[list(FEATURES)] = users[list(FEATURES)].replace([np.inf, -np.inf], np.nan)
    is_treated = users.treatment == 1
    variant = np.where(is_treated, "Treatment", "Control")
    return users.assign(
        t=is_treated, y=(users.conversion == 1).astype(int), variant=variant
    )


def two_arm_experiments(users: pd.DataFrame) -> dict[str, pd.DataFrame]:
    return {
        experiment_id: df
        for experiment_id, df in users.groupby("experiment_id")
        if df.t.nunique() == 2
    }


def arm_counts(df: pd.DataFrame) -> tuple[int, int, int, int]:
    """Return ``n_control``, ``n_treatment``, ``conv_control`` and ``conv_treatment``."""
    control, treated = df.y[~df.t], df.y[df.t]
    return len(control), len(treated), int(control.sum()), int(treated.sum())


def z_scores(df: pd.DataFrame) -> np.ndarray:
    features = df[list(FEATURES)]
    std_devs = features.std(ddof=0).where(features.nunique() > 1)
    return ((features - features.mean()) / std_devs).fillna(0).to_numpy()


def design_matrix(df: pd.DataFrame) -> np.ndarray:
    return np.insert(z_scores(df), 0, 1.0, axis=1)


def fit_logistic(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression using a fixed Hessian bound (Böhning, 1992)."""
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    inverse_bound = np.linalg.inv(x.T @ x / 4 + penalty)
    weights = np.zeros(x.shape[1])
    while (
        np.abs(
            gradient := x.T @ (sigmoid(x @ weights) - labels) + penalty @ weights
        ).max()
        > 1e-10
    ):
        weights -= inverse_bound @ gradient
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def log_loss(labels, probabilities) -> float:
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def binomial(trials: int, successes: int) -> np.ndarray:
    """Return the binomial PMF over 0 to ``trials`` with probability ``successes / trials``."""
    pmf = np.ones(1)
    for _ in range(trials):
        pmf = np.convolve(pmf, [1 - successes / trials, successes / trials])
    return pmf


def permutation_p_value(n_c: int, n_t: int, x_c: int, x_t: int) -> float:
    successes = x_c + x_t
    observed = abs(x_t * n_c - x_c * n_t)
    extreme_count = sum(
        math.comb(n_t, x) * math.comb(n_c, successes - x)
        for x in range(successes + 1)
        if abs(x * n_c - (successes - x) * n_t) >= observed
    )
    return extreme_count / math.comb(n_c + n_t, successes)


def paule_mandel(lifts: np.ndarray, variances: np.ndarray) -> tuple[float, float]:
    """Return the between-experiment variance, found by bisection, and the pooled lift."""

    def pooled_lift(tau_squared: float) -> float:
        return np.average(lifts, weights=1 / (variances + tau_squared))

    low, high = 0.0, 10.0
    for _ in range(150 if len(lifts) > 1 else 0):
        mid = (low + high) / 2
        is_overdispersed = (
            (lifts - pooled_lift(mid)) ** 2 / (variances + mid)
        ).sum() > len(lifts) - 1
        low, high = (mid, high) if is_overdispersed else (low, mid)
    return low, pooled_lift(low)
