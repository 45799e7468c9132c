"""Tail probabilities as SQL expressions, so that hypothesis tests run in the JVM at any scale."""

from __future__ import annotations

import math

from liftgate.functions.sql import double

_QUADRATURE_STEP = 0.5
_QUADRATURE_NODES = 12


def normal_two_sided_tail(z: str) -> str:
    """Return ``P(|Z| >= |z|)`` for a standard normal ``Z``, to about 14 significant digits.

    Computes ``erfc(|z| / sqrt 2)`` using the trapezoidal rule with a pole correction (Chiarella and
    Reichel, 1968), or a Taylor series near zero, where those two terms cancel. The expression is
    plain arithmetic, so it supports Spark codegen, and unlike ``1 - cdf`` it does not round to zero
    for large ``z``.
    """
    x = f"(abs({z}) * {double(0.5**0.5)})"
    z_squared = f"({z} * {z})"
    nodes = [(n * _QUADRATURE_STEP) ** 2 for n in range(1, _QUADRATURE_NODES + 1)]
    terms = " + ".join(
        f"{double(4 * math.exp(-t))} / ({double(2 * t)} + {z_squared})" for t in nodes
    )
    scale = double(_QUADRATURE_STEP / math.pi)
    trapezoid = (
        f"{scale} * {x} * (2 / {z_squared} + {terms}) * exp(-0.5D * {z_squared})"
    )
    pole_cutoff = double(math.pi / _QUADRATURE_STEP)
    pole_correction = f"IF({x} < {pole_cutoff}, 2 / expm1(2 * {pole_cutoff} * {x}), 0D)"
    taylor_series = (
        f"1 - 2 / sqrt(pi()) * {x} * (1 - {z_squared} * (1 / 6 - {z_squared} * 0.025D))"
    )
    return f"IF({z_squared} < 2e-4, {taylor_series}, {trapezoid} - {pole_correction})"


def chi_square_tail(statistic: str, degrees_of_freedom: str) -> str:
    """Return ``P(X >= statistic)`` for a chi-square ``X``, using Spark's bundled Commons Math."""
    gamma_method = "'org.apache.commons.math3.special.Gamma', 'regularizedGammaQ'"
    return f"double(java_method({gamma_method}, {degrees_of_freedom} / 2D, {statistic} / 2D))"


def logistic(log_odds: str) -> str:
    """Convert log odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def rate_variance(rate: str, sample_size: str) -> str:
    """Return the variance of a rate observed on ``sample_size`` rows, or null if there are none."""
    return f"try_divide({rate} * (1 - {rate}), {sample_size})"


def lift_variance(control_rate: str, treatment_rate: str) -> str:
    """Return the unpooled variance of a rate difference, using ``n_control`` and ``n_treatment``."""
    treatment_variance = rate_variance(treatment_rate, "n_treatment")
    return f"({treatment_variance} + {rate_variance(control_rate, 'n_control')})"
