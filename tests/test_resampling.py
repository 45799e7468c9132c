"""Validate bootstrap, permutation and posterior estimates by enumeration and simulation."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftgate.functions.resampling import permutation_p_value, posterior_chances
from liftgate.queries import effects, reported, reported_sql
from tests import brute_force
from tests.compare import run_sql
from tests.rows import collect_by_key

arms = st.integers(1, 400).flatmap(
    lambda size: st.tuples(st.just(size), st.integers(0, size))
)


def test_bootstrap_interval_approximates_exact_quantiles(spark, data_dir):
    experiments = brute_force.two_arm_experiments(brute_force.load_users(data_dir))
    actual = collect_by_key(
        effects.bootstrap_lift_interval(spark, data_dir), "experiment_id"
    )
    assert actual == collect_by_key(
        effects.bootstrap_lift_interval(spark, data_dir), "experiment_id"
    )
    assert actual.keys() == experiments.keys()
    for experiment_id, users in experiments.items():
        n_c, n_t, x_c, x_t = brute_force.arm_counts(users)
        lifts = np.subtract.outer(
            np.arange(n_t + 1) / n_t, np.arange(n_c + 1) / n_c
        ).ravel()
        probabilities = np.outer(
            brute_force.binomial(n_t, x_t), brute_force.binomial(n_c, x_c)
        ).ravel()
        quantile_levels = [0.015, 0.035, 0.965, 0.985]
        bounds = np.quantile(
            lifts, quantile_levels, weights=probabilities, method="inverted_cdf"
        )
        row = actual[experiment_id]
        lift = x_t / n_t - x_c / n_c
        assert row.conversion_lift == lift
        assert row.boot_se == pytest.approx(
            math.sqrt(probabilities @ (lifts - lift) ** 2), rel=0.05
        )
        assert (
            bounds[0] <= row.ci_lower <= bounds[1]
            and bounds[2] <= row.ci_upper <= bounds[3]
        )


def test_permutation_test_is_exact(spark, data_dir):
    experiments = brute_force.two_arm_experiments(brute_force.load_users(data_dir))
    actual = {
        row[0]: row.p_value
        for row in effects.permutation_test(spark, data_dir).collect()
    }
    expected = {
        experiment_id: brute_force.permutation_p_value(*brute_force.arm_counts(users))
        for experiment_id, users in experiments.items()
    }
    assert actual == pytest.approx(expected, abs=1e-10)


@given(arms, arms)
@settings(deadline=None, database=None, derandomize=True)
def test_permutation_p_value_is_exact_for_arbitrary_counts(control, treated):
    expected = brute_force.permutation_p_value(
        control[0], treated[0], control[1], treated[1]
    )
    assert permutation_p_value(*control, *treated) == pytest.approx(expected, abs=1e-10)


def test_permutation_p_value_matches_normal_approximation_for_large_samples():
    arm_size = 5 * 10**10
    conversions = 10**9
    delta = 80_000
    z = delta / math.sqrt(2 * conversions * (1 - conversions / arm_size))
    actual = permutation_p_value(arm_size, conversions, arm_size, conversions + delta)
    assert actual == pytest.approx(math.erfc(z / math.sqrt(2)), abs=1e-4)


def simulate_win_probabilities(n_c, x_c, n_t, x_t, margin):
    rng, num_draws = np.random.default_rng(0), 100_000
    lifts = rng.beta(1 + x_t, 1 + n_t - x_t, num_draws) - rng.beta(
        1 + x_c, 1 + n_c - x_c, num_draws
    )
    return pytest.approx([(lifts > 0).mean(), (lifts >= margin).mean()], abs=0.008)


def test_posterior_win_probability(spark, data_dir):
    reports = run_sql(reported_sql.VALIDATE_COUNTS, data_dir).to_pandas()
    actual = collect_by_key(
        reported.posterior_win_probability(spark, data_dir), "experiment_id"
    )
    assert len(actual) == len(reports)
    for report in reports.itertuples():
        n_c, n_t = report.n_control, report.n_treatment
        x_c = report.conv_control
        x_t = report.conv_treatment
        _, lift, p_better, p_practical = actual[report.experiment_id]
        margin = report.practical_threshold_abs
        assert lift == (x_t + 1) / (n_t + 2) - (x_c + 1) / (n_c + 2)
        assert [p_better, p_practical] == simulate_win_probabilities(
            n_c, x_c, n_t, x_t, margin
        )
        assert 0 <= p_practical <= (p_better if margin >= 0 else 1) <= 1


@pytest.mark.parametrize("margin", [0.001, 0.3])
def test_posterior_probabilities_for_imbalanced_arms(margin):
    extreme_counts = [
        (1, 0),
        (1, 1),
        (2, 1),
        (30, 0),
        (900, 0),
        (10**9, 0),
        (10**9, 10**9),
        (10**9, 10**7),
    ]
    cases = [(*a, *b, margin) for a, b in itertools.product(extreme_counts, repeat=2)]
    for case, probabilities in zip(cases, posterior_chances(*zip(*cases)).tolist()):
        assert probabilities == simulate_win_probabilities(*case)
