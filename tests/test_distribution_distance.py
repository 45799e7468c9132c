"""Tests that the Kolmogorov-Smirnov distance is exact and sorts only values near the max CDF gap."""

from __future__ import annotations

import math
import sys
from bisect import bisect_right
from collections import defaultdict
from random import Random

import pytest

from liftgate.operators import balance
from liftgate.sources.schemas import FEATURES
from tests.rows import make_user_fact, user

LARGEST = sys.float_info.max
EXTREMES = [
    -LARGEST,
    LARGEST,
    5e-324,
    -5e-324,
    0.0,
    -0.0,
    math.inf,
    -math.inf,
    math.nan,
    None,
]


def spark_distances(spark, users: list[dict]) -> dict:
    rows = balance.feature_distribution_distance(make_user_fact(spark, users)).collect()
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: row[2:] for row in rows}


def brute_force_distances(users: list[dict]) -> dict:
    samples = defaultdict(lambda: ([], []))
    distances = {}
    for row in users:
        for feature in FEATURES:
            if row.get(feature) is not None and math.isfinite(row[feature]):
                samples[row["experiment_id"], feature][row["treatment"] == 1].append(
                    row[feature]
                )
    for group, arms in samples.items():
        control, treated = map(sorted, arms)
        if control and treated:
            cdf_diffs = (
                bisect_right(control, v) / len(control)
                - bisect_right(treated, v) / len(treated)
                for v in control + treated
            )
            distances[group] = (len(control), len(treated), max(map(abs, cdf_diffs)))
    return distances


@pytest.mark.parametrize("outlier", [50.0, 1e9])
def test_skips_sorting_most_values_when_arms_are_similar(spark, monkeypatch, outlier):
    rng, sorted_row_counts = Random(0), []
    users = [user(n, n % 2, f0=rng.gauss(50, 10)) for n in range(20_000)]
    users.append(user(None, 0, f0=outlier))

    def sort_spy(df, *args, original_sort=balance.sorted_spans):
        sorted_row_counts.append(df.count())
        return original_sort(df, *args)

    monkeypatch.setattr(balance, "sorted_spans", sort_spy)
    assert spark_distances(spark, users) == brute_force_distances(users)
    assert 0 < sum(sorted_row_counts) < len(users) / 2


@pytest.mark.parametrize("grids", [1, 100])
def test_distance_is_exact_for_edge_cases_with_or_without_grid(
    spark, monkeypatch, grids
):
    monkeypatch.setattr(balance, "MAX_GRIDS", grids)
    rng = Random(0)
    users = [
        user(
            rng.choice([None, 1, n]),
            arm := rng.choice([0, 1, 1, 2, None]),
            experiment_id=rng.choice(["e", "e", "", None]),
            f0=rng.gauss(0, 1),
            f1=rng.gauss(arm == 1, 1),
            f2=max(rng.gauss(0, 1), 0.0),
            f3=rng.paretovariate(0.2),
            f4=float(rng.randrange(3)),
            f5=0.1,
            f6=rng.choice(EXTREMES),
            f7=rng.choice([rng.choice(EXTREMES), rng.random()]),
            f8=1e15 + rng.randrange(40) / 8,
            f9=rng.random() + (arm == 1),
            f10=rng.random() if arm == 1 else None,
        )
        for n in range(2000)
    ]
    users += users[:300] + [user(1, 1, experiment_id="alone", f0=1.0)]
    assert spark_distances(spark, users) == brute_force_distances(users)


@pytest.mark.parametrize(("feature", "distance"), [("f0", 0.1), ("f1", 0)])
def test_single_trial_needs_no_grouping_keys(spark, feature, distance):
    fact_df = make_user_fact(
        spark, [user(n, n % 2, f0=float(n), f1=3.0) for n in range(20)]
    )
    result_df = balance.feature_distribution_distance(fact_df, [feature], keys=())
    assert result_df.collect() == [(feature, 10, 10, pytest.approx(distance))]


def test_empty_input_returns_no_distances(spark):
    assert spark_distances(spark, []) == {}
