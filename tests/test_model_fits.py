"""Compare fitted estimates with in-memory reference fits for each experiment."""

from __future__ import annotations

import numpy as np
import pytest

from liftgate.functions.solvers import NotConvergedError, logistic_fit, raking_weights
from liftgate.functions.sql import with_columns
from liftgate.operators.clusters import feature_cluster_segments
from liftgate.queries import effects, gates, reported, reported_sql, subgroups
from liftgate.queries.inputs import load_fact
from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.rows import collect_by_key


@pytest.fixture(params=["sample", "odd", "odd, by passes over all rows"])
def fit_dir(request, sample_dir, odd_dir, monkeypatch) -> str:
    if "passes" in request.param:
        monkeypatch.setattr("liftgate.distributed.regression.PILOT_ROWS", 40)
        request.getfixturevalue("no_broadcasts")
    return sample_dir if request.param == "sample" else odd_dir


def test_assignment_predictability(spark, fit_dir):
    experiments = brute_force.two_arm_experiments(brute_force.load_users(fit_dir))
    actual = collect_by_key(
        gates.assignment_predictability(spark, fit_dir), "experiment_id"
    )
    assert actual.keys() == experiments.keys()
    for experiment_id, users in experiments.items():
        x = brute_force.design_matrix(users)
        labels = users.t.to_numpy()
        row = actual[experiment_id]
        coefficients = brute_force.fit_logistic(x, labels)
        loss = brute_force.log_loss(labels, brute_force.sigmoid(x @ coefficients))
        baseline_loss = brute_force.log_loss(labels, labels.mean())
        assert row.slopes == pytest.approx(coefficients[1:], abs=1e-6)
        assert row[1:4] == pytest.approx((len(users), loss, baseline_loss), abs=1e-8)
        assert row.deviance_drop == pytest.approx(
            2 * len(users) * (baseline_loss - loss), abs=1e-5
        )
        assert x[:, 1:].any() or row.log_loss == row.base_log_loss


def test_exposure_adjusted_effect(spark, fit_dir):
    experiments = {
        experiment_id: users
        for experiment_id, users in brute_force.two_arm_experiments(
            brute_force.load_users(fit_dir)
        ).items()
        if (users.exposure[users.t] == 1).nunique() == 2
    }
    actual = collect_by_key(
        effects.exposure_adjusted_effect(spark, fit_dir), "experiment_id"
    )
    assert actual.keys() == experiments.keys()
    for experiment_id, users in experiments.items():
        x = brute_force.design_matrix(users)
        exposed = (users.exposure == 1).to_numpy()
        weights = brute_force.sigmoid(
            x[~users.t] @ brute_force.fit_logistic(x[users.t], exposed[users.t])
        )
        exposed_rate = users.y[users.t & exposed].mean()
        control_outcomes = users.y[~users.t]
        weighted_rate = np.average(control_outcomes, weights=weights)
        expected = (
            exposed_rate,
            control_outcomes.mean(),
            weighted_rate,
            exposed_rate - weighted_rate,
        )
        assert actual[experiment_id][1:] == pytest.approx(expected, abs=1e-8)


def test_logistic_fit_converges_with_separation_and_outliers():
    x = np.random.default_rng(1).standard_cauchy((300, 3))
    labels = (x[:, 0] > 4).astype(float)
    state = logistic_fit(np.column_stack([labels, x]), labels.mean())
    coefficients = np.array(state["coefficients"])
    residual = (
        np.exp(-np.logaddexp(0, -coefficients[0] - x @ coefficients[1:])) - labels
    )
    assert state["settled"]
    assert [residual.sum(), *(residual @ x + coefficients[1:])] == pytest.approx(
        [0] * 4, abs=1e-5
    )


def test_regression_adjusted_lift(spark, data_dir):
    experiments = brute_force.two_arm_experiments(brute_force.load_users(data_dir))
    actual = collect_by_key(
        effects.regression_adjusted_lift(spark, data_dir), "experiment_id"
    )
    assert actual.keys() == experiments.keys()
    for experiment_id, users in experiments.items():
        x = brute_force.design_matrix(users)
        rates = []
        variance = 0.0
        for arm in (~users.t, users.t):
            augmented_x = np.vstack([x[arm], np.eye(13)[1:]])
            coefficients = np.linalg.lstsq(
                augmented_x, np.append(users.y[arm], np.zeros(12))
            )[0]
            rates.append((x @ coefficients).mean())
            variance += (
                (users.y[arm] - x[arm] @ coefficients) ** 2
            ).sum() / arm.sum() ** 2
        expected = (*rates, rates[1] - rates[0], variance**0.5)
        assert actual[experiment_id][1:] == pytest.approx(expected, abs=5e-8)


def test_rebalanced_lift(spark, data_dir):
    expected = {}
    for experiment_id, users in brute_force.two_arm_experiments(
        brute_force.load_users(data_dir)
    ).items():
        above_mean = users[["f0", "f1", "f2"]] > users[["f0", "f1", "f2"]].mean()
        control, treated = above_mean[~users.t], above_mean[users.t]
        if min(len(control.drop_duplicates()), len(treated.drop_duplicates())) < 8:
            continue
        margins = [
            ((control[feature] == level).to_numpy(), (treated[feature] == level).sum())
            for feature in above_mean
            for level in (False, True)
        ]
        weights = np.ones(len(control))
        for mask, target in margins * 300:
            weights[mask] *= target / weights[mask].sum()
        treated_rate = users.y[users.t].mean()
        weighted_rate = np.average(users.y[~users.t], weights=weights)
        effective_size = weights.sum() ** 2 / (weights**2).sum()
        metrics = (
            treated_rate,
            users.y[~users.t].mean(),
            weighted_rate,
            treated_rate - weighted_rate,
            effective_size,
        )
        expected[experiment_id] = pytest.approx(metrics, rel=1e-9, abs=1e-10)
    assert expected
    assert {
        row[0]: row[1:] for row in effects.rebalanced_lift(spark, data_dir).collect()
    } == expected


def test_raking_matches_target_margins_for_extreme_counts():
    rng = np.random.default_rng(2)
    tables = [(10 ** rng.uniform(0, 11, (2, 8))).astype(int) for _ in range(200)]
    tables.append(
        np.array(
            [[10**11, 1, 1, 1, 1, 1, 1, 10**11], [10**11, 90, 1, 5, 1, 1, 1, 10**10]]
        )
    )
    high_indicators = np.arange(8) >> np.arange(3)[:, None] & 1
    for control, treated in tables:
        fitted = control * raking_weights(control.tolist(), treated.tolist())
        for indicators in (high_indicators, 1 - high_indicators):
            assert indicators @ fitted == pytest.approx(indicators @ treated, rel=1e-8)


def test_raking_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr("liftgate.functions.solvers.MAX_LOCAL_STEPS", 2)
    with pytest.raises(NotConvergedError):
        raking_weights([1000, 1], [1, 1000])


def test_shrunken_lifts(spark, data_dir):
    results = run_sql(
        f"""SELECT experiment_id, advertiser, conversion_lift, standard_error ** 2 AS noise
            FROM ({reported_sql.EXPERIMENT_RESULTS}) JOIN reported_counts USING (experiment_id)
            WHERE standard_error > 0""",
        data_dir,
    ).to_pandas()
    actual = collect_by_key(reported.shrunken_lifts(spark, data_dir), "experiment_id")
    assert len(actual) == len(results)
    for advertiser, group in results.groupby("advertiser"):
        lifts = group.conversion_lift.to_numpy()
        sampling_vars = group.noise.to_numpy()
        between_var, pooled = brute_force.paule_mandel(lifts, sampling_vars)
        for experiment_id, lift, sampling_var in zip(
            group.experiment_id, lifts, sampling_vars
        ):
            row = actual[experiment_id]
            shrunken = pooled + (lift - pooled) * between_var / (
                between_var + sampling_var
            )
            assert (row.advertiser, row.conversion_lift) == (advertiser, lift)
            assert row.between_variance == pytest.approx(
                between_var, rel=1e-8, abs=1e-20
            )
            assert row[-2:] == pytest.approx((pooled, shrunken), abs=1e-9)


def test_clusters_converge_and_have_exact_counts(spark, data_dir):
    users = brute_force.load_users(data_dir)
    clusters_df = subgroups.feature_cluster_segments(spark, data_dir)
    actual = collect_by_key(clusters_df, "experiment_id", "cluster_id")
    centroids = sorted({(row.cluster_id, *row.centre) for row in actual.values()})
    assert [centroid[0] for centroid in centroids] == [1, 2, 3, 4, 5, 6]
    points, centroids = brute_force.z_scores(users), np.array(centroids)[:, 1:]
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    nearest = squared_distances.argmin(axis=1)
    assert squared_distances.min(axis=1).sum() <= 0.8 * (points**2).sum()
    for index, centroid in enumerate(centroids):
        assert np.linalg.norm(points[nearest == index].mean(axis=0) - centroid) <= 0.1
    groups = users.assign(cluster_id=nearest + 1).groupby(
        ["experiment_id", "cluster_id"]
    )
    assert {key: row[3:7] for key, row in actual.items()} == {
        key: brute_force.arm_counts(group) for key, group in groups
    }


def test_clustering_ignores_row_order_and_isolates_rare_outliers(spark, sample_dir):
    base_df = load_fact(spark, sample_dir)
    rare_df = spark.createDataFrame(base_df.take(3), base_df.schema)
    fact_df = base_df.union(
        with_columns(rare_df, experiment_id="'rare'", f1="1e7D", f2="1e7D")
    )
    original_df, reordered_df = (
        feature_cluster_segments(df)
        .selectExpr("*", "posexplode(centre)")
        .drop("centre")
        for df in (fact_df, fact_df.repartition(7, "f3").sortWithinPartitions("f4"))
    )
    assert_same_rows(reordered_df, original_df)
    rare_cluster_id = original_df.where("experiment_id = 'rare'").first().cluster_id
    assert original_df.where(
        f"cluster_id = {rare_cluster_id} AND experiment_id != 'rare'"
    ).isEmpty()
