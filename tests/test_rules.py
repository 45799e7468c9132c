"""Apply learned rules as filters to verify their metrics and compare them with simple baselines."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from liftgate.functions.sql import with_columns
from liftgate.operators.counts import CONVERSION_COUNTS
from liftgate.operators.population import variant_label
from liftgate.operators.rule_trees import Growth
from liftgate.operators.uplift_tree import uplift_tree_segments
from liftgate.queries import rollouts_sql, subgroups
from liftgate.queries.inputs import load_all_trials
from liftgate.sources.schemas import FEATURES
from tests import brute_force
from tests.compare import run_sql
from tests.rows import collect_by_key


def experiments(data_dir: str) -> dict[str, tuple[pd.DataFrame, pd.DataFrame]]:
    """Return the training and holdout sets for each experiment."""
    tables = (
        brute_force.load_users(data_dir, t)
        for t in ("experiment_users", "targeting_users")
    )
    users = pd.concat(tables, ignore_index=True)
    # The largest user ID is odd, but casting it to float rounds it to an even value.
    users = users.assign(
        v=users.visit == 1, odd=(users.user_id % 2 == 1) | (users.user_id > 2**62)
    )
    groups = users.groupby("experiment_id")
    return {
        experiment_id: (group[~group.odd], group[group.odd])
        for experiment_id, group in groups
    }


def rule_mask(users: pd.DataFrame, *rules: str) -> np.ndarray:
    def evaluate_condition(feature: str, operator: str, threshold: str):
        return (users[feature] > float(threshold)) == (operator == ">")

    mask = np.zeros(len(users), bool)
    for rule in rules:
        mask |= rule == "ALL" or np.all(
            [evaluate_condition(*c.split()) for c in rule.split(" AND ")], axis=0
        )
    return mask


def weighted_lift(
    users: pd.DataFrame, mask: np.ndarray, outcome: str = "y"
) -> np.ndarray:
    """Return a segment's lift and its standard error, both scaled by its share of users."""
    arms = [
        users[outcome].to_numpy()[mask & (users.t.to_numpy() == t)]
        for t in (False, True)
    ]
    if min(map(len, arms)) == 0:
        return np.zeros(2)
    variance = sum(arm.mean() * (1 - arm.mean()) / len(arm) for arm in arms)
    return mask.mean() * np.array([arms[1].mean() - arms[0].mean(), variance**0.5])


def meets_min_arm_size(training: pd.DataFrame, rule: str) -> bool:
    return min(brute_force.arm_counts(training[rule_mask(training, rule)])[:2]) >= 100


def median_splits(training: pd.DataFrame) -> list[tuple[str, str]]:
    medians = (
        training[list(FEATURES)].median().dropna().items()
        if len(training) >= 200
        else ()
    )
    return [
        (f"{feature} <= {median}", f"{feature} > {median}")
        for feature, median in medians
    ]


def test_tree_rules_reproduce_reported_counts(spark, odd_dir):
    tree_params = Growth(min_arm_rows=10, min_z=0.5)
    # Only odd user IDs are treated in the edge-case tables, so derive the arm from the visit flag.
    fact_df = with_columns(
        load_all_trials(spark, odd_dir), variant=variant_label("visit_flag = 1")
    )
    leaves = uplift_tree_segments(fact_df, growth=tree_params).collect()
    for experiment_id, (training, holdout) in experiments(odd_dir).items():
        holdout = holdout.assign(t=holdout.v)
        experiment_leaves = [
            leaf for leaf in leaves if leaf.experiment_id == experiment_id
        ]
        for leaf in experiment_leaves:
            counts = brute_force.arm_counts(holdout[rule_mask(holdout, leaf.rule)])
            assert counts == tuple(leaf[column] for column in CONVERSION_COUNTS)
            assert leaf.train_users == rule_mask(training, leaf.rule).sum()
        users = pd.concat([training, holdout])
        assert np.all(
            sum(rule_mask(users, leaf.rule) for leaf in experiment_leaves) == 1
        )
    assert max(leaf.rule.count(" AND ") for leaf in leaves) == 3


def test_trees_capture_most_lift_variance_of_significant_median_splits(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    significant_splits = 0
    leaves = subgroups.uplift_tree_segments(spark, data_dir).toPandas()
    leaf_rules = leaves.groupby("experiment_id").rule

    def compute_lifts(users, rules):
        masks = [
            mask
            for rule in rules
            if weighted_lift(users, mask := rule_mask(users, rule))[1] > 0
        ]
        shares = np.array([mask.mean() for mask in masks])
        effects = np.array([weighted_lift(users, mask) for mask in masks]).reshape(
            -1, 2
        )
        return *(effects.T / shares), shares

    def compute_lift_variance(users, rules):
        lifts, _, shares = compute_lifts(users, rules)
        return np.cov(lifts, aweights=shares, ddof=0)

    for experiment_id, (training, holdout) in experiments(data_dir).items():
        for split in median_splits(training):
            if all(meets_min_arm_size(training, rule) for rule in split):
                lifts, std_errors, _ = compute_lifts(training, split)
                if len(lifts) == 2 and np.ptp(lifts) >= 6 * np.hypot(*std_errors):
                    assert compute_lift_variance(
                        holdout, leaf_rules.get_group(experiment_id)
                    ) >= 0.5 * compute_lift_variance(holdout, split)
                    significant_splits += 1
    assert significant_splits > 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", None])
def test_policies_reproduce_metrics_and_are_competitive_with_baselines(
    spark, data_root, odd_dir, scale
):
    data_dir = str(data_root / scale) if scale else odd_dir
    baseline_count = 0
    policies = collect_by_key(
        subgroups.targeted_rollout_policy(spark, data_dir), "experiment_id"
    )
    readouts = (
        run_sql(rollouts_sql.POLICY_READOUT, data_dir)
        .to_pandas()
        .set_index("experiment_id")
    )
    for experiment_id, (training, holdout) in experiments(data_dir).items():
        policy = policies.pop(experiment_id)
        targeted = rule_mask(holdout, *policy.rules)
        forgone_lift, std_error = weighted_lift(holdout, ~targeted)
        targeted_share = targeted.sum() / max(len(targeted), 1)
        effects = (weighted_lift(holdout, targeted, outcome)[0] for outcome in "yv")
        assert policy[4:9] == pytest.approx(
            (targeted_share, *effects, -forgone_lift, std_error)
        )
        if policy.rules:
            assert policy.valid
            assert (
                weighted_lift(training, rule_mask(training, *policy.rules), "v")[0]
                >= policy.visit_floor
            )
        if experiment_id not in readouts.index:
            continue
        readout = readouts.loc[experiment_id]
        assert policy.valid == (
            "fail" not in (readout.srm_status, readout.balance_status)
        )
        for rule in ["ALL", *sum(median_splits(training), ())] if policy.valid else ():
            lower_bounds = (
                weighted_lift(training, rule_mask(training, rule), outcome) @ [1, -6]
                for outcome in "yv"
            )
            thresholds = readout.min_practical_lift, readout.min_visit_lift_floor
            if all(
                map(np.greater_equal, lower_bounds, thresholds)
            ) and meets_min_arm_size(training, rule):
                assert (
                    policy.conversion_lift
                    >= 0.7 * weighted_lift(holdout, rule_mask(holdout, rule))[0]
                )
                baseline_count += 1
    assert not policies and (baseline_count > 0 or scale != "sf0.1")
