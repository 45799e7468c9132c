"""Test the uplift models on simulated experiments with known treatment effects."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from liftgate import Policy
from liftgate.functions.sql import with_columns
from liftgate.operators.population import variant_label
from liftgate.operators.rule_policies import targeted_rollout_policy
from liftgate.operators.rule_trees import HELD_OUT, Growth
from liftgate.operators.targeting import apply_rollout_policy, scored_rollout_policy
from liftgate.operators.uplift import uplift_scores
from liftgate.operators.uplift_tree import uplift_tree_segments
from liftgate.queries import subgroups
from liftgate.queries.inputs import load_fact
from liftgate.sources.schemas import FEATURES
from tests import brute_force
from tests.compare import assert_same_rows
from tests.rows import collect_by_key, make_user_fact, make_df

# True (conversion, visit) effects per experiment, first for f3 <= 0 and then for f3 > 0.
EFFECTS = {
    "divided": ((-0.15, 0.05), (0.2, 0.05)),
    "costly": ((0.03, -0.4), (0.25, 0.15)),
    "good": ((0.1, 0.05), (0.1, 0.05)),
    "bad": ((-0.1, 0.05), (-0.1, 0.05)),
}


@pytest.fixture(scope="module")
def simulated(spark):
    rng = np.random.default_rng(3)
    n_users = 18_000
    users = []
    for experiment_id, (low_f3, high_f3) in EFFECTS.items():
        pdf = pd.DataFrame(rng.normal(size=(n_users, 12)), columns=FEATURES)
        treatment = rng.permutation(n_users) % 2
        effects = (
            np.where((pdf.f3 > 0).to_numpy()[:, None], high_f3, low_f3)
            * treatment[:, None]
        )
        outcomes = (rng.random((n_users, 2)) < effects + [0.25, 0.5]).astype(int)
        pdf = pdf.assign(
            experiment_id=experiment_id, user_id=range(n_users), treatment=treatment
        )
        users += pdf.assign(conversion=outcomes[:, 0], visit=outcomes[:, 1]).to_dict(
            "records"
        )
    fact_df = make_user_fact(spark, users).repartition(4).cache()
    yield fact_df
    fact_df.unpersist()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_scores_beat_baseline_log_loss_and_rank_users_by_lift(spark, data_root, scale):
    scores_pdf = subgroups.uplift_scores(spark, str(data_root / scale)).toPandas()
    scores_pdf = scores_pdf.sort_values("uplift").assign(
        t=scores_pdf.variant == "Treatment"
    )
    p_assigned_arm = scores_pdf.p_treatment.where(scores_pdf.t, scores_pdf.p_control)
    baseline_loss = brute_force.log_loss(
        scores_pdf.converted, scores_pdf.converted.mean()
    )
    assert (
        brute_force.log_loss(scores_pdf.converted, p_assigned_arm)
        < 0.96 * baseline_loss
    )
    tertiles = scores_pdf.head(len(scores_pdf) // 3), scores_pdf.tail(
        len(scores_pdf) // 3
    )
    bottom_lift, top_lift = (
        pdf.groupby("t").converted.mean().diff().iloc[1] for pdf in tertiles
    )
    assert top_lift > bottom_lift + 0.03


def test_every_edge_case_row_gets_deterministic_score(spark, odd_dir):
    scores_df = subgroups.uplift_scores(spark, odd_dir)
    id_cols = ["experiment_id", "user_id", "variant"]
    expected_df = load_fact(spark, odd_dir).selectExpr(
        *id_cols, "conversion_flag <=> 1 AS converted"
    )
    has_valid_probs = (
        "least(p_control, p_treatment) > 0 AND greatest(p_control, p_treatment) < 1"
    )
    assert_same_rows(
        scores_df.where(has_valid_probs).select(*id_cols, "converted"), expected_df
    )
    assert_same_rows(scores_df, subgroups.uplift_scores(spark, odd_dir))


def test_scores_have_no_leakage_from_own_outcome_or_post_treatment_flags(
    spark, odd_dir
):
    fact_df = load_fact(spark, odd_dir)
    perturbed_df = fact_df.withColumns(
        {
            "conversion_flag": fact_df.conversion_flag
            + fact_df.user_id.eqNullSafe(7).cast("long"),
            "visit_flag": fact_df.conversion_flag,
            "exposure_flag": fact_df.conversion_flag,
        }
    )
    before_df, after_df = (
        uplift_scores(df).where("user_id = 7").drop("converted")
        for df in (fact_df, perturbed_df)
    )
    assert_same_rows(after_df, before_df)


def test_tree_confirms_only_true_heterogeneous_effects(simulated):
    leaves_pdf = (
        uplift_tree_segments(simulated, growth=Growth(depth=1))
        .orderBy("leaf_id")
        .toPandas()
    )
    left, right = leaves_pdf[leaves_pdf.experiment_id == "divided"].itertuples()
    feature, _, threshold = left.rule.split()
    assert (feature, float(threshold)) == ("f3", pytest.approx(0, abs=0.1))
    assert (left.conversion_lift, right.conversion_lift) == pytest.approx(
        (-0.15, 0.2), abs=0.04
    )
    assert set(leaves_pdf.experiment_id[leaves_pdf.confirmed]) == {"divided", "costly"}


def test_rules_do_not_depend_on_holdout_outcomes(spark, simulated):
    perturbed_flags = {
        c: f"IF({HELD_OUT}, 1 - 2 * {c}, {c})"
        for c in ("conversion_flag", "visit_flag")
    }
    fact_dfs = (simulated, with_columns(simulated, **perturbed_flags))
    registry_df = make_df(spark, "experiments", [])
    trees = (uplift_tree_segments(df, growth=Growth(2, min_z=1)) for df in fact_dfs)
    assert_same_rows(
        *(leaves_df.select("experiment_id", "rule") for leaves_df in trees)
    )
    before, after = (
        collect_by_key(targeted_rollout_policy(df, registry_df), "experiment_id")
        for df in fact_dfs
    )
    assert all(
        before[experiment_id].rules == after[experiment_id].rules
        for experiment_id in EFFECTS
    )
    assert (before["good"].rules, before["bad"].rules) == (["ALL"], [])
    for experiment_id in "divided", "costly":
        ((feature, operator, threshold),) = map(str.split, before[experiment_id].rules)
        assert (feature, operator, float(threshold)) == (
            "f3",
            ">",
            pytest.approx(0, abs=0.5),
        )
        assert before[experiment_id].guardrail_pass
    assert before["divided"].gain_over_all == pytest.approx(0.075, abs=0.02)


def test_policy_targets_positive_uplift_and_passes_guardrail(spark, simulated):
    policies_df = scored_rollout_policy(simulated, make_df(spark, "experiments", []))
    actual = collect_by_key(policies_df, "experiment_id")
    expected = {
        "divided": "targeted",
        "costly": "targeted",
        "good": "everyone",
        "bad": "nobody",
    }
    assert {
        experiment_id: row.rollout for experiment_id, row in actual.items()
    } == expected
    assert all(row.guardrail_pass for row in actual.values())
    assert (
        actual["divided"].gain_ci_lower > 0 and actual["good"].gain_over_everyone == 0
    )

    users_pdf = (
        apply_rollout_policy(simulated, policies_df)
        .select("experiment_id", "f3", "treat")
        .toPandas()
    )
    for experiment_id, group in users_pdf.groupby("experiment_id"):
        (low_f3_lift, _), (high_f3_lift, _) = EFFECTS[experiment_id]
        true_gain = -(
            np.where(group.f3 > 0, high_f3_lift, low_f3_lift) * ~group.treat
        ).mean()
        assert actual[experiment_id].treated_share == pytest.approx(
            group.treat.mean(), abs=0.02
        )
        assert actual[experiment_id].gain_over_everyone == pytest.approx(
            true_gain, abs=0.03
        )


def test_policy_uses_guardrail_floor_from_registry(spark, simulated):
    registry_df = make_df(
        spark,
        "experiments",
        [{"experiment_id": "costly", "guardrail_visit_floor_abs": -0.5}],
    )
    fact_df = simulated.where("experiment_id = 'costly'")
    (row,) = scored_rollout_policy(fact_df, registry_df).collect()
    assert (row.rollout, row.min_visit_lift_floor) == ("everyone", -0.5)


@pytest.mark.parametrize(
    "settings",
    [{"expected_share": 0.6}, {"balance_std_diff_pass": 0, "balance_std_diff_fail": 0}],
)
def test_failed_validity_check_blocks_rollout(spark, simulated, settings):
    fact_df = simulated.where("experiment_id = 'good'")
    registry_df = make_df(spark, "experiments", [{"experiment_id": "good", **settings}])
    policies_df = scored_rollout_policy(fact_df, registry_df)
    assert policies_df.select("proposal", "rollout").collect() == [
        ("everyone", "investigate")
    ]
    assert apply_rollout_policy(fact_df, policies_df).where("treat").isEmpty()


def test_false_positive_rate_is_low_with_randomly_reassigned_variants(spark, data_root):
    fact_df = load_fact(spark, str(data_root / "sf0.1"))
    randomized_df = with_columns(
        fact_df, variant=variant_label("xxhash64('coin', user_id, f1, f2) > 0")
    )
    lenient_policy = Policy(srm_abs_share_tolerance=1, balance_std_diff_fail=100)
    policies_pdf = scored_rollout_policy(
        randomized_df, make_df(spark, "experiments", []), lenient_policy
    ).toPandas()
    assert policies_pdf.rollout.isin(["everyone", "targeted"]).mean() < 0.05
    split_experiments_df = (
        uplift_tree_segments(randomized_df)
        .where("leaf_id > 1")
        .select("experiment_id")
        .distinct()
    )
    assert split_experiments_df.count() < 0.05 * len(policies_pdf)
    rule_policies_df = targeted_rollout_policy(
        randomized_df, make_df(spark, "experiments", []), lenient_policy
    )
    assert rule_policies_df.where("size(rules) > 0").count() < 0.05 * len(policies_pdf)


def test_every_experiment_gets_a_policy(spark, data_dir):
    users_pdf = brute_force.load_users(data_dir)
    policies = subgroups.scored_rollout_policy(spark, data_dir).collect()
    assert sorted(row.experiment_id for row in policies) == sorted(
        users_pdf.experiment_id.unique()
    )
    two_arm_experiments = brute_force.two_arm_experiments(users_pdf)
    assert all(
        row.rollout == "undecided"
        for row in policies
        if row.experiment_id not in two_arm_experiments
    )


def test_rollout_audience_matches_experiment_policy(spark, odd_dir):
    policies = collect_by_key(
        subgroups.scored_rollout_policy(spark, odd_dir), "experiment_id"
    )
    audience = (
        subgroups.rollout_audience(spark, odd_dir)
        .toPandas()
        .groupby("experiment_id")
        .treat
    )
    for experiment_id, group in brute_force.load_users(odd_dir).groupby(
        "experiment_id"
    ):
        policy = policies[experiment_id]
        scores = (
            policy.intercept
            + (group[list(FEATURES)] - policy.centres).fillna(0) @ policy.weights
        )
        n_treated = {"everyone": len(group), "targeted": (scores > 0).sum()}.get(
            policy.rollout, 0
        )
        assert (audience.size()[experiment_id], audience.sum()[experiment_id]) == (
            len(group),
            n_treated,
        )
