"""End-to-end readouts from the user fact table: gates, inference and decision in one lazy plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftgate.functions.sql import (
    normalize_label,
    with_columns,
    or_default,
    aggregate_by,
    text,
)
from liftgate.operators.balance import experiment_statistics
from liftgate.operators.decisions import (
    DECISIONS,
    THRESHOLD_COLUMNS,
    assess_experiments,
    decision_counts,
    decision_for_rule,
    experiment_results,
    rollout_decision,
    segment_results,
)
from liftgate.operators.inference import check_counts
from liftgate.operators.population import apply_exclusions
from liftgate.operators.segments import segment_counts
from liftgate.operators.settings import with_policy, with_registered_policy
from liftgate.operators.validity import grade_gates, results_input
from liftgate.policy import DEFAULT_POLICY, Policy
from liftgate.sources.schemas import EXPERIMENT_KEYS, FEATURES

_DECISION_IF_VALID = "IF(problem IS NULL, decision, NULL)"


def experiment_readout(
    fact: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Return the rollout decision for each analysable experiment, scanning the fact table once."""
    inputs = results_input(experiment_statistics(fact, features, keys), policy, keys)
    return experiment_results(check_counts(inputs, policy), keys)


def segment_readout(
    fact: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    feature: str = "f0",
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Return an exploratory readout for each analysable tertile of ``feature``."""
    return segment_results(
        check_counts(segment_counts(fact, feature, keys=keys), policy), keys
    )


def registered_decisions(
    fact: DataFrame,
    registry: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Evaluate gates and decisions for analysable experiments using their registered settings."""
    default_results = _evaluate_experiments(fact, policy, features=features).filter(
        "problem IS NULL"
    )
    configured = with_registered_policy(
        with_columns(default_results, default_decision="decision"), registry, policy
    )
    return rollout_decision(grade_gates(configured))


def policy_readout(
    fact: DataFrame, registry: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each experiment's decision under both its registered settings and ``policy``."""
    return registered_decisions(fact, registry, policy).selectExpr(
        "experiment_id",
        "expected_share",
        *THRESHOLD_COLUMNS,
        "srm_status",
        "balance_status",
        "conversion_lift",
        "ci_lower",
        "visit_lift",
        "decision",
        "default_decision",
    )


def readout_after_exclusions(
    fact: DataFrame, exclusions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return gate statuses and decisions for eligible users only, with exclusion counts per arm."""
    group_results = _evaluate_experiments(
        apply_exclusions(fact, exclusions), policy, [*EXPERIMENT_KEYS, "is_in_analysis"]
    )
    result_columns = (
        "srm_status",
        "balance_status",
        "conversion_lift",
        "ci_lower",
        "ci_upper",
        "visit_lift",
        "decision",
    )
    return aggregate_by(
        group_results,
        EXPERIMENT_KEYS,
        excluded_control="sum(IF(is_in_analysis, 0, n_control))",
        excluded_treatment="sum(IF(is_in_analysis, 0, n_treatment))",
        control_users="sum(IF(is_in_analysis, n_control, 0))",
        treatment_users="sum(IF(is_in_analysis, n_treatment, 0))",
        **{
            c: f"max({c}) FILTER (WHERE is_in_analysis AND problem IS NULL)"
            for c in result_columns
        },
    )


def gated_segment_decisions(
    fact: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Apply experiment-level gates to segment decisions and compare with the overall decision."""
    overall = _evaluate_experiments(fact, policy).selectExpr(
        "experiment_id",
        "srm_status",
        "balance_status",
        f"{_DECISION_IF_VALID} AS overall_decision",
    )
    gate_failed = "'fail' IN (srm_status, balance_status)"
    return (
        segment_readout(fact, policy)
        .join(overall, "experiment_id", "left")
        .selectExpr(
            "experiment_id",
            "segment",
            "srm_status",
            "balance_status",
            "decision AS ungated_decision",
            f"IF({gate_failed}, {text(DECISIONS['investigate_data'])}, decision) AS gated_decision",
            "overall_decision",
            "coalesce(overall_decision != gated_decision, false) AS disagrees",
        )
    )


def portfolio_summary(
    fact: DataFrame, registry: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate experiments, users, decisions and rollout gains by team, with an ``ALL`` total."""
    teams = registry.selectExpr("experiment_id", f"{normalize_label('team')} AS owner")
    rollup = f"explode(array({or_default('owner', 'unassigned')}, 'ALL')) AS team"
    experiments = (
        _evaluate_experiments(fact, policy)
        .join(teams, "experiment_id", "left")
        .selectExpr(
            rollup,
            "problem IS NOT NULL AS set_aside",
            "IF(problem IS NULL, rule_no, NULL) AS rule_no",
            "conversion_lift * n_treatment AS gain",
        )
    )
    users = fact.filter("user_id IS NOT NULL").join(teams, "experiment_id", "left")
    team_users = users.selectExpr(rollup, "user_id").distinct()
    total_placeholder = fact.sparkSession.sql(
        "SELECT 'ALL' AS team, bigint(NULL) AS user_id"
    )
    decision = decision_for_rule("rule_no")
    return aggregate_by(
        experiments.unionByName(
            team_users.union(total_placeholder), allowMissingColumns=True
        ),
        ["team"],
        experiment_count="count(set_aside)",
        distinct_users="count(user_id)",
        **decision_counts(decision),
        set_aside="count_if(set_aside)",
        gained_conversions=f"sum(IF({decision} = {text(DECISIONS['roll_out'])}, gain, 0))",
    )


def _evaluate_experiments(
    fact: DataFrame,
    policy: Policy,
    keys: Sequence[str] = EXPERIMENT_KEYS,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return each experiment's gate statuses, statistics, decision and ``problem``, if any."""
    gate_results = grade_gates(
        with_policy(experiment_statistics(fact, features, keys), policy)
    )
    return assess_experiments(check_counts(gate_results, policy))
