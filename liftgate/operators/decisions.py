"""Rollout decision rules and the experiment-level and segment-level results that apply them."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from liftgate.functions.sql import with_columns, label_at, text
from liftgate.operators.inference import (
    guardrail_check,
    practical_check,
    proportion_ztest,
    segment_ztest,
)
from liftgate.sources.schemas import EXPERIMENT_KEYS

# Decision labels, keyed by the name of their count column.
DECISIONS = {
    "roll_out": "Roll Out",
    "do_not_roll_out": "Do Not Roll Out",
    "run_follow_up": "Run Follow-up",
    "investigate_data": "Investigate Data",
}


class DecisionOutcome(NamedTuple):
    """A rule's decision label and reason, as displayed in reports."""

    decision: str
    reason: str


# Outcomes of rules 1 to 6, in order. Segment reports use a different reason for rule 1.
OUTCOMES = (
    DecisionOutcome(
        "Investigate Data", "Degenerate variance detected (SE=0 with non-zero lift)."
    ),
    DecisionOutcome("Investigate Data", "Validity check failed (SRM or balance)."),
    DecisionOutcome("Do Not Roll Out", "Visit rate guardrail breached."),
    DecisionOutcome("Do Not Roll Out", "Below minimum practical lift."),
    DecisionOutcome("Roll Out", "Confident lift clears minimum practical threshold."),
    DecisionOutcome(
        "Run Follow-up", "Uncertain impact; recommend follow-up experiment."
    ),
)
SEGMENT_OUTCOMES = (
    DecisionOutcome(
        "Investigate Data", "Degenerate variance detected; investigate data quality."
    ),
    *OUTCOMES[1:],
)

# Every segment is exploratory except 'ALL', which represents the whole experiment.
EXPLORATORY = "NOT (translate(segment_name, 'al', 'AL') <=> 'ALL')"

_LABEL_COLUMNS = (
    "analysis_type",
    "segment_name AS segment",
    "'Conversion Rate' AS metric",
)
_COUNT_COLUMNS = (
    "n_control AS control_users",
    "n_treatment AS treatment_users",
    "conv_control AS control_conversions",
    "conv_treatment AS treatment_conversions",
)
THRESHOLD_COLUMNS = (
    "practical_threshold_abs AS min_practical_lift",
    "guardrail_visit_floor_abs AS min_visit_lift_floor",
)


def deciding_rule(
    practical_threshold: str = "practical_threshold_abs",
    guardrail_floor: str = "guardrail_visit_floor_abs",
) -> str:
    """Build a SQL expression for the number of the first matching rule, given both thresholds.

    Rules check data validity first, then the guardrail, effect size and statistical confidence.
    """
    return f"""CASE
        WHEN standard_error = 0 AND conversion_lift != 0 THEN 1
        WHEN 'fail' IN (srm_status, balance_status) THEN 2
        WHEN visit_lift < {guardrail_floor} THEN 3
        WHEN conversion_lift < {practical_threshold} THEN 4
        WHEN ci_lower >= {practical_threshold} THEN 5
        ELSE 6
    END"""


def decision_for_rule(rule_expr: str) -> str:
    """Build a SQL expression that maps a rule number to its decision label."""
    return label_at(rule_expr, (outcome.decision for outcome in OUTCOMES))


def rollout_decision(
    test_results: DataFrame, outcomes: Sequence[DecisionOutcome] = OUTCOMES
) -> DataFrame:
    """Add ``rule_no``, ``decision`` and ``decision_reason`` from z-test results and visit lift.

    Gate statuses are lowercased. A null status becomes an empty string and does not block rollout.
    """
    # Known values bypass lower(), whose first call in a JVM spends seconds loading Unicode tables.
    status_exprs = {
        name: f"coalesce(IF({name} IN ('pass', 'warn', 'fail', ''), {name}, lower({name})), '')"
        for name in ("srm_status", "balance_status")
    }
    with_rule_df = with_columns(
        with_columns(test_results, **status_exprs), rule_no=deciding_rule()
    )
    reason_expr = label_at("rule_no", (outcome.reason for outcome in outcomes))
    return with_columns(
        with_rule_df, decision=decision_for_rule("rule_no"), decision_reason=reason_expr
    )


def assess_experiments(validated_counts: DataFrame) -> DataFrame:
    """Add all overall statistics and the decision. These are invalid where ``problem`` is set."""
    return rollout_decision(
        practical_check(guardrail_check(proportion_ztest(validated_counts)))
    )


def experiment_results(
    validated_counts: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Return experiment-level results for the counts that passed validation."""
    return assess_experiments(validated_counts.filter("problem IS NULL")).selectExpr(
        *keys,
        *_LABEL_COLUMNS,
        *_COUNT_COLUMNS,
        "visit_control AS control_visits",
        "visit_treatment AS treatment_visits",
        "control_conversion_rate",
        "treatment_conversion_rate",
        "control_visit_rate",
        "treatment_visit_rate",
        "exposure_rate_treatment AS treatment_exposure_rate",
        "conversion_lift",
        "conversion_lift_relative",
        "visit_lift",
        "visit_lift_relative",
        "standard_error",
        "z_score",
        "ci_lower",
        "ci_upper",
        "p_value",
        "significant",
        "srm_status",
        "balance_status",
        *THRESHOLD_COLUMNS,
        "practical_pass",
        "guardrail_pass",
        "decision",
        "decision_reason",
    )


def segment_results(
    validated_counts: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Return exploratory results for the segment counts that passed validation.

    Segment counts have no gate statuses unless the caller joins them in, so by default a segment
    of an invalid experiment can show ``Roll Out``. Treat it as a hypothesis, not a final decision.
    """
    test_results = guardrail_check(
        segment_ztest(validated_counts.filter("problem IS NULL"))
    )
    return rollout_decision(test_results, SEGMENT_OUTCOMES).selectExpr(
        *keys,
        *_LABEL_COLUMNS,
        f"{EXPLORATORY} AS is_exploratory",
        *_COUNT_COLUMNS,
        "control_conversion_rate",
        "treatment_conversion_rate",
        "conversion_lift",
        "conversion_lift_relative",
        "standard_error",
        "ci_lower",
        "ci_upper",
        "p_value",
        "significant",
        "visit_lift",
        "exposure_rate_treatment AS exposure_rate",
        *THRESHOLD_COLUMNS,
        "decision",
        "decision_reason",
    )


def decision_counts(decision_expr: str = "decision") -> dict[str, str]:
    """Build aggregate expressions that count each of the four decisions."""
    return {
        name: f"count_if({decision_expr} = {text(label)})"
        for name, label in DECISIONS.items()
    }
