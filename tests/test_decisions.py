"""Tests for the six rollout decision rules and their input validation."""

from __future__ import annotations

from math import nan

import pytest
from pyspark.errors import SparkRuntimeException

from liftgate import Policy
from liftgate.operators.decisions import (
    assess_experiments,
    experiment_results,
    segment_results,
)
from liftgate.operators.inference import (
    check_counts,
    raise_on_invalid_rows,
    validate_counts,
)
from liftgate.sources.schemas import COUNTS
from tests.rows import collect_by_key, make_df

# Case name -> (six counts, SRM status, balance status, expected rule number)
CASES = {
    "clear win": ((10_000, 10_000, 500, 700, 3000, 3100), "pass", "pass", 5),
    "warnings do not block": ((10_000, 10_000, 500, 700, 3000, 3100), None, "warn", 5),
    "validity outranks the guardrail": (
        (10_000, 10_000, 500, 700, 3000, 2900),
        "FAIL",
        "pass",
        2,
    ),
    "guardrail breach": ((10_000, 10_000, 500, 700, 3000, 2900), "pass", "pass", 3),
    "too small": ((10_000, 10_000, 500, 505, 3000, 3100), "pass", "pass", 4),
    "significant but too small": (
        (10**7, 10**7, 500_000, 505_000, 10**6, 10**6),
        "pass",
        "pass",
        4,
    ),
    "uncertain": ((10_000, 10_000, 500, 530, 3000, 3100), "pass", "pass", 6),
    "bound below the threshold": (
        (10_000, 10_000, 500, 570, 3000, 3100),
        "pass",
        "pass",
        6,
    ),
    "nothing in control": ((1000, 1000, 0, 20, 0, 100), "pass", "pass", 5),
    "on both thresholds": ((1000, 1000, 0, 1, 2, 0), "pass", "pass", 6),
    "a last digit below the floor": ((1000, 1000, 0, 1, 300, 298), "pass", "pass", 3),
    "flat": ((100, 100, 0, 0, 10, 10), "pass", "pass", 4),
    "degenerate": ((100, 100, 0, 100, 10, 100), "fail", "pass", 1),
}


def make_report(
    name: str, counts=(100, 100, 5, 9, 30, 30), srm=None, balance=None, **overrides
) -> dict:
    statuses = {"srm_status": srm, "balance_status": balance}
    return {"experiment_id": name} | dict(zip(COUNTS, counts)) | statuses | overrides


@pytest.fixture(scope="module")
def cases(spark):
    return make_df(
        spark,
        "reported_counts",
        [make_report(name, *case[:3]) for name, case in CASES.items()],
    )


def test_first_matching_rule_takes_precedence(cases):
    rules = dict(
        assess_experiments(check_counts(cases))
        .select("experiment_id", "rule_no")
        .collect()
    )
    assert rules == {name: case[3] for name, case in CASES.items()}


def test_experiment_level_statistics(cases):
    rows = collect_by_key(experiment_results(validate_counts(cases)), "experiment_id")
    borderline = rows["bound below the threshold"]
    assert (borderline.ci_lower, borderline.p_value) == pytest.approx(
        (0.000763, 0.027816), abs=1e-6
    )
    assert borderline.significant and rows["significant but too small"].significant
    assert rows["nothing in control"].conversion_lift_relative is None
    assert (
        rows["on both thresholds"].practical_pass
        and rows["on both thresholds"].guardrail_pass
    )
    assert (rows["flat"].ci_lower, rows["flat"].p_value, rows["flat"].significant) == (
        None,
    ) * 3


def test_segment_results_apply_validity_gates_and_differ_only_at_zero_variance(cases):
    overall = collect_by_key(experiment_results(check_counts(cases)), "experiment_id")
    rows = collect_by_key(segment_results(check_counts(cases)), "experiment_id")
    assert all(rows[name].decision == overall[name].decision for name in CASES)
    assert (rows["flat"].ci_lower, rows["flat"].p_value, rows["flat"].significant) == (
        0,
        1,
        False,
    )
    assert rows["degenerate"].p_value is None
    assert rows["degenerate"].decision_reason.endswith("investigate data quality.")


def test_counts_only_input_uses_policy_defaults(cases):
    counts_df = cases.select("experiment_id", *COUNTS)
    policy = Policy(practical_threshold_abs=0.015, guardrail_visit_floor_abs=-0.05)
    row = collect_by_key(
        experiment_results(validate_counts(counts_df, policy)), "experiment_id"
    )["guardrail breach"]
    assert (row.analysis_type, row.segment, row.srm_status) == ("ITT", "ALL", "")
    assert (row.min_practical_lift, row.decision) == (0.015, "Run Follow-up")


@pytest.mark.parametrize(
    ("rows", "problem"),
    [
        ([make_report("x")] * 2, "repeated_experiment"),
        ([make_report("x", (100, 0, None, 0, 0, 0))], "missing_count"),
        ([make_report("x", (100, 0, 500, 0, 0, 0))], "empty_arm"),
        ([make_report("x", (100, 100, 101, 0, 0, 0))], "count_out_of_range"),
        ([make_report("x", practical_threshold_abs=nan)], "bad_threshold"),
    ],
)
def test_invalid_counts_are_excluded_or_optionally_fail_the_job(spark, rows, problem):
    validated_df = validate_counts(
        make_df(spark, "reported_counts", [*rows, make_report("fine")])
    )
    assert [
        row.experiment_id for row in experiment_results(validated_df).collect()
    ] == ["fine"]
    with pytest.raises(
        SparkRuntimeException, match=f"Invalid counts for x - {problem}"
    ):
        experiment_results(raise_on_invalid_rows(validated_df)).select(
            "experiment_id"
        ).collect()


def test_policy_rejects_non_finite_values():
    with pytest.raises(ValueError, match="expected_share"):
        Policy(expected_share=nan)
