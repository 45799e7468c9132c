"""Validity checks that an experiment must pass before its lift can be trusted.

The sample ratio mismatch (SRM) check verifies that users were allocated as planned. The covariate
balance check verifies that the arms were comparable before treatment. Only ``fail`` blocks a
rollout; ``warn`` does not.

The checks are projections of :func:`liftgate.operators.balance.experiment_statistics`, so running
more of them requires no additional scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftgate.functions.distributions import lift_variance, normal_two_sided_tail
from liftgate.functions.sql import (
    alias_expressions,
    with_columns,
    double,
    fan_out,
    aggregate_by,
)
from liftgate.operators.counts import ARM_SIZES, BOTH_ARMS, per_arm_expressions, sums
from liftgate.operators.settings import with_policy
from liftgate.policy import DEFAULT_POLICY, Policy
from liftgate.sources.schemas import COUNTS, EXPERIMENT_KEYS

# Feature scores within this tolerance are tied, and the name that sorts first is reported.
SCORE_TIE = 1e-9

# Significance level of the SRM test, and its chi-square critical value at one degree of freedom.
SRM_ALPHA = 0.001
SRM_CHI_SQUARE = 10.828

_SRM_REPORT = {
    "analysis_type": "'ITT'",
    "check_name": "'SRM'",
    "status": "srm_status",
    "signal_value": "share_gap",
    "threshold": "srm_abs_share_tolerance",
    "n_total": "split_control + split_treatment",
    "n_control": "split_control",
    "n_treatment": "split_treatment",
    "treatment_share": "treatment_share",
}
_BALANCE_REPORT = {
    "analysis_type": "'ITT'",
    "check_name": "'BALANCE'",
    "status": "balance_status",
    "signal_value": "max_abs_std_diff",
    "threshold": "balance_std_diff_pass",
    "worst_feature": "worst_feature",
    "max_abs_std_diff": "max_abs_std_diff",
    "pass_threshold": "balance_std_diff_pass",
    "fail_threshold": "balance_std_diff_fail",
}

_USERS = "(n_control + n_treatment)"
_SHARE = f"try_divide(n_treatment, {_USERS})"
_SQUARED_DEVIATION = f"pow(n_treatment - {_USERS} * expected_share, 2)"
_SPLIT_VARIANCE = f"{_USERS} * expected_share * (1 - expected_share)"


def with_population_split(
    statistics: DataFrame, population: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Add the eligible population's arm sizes, which the SRM check uses instead of fact counts."""
    arm_sizes = aggregate_by(
        population.filter("is_in_analysis"),
        keys,
        **sums(per_arm_expressions(split="1")),
    )
    return statistics.join(arm_sizes, list(keys))


def grade_gates(statistics: DataFrame) -> DataFrame:
    """Add SRM and balance metrics and statuses to statistics that include the policy columns.

    The balance status is null if no feature has any values, and ``warn`` if none can be scored.
    """
    if "split_control" not in statistics.columns:
        statistics = with_columns(
            statistics, split_control="n_control", split_treatment="n_treatment"
        )
    share = "try_divide(split_treatment, split_control + split_treatment)"
    metrics = with_columns(
        statistics,
        treatment_share=share,
        share_gap=f"abs({share} - expected_share)",
        max_abs_std_diff="array_max(transform(feature_gaps, gap -> abs(gap.std_diff)))",
    )
    is_worst = f"abs(gap.std_diff) >= max_abs_std_diff - {double(SCORE_TIE)}"
    return with_columns(
        metrics,
        srm_status="IF(share_gap <= srm_abs_share_tolerance, 'pass', 'fail')",
        worst_feature=f"array_min(filter(feature_gaps, gap -> {is_worst}).feature_name)",
        balance_status="""CASE
            WHEN size(feature_gaps) = 0 THEN NULL
            WHEN max_abs_std_diff <= balance_std_diff_pass THEN 'pass'
            WHEN max_abs_std_diff >= balance_std_diff_fail THEN 'fail'
            ELSE 'warn'
        END""",
    )


def srm_check(
    statistics: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Check that the treatment share is within a fixed tolerance of the expected share."""
    return grade_gates(with_policy(statistics, policy)).selectExpr(
        *keys, *alias_expressions(_SRM_REPORT)
    )


def balance_check(
    statistics: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Check the largest standardized difference against the thresholds and report its feature."""
    evaluated = grade_gates(with_policy(statistics, policy)).filter(
        "size(feature_gaps) > 0"
    )
    scored_count = (
        "bigint(size(array_compact(feature_gaps.std_diff))) AS scored_features"
    )
    return evaluated.selectExpr(
        *keys, *alias_expressions(_BALANCE_REPORT), scored_count
    )


def validity_checks(
    statistics: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Return both checks in one schema, with nulls in the other check's detail columns."""
    null_columns = dict.fromkeys([*_SRM_REPORT, *_BALANCE_REPORT], "NULL")
    reports = fan_out([null_columns | _SRM_REPORT, null_columns | _BALANCE_REPORT])
    evaluated = grade_gates(with_policy(statistics, policy))
    return evaluated.selectExpr(*keys, reports).filter("status IS NOT NULL")


def validity_details(
    checks: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Serialize the check-specific columns of :func:`validity_checks` into JSON ``details``."""
    common_columns = [column for column in _SRM_REPORT if column in _BALANCE_REPORT]
    detail_columns = [
        column
        for column in _SRM_REPORT | _BALANCE_REPORT
        if column not in common_columns
    ]
    details = f"to_json(struct({', '.join(detail_columns)}), map('ignoreNullFields', 'true')) AS details"
    return checks.selectExpr(*keys, *common_columns, details)


def validity_status(
    checks: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Pivot :func:`validity_checks` into one row per experiment. Missing checks are null."""
    return aggregate_by(
        checks,
        keys,
        srm_status="max(status) FILTER (WHERE check_name = 'SRM')",
        balance_status="max(status) FILTER (WHERE check_name = 'BALANCE')",
    )


def results_input(
    statistics: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Return each experiment's inference inputs: counts, statuses and thresholds."""
    return grade_gates(with_policy(statistics, policy)).selectExpr(
        *keys,
        "'ITT' AS analysis_type",
        "'ALL' AS segment_name",
        *COUNTS,
        "exposure_rate_treatment",
        "srm_status",
        "balance_status",
        "practical_threshold_abs",
        "guardrail_visit_floor_abs",
    )


def srm_chi_square(
    counts: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Run a chi-square test of the arm sizes against ``expected_share``.

    Unlike the fixed tolerance, this allows for sampling noise in a small experiment and detects
    a slight mismatch in a large one.
    """
    is_testable = "expected_share > 0 AND expected_share < 1"
    return counts.selectExpr(
        *keys,
        *ARM_SIZES,
        "expected_share",
        f"IF({is_testable}, {_SQUARED_DEVIATION} / ({_SPLIT_VARIANCE}), NULL) AS chi_square",
        "sqrt(chi_square) AS z",
        f"{normal_two_sided_tail('z')} AS p_value",
        f"""CASE
            WHEN p_value IS NULL THEN 'untestable'
            WHEN p_value < {double(SRM_ALPHA)} THEN 'fail'
            ELSE 'pass'
        END AS status""",
    ).drop("z")


def exclusion_balance(
    population: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Test whether both arms have the same exclusion rate.

    If the treatment itself causes users to be flagged, for example as bots, excluding them breaks
    the randomization. The test uses the pooled rate, since an arm often has no exclusions at all.
    """
    counts = aggregate_by(
        population,
        keys,
        **sums(per_arm_expressions(n="1", excluded="int(NOT is_in_analysis)")),
    )
    pooled_rate = f"((excluded_control + excluded_treatment) / {_USERS})"
    rate_diff = "excluded_treatment / n_treatment - excluded_control / n_control"
    return counts.filter(BOTH_ARMS).selectExpr(
        "*",
        f"try_divide({rate_diff}, sqrt({lift_variance(pooled_rate, pooled_rate)})) AS z_score",
        f"IF(z_score * z_score > {double(SRM_CHI_SQUARE)}, 'fail', 'pass') AS status",
    )


def srm_alarm(counts: DataFrame, keys: Sequence[str], tolerance: float) -> DataFrame:
    """Flag deviations from ``expected_share`` that are significant and exceed ``tolerance``."""
    is_significant = (
        f"{_SQUARED_DEVIATION} > {double(SRM_CHI_SQUARE)} * {_SPLIT_VARIANCE}"
    )
    exceeds_tolerance = f"abs({_SHARE} - expected_share) > {double(tolerance)}"
    return counts.selectExpr(
        *keys,
        *ARM_SIZES,
        f"{_SHARE} AS treatment_share",
        "expected_share",
        f"{is_significant} AND {exceeds_tolerance} AS alarm",
    )
