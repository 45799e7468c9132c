"""Supplementary treatment effect estimators, each using one aggregation of the user fact table.

All estimators treat a flag as set only if it is exactly 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftgate.functions.sql import (
    with_columns,
    double,
    fan_out,
    finite_or_null,
    aggregate_by,
    text,
)
from liftgate.operators.counts import (
    BOTH_ARMS,
    CONVERSION_HITS,
    hit_counts,
    per_arm_expressions,
    sums,
)
from liftgate.operators.inference import lift_interval, proportion_lift
from liftgate.operators.population import CONVERTED, EXPOSED, TREATED, VISITED
from liftgate.policy import DEFAULT_POLICY, Z_95, Policy
from liftgate.sources.schemas import EXPERIMENT_KEYS


def relative_lift_intervals(
    fact: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Compute relative conversion and visit lift, with 95% log-ratio confidence intervals."""
    metrics_expr = fan_out(
        {
            "metric_name": text(name),
            "control_hits": f"{prefix}_control",
            "treatment_hits": f"{prefix}_treatment",
            "pc": f"{prefix}_control / n_control",
            "pt": f"{prefix}_treatment / n_treatment",
        }
        for name, prefix in (("conversion_rate", "conv"), ("visit_rate", "visit"))
    )
    standard_error = (
        "sqrt(try_divide(1 - pt, treatment_hits) + try_divide(1 - pc, control_hits))"
    )
    return with_columns(
        hit_counts(fact, keys).selectExpr(*keys, metrics_expr),
        relative_lift="try_divide(pt - pc, pc)",
        ci_lower=f"try_divide(pt, pc) * exp(-{double(Z_95)} * {standard_error}) - 1",
        ci_upper=f"try_divide(pt, pc) * exp({double(Z_95)} * {standard_error}) - 1",
    ).drop("pc", "pt")


def guardrail_noninferiority(
    fact: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Test non-inferiority by comparing the visit lift's confidence interval to the floor."""
    guardrail_floor = double(policy.guardrail_visit_floor_abs)
    return lift_interval(hit_counts(fact, keys), "visit").selectExpr(
        *keys,
        "visit_lift",
        "ci_lower",
        "ci_upper",
        f"visit_lift >= {guardrail_floor} AS guardrail_pass",
        f"""CASE
            WHEN ci_lower >= {guardrail_floor} THEN 'safe'
            WHEN ci_upper < {guardrail_floor} THEN 'breached'
            ELSE 'inconclusive'
        END AS verdict""",
    )


def missing_outcome_bounds(
    fact: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Compute lower and upper bounds on the lift given missing or invalid conversion flags.

    A flag other than 0 or 1 normally counts as a non-conversion. Here it is imputed with the
    worst-case and best-case value in each arm (Manski, 1990). ``is_robust`` is true if both bounds
    are on the same side of the practical threshold.
    """
    measures = CONVERSION_HITS | per_arm_expressions(
        unknown="int((conversion_flag IN (0, 1)) IS NOT TRUE)"
    )
    highest_rate = "(conv_{0} + unknown_{0}) / n_{0}".format
    threshold = double(policy.practical_threshold_abs)
    counts = aggregate_by(fact, keys, **sums(measures)).filter(BOTH_ARMS)
    return proportion_lift(counts).selectExpr(
        *keys,
        "unknown_control",
        "unknown_treatment",
        "conversion_lift",
        f"treatment_conversion_rate - {highest_rate('control')} AS lowest_lift",
        f"{highest_rate('treatment')} - control_conversion_rate AS highest_lift",
        f"lowest_lift >= {threshold} OR highest_lift < {threshold} AS is_robust",
    )


def exposure_funnel(
    fact: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Compute per-arm funnel counts and rates: assignment, exposure, visit and conversion."""
    funnel_counts = aggregate_by(
        fact,
        [*keys, "variant"],
        assigned="count(*)",
        exposed=f"count_if({EXPOSED})",
        exposed_visited=f"count_if({EXPOSED} AND {VISITED})",
        exposed_converted=f"count_if({EXPOSED} AND {VISITED} AND {CONVERTED})",
        other_converted=f"count_if({CONVERTED} AND NOT ({EXPOSED} AND {VISITED}))",
    )
    return with_columns(
        funnel_counts,
        exposure_rate="exposed / assigned",
        visit_step_rate="try_divide(exposed_visited, exposed)",
        conversion_step_rate="try_divide(exposed_converted, exposed_visited)",
    )


def complier_effect(
    fact: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Estimate the effect per exposed user, with assignment as the instrumental variable.

    This is the Wald estimator: conversion lift divided by exposure lift.
    """
    arm_stats = _aggregate_by_arm(
        with_columns(fact, y=f"int({CONVERTED})", d=f"int({EXPOSED})"),
        keys,
        n="count(*)",
        y="avg(y)",
        d="avg(d)",
        yd="avg(y * d)",
    )

    def variance_of_mean(arm: str) -> str:
        """Build SQL for the variance of the mean of ``y - effect * d``.

        Sums over the four possible values to avoid catastrophic cancellation.
        """
        mean = f"({arm}.y - effect_per_exposed * {arm}.d)"
        probabilities = {
            "1 - effect_per_exposed": f"{arm}.yd",
            "1": f"{arm}.y - {arm}.yd",
            "-effect_per_exposed": f"{arm}.d - {arm}.yd",
            "0": f"greatest((1 - {arm}.y) - ({arm}.d - {arm}.yd), 0)",
        }
        variance = " + ".join(
            f"({p}) * pow({v} - {mean}, 2)" for v, p in probabilities.items()
        )
        return f"({variance}) / {arm}.n"

    residual_se = f"sqrt({variance_of_mean('t')} + {variance_of_mean('c')})"
    return arm_stats.selectExpr(
        *keys,
        "t.y - c.y AS conversion_lift",
        "t.d - c.d AS exposure_lift",
        "conversion_lift * t.n AS extra_conversions",
        "try_divide(conversion_lift, exposure_lift) AS effect_per_exposed",
        f"try_divide({residual_se}, abs(exposure_lift)) AS standard_error",
    )


def covariate_adjusted_lift(
    fact: DataFrame, feature: str = "f0", keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Compute the CUPED lift of ``y - theta * x``, reducing variance if the feature predicts ``y``.

    ``x`` is the mean-centred feature, or 0 where it is missing. Each arm's central moments are
    shifted to the pooled mean after aggregation, which avoids a separate scan for the mean.
    """
    arm_stats = _aggregate_by_arm(
        with_columns(fact, y=f"int({CONVERTED})", v=finite_or_null(feature)),
        keys,
        n="count(*)",
        y="avg(y)",
        valued="count(v)",
        valued_hits="count_if(y = 1 AND v IS NOT NULL)",
        mean="coalesce(avg(v), 0)",
        squares="coalesce(var_pop(v) * count(v), 0)",
        products="coalesce(covar_pop(v, y) * count(v), 0)",
        low="min(v)",
        high="max(v)",
    )
    pooled_mean = (
        "(t.mean * t.valued + c.mean * c.valued) / greatest(t.valued + c.valued, 1)"
    )

    def centred_sums(arm: str) -> str:
        shift = f"({arm}.mean - {pooled_mean})"
        return f"""struct(
            {shift} * {arm}.valued AS x,
            {arm}.squares + {shift} * {shift} * {arm}.valued AS xx,
            {arm}.products + {shift} * {arm}.valued_hits AS xy,
            {arm}.y AS y,
            {arm}.n AS n)"""

    def variance_of_mean(arm: str, theta: str) -> str:
        var_y = f"{arm}.y * (1 - {arm}.y)"
        var_x = f"({arm}.xx / {arm}.n - pow({arm}.x / {arm}.n, 2))"
        cov_xy = f"(({arm}.xy - {arm}.x * {arm}.y) / {arm}.n)"
        return f"greatest({var_y} + {theta} * ({theta} * {var_x} - 2 * {cov_xy}), 0) / {arm}.n"

    def standard_error(theta: str) -> str:
        return f"sqrt({variance_of_mean('t', theta)} + {variance_of_mean('c', theta)})"

    centred_df = with_columns(
        arm_stats,
        varies="least(t.low, c.low) < greatest(t.high, c.high)",
        t=centred_sums("t"),
        c=centred_sums("c"),
    )
    return centred_df.selectExpr(
        *keys,
        "IF(varies AND t.xx + c.xx > 0, (t.xy + c.xy) / (t.xx + c.xx), 0D) AS theta",
        "t.y - c.y AS raw_lift",
        f"{standard_error('0')} AS raw_se",
        "raw_lift - theta * (t.x / t.n - c.x / c.n) AS adjusted_lift",
        f"{standard_error('theta')} AS adjusted_se",
    )


def _aggregate_by_arm(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate each arm into structs ``t`` and ``c``, keeping only groups that have both arms."""
    arm_stats = aggregate_by(
        with_columns(df, _treated=TREATED), [*keys, "_treated"], **aggregates
    )
    struct_expr = f"max(struct({', '.join(aggregates)}))"
    pivoted_df = aggregate_by(
        arm_stats,
        keys,
        t=f"{struct_expr} FILTER (WHERE _treated)",
        c=f"{struct_expr} FILTER (WHERE NOT _treated)",
    )
    return pivoted_df.filter("t IS NOT NULL AND c IS NOT NULL")
