"""Compute rates, lifts and significance tests from per-arm counts.

Each operator adds columns to a DataFrame containing the six count columns. Thresholds are compared
at full double precision, so reordering the floating-point arithmetic can change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftgate.distributed.checkpoints import materialize
from liftgate.distributed.joins import null_safe_join
from liftgate.functions.distributions import lift_variance, normal_two_sided_tail
from liftgate.functions.sql import (
    with_columns,
    double,
    nan_as_null,
    or_default,
    aggregate_by,
)
from liftgate.policy import DEFAULT_POLICY, Z_95, Policy
from liftgate.sources.schemas import COUNTS, EXPERIMENT_KEYS

THRESHOLDS = ("practical_threshold_abs", "guardrail_visit_floor_abs")

_OPTIONAL_COLUMNS = {
    "analysis_type": "string",
    "segment_name": "string",
    "exposure_rate_treatment": "double",
    "srm_status": "string",
    "balance_status": "string",
    **dict.fromkeys(THRESHOLDS, "double"),
}
_REJECTION_REASON = f"""CASE
    WHEN {" OR ".join(f"{count} IS NULL" for count in COUNTS)} THEN 'missing_count'
    WHEN n_control <= 0 OR n_treatment <= 0 THEN 'empty_arm'
    WHEN least(conv_control, conv_treatment, visit_control, visit_treatment) < 0
        OR greatest(conv_control, visit_control) > n_control
        OR greatest(conv_treatment, visit_treatment) > n_treatment THEN 'count_out_of_range'
    WHEN {" OR ".join(f"isnan({name})" for name in THRESHOLDS)} THEN 'bad_threshold'
END"""


def check_counts(counts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Fill in defaults and add ``problem``, the rejection reason (null for valid rows).

    Only the six count columns are required. Missing or null thresholds come from ``policy``.
    """
    input_cols = counts.columns
    missing_cols = {
        name: f"{dtype}(NULL)"
        for name, dtype in _OPTIONAL_COLUMNS.items()
        if name not in input_cols
    }
    defaults = policy.settings()
    return with_columns(
        with_columns(counts, **missing_cols) if missing_cols else counts,
        problem=_REJECTION_REASON,
        analysis_type=or_default("analysis_type", "ITT"),
        **{
            name: nan_as_null(f"coalesce({name}, {double(defaults[name])})")
            for name in THRESHOLDS
        },
    )


def validate_counts(
    counts: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Apply :func:`check_counts` to experiment totals, requiring one row per experiment.

    All rows with a duplicate experiment key have ``problem`` set to ``repeated_experiment``.
    """
    duplicate_keys = aggregate_by(counts, keys, _repeated="count(*) > 1").filter(
        "_repeated"
    )
    checked = null_safe_join(
        _check_totals(counts, policy), materialize(duplicate_keys), keys
    )
    flagged = with_columns(
        checked, problem="IF(_repeated, 'repeated_experiment', problem)"
    )
    return flagged.drop("_repeated")


def filter_valid_counts(
    counts: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Return the rows that pass :func:`validate_counts`. Only the key columns are aggregated."""
    reordered = counts.select(*keys, *counts.drop(*keys).columns)
    return validate_counts(reordered, policy, keys).filter("problem IS NULL")


def raise_on_invalid_rows(
    checked: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Fail the job on the first invalid row. Use when quarantining invalid rows is not enough."""
    message = f"concat_ws(' ', 'Invalid counts for', {', '.join(keys)}, '-', problem)"
    return checked.filter(f"IF(problem IS NULL, true, raise_error({message}))")


def _check_totals(counts: DataFrame, policy: Policy) -> DataFrame:
    return with_columns(
        check_counts(counts, policy), segment_name=or_default("segment_name", "ALL")
    )


def proportion_lift(counts: DataFrame, metric: str = "conversion") -> DataFrame:
    """Add each arm's ``conversion`` or ``visit`` rate, and the absolute and relative lift."""
    count_prefix = {"conversion": "conv", "visit": "visit"}[metric]
    control = f"control_{metric}_rate"
    treatment = f"treatment_{metric}_rate"
    rates = {
        control: f"try_divide({count_prefix}_control, n_control)",
        treatment: f"try_divide({count_prefix}_treatment, n_treatment)",
    }
    lifts = {
        f"{metric}_lift": f"{treatment} - {control}",
        f"{metric}_lift_relative": f"try_divide({treatment} - {control}, {control})",
    }
    return with_columns(with_columns(counts, **rates), **lifts)


def lift_interval(
    counts: DataFrame, metric: str = "conversion", z: float = Z_95
) -> DataFrame:
    """Add the lift, unpooled standard error and confidence interval (null if variance is zero)."""
    variance = lift_variance(f"control_{metric}_rate", f"treatment_{metric}_rate")
    estimates = with_columns(
        proportion_lift(counts, metric), standard_error=f"sqrt({variance})"
    )
    margin = f"IF(standard_error > 0, {double(z)} * standard_error, NULL)"
    return with_columns(
        estimates,
        ci_lower=f"{metric}_lift - {margin}",
        ci_upper=f"{metric}_lift + {margin}",
    )


def proportion_ztest(counts: DataFrame, z: float = Z_95) -> DataFrame:
    """Add a two-sided z-test of the conversion lift. Test results are null if variance is zero."""
    scored = with_columns(
        lift_interval(counts, z=z),
        z_score="try_divide(conversion_lift, standard_error)",
    )
    return _with_significance(scored)


def segment_ztest(counts: DataFrame, z: float = Z_95) -> DataFrame:
    """Run the same test as :func:`proportion_ztest`, handling edge cases of small segments.

    Segments with an empty arm are dropped. Segments with zero variance and zero lift are reported
    as not significant, with a confidence interval of [0, 0] and a p-value of 1.
    """
    is_constant = "standard_error = 0 AND conversion_lift = 0"
    scored = with_columns(
        lift_interval(counts.filter("n_control > 0 AND n_treatment > 0"), z=z),
        z_score=f"IF({is_constant}, 0D, try_divide(conversion_lift, standard_error))",
        ci_lower=f"IF({is_constant}, 0D, ci_lower)",
        ci_upper=f"IF({is_constant}, 0D, ci_upper)",
    )
    return _with_significance(scored)


def _with_significance(scored: DataFrame) -> DataFrame:
    return with_columns(
        scored,
        p_value=normal_two_sided_tail("z_score"),
        significant="ci_lower > 0 OR ci_upper < 0",
    )


def guardrail_check(counts: DataFrame) -> DataFrame:
    """Add the visit lift and ``guardrail_pass``, true if the lift is at or above the floor."""
    lifts = proportion_lift(counts, "visit")
    return with_columns(lifts, guardrail_pass="visit_lift >= guardrail_visit_floor_abs")


def practical_check(lifts: DataFrame) -> DataFrame:
    """Add ``practical_pass``, true if conversion lift meets the practical significance threshold."""
    return with_columns(
        lifts, practical_pass="conversion_lift >= practical_threshold_abs"
    )
