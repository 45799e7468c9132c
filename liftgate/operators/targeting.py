"""Targeted rollout policies based on linear uplift scores, subject to the visit guardrail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftgate.distributed.checkpoints import materialize
from liftgate.distributed.joins import null_safe_join
from liftgate.distributed.regression import (
    as_struct,
    compute_feature_scales,
    fit_ridge,
    linear_predictor,
    standardize,
)
from liftgate.functions.distributions import lift_variance
from liftgate.functions.sql import (
    array,
    pushdown_barrier,
    with_columns,
    double,
    finite_or_null,
    struct,
    aggregate_by,
)
from liftgate.operators.counts import ARM_SIZES, BOTH_ARMS, HITS, sums
from liftgate.operators.decisions import DECISIONS
from liftgate.operators.inference import lift_interval, proportion_lift
from liftgate.operators.population import CONVERTED, TREATED, VISITED, fold_index
from liftgate.operators.readouts import registered_decisions
from liftgate.operators.settings import with_registered_policy
from liftgate.policy import DEFAULT_POLICY, Z_95, Policy
from liftgate.sources.schemas import EXPERIMENT_KEYS, FEATURES

# Trade-off weights: the value of one visit, in conversions. Each price defines a candidate rule,
# indexed from 0. The treat-nobody and treat-everyone baselines use negative indices.
VISIT_PRICES = (0.0, 0.125, 0.25, 0.35, 0.42, 0.5, 0.6, 0.7, 1.0, 2.0, 4.0)
_NOBODY, _EVERYONE = -2, -1

# Effect heterogeneity is small relative to the noise, so the ridge penalty halves the slopes at
# this many users per arm, and a rule must be significant at the one-sided 95% level.
SLOPE_PENALTY = 500.0
MIN_Z = 1.645

# The training, validation and test splits, each a third of the users.
_LEARN, _CHOOSE, _CONFIRM = range(3)


def scored_rollout_policy(
    fact: DataFrame,
    registry: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Select each experiment's rollout policy, maximizing conversions subject to its visit floor.

    Users are split into thirds. The training split fits per-arm linear models of conversions and
    visits, which define the candidate rules "treat if conversion uplift + price * visit uplift > 0".
    The validation split selects a ``proposal``: one of those rules (``targeted``), ``everyone`` or
    ``nobody``. Any candidate other than ``nobody`` must clear the floor by one standard error and
    have a significant conversion lift. A targeted rule must also significantly outperform
    ``everyone``, if that qualifies. The test split is not used for selection and evaluates the
    proposal:

    - ``treated_share``, ``conversion_lift`` and ``visit_lift``, relative to treating nobody;
    - ``gain_over_everyone`` in conversions per user, with its 95% confidence interval;
    - ``guardrail_pass``: whether the visit floor is also met on the test split.

    ``rollout`` is the recommended action. It is ``undecided`` if an arm is missing, and
    ``investigate`` if the data fail a validity check under the registered settings. Otherwise it
    is the proposal if that meets the floor and adds conversions on the test split, or ``nobody``
    if not. Its scoring rule is defined by ``intercept``, ``weights`` and ``centres``.
    """
    scales = compute_feature_scales(fact, features, EXPERIMENT_KEYS)
    experiments = materialize(with_registered_policy(scales, registry, policy))
    with_split = fact.selectExpr("*", pushdown_barrier(role=fold_index(3, features)))
    scaled = standardize(with_split, experiments, features, EXPERIMENT_KEYS)
    models = materialize(
        _fit_uplift_models(scaled.filter(f"role = {_LEARN}"), features)
    )
    held_out = null_safe_join(
        scaled.filter(f"role != {_LEARN}"), models, EXPERIMENT_KEYS
    )
    outcomes = _candidate_outcomes(held_out, features).join(
        experiments, "experiment_id"
    )
    decisions = registered_decisions(fact, registry, policy, features)
    is_valid = (decisions["decision"] != DECISIONS["investigate_data"]).alias(
        "is_valid"
    )
    validity = decisions.select(
        *EXPERIMENT_KEYS, "srm_status", "balance_status", is_valid
    )
    results = experiments
    for df in _select_best_candidate(outcomes), models, validity:
        results = results.join(df, "experiment_id", "left")
    return _report(results, features)


def apply_rollout_policy(
    users: DataFrame, policies: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add a ``treat`` flag for users selected by the experiment's :func:`scored_rollout_policy`."""
    rule_columns = ["intercept", "weights", "centres"]
    score = " + ".join(
        f"weights[{i}] * coalesce({finite_or_null(feature)} - centres[{i}], 0)"
        for i, feature in enumerate(features)
    )
    joined = null_safe_join(
        users,
        materialize(policies.select(*EXPERIMENT_KEYS, *rule_columns)),
        EXPERIMENT_KEYS,
    )
    return with_columns(joined, treat=f"coalesce(intercept + {score} > 0, false)").drop(
        *rule_columns
    )


def _fit_uplift_models(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit per-arm ridge models and return treatment minus control, per experiment and outcome."""
    outcomes = {"on_conversion": f"int({CONVERTED})", "on_visit": f"int({VISITED})"}
    labelled = with_columns(df, treated=TREATED, **outcomes)
    arm_models = fit_ridge(
        labelled, [*EXPERIMENT_KEYS, "treated"], list(outcomes), features, SLOPE_PENALTY
    )
    pivoted = aggregate_by(
        arm_models,
        EXPERIMENT_KEYS,
        treated="max(coefficients) FILTER (WHERE treated)",
        control="max(coefficients) FILTER (WHERE NOT treated)",
    )
    differences = {
        name: f"zip_with(treated[{i}], control[{i}], (t, c) -> t - c)"
        for i, name in enumerate(outcomes)
    }
    model_exprs = (f"{as_struct(name, features)} AS {name}" for name in outcomes)
    return with_columns(pivoted, **differences).selectExpr(
        *EXPERIMENT_KEYS, *model_exprs
    )


def _candidate_outcomes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate lifts over treating nobody, with standard errors, per split and candidate.

    Counting successes only among the users a rule targets, while dividing by the full arm size,
    gives an unbiased estimate of the rule's lift.
    """
    uplifts = with_columns(
        df,
        gain=f"coalesce({linear_predictor('on_conversion', features)}, 0D)",
        visit_gain=f"coalesce({linear_predictor('on_visit', features)}, 0D)",
    )
    rule_bitmask = " | ".join(
        f"IF(gain + {double(price)} * visit_gain > 0, {1 << bit}, 0)"
        for bit, price in enumerate(VISIT_PRICES)
    )
    counts_by_mask = aggregate_by(
        with_columns(uplifts, votes=rule_bitmask),
        [*EXPERIMENT_KEYS, "role", "votes"],
        **sums(HITS),
    )
    candidates = f"explode(sequence({_NOBODY}, {len(VISIT_PRICES) - 1})) AS candidate"
    is_targeted = (
        f"IF(candidate < 0, int(candidate = {_EVERYONE}), getbit(votes, candidate))"
    )
    counts = aggregate_by(
        with_columns(counts_by_mask.selectExpr("*", candidates), picked=is_targeted),
        [*EXPERIMENT_KEYS, "role", "candidate"],
        **{n: f"sum({n})" if n in ARM_SIZES else f"sum({n} * picked)" for n in HITS},
        treated_share="sum((n_control + n_treatment) * picked) / sum(n_control + n_treatment)",
        control_rest="try_divide(sum(conv_control * (1 - picked)), sum(n_control))",
        treatment_rest="try_divide(sum(conv_treatment * (1 - picked)), sum(n_treatment))",
    )
    return with_columns(
        proportion_lift(lift_interval(counts), "visit"),
        gain_over_everyone="control_rest - treatment_rest",
        gain_error=f"sqrt({lift_variance('control_rest', 'treatment_rest')})",
        visit_error=f"sqrt({lift_variance('control_visit_rate', 'treatment_visit_rate')})",
        holdout_users="n_control + n_treatment",
    )


def _select_best_candidate(outcomes: DataFrame) -> DataFrame:
    """Return each experiment's best candidate on the validation split, with its test metrics."""
    meets_thresholds = f"""visit_lift - visit_error >= guardrail_visit_floor_abs
        AND conversion_lift > {double(MIN_Z)} * standard_error"""
    everyone_eligible = f"bool_or(candidate = {_EVERYONE} AND {meets_thresholds})"
    with_baseline = with_columns(
        outcomes, rival=f"{everyone_eligible} OVER (PARTITION BY experiment_id, role)"
    )
    is_eligible = f"""CASE candidate
        WHEN {_NOBODY} THEN true
        WHEN {_EVERYONE} THEN {meets_thresholds}
        ELSE {meets_thresholds} AND (gain_over_everyone > {double(MIN_Z)} * gain_error OR NOT rival)
    END"""
    ranking_key = struct(
        {"allowed": is_eligible, "value": "conversion_lift", "simplicity": "-candidate"}
    )
    metrics = """struct(holdout_users, treated_share, conversion_lift, visit_lift,
        gain_over_everyone, gain_error)"""
    candidates = aggregate_by(
        with_baseline,
        [*EXPERIMENT_KEYS, "candidate"],
        merit=f"max({ranking_key}) FILTER (WHERE role = {_CHOOSE} AND {BOTH_ARMS})",
        figures=f"max({metrics}) FILTER (WHERE role = {_CONFIRM})",
    )
    best = aggregate_by(
        candidates, EXPERIMENT_KEYS, best="max_by(struct(candidate, figures), merit)"
    )
    return best.select(*EXPERIMENT_KEYS, "best.candidate", "best.figures.*")


def _report(results: DataFrame, features: Sequence[str]) -> DataFrame:
    """Determine each experiment's action and express its rule in the original feature units."""
    price = f"get({array(map(double, VISIT_PRICES))}, action)"
    margin = f"{double(Z_95)} * gain_error"

    def combine_coefficients(term: str) -> str:
        return f"(on_conversion.{term} + price * on_visit.{term})"

    def label_candidate(candidate: str) -> str:
        baseline_cases = (
            f"WHEN {_NOBODY} THEN 'nobody' WHEN {_EVERYONE} THEN 'everyone'"
        )
        return f"CASE {candidate} {baseline_cases} ELSE 'targeted' END"

    is_confirmed = (
        "is_valid AND visit_lift >= guardrail_visit_floor_abs AND conversion_lift > 0"
    )
    actions = with_columns(results, action=f"IF({is_confirmed}, candidate, {_NOBODY})")
    return with_columns(actions, price=price).selectExpr(
        "experiment_id",
        f"""CASE
            WHEN candidate IS NULL THEN 'undecided'
            WHEN is_valid THEN {label_candidate("action")}
            ELSE 'investigate'
        END AS rollout""",
        f"IF(candidate IS NULL, NULL, {label_candidate('candidate')}) AS proposal",
        "srm_status",
        "balance_status",
        "holdout_users",
        "treated_share",
        "conversion_lift",
        "conversion_lift - gain_over_everyone AS everyone_lift",
        "gain_over_everyone",
        f"gain_over_everyone - {margin} AS gain_ci_lower",
        f"gain_over_everyone + {margin} AS gain_ci_upper",
        "visit_lift",
        "guardrail_visit_floor_abs AS min_visit_lift_floor",
        "visit_lift >= guardrail_visit_floor_abs AS guardrail_pass",
        f"coalesce({combine_coefficients('intercept')}, IF(action = {_EVERYONE}, 1D, -1D)) AS intercept",
        f"{array(f'coalesce({combine_coefficients(f)} * {f}_scale, 0D)' for f in features)} AS weights",
        f"{array(f'{feature}_mean' for feature in features)} AS centres",
    )
