"""Reconstruct each experiment's point-in-time decision at the end of every week.

To avoid scanning users once per week, each row is expanded into *versions* based on its revisions
and exclusion, each valid for an interval of weeks. Versions are aggregated per validity interval,
and only those partial aggregates are exploded by week and merged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from liftgate.distributed.checkpoints import materialize
from liftgate.distributed.joins import null_safe_join
from liftgate.functions.sql import array, with_columns, struct, aggregate_by
from liftgate.operators.balance import (
    arm_statistics,
    combine_arms,
    merge_arm_statistics,
)
from liftgate.operators.decisions import experiment_results
from liftgate.operators.inference import check_counts
from liftgate.operators.population import user_fact, with_first_exclusion
from liftgate.operators.repairs import latest_revisions
from liftgate.operators.staging import stage_experiment
from liftgate.operators.validity import results_input
from liftgate.policy import DEFAULT_POLICY, Policy
from liftgate.sources.schemas import EXPERIMENT_KEYS, FEATURES, FLAGS, MEMBER_KEYS

# Sentinel week indexes that sort before and after the week of any timestamp.
_ALWAYS, _NEVER = -(10**9), 10**9


def decision_history(
    raw: DataFrame,
    revisions: DataFrame,
    exclusions: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return results ``as_of`` the Monday after each week with a load, revision or exclusion.

    Each snapshot uses only records dated before that Monday (UTC), plus undated exclusions. Each
    row includes the experiment's ``previous_decision`` and whether it changed (``flipped``).
    """
    sources = (raw, "loaded_at"), (revisions, "revised_at"), (exclusions, "flagged_at")
    week_indexes = reduce(
        DataFrame.union, (df.selectExpr(_week_index(ts_col)) for df, ts_col in sources)
    )
    weeks = array(str(row[0]) for row in week_indexes.dropna().distinct().collect())

    interval_cols = ["since", "until"]
    weekly_keys = [*EXPERIMENT_KEYS, "week"]
    fact = user_fact(
        stage_experiment(
            _build_row_versions(raw, revisions, exclusions), keep=interval_cols
        )
    )
    active_weeks = (
        f"filter(CAST({weeks} AS array<int>), week -> week >= since AND week < until)"
    )
    partials = arm_statistics(fact, keys=[*EXPERIMENT_KEYS, *interval_cols])
    arms = merge_arm_statistics(
        partials.selectExpr("*", f"explode({active_weeks}) AS week"), keys=weekly_keys
    )
    inputs = results_input(combine_arms(arms, keys=weekly_keys), policy, weekly_keys)
    history = experiment_results(check_counts(inputs, policy), weekly_keys).selectExpr(
        *EXPERIMENT_KEYS,
        "date_from_unix_date(7 * week + 4) AS as_of",
        "control_users",
        "treatment_users",
        "conversion_lift",
        "ci_lower",
        "visit_lift",
        "srm_status",
        "balance_status",
        "decision",
        "lag(decision) OVER (PARTITION BY experiment_id ORDER BY week) AS previous_decision",
    )
    return with_columns(
        history, flipped="coalesce(previous_decision != decision, false)"
    )


def _build_row_versions(
    raw: DataFrame, revisions: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Expand raw rows into versions, each valid for the week interval ``[since, until)``."""
    timelines = materialize(_weekly_revision_history(revisions))
    loaded = raw.selectExpr(
        *MEMBER_KEYS, *FEATURES, *FLAGS, f"{_week_index('loaded_at')} AS since"
    )
    revised = null_safe_join(
        loaded, timelines.select(*MEMBER_KEYS), MEMBER_KEYS, "left_semi"
    )
    # Use a placeholder row with null features until a revised user's first row is loaded.
    first_loads = aggregate_by(revised, MEMBER_KEYS, until="min(since)")
    placeholders = timelines.join(first_loads, [*MEMBER_KEYS], "left")
    combined = null_safe_join(loaded, timelines, MEMBER_KEYS).unionByName(
        with_columns(placeholders, since="timeline[0].week"), allowMissingColumns=True
    )
    flagged = with_first_exclusion(
        combined, exclusions, f"coalesce({_week_index('flagged_at')}, {_ALWAYS})"
    )
    step_expr = "explode(sequence(-1, coalesce(array_size(timeline), 0) - 1)) AS step"
    return with_columns(
        flagged.selectExpr("*", step_expr).selectExpr(
            "*", "get(timeline, step) AS revision"
        ),
        since="greatest(since, revision.week)",
        until=f"least(until, get(timeline, step + 1).week, exclusion, {_NEVER})",
        **{flag: f"IF(step < 0, {flag}, revision.{flag})" for flag in FLAGS},
    ).filter("since < until AND revision.is_deleted IS NOT TRUE")


def _weekly_revision_history(revisions: DataFrame) -> DataFrame:
    """Collect each user's latest revision per week into an array sorted by week."""
    weekly = latest_revisions(
        with_columns(revisions, week=_week_index("revised_at")), [*MEMBER_KEYS, "week"]
    )
    entry = struct({name: name for name in ("week", "is_deleted", *FLAGS)})
    return aggregate_by(
        weekly, MEMBER_KEYS, timeline=f"sort_array(collect_list({entry}))"
    )


def _week_index(ts_col: str) -> str:
    """Return a SQL expression for weeks since the Monday before the Unix epoch (a Thursday)."""
    return f"int(floor((unix_seconds({ts_col}) + {3 * 86_400}) / {7 * 86_400}))"
