"""Sessionize events and measure engagement lifts that binary outcome flags cannot capture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftgate.distributed.checkpoints import checkpoint, materialize
from liftgate.distributed.joins import null_safe_join
from liftgate.functions.sql import (
    HOUR_MICROS,
    with_columns,
    fan_out,
    aggregate_by,
    text,
)
from liftgate.operators.counts import BOTH_ARMS, per_arm_expressions, sums
from liftgate.operators.events import filter_valid_events
from liftgate.operators.population import TREATED, members
from liftgate.sources.schemas import EXPERIMENT_KEYS, MEMBER_KEYS

# Each metric is the ratio of two sums over an arm's users.
METRICS = {
    "visits_per_user": ("visits", "1L"),
    "sessions_per_user": ("sessions", "1L"),
    "conversions_per_session": ("conversions", "sessions"),
}

# Users with at least this many events are hot keys. Affects only the execution path, not results.
BUSY_EVENTS = 256

# Events are filtered by the hot keys' hash buckets, which bounds the broadcast size.
USER_BUCKETS = 65_536

_ACTIVITY_COLUMNS = ("visits", "conversions", "sessions")


def user_activity(
    fact: DataFrame, events: DataFrame, hours: int = 168, gap_minutes: int = 30
) -> DataFrame:
    """Count each assigned user's visits, conversions and sessions in the ``hours`` after assignment.

    Inactivity longer than ``gap_minutes`` starts a new session. Users and events are shuffled once,
    by user. Hot keys such as crawlers would skew that shuffle, so this pass only detects them.
    Their activity is then aggregated from the full event log across many tasks.
    """
    gap = gap_minutes * HOUR_MICROS // 60
    in_window = f"instant >= start AND instant < start + {hours * HOUR_MICROS}"
    # min(struct) forces a sort aggregate, which shares its sort with the join and needs no hash table.
    first_assigned_at = "min(struct(assigned_at IS NULL, assigned_at)).assigned_at"
    assigned = members(fact, start=f"unix_micros({first_assigned_at})").filter(
        "start IS NOT NULL"
    )
    valid_events = filter_valid_events(events, ["visit", "conversion"]).selectExpr(
        "event_id", *MEMBER_KEYS, "event_type", "unix_micros(occurred_at) AS instant"
    )
    users = checkpoint(_activity_by_event(assigned, valid_events, in_window, gap))
    hot_users = materialize(users.filter("is_busy").select(assigned.columns))
    regular_users = users.filter("NOT is_busy").drop("start", "is_busy")
    return regular_users.unionByName(
        _activity_by_slot(hot_users, valid_events, in_window, gap)
    )


def _activity_by_event(
    assigned: DataFrame, events: DataFrame, in_window: str, gap: int
) -> DataFrame:
    """Flag hot keys with ``is_busy`` and compute the activity of all other users.

    Spark also applies the row limit on ``place`` before the shuffle. Duplicate events share a rank
    equal to the first one's row number, so ``place = rank`` deduplicates them.
    """
    user_window = "OVER (PARTITION BY experiment_id, user_id ORDER BY instant, event_id, event_type)"
    ranked = with_columns(
        events, place=f"row_number() {user_window}", rank=f"rank() {user_window}"
    )
    first_events = with_columns(
        ranked.filter(f"place <= {BUSY_EVENTS}"), previous=f"lag(instant) {user_window}"
    )
    flagged = with_columns(
        assigned.join(first_events, [*MEMBER_KEYS], "left"),
        counted=f"place = rank AND {in_window}",
        opens=f"previous IS NULL OR previous < start OR instant - previous > {gap}",
    )
    return aggregate_by(
        flagged,
        MEMBER_KEYS,
        variant="max(variant)",
        start="max(start)",
        is_busy=f"count(place) = {BUSY_EVENTS}",
        visits="count_if(counted AND event_type = 'visit')",
        conversions="count_if(counted AND event_type = 'conversion')",
        sessions="count_if(counted AND opens)",
    )


def _activity_by_slot(
    assigned: DataFrame, events: DataFrame, in_window: str, gap: int
) -> DataFrame:
    """Compute the given users' activity with an aggregation that tolerates skew.

    Events in the same time slot of length ``gap`` always share a session, so they are
    pre-aggregated by slot. This leaves few rows per user, even for a crawler.
    """
    bucket = f"pmod(xxhash64(experiment_id, user_id), {USER_BUCKETS})"
    user_buckets = F.broadcast(assigned.selectExpr(f"{bucket} AS bucket").distinct())
    candidates = (
        with_columns(events, bucket=bucket)
        .join(user_buckets, "bucket", "left_semi")
        .drop("bucket")
    )
    user_events = null_safe_join(
        candidates.distinct(), assigned.drop("variant"), MEMBER_KEYS, "inner"
    )
    events_in_window = user_events.filter(in_window)
    slots = aggregate_by(
        with_columns(events_in_window, slot=f"(instant - start) DIV {gap}"),
        [*MEMBER_KEYS, "slot"],
        visits="count_if(event_type = 'visit')",
        conversions="count_if(event_type = 'conversion')",
        began="min(instant)",
        ended="max(instant)",
    )
    idle_time = (
        "began - lag(ended) OVER (PARTITION BY experiment_id, user_id ORDER BY slot)"
    )
    sessionized = with_columns(
        slots, sessions=f"int(coalesce({idle_time} > {gap}, true))"
    )
    activity = aggregate_by(
        sessionized, MEMBER_KEYS, **{name: f"sum({name})" for name in _ACTIVITY_COLUMNS}
    )
    return (
        assigned.drop("start")
        .join(activity, [*MEMBER_KEYS], "left")
        .fillna(0, _ACTIVITY_COLUMNS)
    )


def session_metric_lifts(activity: DataFrame) -> DataFrame:
    """Compute each metric's lift and delta-method standard error per experiment with both arms.

    ``activity`` is the output of :func:`user_activity`. Users with identical counts are grouped
    first, so that the residuals can be summed exactly over a small table.
    """
    histogram = aggregate_by(
        activity, [*EXPERIMENT_KEYS, "variant", *_ACTIVITY_COLUMNS], users="count(*)"
    )
    metrics = fan_out(
        {"metric_name": text(name), "y": y, "x": x} for name, (y, x) in METRICS.items()
    )
    arm_window = "OVER (PARTITION BY experiment_id, metric_name, variant)"
    ratios = with_columns(
        histogram.selectExpr("*", metrics),
        total=f"sum(users * x) {arm_window}",
        ratio=f"try_divide(sum(users * y) {arm_window}, sum(users * x) {arm_window})",
    )
    metric_stats = aggregate_by(
        ratios,
        [*EXPERIMENT_KEYS, "metric_name"],
        **sums(per_arm_expressions(n="users")),
        control_value=f"max(ratio) FILTER (WHERE NOT {TREATED})",
        treatment_value=f"max(ratio) FILTER (WHERE {TREATED})",
        variance="sum(users * pow(try_divide(y - ratio * x, total), 2))",
    )
    lifts = with_columns(
        metric_stats.filter(BOTH_ARMS), lift="treatment_value - control_value"
    )
    return with_columns(
        lifts, standard_error="IF(lift IS NULL, NULL, sqrt(variance))"
    ).drop("variance")
