"""Outcome metrics derived from the event tracking log.

A single crawler can heavily skew the log, so raw events are never joined or windowed by user.
They are first pre-aggregated to a few rows per user, or sorted within buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftgate.distributed.joins import shuffle_partitions
from liftgate.distributed.ordering import OrderedBuckets
from liftgate.functions.sql import (
    HOUR_MICROS,
    normalize_label,
    pushdown_barrier,
    with_columns,
    fan_out,
    is_set,
    period_number,
    aggregate_by,
    text,
    utc_date,
)
from liftgate.operators.counts import CONVERSION_COUNTS, per_arm_expressions, sums
from liftgate.operators.inference import proportion_lift
from liftgate.operators.kpis import SKETCH_BITS
from liftgate.operators.population import members
from liftgate.sources.schemas import EXPERIMENT_KEYS, MEMBER_KEYS

EVENT_TYPES = ("exposure", "visit", "conversion")

# Maximum input rows (users and events combined) per task when sizing aggregations and joins.
ROWS_PER_TASK = 1_000_000

# For large tables, each user's rows are pre-aggregated in up to this many salt buckets.
NUM_USER_BUCKETS = 1024

_KNOWN_TYPE = f"event_type IN ({', '.join(map(text, EVENT_TYPES))})"


def validate_events(events: DataFrame) -> DataFrame:
    """Normalize ``event_type`` and add a rejection ``reason``, which is null for valid events."""
    reason_expr = f"""CASE
        WHEN ({_KNOWN_TYPE}) IS NOT TRUE THEN 'unknown_event_type'
        WHEN experiment_id IS NULL THEN 'null_experiment_id'
        WHEN user_id IS NULL THEN 'null_user_id'
        WHEN occurred_at IS NULL THEN 'null_occurred_at'
    END"""
    return with_columns(
        with_columns(events, event_type=normalize_label("event_type")),
        reason=reason_expr,
    )


def filter_valid_events(
    events: DataFrame, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Keep events of the given normalized types with a non-null experiment, user and timestamp."""
    non_null_df = events.filter(
        "experiment_id IS NOT NULL AND user_id IS NOT NULL AND occurred_at IS NOT NULL"
    )
    normalized_df = with_columns(non_null_df, event_type=normalize_label("event_type"))
    return normalized_df.filter(f"event_type IN ({', '.join(map(text, event_types))})")


def outcome_flags_from_events(
    fact: DataFrame, events: DataFrame, hours: int = 168
) -> DataFrame:
    """Flag which event types occurred within ``hours`` after each user's first assignment."""
    return _first_event_periods(fact, events, EVENT_TYPES, hours).selectExpr(
        *MEMBER_KEYS,
        "variant",
        "first_assigned_at",
        *(
            f"bigint({event_type}_period <=> 0) AS {event_type}"
            for event_type in EVENT_TYPES
        ),
    )


def flag_event_reconciliation(
    fact: DataFrame, events: DataFrame, hours: int = 168
) -> DataFrame:
    """Reconcile the stored flags against the event log, per arm and flag.

    If ``logged_share`` differs between the arms, lost events would bias the lift.
    """
    stored_flags = {
        f"{event_type}_stored": is_set(f"{event_type}_flag")
        for event_type in EVENT_TYPES
    }
    users = with_columns(
        _first_event_periods(fact, events, EVENT_TYPES, hours, **stored_flags),
        **{
            f"{event_type}_logged": f"{event_type}_period <=> 0"
            for event_type in EVENT_TYPES
        },
    )
    match_conditions = {
        "in_both": "{0}_stored AND {0}_logged",
        "stored_only": "{0}_stored AND NOT {0}_logged",
        "logged_only": "NOT {0}_stored AND {0}_logged",
        "in_neither": "NOT {0}_stored AND NOT {0}_logged",
    }
    count_exprs = {
        f"{event_type}_{category}": f"count_if({condition.format(event_type)})"
        for event_type in EVENT_TYPES
        for category, condition in match_conditions.items()
    }
    unpivot_expr = fan_out(
        {"flag_name": text(event_type)}
        | {category: f"{event_type}_{category}" for category in match_conditions}
        for event_type in EVENT_TYPES
    )
    arm_keys = [*EXPERIMENT_KEYS, "variant"]
    return with_columns(
        aggregate_by(users, arm_keys, **count_exprs).selectExpr(
            *arm_keys, unpivot_expr
        ),
        logged_share="try_divide(in_both, in_both + stored_only)",
    )


def conversion_lag_curve(
    fact: DataFrame, events: DataFrame, max_days: int = 14
) -> DataFrame:
    """Compute the lift for conversion windows of 1 to ``max_days`` days.

    A lift that decays as the window grows indicates earlier conversions, not incremental ones.
    """
    users = _first_event_periods(fact, events, ["conversion"], hours=24)
    lag_counts = aggregate_by(
        users, [*EXPERIMENT_KEYS, "variant", "conversion_period"], users="count(*)"
    )
    window_counts = aggregate_by(
        lag_counts.selectExpr("*", f"explode(sequence(1, {max_days})) AS window_days"),
        [*EXPERIMENT_KEYS, "window_days"],
        **sums(
            per_arm_expressions(
                n="users", conv="IF(conversion_period < window_days, users, 0)"
            )
        ),
    )
    return proportion_lift(window_counts).select(
        *EXPERIMENT_KEYS, "window_days", *CONVERSION_COUNTS, "conversion_lift"
    )


def _first_event_periods(
    fact: DataFrame,
    events: DataFrame,
    event_types: Sequence[str],
    hours: int,
    **conditions: str,
) -> DataFrame:
    """Count whole periods of ``hours`` from each user's assignment to the next event of each type.

    Before the join, events are pre-aggregated to each user's first and last timestamp per calendar
    period of the same length. This does not change the result. In the period containing the
    assignment, the last event shows whether any followed it, in which case the lag is under one
    period. In later periods only the first event matters. The same holds within each salt bucket.

    Each entry in ``conditions`` adds a boolean column that is true if any of the user's rows match.
    """
    users = with_columns(
        fact.filter("user_id IS NOT NULL"),
        first_assigned_at="assigned_at",
        **conditions,
    )
    user_aggregates = {"first_assigned_at": "min(first_assigned_at)"}
    user_aggregates |= {name: f"bool_or({name})" for name in conditions}
    valid_events = with_columns(
        filter_valid_events(events, event_types),
        period=period_number("occurred_at", hours),
    )
    period_aggregates = {
        f"{event_type}_{agg_func}": f"{agg_func}(occurred_at) FILTER (WHERE event_type = {text(event_type)})"
        for event_type in event_types
        for agg_func in ("min", "max")
    }
    if num_partitions := _estimate_num_partitions(fact, events):
        users = _aggregate_by_user_bucket(
            users, "variant", num_partitions, **user_aggregates
        )
        event_bounds = _aggregate_by_user_bucket(
            valid_events, "period", num_partitions, **period_aggregates
        )
    else:
        event_bounds = aggregate_by(
            valid_events, [*MEMBER_KEYS, "period"], **period_aggregates
        )
    assigned_users = members(users, **user_aggregates).filter(
        "first_assigned_at IS NOT NULL"
    )

    def periods_until(timestamp_col: str) -> str:
        lag_micros = f"(unix_micros({timestamp_col}) - unix_micros(first_assigned_at))"
        return f"IF({lag_micros} >= 0, {lag_micros} DIV {hours * HOUR_MICROS}, NULL)"

    return aggregate_by(
        assigned_users.join(event_bounds, list(MEMBER_KEYS), "left"),
        assigned_users.columns,
        **{
            f"{t}_period": f"min(least({periods_until(f'{t}_min')}, {periods_until(f'{t}_max')}))"
            for t in event_types
        },
    )


def _estimate_num_partitions(fact: DataFrame, events: DataFrame) -> int | None:
    """Count both tables to estimate the number of partitions, or return None for small inputs.

    Adaptive query execution (AQE) coalesces partitions by compressed size, down to about one per
    core, but a task's sorts and hash tables are many times larger. Only small inputs rely on AQE.
    """
    spark = fact.sparkSession
    required = (fact.count() + events.count()) // ROWS_PER_TASK + 1
    configured = shuffle_partitions(spark)
    is_small = required <= min(configured, spark.sparkContext.defaultParallelism)
    return None if is_small else max(required, configured)


def _aggregate_by_user_bucket(
    rows: DataFrame, key: str, num_partitions: int, /, **aggregates: str
) -> DataFrame:
    """Aggregate by user, ``key`` and salt, then repartition by user into ``num_partitions``.

    A plain ``groupBy`` is capped at the session's shuffle partitions, regardless of table size.
    The salt comes from the input partition ID, so no task receives all of a crawler's raw rows.
    """
    keys = [*MEMBER_KEYS, key, "_share"]
    salted_df = with_columns(
        rows, _share=f"spark_partition_id() % {NUM_USER_BUCKETS}"
    ).repartition(num_partitions, *keys)
    # A sort-merge join sorts in this key order and is faster with a high-cardinality key first.
    return aggregate_by(salted_df, keys, **aggregates).repartition(
        num_partitions, "user_id", *EXPERIMENT_KEYS
    )


def approx_cumulative_reach(events: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct users per experiment, event type and UTC day.

    Cumulative counts merge daily HyperLogLog sketches instead of reprocessing individual users.
    """
    daily_sketches = aggregate_by(
        with_columns(filter_valid_events(events), event_day=utc_date("occurred_at")),
        [*EXPERIMENT_KEYS, "event_type", "event_day"],
        sketch=f"hll_sketch_agg(user_id, {SKETCH_BITS})",
    )
    cumulative_window = (
        "OVER (PARTITION BY experiment_id, event_type ORDER BY event_day)"
    )
    return with_columns(
        daily_sketches,
        daily_users="hll_sketch_estimate(sketch)",
        cumulative_users=f"hll_sketch_estimate(hll_union_agg(sketch) {cumulative_window})",
    ).drop("sketch")


def attribute_conversions(
    events: DataFrame, hours: int = 72, row_count: int | None = None
) -> DataFrame:
    """Return each conversion's last-touch exposure and exposure count in the preceding ``hours``.

    ``events`` must be valid, deduplicated exposures and conversions. To avoid a range join, each
    conversion emits a marker at both ends of its lookback window on the user's timeline. Its
    exposure count is the difference between the running counts at those markers.
    """
    # Break timestamp ties in this order: window start, exposures, window end.
    markers = events.selectExpr(
        "*", "explode(IF(event_type = 'exposure', array(0), array(-1, 1))) AS side"
    ).selectExpr(
        *MEMBER_KEYS,
        "event_id",
        "occurred_at",
        "side",
        pushdown_barrier(
            tick=f"(unix_micros(occurred_at) - IF(side < 0, {hours * HOUR_MICROS}, 0)) * 3 + side"
        ),
    )
    max_markers = None if row_count is None else 2 * row_count
    timeline = OrderedBuckets.of(
        markers, MEMBER_KEYS, ["tick", "event_id"], max_markers
    ).running(
        markers,
        {
            "seen": ("sum", "int(side = 0)"),
            "latest": ("max", "IF(side = 0, struct(occurred_at, event_id), NULL)"),
        },
    )
    conversions = aggregate_by(
        timeline.filter("side != 0"),
        ["event_id", *MEMBER_KEYS, "occurred_at"],
        exposures="sum(side * seen)",
        latest="max(latest)",
    )
    return conversions.selectExpr(
        "event_id",
        *MEMBER_KEYS,
        "occurred_at",
        "IF(exposures > 0, latest.event_id, NULL) AS exposure_event_id",
        "IF(exposures > 0, latest.occurred_at, NULL) AS exposed_at",
        "exposures",
    )
