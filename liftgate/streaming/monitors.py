"""Streaming monitors for the lift, traffic split and covariate balance of running experiments.

Each is a stateful aggregation of user rows per experiment, or per experiment and day, followed by
the same operators as the batch pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftgate.functions.sql import with_columns, aggregate_by, utc_date
from liftgate.operators.balance import arm_statistics, combine_arms
from liftgate.operators.counts import arm_counts, per_arm_expressions, sums
from liftgate.operators.inference import check_counts, guardrail_check, lift_interval
from liftgate.operators.population import user_fact
from liftgate.operators.settings import with_registered_policy
from liftgate.operators.staging import stage_experiment
from liftgate.operators.trends import EXPERIMENT_DAY
from liftgate.operators.validity import balance_check, srm_alarm
from liftgate.policy import DEFAULT_POLICY, Policy
from liftgate.sources.schemas import COUNTS, EXPERIMENT_KEYS
from liftgate.sources.warehouse import Warehouse
from liftgate.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    open_stream,
    start,
    create_stateful_session,
)

_LIVE_METRIC_COLUMNS = (
    "conversion_lift",
    "ci_lower",
    "ci_upper",
    "visit_lift",
    "guardrail_pass",
)


def monitor_lift(
    warehouse: Warehouse,
    source: str,
    policy: Policy = DEFAULT_POLICY,
    pace: Pace = AVAILABLE_NOW,
) -> StreamJob:
    """Upsert each experiment's counts into ``live.lift``, with lifts once the counts are valid."""
    table = warehouse.keyed_table("live.lift", EXPERIMENT_KEYS)
    counts_df = check_counts(
        arm_counts(_stream_user_fact(warehouse, source, pace)), policy
    )
    updates_df = guardrail_check(lift_interval(counts_df)).selectExpr(
        *EXPERIMENT_KEYS,
        *COUNTS,
        *(
            f"IF(problem IS NULL, {name}, NULL) AS {name}"
            for name in _LIVE_METRIC_COLUMNS
        ),
    )
    return start(updates_df, table.upsert, table, pace, "update")


def monitor_split(
    warehouse: Warehouse,
    source: str,
    registry: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    pace: Pace = AVAILABLE_NOW,
) -> StreamJob:
    """Keep each day's split and its alarm in ``live.daily_split``.

    Looking day by day catches an assignment that breaks in mid-experiment, long before it shows
    in the overall share. A late row updates the day on which it was assigned.
    """
    table = warehouse.keyed_table("live.daily_split", EXPERIMENT_DAY)
    users_df = _stream_user_fact(warehouse, source, pace, "assigned_at").filter(
        "assigned_at IS NOT NULL"
    )
    users_with_day_df = with_columns(users_df, assigned_day=utc_date("assigned_at"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_policy_df = with_registered_policy(batch_df, registry, policy)
        table.upsert(
            srm_alarm(with_policy_df, EXPERIMENT_DAY, policy.srm_abs_share_tolerance),
            batch_id,
        )

    arm_sizes_df = aggregate_by(
        users_with_day_df, EXPERIMENT_DAY, **sums(per_arm_expressions(n="1"))
    )
    return start(arm_sizes_df, write_batch, table, pace, "update")


def monitor_balance(
    warehouse: Warehouse,
    source: str,
    policy: Policy = DEFAULT_POLICY,
    pace: Pace = AVAILABLE_NOW,
) -> StreamJob:
    """Upsert each experiment's covariate balance check into ``live.balance``.

    Uses complete output mode: a batch may contain only one arm, but the check needs the moments
    of all arms.
    """
    table = warehouse.keyed_table("live.balance", EXPERIMENT_KEYS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        balance_df = balance_check(combine_arms(batch_df), policy)
        output_columns = [
            "scored_features",
            "max_abs_std_diff",
            "worst_feature",
            "status",
        ]
        table.upsert(balance_df.select(*EXPERIMENT_KEYS, *output_columns), batch_id)

    moments_df = arm_statistics(_stream_user_fact(warehouse, source, pace))
    return start(moments_df, write_batch, table, pace, "complete")


def _stream_user_fact(
    warehouse: Warehouse, source: str, pace: Pace, *timestamp_columns: str
) -> DataFrame:
    raw_df = open_stream(
        create_stateful_session(warehouse.spark),
        source,
        "experiment_users",
        pace,
        timestamp_columns,
    )
    return user_fact(stage_experiment(raw_df, keep=timestamp_columns))
