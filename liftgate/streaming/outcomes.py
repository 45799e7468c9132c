"""Streaming attribution and guardrail metrics that are updated when late events arrive.

Each job appends the data it needs from a batch to a history table partitioned by day, recomputes
only the affected results from the neighbouring partitions, and writes those results.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame

from liftgate.distributed.checkpoints import checkpoint, materialize
from liftgate.distributed.joins import null_safe_join
from liftgate.functions.sql import (
    HOUR_MICROS,
    with_columns,
    double,
    period_number,
    aggregate_by,
)
from liftgate.operators.counts import per_arm_expressions, sums
from liftgate.operators.events import attribute_conversions, filter_valid_events
from liftgate.operators.inference import proportion_lift
from liftgate.operators.population import members, user_fact
from liftgate.operators.staging import stage_experiment
from liftgate.policy import DEFAULT_POLICY, Policy
from liftgate.sources.paths import qualify_path
from liftgate.sources.schemas import EXPERIMENT_KEYS, EXPERIMENT_SHARD, MEMBER_KEYS
from liftgate.sources.tables import PartitionedTable
from liftgate.sources.warehouse import Warehouse
from liftgate.streaming.ingest import EVENT_DAY, EVENT_KEYS, append_new_events
from liftgate.streaming.runner import AVAILABLE_NOW, Pace, StreamJob, open_stream, start

# A guardrail window spans WINDOW_SLOTS consecutive time slots and slides by one slot.
SLOT_HOURS = 6
WINDOW_SLOTS = 4

MEMBERS_PER_BUCKET = 20_000_000


def attribution_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the output table of :func:`attribute_arriving_conversions`.

    Corrections can only add exposures, so each conversion resolves to its row with the most.
    """
    exposure_schema = "exposure_event_id bigint, exposed_at timestamp, exposures bigint"

    def deduplicate_attributions(df: DataFrame) -> DataFrame:
        aggregations = {name: f"max_by({name}, exposures)" for name in df.columns[-3:]}
        return aggregate_by(
            df, ["event_id", *MEMBER_KEYS, "occurred_at"], **aggregations
        )

    schema = f"{EVENT_KEYS}, occurred_at timestamp, {exposure_schema}"
    return warehouse.partitioned_table(
        "live.attribution", schema, EVENT_DAY, deduplicate_attributions
    )


def attribute_arriving_conversions(
    warehouse: Warehouse, source: str, hours: int = 72, pace: Pace = AVAILABLE_NOW
) -> StreamJob:
    """Write each conversion's latest exposure in the preceding ``hours`` to ``live.attribution``."""
    schema = f"{EVENT_KEYS}, event_type string, occurred_at timestamp"
    history = warehouse.partitioned_table("live.attribution_events", schema, EVENT_DAY)
    table = attribution_table(warehouse)
    lookback_days = -(-hours // 24)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        append_new_events(history, batch_df)
        # A new exposure can affect conversions on later days, each needing its full lookback window.
        affected_days = _expand_days(history.partitions_of(batch_df), 0, lookback_days)
        history_df = history.read(_expand_days(affected_days, -lookback_days, 0))
        users_df = batch_df.select(*MEMBER_KEYS).distinct()
        user_events_df = checkpoint(
            null_safe_join(history_df, users_df, MEMBER_KEYS, "left_semi")
        )
        attributed_df = attribute_conversions(
            user_events_df, hours, user_events_df.count()
        )
        with_day_df = with_columns(attributed_df, day=EVENT_DAY)
        table.append(with_day_df.filter(with_day_df["day"].isin(affected_days)))

    raw_df = open_stream(warehouse.spark, source, "outcome_events", pace)
    events_df = filter_valid_events(raw_df, ["exposure", "conversion"]).drop(
        "received_at", "page_path"
    )
    return start(events_df, write_batch, table, pace)


def monitor_guardrail(
    warehouse: Warehouse,
    source: str,
    users: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    pace: Pace = AVAILABLE_NOW,
) -> StreamJob:
    """Upsert the visit lift over sliding 24-hour windows into ``live.guardrail_windows``.

    Visitor counts are exact and limited to a snapshot of the raw ``users`` taken at stream start.
    Visits are deduplicated by user and slot before the join, which limits skew from crawlers and
    keeps the history table small.
    """
    schema = "experiment_id string, user_id bigint, variant string, slot bigint"
    day_expr = f"floor(slot * {SLOT_HOURS} / 24)"
    history = warehouse.partitioned_table("live.guardrail_visits", schema, day_expr)
    table = warehouse.keyed_table(
        "live.guardrail_windows", [*EXPERIMENT_KEYS, "window_start"]
    )
    members_df = write_bucketed_members(warehouse, users)
    arm_sizes_df = checkpoint(
        aggregate_by(members_df, EXPERIMENT_KEYS, **sums(per_arm_expressions(n="1")))
    )
    window_starts_expr = (
        f"explode(sequence(slot - {WINDOW_SLOTS - 1}, slot)) AS first_slot"
    )
    window_keys = [*EXPERIMENT_KEYS, "first_slot"]
    window_days = -(-WINDOW_SLOTS * SLOT_HOURS // 24)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_visits_df = checkpoint(join_variants(batch_df.distinct(), members_df))
        history.append(new_visits_df)
        affected_windows_df = materialize(
            new_visits_df.selectExpr(*EXPERIMENT_KEYS, window_starts_expr).distinct()
        )
        history_df = history.read(
            _expand_days(
                history.partitions_of(new_visits_df), -window_days, window_days
            )
        )
        window_visits_df = history_df.selectExpr("*", window_starts_expr).join(
            affected_windows_df, window_keys, "left_semi"
        )
        visitor_counts_df = aggregate_by(
            window_visits_df.drop("slot").distinct(),
            window_keys,
            **sums(per_arm_expressions(visit="1")),
        )
        table.upsert(
            _build_window_report(
                visitor_counts_df.join(arm_sizes_df, "experiment_id"), policy
            ),
            batch_id,
        )

    visits_df = filter_valid_events(
        open_stream(warehouse.spark, source, "outcome_events", pace), ["visit"]
    )
    visit_slots_df = with_columns(
        visits_df, slot=period_number("occurred_at", SLOT_HOURS)
    )
    return start(visit_slots_df.select(*MEMBER_KEYS, "slot"), write_batch, table, pace)


def write_bucketed_members(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Write the experiment members in raw ``users`` to a new table, bucketed and sorted by key."""
    table_name = f"live.members_{uuid.uuid4().hex[:12]}"
    num_buckets = max(users.count() // MEMBERS_PER_BUCKET + 1, 2)
    members_df = with_columns(
        members(user_fact(stage_experiment(users))), shard=EXPERIMENT_SHARD
    )
    warehouse.create_namespaces("live")
    writer = (
        members_df.repartition(num_buckets, *MEMBER_KEYS)
        .write.bucketBy(num_buckets, *MEMBER_KEYS)
        .sortBy(*MEMBER_KEYS)
    )
    path = qualify_path(warehouse.spark, warehouse.path(table_name))
    writer.saveAsTable(
        warehouse.catalog_name(table_name), "parquet", partitionBy="shard", path=path
    )
    return warehouse.read(table_name)


def join_variants(visits_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Join visits to the output of :func:`write_bucketed_members` without shuffling the members."""
    shards = [
        row[0] for row in visits_df.selectExpr(EXPERIMENT_SHARD).distinct().collect()
    ]
    return visits_df.join(
        members_df.filter(members_df["shard"].isin(shards)).drop("shard"),
        [*MEMBER_KEYS],
    )


def _expand_days(days: Iterable[int], min_offset: int, max_offset: int) -> set[int]:
    return {
        day + offset for day in days for offset in range(min_offset, max_offset + 1)
    }


def _build_window_report(visitor_counts_df: DataFrame, policy: Policy) -> DataFrame:
    return proportion_lift(visitor_counts_df, "visit").selectExpr(
        "experiment_id",
        f"timestamp_micros(first_slot * {SLOT_HOURS * HOUR_MICROS}) AS window_start",
        "visit_control AS control_visitors",
        "visit_treatment AS treatment_visitors",
        "visit_lift",
        f"visit_lift < {double(policy.guardrail_visit_floor_abs)} AS breached",
    )
