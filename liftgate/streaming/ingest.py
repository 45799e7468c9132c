"""Streaming jobs that ingest at-least-once user, event and revision feeds into clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftgate.distributed.checkpoints import materialize
from liftgate.distributed.joins import null_safe_join
from liftgate.functions.sql import (
    HOUR_MICROS,
    with_columns,
    compute_min_max,
    period_number,
)
from liftgate.operators.events import validate_events
from liftgate.operators.repairs import MISSING_FIELD_REASON, latest_revisions
from liftgate.operators.staging import stage_experiment
from liftgate.plans.increments import revision_table
from liftgate.sources.schemas import SCHEMAS
from liftgate.sources.tables import PartitionedTable
from liftgate.sources.warehouse import Warehouse
from liftgate.streaming.runner import AVAILABLE_NOW, Pace, StreamJob, open_stream, start

# Partition expression for event tables. A redelivered event lands in the original's partition.
EVENT_DAY = period_number("occurred_at", 24)

EVENT_KEYS = "event_id bigint, experiment_id string, user_id bigint"


def event_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of valid, deduplicated events written by :func:`ingest_events`."""
    detail_schema = (
        "event_type string, occurred_at timestamp, page_path string, is_late boolean"
    )
    return warehouse.partitioned_table(
        "live.events", f"{EVENT_KEYS}, {detail_schema}", EVENT_DAY
    )


def rejected_event_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the quarantine table for :func:`ingest_events`, partitioned by day received."""
    schema = f"{SCHEMAS['outcome_events']}, reason string"
    received_day = period_number("received_at", 24)
    return warehouse.partitioned_table(
        "live.rejected_events", schema, f"coalesce({received_day}, 0)"
    )


def stage_arriving_users(
    warehouse: Warehouse, source: str, pace: Pace = AVAILABLE_NOW
) -> StreamJob:
    """Append raw users to ``live.staged_users``, quarantining rows missing an id or assignment."""
    staged_table = warehouse.batch_table("live.staged_users")
    quarantine = warehouse.batch_table("live.rejected_users")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_table.append(
            stage_experiment(batch_df.filter("reason IS NULL")), batch_id
        )
        quarantine.append(batch_df.filter("reason IS NOT NULL"), batch_id)

    raw_df = open_stream(warehouse.spark, source, "experiment_users", pace)
    return start(
        with_columns(raw_df, reason=MISSING_FIELD_REASON),
        write_batch,
        staged_table,
        pace,
        quarantine=quarantine,
    )


def ingest_events(
    warehouse: Warehouse, source: str, pace: Pace = AVAILABLE_NOW
) -> StreamJob:
    """Deduplicate events, appending valid ones to ``live.events`` and quarantining the rest.

    An event is late if it reached the collector more than an hour after it occurred.
    """
    table = event_table(warehouse)
    quarantine = rejected_event_table(warehouse)
    is_late = f"unix_micros(received_at) - unix_micros(occurred_at) > {HOUR_MICROS}"

    def write_batch(batch_df: DataFrame, _: int) -> None:
        append_new_events(
            table, with_columns(batch_df.filter("reason IS NULL"), is_late=is_late)
        )
        append_new_events(quarantine, batch_df.filter("reason IS NOT NULL"))

    raw_df = open_stream(warehouse.spark, source, "outcome_events", pace)
    return start(
        validate_events(raw_df), write_batch, table, pace, quarantine=quarantine
    )


def append_new_events(table: PartitionedTable, events_df: DataFrame) -> None:
    """Append the distinct events whose ``event_id`` is not already in the table.

    Deduplicating against the table itself catches redeliveries however late they arrive. Only the
    id column of the batch's day partitions is read, and it is semi-joined to the batch's ids so
    that Spark can broadcast those rather than the stored ids.
    """
    new_events_df = events_df.distinct()
    if table.exists():
        incoming_ids_df = materialize(events_df.select("event_id").distinct())
        stored_ids_df = table.read(table.partitions_of(events_df)).select("event_id")
        in_range_df = stored_ids_df.filter(
            stored_ids_df.event_id.between(
                *compute_min_max(incoming_ids_df, "event_id")
            )
        )
        duplicate_ids_df = null_safe_join(
            in_range_df, incoming_ids_df, ["event_id"], "left_semi"
        )
        new_events_df = new_events_df.join(duplicate_ids_df, "event_id", "left_anti")
    table.append(new_events_df)


def track_revisions(
    warehouse: Warehouse, source: str, pace: Pace = AVAILABLE_NOW
) -> StreamJob:
    """Maintain the latest revision for each user in ``live.current_revisions``.

    Withdrawn users keep a tombstone row so that a late, older revision cannot undo the withdrawal.
    Each batch appends its latest revision per user without reading the table, which resolves the
    overall latest revision on read.
    """
    table = revision_table(warehouse)
    revisions_df = open_stream(warehouse.spark, source, "user_revisions", pace)
    return start(
        revisions_df,
        lambda batch_df, _: table.append(latest_revisions(batch_df)),
        table,
        pace,
    )
