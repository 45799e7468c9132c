"""Incrementally update stored tables as corrections and new loads arrive.

These tables are in the ``live`` namespace. Each step is append-only and writes only changed rows.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

from liftgate.distributed.checkpoints import materialize
from liftgate.functions.sql import (
    with_columns,
    compute_min_max,
    period_number,
    struct,
    aggregate_by,
)
from liftgate.operators.population import user_fact
from liftgate.operators.readouts import experiment_readout
from liftgate.operators.repairs import apply_revisions, latest_revisions
from liftgate.operators.staging import stage_experiment
from liftgate.operators.trends import (
    EXPERIMENT_DAY,
    merge_daily_counts,
    daily_arm_counts,
)
from liftgate.policy import DEFAULT_POLICY, Policy
from liftgate.sources.readers import read_source
from liftgate.sources.schemas import (
    EXPERIMENT_KEYS,
    EXPERIMENT_SHARD,
    SCHEMAS,
    TIMESTAMP_COLUMNS,
)
from liftgate.sources.tables import PartitionedTable
from liftgate.sources.user_store import read_experiments
from liftgate.sources.warehouse import Warehouse
from liftgate.streaming.runner import AVAILABLE_NOW, open_stream, start

_USERS = "live.users"
_REVISIONS = "live.applied_revisions"
_FIRST_DECISIONS = "live.first_decisions"


def revision_table(
    warehouse: Warehouse, name: str = "live.current_revisions"
) -> PartitionedTable:
    """Return a table that accepts out-of-order revisions and resolves each user's latest on read."""
    schema = SCHEMAS["user_revisions"]
    return warehouse.partitioned_table(name, schema, EXPERIMENT_SHARD, latest_revisions)


def revise_users(warehouse: Warehouse, source: str, revisions: DataFrame) -> DataFrame:
    """Merge updates, inserts and deletes into the stored users and return the result.

    The first run saves the source users as an immutable base table. Revisions are stored
    separately, and :func:`revised_users` applies the latest ones on read. They can therefore arrive
    in any batches and in any order, and a user who is deleted and later restored keeps their features.
    """
    if _USERS not in warehouse.datasets():
        warehouse.save_table(_USERS, read_source(warehouse.spark, source))
    revision_table(warehouse, _REVISIONS).append(latest_revisions(revisions))
    return revised_users(warehouse)


def revised_users(warehouse: Warehouse) -> DataFrame:
    """Return the current users maintained by :func:`revise_users`, each with its ``row_state``."""
    (users,) = warehouse.snapshot(_USERS)
    return apply_revisions(users, revision_table(warehouse, _REVISIONS).read())


def refresh_readout(
    warehouse: Warehouse,
    source: str,
    revisions: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Recompute only the revised experiments, and upsert or soft-delete their stored results.

    The first run publishes the readout of the unrevised source as ``live.experiment_readout`` and
    saves its decisions. Revisions may arrive in multiple batches and in any order; all are stored in
    ``live.readout_revisions``. If the source is partitioned by experiment, later runs read only the
    revised experiments' files. Returns the full table, with the initial decision as
    ``previous_decision`` and a flag for whether the row has ever been ``refreshed``.
    """

    def compute_readout(users: DataFrame) -> DataFrame:
        return experiment_readout(user_fact(stage_experiment(users)), policy)

    table = warehouse.keyed_table("live.experiment_readout", EXPERIMENT_KEYS)
    if _FIRST_DECISIONS not in warehouse.datasets():
        table.upsert(
            with_columns(
                compute_readout(read_source(warehouse.spark, source)), refreshed="false"
            ),
            0,
        )
        decisions = table.read().selectExpr(
            *EXPERIMENT_KEYS, "decision AS previous_decision"
        )
        warehouse.save_table(_FIRST_DECISIONS, decisions)
    affected_keys = materialize(revisions.select(*EXPERIMENT_KEYS).distinct())
    users = read_experiments(warehouse.spark, source, affected_keys)
    revision_log = revision_table(warehouse, "live.readout_revisions")
    revision_log.append(latest_revisions(revisions))
    current_revisions = revision_log.read(
        revision_log.partitions_of(affected_keys)
    ).join(affected_keys, "experiment_id", "left_semi")
    # An experiment that can no longer be analysed gets a tombstone row with a null decision.
    results = affected_keys.join(
        compute_readout(apply_revisions(users, current_revisions)),
        "experiment_id",
        "left",
    )
    _, last_version = compute_min_max(table.history(), "_version")
    table.upsert(with_columns(results, refreshed="true"), (last_version or 0) + 1)
    current = table.read().filter("decision IS NOT NULL")
    return current.join(*warehouse.snapshot(_FIRST_DECISIONS), "experiment_id", "left")


def count_new_loads(warehouse: Warehouse, source: str, parts: int = 1) -> DataFrame:
    """Merge counts from files that arrived since the last run into ``live.daily_arm_counts``.

    A file stream picks up each file once, regardless of its arrival time or the age of its rows.
    New files are scanned once and merged as ``parts`` successive loads split by ``loaded_at``.
    Progress is checkpointed in ``live.finished_loads``, so an interrupted run can resume. Files
    are identified by path and must not change after they arrive.
    """
    table = warehouse.keyed_table("live.daily_arm_counts", EXPERIMENT_DAY)
    progress_table = warehouse.keyed_table(
        "live.finished_loads", ["batch", "last_hour"]
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly = materialize(_hourly_counts(batch_df))
        previous_counts = hourly.drop("hour").limit(0)
        if table.exists():
            stored = table.read(f"_version.batch < {batch_id}")
            previous_counts = materialize(
                stored.join(hourly, [*EXPERIMENT_DAY], "left_semi")
            )
        pending = hourly
        if progress_table.exists():
            _, last_merged_hour = compute_min_max(
                progress_table.history().filter(f"batch = {batch_id}"), "last_hour"
            )
            pending = (
                hourly
                if last_merged_hour is None
                else hourly.filter(f"hour > {last_merged_hour}")
            )
        for start_hour, end_hour in _split_hour_ranges(pending, parts):
            load_counts = hourly.filter(f"hour >= {start_hour} AND hour < {end_hour}")
            totals = merge_daily_counts(
                previous_counts, hourly.filter(f"hour < {end_hour}").drop("hour")
            )
            # Totals never decrease, so the largest is the latest however an interrupted run was split.
            version = struct(
                {"batch": f"{batch_id}L", "rows": "n_control + n_treatment"}
            )
            table.upsert(
                totals.join(load_counts, [*EXPERIMENT_DAY], "left_semi"), version
            )
            load_size = aggregate_by(
                load_counts, [], row_count="coalesce(sum(n_control + n_treatment), 0)"
            )
            progress_table.upsert(
                with_columns(
                    load_size, batch=f"{batch_id}L", last_hour=f"{end_hour - 1}L"
                ),
                batch_id,
            )

    stream = open_stream(
        warehouse.spark,
        source,
        "experiment_users",
        AVAILABLE_NOW,
        also=TIMESTAMP_COLUMNS,
    )
    start(stream, merge_batch, table, AVAILABLE_NOW).query.awaitTermination()
    if table.exists():
        return table.read()
    return _hourly_counts(warehouse.spark.createDataFrame([], stream.schema)).drop(
        "hour"
    )


def _split_hour_ranges(hourly: DataFrame, parts: int) -> list[tuple[int, int]]:
    """Split the rows' hour range into at most ``parts`` half-open ranges of near-equal length."""
    first, last = compute_min_max(hourly, "hour")
    if first is None:
        return []
    boundaries = {
        first + (last + 1 - first) * part // parts for part in range(parts + 1)
    }
    return list(pairwise(sorted(boundaries)))


def _hourly_counts(raw: DataFrame) -> DataFrame:
    """Compute daily counts per load ``hour``. A null ``loaded_at`` defaults to the Unix epoch."""
    fact = user_fact(stage_experiment(raw, keep=TIMESTAMP_COLUMNS))
    return daily_arm_counts(
        with_columns(fact, hour=f"nvl({period_number('loaded_at', 1)}, 0)"), ["hour"]
    )
