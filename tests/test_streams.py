"""Streams end in the batch result, whatever the order of arrival, the batches and the stops."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from liftgate.sources.readers import InputError, read_table, table_path
from liftgate.sources.tables import PartitionedTable
from liftgate.streaming import ingest, monitors, outcomes
from liftgate.streaming.runner import STATE_PARTITIONS, Pace
from tests.catalog import STATEMENTS
from tests.compare import assert_same_rows, run_sql
from tests.rows import timestamp_at, user, write_rows

ONE_FILE_PER_BATCH = Pace(batch_bytes=1)

STAGED_USERS_SQL = (
    f"{STATEMENTS['stage_users']} WHERE user_id IS NOT NULL AND treatment IS NOT NULL"
)

# Each job's streamed table, its static table if any, and the statement of its final result
JOBS = {
    ingest.stage_arriving_users: ("experiment_users", None, STAGED_USERS_SQL),
    ingest.ingest_events: ("outcome_events", None, STATEMENTS["stream_event_ingest"]),
    ingest.track_revisions: (
        "user_revisions",
        None,
        STATEMENTS["stream_revision_upsert"],
    ),
    monitors.monitor_lift: ("experiment_users", None, STATEMENTS["stream_live_lift"]),
    monitors.monitor_balance: (
        "experiment_users",
        None,
        STATEMENTS["stream_balance_monitor"],
    ),
    monitors.monitor_split: (
        "experiment_users",
        "experiments",
        STATEMENTS["stream_srm_windows"],
    ),
    outcomes.attribute_arriving_conversions: (
        "outcome_events",
        None,
        STATEMENTS["stream_conversion_attribution"],
    ),
    outcomes.monitor_guardrail: (
        "outcome_events",
        "experiment_users",
        STATEMENTS["stream_guardrail_windows"],
    ),
}


def patch_fail_after_write(patch: pytest.MonkeyPatch) -> None:
    write = DataFrameWriter.parquet

    def write_and_stop(*arguments, **options):
        write(*arguments, **options)
        raise InterruptedError("stopped after a write")

    patch.setattr(DataFrameWriter, "parquet", write_and_stop)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_shuffled_arrivals_and_a_stop_after_a_write(
    spark, warehouse, odd_dir, tmp_path, monkeypatch, job
):
    streamed, static, statement = JOBS[job]
    rows = pq.read_table(table_path(odd_dir, streamed))
    parts = np.array_split(np.random.default_rng(5).permutation(rows.num_rows), 3)
    tables = [read_table(spark, odd_dir, static)] if static else []

    def land_and_run(part: int):
        pq.write_table(rows.take(parts[part]), tmp_path / f"{part}.parquet")
        return job(warehouse, str(tmp_path), *tables, pace=ONE_FILE_PER_BATCH).result()

    land_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after"
    ):
        patch_fail_after_write(patch)
        land_and_run(1)
    pq.write_table(rows.slice(0, 0), tmp_path / "empty.parquet")
    assert_same_rows(land_and_run(2), run_sql(statement, odd_dir))


def make_event(
    event_id: int, event_type: str, hours: float, user_id: int | None = 1
) -> dict:
    ids = {"event_id": event_id, "experiment_id": "e", "user_id": user_id}
    return ids | {
        "event_type": event_type,
        "occurred_at": timestamp_at(hours=hours),
        "received_at": timestamp_at(days=90),
    }


def test_a_late_exposure_corrects_only_the_conversions_in_its_reach(
    warehouse, tmp_path
):
    def deliver(name: str, *events: dict) -> dict:
        write_rows(tmp_path / name, "outcome_events", events)
        rows = (
            outcomes.attribute_arriving_conversions(warehouse, str(tmp_path))
            .result()
            .collect()
        )
        return {row.event_id: (row.exposure_event_id, row.exposures) for row in rows}

    conversions = [
        make_event(number, "conversion", hours)
        for number, hours in enumerate([90, 100, 172, 173])
    ]
    first = deliver(
        "first",
        *conversions,
        make_event(10, "exposure", 20),
        make_event(11, "exposure", 28),
    )
    assert first == {0: (11, 2), 1: (11, 1), 2: (None, 0), 3: (None, 0)}
    late = deliver(
        "late",
        make_event(12, "exposure", 100),
        make_event(13, "exposure", 100, user_id=2),
    )
    assert late == {0: (11, 2), 1: (12, 2), 2: (12, 1), 3: (None, 0)}


def test_a_late_visit_updates_its_four_windows(spark, warehouse, tmp_path):
    users = spark.read.parquet(
        write_rows(tmp_path / "users", "experiment_users", [user(1, 1), user(2, 0)])
    )
    for number, visit in enumerate(
        [make_event(1, "visit", 30), make_event(2, "visit", 18, user_id=2)]
    ):
        write_rows(tmp_path / "events" / str(number), "outcome_events", [visit])
        windows = outcomes.monitor_guardrail(
            warehouse, str(tmp_path / "events"), users
        ).result()
    assert [row.visit_lift for row in windows.orderBy("window_start").collect()] == [
        -1,
        -1,
        0,
        0,
        1,
        1,
    ]


@pytest.mark.parametrize(
    ("job", "kind", "days_in_reach"),
    [
        (ingest.ingest_events, "visit", 0),
        (outcomes.attribute_arriving_conversions, "conversion", 3),
        (outcomes.monitor_guardrail, "visit", 1),
    ],
)
def test_a_batch_reads_only_the_days_that_it_touches(
    spark, warehouse, tmp_path, monkeypatch, job, kind, days_in_reach
):
    users = write_rows(tmp_path / "users", "experiment_users", [user(1, 1), user(2, 0)])
    tables = [spark.read.parquet(users)] if job is outcomes.monitor_guardrail else []
    days_read = set()
    first_day = int(timestamp_at().timestamp()) // 86_400

    def land(name: str, *days: int) -> None:
        events = [make_event(day, kind, 24 * day) for day in days]
        write_rows(tmp_path / "events" / name, "outcome_events", events)

    def read_and_note(table, partitions, read=PartitionedTable.read):
        rows = read(table, partitions)
        days = re.findall(r"part=(\d+)", str(rows.inputFiles()))
        days_read.update(int(day) - first_day for day in days)
        return rows

    for day in range(20):
        land(f"day{day}", day)
    job(warehouse, str(tmp_path / "events"), *tables, pace=ONE_FILE_PER_BATCH).result()
    land("one new and one very late", 20, 0)
    monkeypatch.setattr(PartitionedTable, "read", read_and_note)
    job(warehouse, str(tmp_path / "events"), *tables).query.awaitTermination()
    assert days_read - {20} == {
        *range(days_in_reach + 1),
        *range(20 - days_in_reach, 20),
    }


def test_visits_go_to_the_stored_members_and_not_the_reverse(
    spark, warehouse, odd_dir, no_broadcasts, capsys
):
    enrolled = outcomes.write_bucketed_members(
        warehouse, read_table(spark, odd_dir, "experiment_users")
    )
    outcomes.join_variants(
        read_table(spark, odd_dir, "outcome_events"), enrolled
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_a_stream_refuses_the_files_of_another_table(warehouse, odd_dir):
    with pytest.raises(InputError, match="f0"):
        monitors.monitor_balance(warehouse, table_path(odd_dir, "user_revisions"))


def test_invalid_events_are_quarantined_once_with_a_reason(warehouse, tmp_path):
    events = [
        make_event(1, " Visit ", 0),
        make_event(2, "ping", 0),
        make_event(3, "visit", 0, user_id=None),
    ]
    for name in ("first", "again"):
        write_rows(tmp_path / name, "outcome_events", events * 2)
    job = ingest.ingest_events(warehouse, str(tmp_path), ONE_FILE_PER_BATCH)
    assert job.result().select("event_id", "event_type", "is_late").collect() == [
        (1, "visit", True)
    ]
    rejected = job.quarantine.read().select("event_id", "reason").orderBy("event_id")
    assert rejected.collect() == [(2, "unknown_event_type"), (3, "null_user_id")]


def test_a_stop_between_the_two_outputs_loses_and_repeats_nothing(
    warehouse, tmp_path, monkeypatch
):
    write_rows(
        tmp_path / "users",
        "experiment_users",
        [user(1, 1), user(None, None), user(2, None)],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch_fail_after_write(patch)
        ingest.stage_arriving_users(warehouse, str(tmp_path)).result()
    job = ingest.stage_arriving_users(warehouse, str(tmp_path))
    assert job.result().count() == 1
    reasons = sorted(row.reason for row in job.quarantine.read().collect())
    assert reasons == ["null_treatment", "null_user_id"]


def test_state_has_few_partitions_and_the_session_keeps_its_own(
    warehouse, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "500"})
    source = write_rows(tmp_path / "users", "experiment_users", [user(1, 1)])
    job = monitors.monitor_lift(warehouse, source)
    job.result()
    assert (
        job.query.lastProgress.stateOperators[0].numShufflePartitions
        == STATE_PARTITIONS
    )
    assert warehouse.spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_a_file_with_an_old_date_is_still_taken_in(warehouse, tmp_path):
    write_rows(tmp_path / "new", "experiment_users", [user(1, 1)])
    ingest.stage_arriving_users(warehouse, str(tmp_path)).result()
    os.utime(
        write_rows(tmp_path / "old", "experiment_users", [user(2, 0)]), (10**9, 10**9)
    )
    assert ingest.stage_arriving_users(warehouse, str(tmp_path)).result().count() == 2


def test_a_stream_with_an_interval_keeps_running(warehouse, tmp_path):
    job = monitors.monitor_lift(warehouse, str(tmp_path), pace=Pace("100 milliseconds"))
    try:
        for arm in (0, 1):
            write_rows(
                tmp_path / f".{arm}",
                "experiment_users",
                [user(arm, arm, conversion=arm)],
            )
            (tmp_path / f"{arm}.parquet").hardlink_to(tmp_path / f".{arm}")
            job.query.processAllAvailable()
        assert job.query.isActive
        assert job.table.read().first().conversion_lift == 1
    finally:
        job.query.stop()
