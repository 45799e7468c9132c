"""Tests for batch job outputs and idempotency."""

from __future__ import annotations

import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from liftgate import Policy, Warehouse
from liftgate.cli import COMMANDS, main
from liftgate.plans import increments, ingest, models, readout
from liftgate.queries import loading_sql, reported_sql
from liftgate.sources.readers import EmptyInputError, InputError, read_table, table_path
from liftgate.sources.tables import KeyedTable
from liftgate.sources.warehouse import MissingDatasetError, Run
from tests.catalog import STATEMENTS
from tests.compare import assert_same_rows, run_sql
from tests.rows import timestamp_at, collect_by_key, make_df, user, write_rows


@pytest.fixture
def users_path(odd_dir) -> str:
    return table_path(odd_dir, "experiment_users")


def count_quarantine_reasons(quarantined_df, column="reason") -> Counter:
    return Counter(row[column] for row in quarantined_df.select(column).collect())


def test_export_writes_two_partitions_and_rerun_overwrites_them(
    spark, warehouse, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), warehouse.prefix)
    for size in (8, 5):
        rows = [
            {"source_pos": -n, "f0": float(n), "f1": float("nan")} for n in range(size)
        ]
        ingest.extract_and_export(
            warehouse, write_rows(tmp_path / f"{size}", "source_extract", rows)
        )
    export_dir = Path(warehouse.location(warehouse.datasets()[ingest.TRIAL_EXPORT]))
    halves = [
        pq.read_table(export_dir / f"half={half}").sort_by("user_id") for half in (1, 2)
    ]
    assert [half.column(0).to_pylist() for half in halves] == [[1, 2], [3, 4, 5]]
    assert [half["f0"].to_pylist() for half in halves] == [[4, 3], [2, 1, 0]]
    assert warehouse.read("raw.trial_profile").first().row_count == 5
    assert (
        collect_by_key(warehouse.read("raw.trial_missing_values"), "column_name")[
            "f1"
        ].missing_count
        == 5
    )


def test_split_export_supports_custom_part_count(spark, warehouse):
    users_df = spark.range(1, 11).toDF("user_id")
    parts_df = ingest.split_export(warehouse, users_df, row_count=10, parts=4)
    assert [row.part for row in parts_df.orderBy("user_id").collect()] == [
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        4,
        4,
        4,
    ]


def test_load_raw_table_is_idempotent(spark, warehouse, odd_dir, users_path):
    for _ in range(2):
        ingest.load_raw_table(warehouse, users_path)
    assert spark.catalog.databaseExists(warehouse.catalog_name("analytics"))
    assert_same_rows(
        warehouse.read(ingest.RAW_USERS), run_sql(loading_sql.READ_RAW, odd_dir)
    )


def test_each_uploaded_line_is_staged_or_quarantined(spark, warehouse, odd_dir):
    for _ in range(2):
        staged_df, quarantined_df = ingest.ingest_uploads(
            warehouse, table_path(odd_dir, "landing_lines")
        )
    line_ids_df = staged_df.select("line_id").union(quarantined_df.select("line_id"))
    assert_same_rows(
        line_ids_df, read_table(spark, odd_dir, "landing_lines").select("line_id")
    )
    assert set(count_quarantine_reasons(quarantined_df)) == {
        "null_line",
        "wrong_field_count",
        "not_a_number",
        "out_of_range",
    }


def test_repair_row_counts_reconcile_with_source(spark, warehouse, odd_dir, users_path):
    clean_df, quarantined_df = ingest.repair_users(warehouse, users_path)
    reason_counts = count_quarantine_reasons(quarantined_df)
    assert set(reason_counts) == {"null_user_id", "null_treatment", "in_both_arms"}
    valid_count = clean_df.selectExpr("sum(source_rows)").first()[0]
    assert (
        valid_count + reason_counts.total()
        == read_table(spark, odd_dir, "experiment_users").count()
    )
    assert {"f0", "f11", "assigned_at"} <= set(clean_df.columns)


def test_models_are_readable_by_name_after_rebuild(
    warehouse, sample_dir, odd_dir, users_path
):
    models.build_models(warehouse, table_path(sample_dir, "experiment_users"))
    models.build_models(warehouse, users_path)
    statements = STATEMENTS | {"population": STATEMENTS["experiment_population"]}
    for name in [*models.LAYERS, "source_tests"]:
        assert_same_rows(
            warehouse.read(f"analytics.{name}"), run_sql(statements[name], odd_dir)
        )


def simulate_interrupted_publish(warehouse, source_path, monkeypatch) -> None:
    """Publish with a different policy and fail before the last table is written."""

    def fail_on_segment_counts(run, name, df, original_write=Run.write):
        if name.endswith("segment_counts"):
            raise InterruptedError
        return original_write(run, name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Run, "write", fail_on_segment_counts)
        readout.publish_readout(
            warehouse, source_path, Policy(practical_threshold_abs=0.5)
        )


def test_new_session_reads_previous_tables_after_interrupted_publish(
    spark, warehouse, odd_dir, users_path, sample_dir, monkeypatch
):
    names = [
        row.dataset for row in readout.publish_readout(warehouse, users_path).collect()
    ]
    simulate_interrupted_publish(
        warehouse, table_path(sample_dir, "experiment_users"), monkeypatch
    )
    reopened = Warehouse(
        spark.newSession(), warehouse.root, f"{warehouse.prefix}later_"
    )
    reopened.attach()
    for name in names:
        assert_same_rows(
            reopened.read(f"analytics.{name}"), run_sql(STATEMENTS[name], odd_dir)
        )
    assert len(reopened.superseded()) == 7


def test_publish_retry_writes_all_six_tables(
    warehouse, odd_dir, users_path, monkeypatch
):
    simulate_interrupted_publish(warehouse, users_path, monkeypatch)
    inventory = readout.publish_readout(warehouse, users_path).collect()
    assert len(inventory) == 6
    for name, *_ in inventory:
        assert_same_rows(
            warehouse.read(f"analytics.{name}"), run_sql(STATEMENTS[name], odd_dir)
        )
    quarantined = collect_by_key(
        warehouse.read("quarantine.experiment_readout"), "experiment_id"
    )
    assert quarantined["one_arm"].problem == "empty_arm"
    assert quarantined["inflated"].problem == "count_out_of_range"


def test_rejected_reports_are_quarantined_with_reason(warehouse, odd_dir):
    _, rejected_df = readout.run_reported_results(
        warehouse, table_path(odd_dir, "reported_counts")
    )
    expected_sql = f"""
        SELECT report_id, problem FROM ({reported_sql.COUNT_VALIDATION}) WHERE NOT accepted"""
    assert_same_rows(
        rejected_df.select("report_id", "problem"), run_sql(expected_sql, odd_dir)
    )


def test_each_reported_segment_is_accepted_or_quarantined(spark, warehouse, odd_dir):
    valid_df, rejected_df = readout.run_reported_segments(
        warehouse, table_path(odd_dir, "reported_segments")
    )
    reason_counts = count_quarantine_reasons(rejected_df, "problem")
    assert set(reason_counts) == {"missing_count", "empty_arm", "count_out_of_range"}
    assert (
        valid_df.count() + reason_counts.total()
        == read_table(spark, odd_dir, "reported_segments").count()
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (readout.publish_readout, "experiment_users"),
        (readout.run_reported_results, "reported_counts"),
        (readout.run_reported_segments, "reported_segments"),
    ],
)
def test_empty_input_raises(warehouse, tmp_path, job, table):
    with pytest.raises(EmptyInputError, match="holds no rows"):
        job(warehouse, write_rows(tmp_path / "empty.parquet", table, []))


def test_schema_mismatch_preserves_existing_results(warehouse, odd_dir, users_path):
    expected_df = readout.run_experiment_readout(warehouse, users_path).kept
    with pytest.raises(
        InputError, match="lacks treatment, conversion, visit, exposure"
    ):
        readout.run_experiment_readout(warehouse, table_path(odd_dir, "outcome_events"))
    assert_same_rows(*warehouse.snapshot("analytics.experiment_readout"), expected_df)


@pytest.mark.parametrize(
    "ids", ["1, 2, 2, 4", "0, 1, 2", "2, 3", "1, 3", "1, NULL, 3", "-1, 1, 3"]
)
def test_load_check_rejects_invalid_ids(spark, ids):
    with pytest.raises(readout.LoadCheckError):
        readout.require_consecutive_ids(
            spark.sql(f"SELECT explode(array({ids})) AS user_id")
        )


def test_load_check_accepts_ids_spanning_multiple_bitmaps(spark):
    readout.require_consecutive_ids(spark.range(1, 100_001).toDF("user_id"))


@pytest.mark.parametrize("job", [increments.revise_users, increments.refresh_readout])
def test_applying_revisions_is_idempotent(spark, warehouse, odd_dir, users_path, job):
    revisions_df = read_table(spark, odd_dir, "user_revisions")
    first_run_df = job(warehouse, users_path, revisions_df)
    assert_same_rows(
        job(warehouse, users_path, revisions_df.union(revisions_df)), first_run_df
    )


def test_late_arriving_revision_does_not_overwrite_newer_one(
    spark, warehouse, tmp_path
):
    source_path = write_rows(
        tmp_path / "users", "experiment_users", [user(1, 1), user(2, 0)]
    )
    newer = [
        user(1, 1, conversion=1, revision_id=1),
        user(2, 0, is_deleted=True, revision_id=2),
    ]
    older = [user(1, 1, revision_id=3), user(2, 0, revision_id=4)]
    for batch, day in ((newer, 2), (older, 1)):
        revisions_df = make_df(
            spark,
            "user_revisions",
            [row | {"revised_at": timestamp_at(days=day)} for row in batch],
        )
        merged_df = increments.revise_users(warehouse, source_path, revisions_df)
    assert merged_df.select("user_id", "conversion").collect() == [(1, 1)]


@pytest.mark.parametrize("first", ["revision_id % 2 = 1", "is_deleted <=> true"])
def test_incremental_merge_matches_full_merge(
    spark, warehouse, odd_dir, users_path, first
):
    revisions_df = read_table(spark, odd_dir, "user_revisions")
    for predicate in first, f"NOT ({first})":
        merged_df = increments.revise_users(
            warehouse, users_path, revisions_df.filter(predicate)
        )
    expected = run_sql(STATEMENTS["apply_user_revisions"], odd_dir)
    assert_same_rows(merged_df.select(expected.column_names), expected)


def test_refresh_recomputes_only_revised_experiments(spark, warehouse, tmp_path):
    def write_source(name: str, conversion: int) -> str:
        arms = {"kept": (0, 1), "lost": (0, 1), "gained": (1, 1)}
        rows = [
            user(user_id, arm, experiment_id=experiment_id, conversion=conversion)
            for experiment_id, assignments in arms.items()
            for user_id, arm in enumerate(assignments)
        ]
        return write_rows(tmp_path / name, "experiment_users", rows)

    base_revision = {"user_id": 0, "revised_at": timestamp_at()}
    changes = [
        base_revision | {"revision_id": 1, "experiment_id": "lost", "is_deleted": True},
        base_revision | {"revision_id": 2, "experiment_id": "gained", "treatment": 0},
    ]
    revisions_df = spark.read.parquet(
        write_rows(tmp_path / "revisions", "user_revisions", changes)
    )
    increments.refresh_readout(
        warehouse, write_source("before", 0), revisions_df.limit(0)
    )
    rows = collect_by_key(
        increments.refresh_readout(warehouse, write_source("after", 1), revisions_df),
        "experiment_id",
    )
    assert {
        name: (row.refreshed, row.treatment_conversions) for name, row in rows.items()
    } == {
        "kept": (False, 0),
        "gained": (True, 1),
    }
    assert (rows["kept"].previous_decision, rows["gained"].previous_decision) == (
        "Do Not Roll Out",
        None,
    )


def test_incremental_refresh_matches_full_refresh(
    spark, warehouse, odd_dir, users_path
):
    revisions_df = read_table(spark, odd_dir, "user_revisions")
    for predicate in ("revision_id % 2 = 1", "revision_id % 2 = 0"):
        refreshed_df = increments.refresh_readout(
            warehouse, users_path, revisions_df.filter(predicate)
        )
    expected = run_sql(STATEMENTS["refresh_revised_results"], odd_dir)
    assert_same_rows(refreshed_df.select(expected.column_names), expected)


def test_files_are_counted_exactly_once_despite_late_arrival_and_failure(
    warehouse, odd_dir, users_path, tmp_path, monkeypatch
):
    users = pq.read_table(users_path).sort_by("loaded_at")
    landing_dir = tmp_path / "our loads"
    older, newer = np.array_split(np.arange(users.num_rows), 2)
    landing_dir.mkdir()

    def write_and_count(file_name: str, row_indices: np.ndarray):
        pq.write_table(users.take(row_indices), landing_dir / file_name)
        return increments.count_new_loads(warehouse, str(landing_dir), parts=2)

    def upsert_then_fail(table, *args, original_upsert=KeyedTable.upsert):
        original_upsert(table, *args)
        raise InterruptedError

    write_and_count("newer", newer[::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Interrupt"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        write_and_count("older", older)
    write_and_count("same hours [2]", newer[1::2])
    counts_df = increments.count_new_loads(warehouse, str(landing_dir))
    assert_same_rows(counts_df, run_sql(loading_sql.INCREMENTAL_ARM_COUNTS, odd_dir))


@pytest.mark.parametrize(
    ("job", "column"),
    [(readout.run_experiment_readout, "f7"), (increments.count_new_loads, "loaded_at")],
)
def test_missing_column_fails_job_before_writing(warehouse, tmp_path, job, column):
    valid_path = write_rows(
        tmp_path / "good", "experiment_users", [user(1, 0), user(2, 1)]
    )
    pq.write_table(
        pq.read_table(valid_path).rename_columns({column: "other"}), tmp_path / "bad"
    )
    job(warehouse, valid_path)
    files_before = set(Path(warehouse.root).rglob("*"))
    with pytest.raises(InputError, match=f"lacks {column}"):
        job(warehouse, str(tmp_path / "bad"))
    assert set(Path(warehouse.root).rglob("*")) == files_before


def test_exclusions_propagate_to_all_models(spark, warehouse, tmp_path):
    users = [
        user(1, 0),
        user(1, 1, assigned_at=timestamp_at(days=1)),
        user(2, 1),
        user(3, 1, conversion=1),
    ]
    source_path = write_rows(tmp_path / "users", "experiment_users", users)
    exclusions_df = make_df(
        spark, "user_exclusions", [{"user_id": 3, "exclude_reason": " Bot"}]
    )
    models.build_models(warehouse, source_path, exclusions=exclusions_df)
    assert sorted(warehouse.read("analytics.population").collect()) == [
        ("e", 1, "Control", True, None),
        ("e", 2, "Treatment", True, None),
        ("e", 3, "Treatment", False, "bot"),
    ]
    (row,) = warehouse.read("analytics.results_input").collect()
    assert (row.n_control, row.n_treatment, row.conv_treatment, row.srm_status) == (
        2,
        1,
        0,
        "pass",
    )
    assert warehouse.read("analytics.analysis_views").count() == 6


def test_new_process_reads_all_models_by_name_without_writing(warehouse, users_path):
    row_counts = {
        name: count
        for name, _, count in models.build_models(warehouse, users_path).collect()
    }
    script = f"""
from liftgate import Warehouse, build_session
spark = build_session("local[2]", {{"spark.sql.warehouse.dir": {warehouse.root!r}}})
Warehouse(spark, {warehouse.root!r}).attach()
print({{name: spark.table("analytics." + name).count() for name in {list(row_counts)}}})"""
    files_before = set(Path(warehouse.root).rglob("*"))
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
    )
    assert str(row_counts) in stdout.decode()
    assert set(Path(warehouse.root).rglob("*")) == files_before
    with pytest.raises(MissingDatasetError, match="lacks analytics.experiment_readout"):
        models.reconcile_conversions(warehouse)


def test_cli_forwards_policy_options(warehouse, users_path, capsys):
    options = ["--prefix", warehouse.prefix, "--guardrail-visit-floor-abs", "-0.25"]
    assert main(["readout", users_path, warehouse.root, *options]) == 0
    assert "Rows set aside in quarantine" in capsys.readouterr().out
    assert (
        warehouse.read("analytics.experiment_readout").first().min_visit_lift_floor
        == -0.25
    )


def test_cli_runs_streaming_job_with_registry_table(warehouse, odd_dir, users_path):
    registry_args = ["--registry", table_path(odd_dir, "experiments")]
    assert main(["monitor-split", users_path, warehouse.root, *registry_args]) == 0
    expected = run_sql(STATEMENTS["stream_srm_windows"], odd_dir)
    assert_same_rows(warehouse.keyed_table("live.daily_split").read(), expected)


def test_cli_reports_empty_input(warehouse, tmp_path, capsys):
    empty_path = write_rows(tmp_path / "empty.parquet", "experiment_users", [])
    assert main(["publish", empty_path, warehouse.root]) == 1
    assert "holds no rows" in capsys.readouterr().err


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "warehouse" in capsys.readouterr().out
