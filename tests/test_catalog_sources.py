"""Tests for jobs that read catalog tables and views, and for users partitioned by experiment."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from liftgate import Warehouse
from liftgate.cli import main
from liftgate.plans import increments, ingest, models, readout
from liftgate.sources.readers import (
    EmptyInputError,
    MissingInputError,
    SchemaError,
    read_source,
    read_table,
)
from liftgate.sources.user_store import read_experiments
from tests.catalog import STATEMENTS
from tests.compare import assert_same_rows, run_sql
from tests.rows import timestamp_at, collect_by_key, make_df, user, write_rows

EXPERIMENT_IDS = [
    "e",
    "E",
    "",
    "007",
    "a/b=c",
    "long " * 100,
    "__HIVE_DEFAULT_PARTITION__",
]
USERS = [
    user(arm, arm, experiment_id=name, f0=1.0)
    for name in EXPERIMENT_IDS
    for arm in (0, 1)
]


@pytest.fixture
def stored(spark, warehouse) -> str:
    ingest.store_users(warehouse, make_df(spark, "experiment_users", USERS))
    return warehouse.catalog_name(ingest.ALL_USERS)


def corrupt_other_experiments(warehouse, experiment_id: str) -> None:
    """Corrupt the files of every experiment except ``experiment_id`` so that reading them fails."""
    for file in Path(warehouse.root).glob("runs/*/raw.users/*/*.parquet"):
        if pq.ParquetFile(file).read()["experiment_id"][0].as_py() != experiment_id:
            file.write_bytes(bytes(file.stat().st_size))


def test_experiment_ids_round_trip_and_filter_prunes_partitions(
    spark, warehouse, stored
):
    assert_same_rows(
        read_source(spark, stored), make_df(spark, "experiment_users", USERS)
    )
    corrupt_other_experiments(warehouse, "")
    filtered_df = spark.sql(f"SELECT user_id FROM {stored} WHERE experiment_id = ''")
    assert sorted(filtered_df.collect()) == [(0,), (1,)]


def test_refresh_reads_only_revised_experiment_partitions(
    spark, warehouse, stored, capsys
):
    revisions_df = make_df(
        spark, "user_revisions", [user(1, 1, conversion=1, revised_at=timestamp_at())]
    )
    increments.refresh_readout(warehouse, stored, revisions_df.limit(0))
    read_experiments(spark, stored, revisions_df).explain("formatted")
    assert "dynamicpruningexpression(experiment_key" in capsys.readouterr().out
    corrupt_other_experiments(warehouse, "e")
    rows = collect_by_key(
        increments.refresh_readout(warehouse, stored, revisions_df), "experiment_id"
    )
    assert {name: rows[name].treatment_conversions for name in EXPERIMENT_IDS} == {
        n: n == "e" for n in EXPERIMENT_IDS
    }


def test_view_with_uppercase_columns_matches_file_source_results(
    spark, warehouse, odd_dir
):
    users_df = read_table(spark, odd_dir, "experiment_users")
    view_name = f"{warehouse.prefix}view"
    users_df.selectExpr(
        *(f"{c} AS {c.upper()}" for c in users_df.columns[-3::-1])
    ).createTempView(view_name)
    spark.table(view_name).write.saveAsTable(f"{view_name}_rows", "json")
    spark.sql(f"CREATE VIEW {view_name}_kept AS SELECT * FROM {view_name}_rows")
    readout.run_experiment_readout(warehouse, view_name)
    models.build_models(warehouse, f"default.{view_name}_kept")
    reopened = Warehouse(
        spark.newSession(), warehouse.root, f"{warehouse.prefix}later_"
    )
    reopened.attach()
    for dataset in "experiment_readout", "user_fact", "segment_counts":
        expected = run_sql(STATEMENTS[dataset], odd_dir)
        assert_same_rows(reopened.read(f"analytics.{dataset}"), expected)
    spark.sql(f"DROP VIEW {view_name}_kept")
    attached = reopened.attach()
    assert (
        "analytics.segment_counts" in attached and "analytics.user_fact" not in attached
    )


@pytest.mark.parametrize(
    "job",
    [models.build_models, readout.run_experiment_readout, readout.publish_readout],
)
def test_missing_empty_or_schema_mismatched_source_raises_clear_error(
    spark, warehouse, job
):
    users_df = make_df(spark, "experiment_users", USERS)
    view_name = f"{warehouse.prefix}source"
    with pytest.raises(MissingInputError, match=view_name):
        job(warehouse, view_name)
    users_df.limit(0).createTempView(view_name)
    with pytest.raises(EmptyInputError, match=view_name):
        job(warehouse, view_name)
    users_df.drop("f4").withColumn(
        "visit", users_df.experiment_id
    ).createOrReplaceTempView(view_name)
    with pytest.raises(SchemaError, match="lacks f4; has visit as string"):
        job(warehouse, view_name)


def test_cli_resolves_stored_users_by_catalog_name_across_runs(warehouse, tmp_path):
    source = write_rows(tmp_path / "users", "experiment_users", USERS)
    store_args, readout_args = (
        ["--prefix", warehouse.prefix + run] for run in ("first_", "")
    )
    assert (
        main(["store-users", source, warehouse.root, "--format", "orc", *store_args])
        == 0
    )
    assert (
        main(
            [
                "readout",
                warehouse.catalog_name("raw.users"),
                warehouse.root,
                *readout_args,
            ]
        )
        == 0
    )
    assert warehouse.read("analytics.experiment_readout").count() == len(EXPERIMENT_IDS)
