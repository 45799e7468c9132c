"""Test table storage, the warehouse and the source readers."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from liftgate import Warehouse
from liftgate.sources.readers import read_raw
from liftgate.sources.schemas import TRIAL_USERS_SCHEMA
from tests.compare import assert_same_rows
from tests.rows import make_df, user


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key string, value int").coalesce(
        1
    )


def contents(df) -> list[tuple]:
    return df.orderBy("key", "value").collect()


def inject_write_failure(df):
    return df.selectExpr("key", "IF(value > 0, raise_error('stopped'), value) AS value")


def test_upsert_keeps_highest_version_per_key_regardless_of_write_order(
    warehouse, pairs
):
    table = warehouse.keyed_table("live.t", ["key"])
    table.upsert(pairs(("a", 1), ("b", 1), (None, 1)), 1)
    initial_df = table.read()
    table.upsert(pairs(("b", None), ("d", 3)), 3)
    for _ in range(2):
        table.upsert(pairs(("b", 2), (None, 2)), 2)
    reloaded_df = warehouse.keyed_table("live.t").read()
    assert contents(reloaded_df) == [(None, 2), ("a", 1), ("b", None), ("d", 3)]
    assert initial_df.count() == 3


def test_append_is_idempotent_per_batch_id(warehouse, pairs):
    for batch_id in (1, 11, 1, 11):
        warehouse.batch_table("live.t").append(pairs(("a", 1)), batch_id)
    assert warehouse.batch_table("live.t").read().count() == 2


def test_failed_write_leaves_table_unchanged(warehouse, pairs):
    table = warehouse.batch_table("live.t")
    table.append(pairs(("a", 1)), 1)
    with pytest.raises(PySparkException, match="stopped"):
        table.append(inject_write_failure(pairs(("b", 1))), 2)
    assert contents(table.read()) == [("a", 1)]
    table.append(pairs(("b", 1)), 2)
    assert table.read().count() == 2


def test_partitioned_table_ignores_uncommitted_files(warehouse, pairs):
    table = warehouse.partitioned_table("live.t", "key string, value int", "value % 2")
    assert contents(table.read()) == []
    pairs(("staged", 1)).write.parquet(f"{table.path}/rows/_temporary/0/task_1/part=1")
    table.append(pairs(("a", 1), ("b", 2)))
    assert contents(table.read()) == [("a", 1), ("b", 2)]
    assert contents(table.read([0, 5])) == [("b", 2)]


def test_reading_missing_table_or_upserting_without_keys_raises(warehouse, pairs):
    for table in warehouse.keyed_table("live.absent"), warehouse.batch_table(
        "live.absent"
    ):
        with pytest.raises(FileNotFoundError):
            table.read()
    with pytest.raises(ValueError, match="keys"):
        warehouse.keyed_table("live.t").upsert(pairs(), 1)


def test_save_table_overwrites_rows_and_schema(warehouse, pairs):
    warehouse.save_table("analytics.t", pairs(("a", 1)))
    doubled_df = warehouse.read("analytics.t").selectExpr("key", "value * 2 AS value")
    assert contents(warehouse.save_table("analytics.t", doubled_df)) == [("a", 2)]
    warehouse.save_table("analytics.t", pairs().select("key"))
    assert warehouse.read("analytics.t").columns == ["key"]
    assert warehouse.read("analytics.t").isEmpty()


def test_save_tables_is_atomic_on_write_failure(warehouse, pairs):
    warehouse.save_tables(
        {"analytics.a": pairs(("a", 1)), "analytics.b": pairs(("b", 1))}
    )
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.save_tables(
            {
                "analytics.a": pairs(("a", 2)),
                "analytics.b": inject_write_failure(pairs(("b", 2))),
            }
        )
    assert contents(warehouse.read("analytics.a")) == [("a", 1)]
    assert contents(*warehouse.snapshot("analytics.a")) == [("a", 1)]


def test_attach_recovers_all_tables_after_failure_following_commit(
    warehouse, pairs, monkeypatch
):
    def fail_registration(*_):
        raise InterruptedError

    table_names = ["analytics.a", "analytics.b"]
    for value in range(4):
        warehouse.save_tables(dict.fromkeys(table_names, pairs(("old", value))))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "_register", fail_registration)
        warehouse.save_tables(dict.fromkeys(table_names, pairs(("new", 4))))
    assert warehouse.attach() == table_names
    assert [contents(warehouse.read(name)) for name in table_names] == [
        [("new", 4)]
    ] * 2
    assert len(warehouse.superseded()) == 8


def test_save_table_does_not_overwrite_managed_table(warehouse, pairs):
    warehouse.create_namespaces("analytics")
    pairs(("theirs", 1)).write.saveAsTable(warehouse.catalog_name("analytics.t"))
    with pytest.raises(ValueError, match="not a table of this warehouse"):
        warehouse.save_table("analytics.t", pairs(("ours", 1)))
    warehouse.spark.catalog.refreshTable(warehouse.catalog_name("analytics.t"))
    assert contents(warehouse.read("analytics.t")) == [("theirs", 1)]


def test_warehouse_supports_relative_path_with_spaces(
    spark, warehouse, pairs, tmp_path
):
    root = (tmp_path / "our tables").relative_to(Path.cwd(), walk_up=True)
    relative_warehouse = Warehouse(spark, str(root), warehouse.prefix)
    for value in (1, 2):
        assert contents(
            relative_warehouse.save_table("analytics.t", pairs(("a", value)))
        ) == [("a", value)]


@pytest.mark.parametrize("format", ["parquet", "orc", "csv", "json", "table"])
def test_read_raw_loads_users_from_supported_formats(
    spark, warehouse, tmp_path, format
):
    users_df = make_df(
        spark, "experiment_users", [user(2**53 + 1, 1, f0=0.1), user(None, None)]
    )
    trial_df = users_df.drop("experiment_id", "assigned_at", "loaded_at")
    if format == "table":
        warehouse.save_table("raw.users", users_df)
        source = warehouse.catalog_name("raw.users")
    else:
        source = str(tmp_path / "users")
        trial_df.write.save(source, format)
    assert_same_rows(read_raw(spark, source, TRIAL_USERS_SCHEMA, format), trial_df)
