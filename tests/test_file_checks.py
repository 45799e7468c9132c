"""Tests for validating each file against the declared schema, using synthetic invalid files."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException

from liftgate.plans import deliveries, ingest, readout
from liftgate.sources import footers
from liftgate.sources.readers import (
    MissingInputError,
    SchemaError,
    read_raw,
    read_source,
)
from liftgate.sources.scans import find_unvalidated_scans
from liftgate.sources.schemas import SCHEMAS
from liftgate.streaming.monitors import monitor_lift
from liftgate.streaming.runner import Pace
from tests.compare import assert_same_rows
from tests.rows import arrow_table, collect_by_key, user

VALID_USERS = arrow_table(
    "experiment_users", [user(1, 0, conversion=1, f11=0.5), user(2, 1, visit=1)]
)


def cast_column(name: str, dtype: pa.DataType) -> pa.Table:
    return VALID_USERS.set_column(
        VALID_USERS.column_names.index(name), name, VALID_USERS[name].cast(dtype)
    )


COMPATIBLE_TABLES = {
    "as declared": VALID_USERS,
    "reversed": pa.table(
        VALID_USERS.columns[::-1], [n.upper() for n in VALID_USERS.schema.names[::-1]]
    ),
    "an extra column": VALID_USERS.append_column("Note", [["a", "b"]]),
    "narrower integers": cast_column("visit", pa.int8()),
}
INCOMPATIBLE_TABLES = {
    "lacks conversion": VALID_USERS.rename_columns({"conversion": "converted"}),
    "lacks f11": VALID_USERS.drop_columns("f11"),
    "has visit as string, not bigint": cast_column("visit", pa.string()),
    "has visit as bigint and bigint, not bigint": VALID_USERS.append_column(
        "VISIT", VALID_USERS["visit"]
    ),
    "cannot be read as parquet": None,
}


def write(path, table: pa.Table | None) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    if table is None:
        path.write_text("cut off in transit")
    else:
        pq.write_table(table, path)


@pytest.fixture(params=[footers.FEW_FILES, 0], ids=["few files", "many files"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(footers, "FEW_FILES", request.param)


def test_job_fails_and_lists_incompatible_files(warehouse, tmp_path, either_way):
    write(tmp_path / "a good one", VALID_USERS)
    for i, table in enumerate(INCOMPATIBLE_TABLES.values()):
        write(tmp_path / f"b [{i}] 100%", table)
    with pytest.raises(SchemaError) as exc_info:
        readout.run_experiment_readout(warehouse, str(tmp_path))
    file_errors = [
        line.rpartition("/")[2] for line in str(exc_info.value).splitlines()[1:]
    ]
    assert file_errors == [
        f"b [{i}] 100% {error}" for i, error in enumerate(INCOMPATIBLE_TABLES)
    ]
    assert warehouse.datasets() == {}


def test_compatible_files_are_read_without_data_loss(spark, tmp_path, either_way):
    for name, table in COMPATIBLE_TABLES.items():
        write(tmp_path / name, table)
    assert_same_rows(
        read_source(spark, str(tmp_path)),
        pa.concat_tables([VALID_USERS] * len(COMPATIBLE_TABLES)),
    )


def test_partition_columns_are_discovered_only_below_source_path(
    spark, tmp_path, either_way
):
    write(
        tmp_path / "experiment_id=e" / "users",
        VALID_USERS.drop_columns("experiment_id"),
    )
    assert_same_rows(
        read_source(spark, str(tmp_path)).select(VALID_USERS.column_names), VALID_USERS
    )
    with pytest.raises(SchemaError, match="lacks experiment_id"):
        read_source(spark, str(tmp_path / "experiment_id=e"))


def test_orc_files_are_validated(spark, tmp_path, either_way):
    users_df = spark.createDataFrame(VALID_USERS).coalesce(1)
    users_df.write.orc(str(tmp_path), mode="append")
    assert_same_rows(read_raw(spark, str(tmp_path), format="orc"), VALID_USERS)
    users_df.drop("f3").write.orc(str(tmp_path), mode="append")
    with pytest.raises(SchemaError, match=r"\.orc lacks f3$"):
        read_raw(spark, str(tmp_path), format="orc")


def create_external_table(
    warehouse, location, schema: str = SCHEMAS["experiment_users"], extra_clauses=""
) -> str:
    name = f"{warehouse.prefix}external"
    warehouse.spark.sql(
        f"CREATE TABLE {name} ({schema}) USING parquet {extra_clauses} LOCATION '{location}'"
    )
    return name


def test_job_fails_and_lists_incompatible_external_table_files(
    warehouse, tmp_path, either_way
):
    table_dir = tmp_path / "a + b 100%"
    for name, table in COMPATIBLE_TABLES.items():
        write(table_dir / name, table)
    for i, table in enumerate(INCOMPATIBLE_TABLES.values()):
        write(table_dir / f"b [{i}]", table)
    with pytest.raises(SchemaError) as exc_info:
        readout.run_experiment_readout(
            warehouse, create_external_table(warehouse, table_dir)
        )
    file_errors = [
        line.rpartition("/")[2] for line in str(exc_info.value).splitlines()[1:]
    ]
    assert file_errors == [
        f"b [{i}] {error}" for i, error in enumerate(INCOMPATIBLE_TABLES)
    ]
    assert warehouse.datasets() == {}


def test_view_validation_respects_column_and_partition_pruning(
    spark, warehouse, tmp_path
):
    renamed = VALID_USERS.rename_columns({"conversion": "bought"})
    write(tmp_path / "day=1" / "users", renamed)
    write(tmp_path / "day=2" / "users", VALID_USERS)
    schema = (
        SCHEMAS["experiment_users"].replace("conversion", "bought")
        + ", note string, day int"
    )
    table = create_external_table(warehouse, tmp_path, schema, "PARTITIONED BY (day)")
    spark.catalog.recoverPartitions(table)
    users_sql = f"SELECT *, bought AS conversion FROM {table}"
    spark.sql(f"CREATE VIEW {table}_first AS {users_sql} WHERE day = 1")
    assert_same_rows(read_source(spark, f"{table}_first"), VALID_USERS)
    spark.sql(
        f"CREATE VIEW {table}_stacked AS {users_sql} UNION ALL {users_sql} WHERE day > 0"
    )
    with pytest.raises(SchemaError, match=r"schema:\n  \S+/day=2/users lacks bought$"):
        read_source(spark, f"{table}_stacked")


def test_missing_column_uses_table_default(spark, warehouse, tmp_path):
    write(tmp_path / "users", INCOMPATIBLE_TABLES["lacks f11"])
    schema = SCHEMAS["experiment_users"].replace("f11 double", "f11 double DEFAULT 2.5")
    df = read_source(spark, create_external_table(warehouse, tmp_path, schema))
    assert df.select("f11").collect() == [(2.5,), (2.5,)]


def test_warehouse_tables_skip_file_validation(spark, warehouse):
    ingest.store_users(warehouse, spark.createDataFrame(VALID_USERS))
    assert not list(
        find_unvalidated_scans(spark.table(warehouse.catalog_name(ingest.ALL_USERS)))
    )


def test_csv_with_swapped_columns_fails_with_file_name(spark, tmp_path):
    def read_outcomes() -> list:
        schema = "conversion bigint, visit bigint"
        return read_raw(spark, str(tmp_path), schema, "csv", header="true").collect()

    (tmp_path / "first.csv").write_text("CONVERSION,VISIT\n1,0\n")
    assert read_outcomes() == [(1, 0)]
    (tmp_path / "second.csv").write_text("visit,conversion\n0,1\n")
    with pytest.raises(Py4JJavaError, match="/second.csv"):
        read_outcomes()


def test_running_stream_fails_on_incompatible_file(warehouse, tmp_path):
    job = monitor_lift(warehouse, str(tmp_path), pace=Pace("100 milliseconds"))

    def write_and_process(name: str, table: pa.Table) -> None:
        write(tmp_path / f".{name}", table)
        (tmp_path / name).hardlink_to(tmp_path / f".{name}")
        job.query.processAllAvailable()

    try:
        write_and_process("first", COMPATIBLE_TABLES["reversed"])
        with pytest.raises(StreamingQueryException, match="/second lacks conversion"):
            write_and_process("second", INCOMPATIBLE_TABLES["lacks conversion"])
    finally:
        job.query.stop()
    assert job.table.read().select("n_control", "conv_control").collect() == [(1, 1)]


def test_delivery_is_loaded_atomically(warehouse, tmp_path):
    inbox = tmp_path / "in + box"
    for name, table in (COMPATIBLE_TABLES | INCOMPATIBLE_TABLES).items():
        write(inbox / name / "morning", VALID_USERS)
        write(inbox / name / "later" / "evening", table)
    for _ in range(2):
        report_df = deliveries.load_deliveries(warehouse, str(inbox))
    raw_df = warehouse.read(ingest.RAW_USERS)
    assert_same_rows(
        raw_df.drop("source_file"),
        pa.concat_tables([VALID_USERS] * 2 * len(COMPATIBLE_TABLES)),
    )
    evening_reports = collect_by_key(
        report_df.filter("endswith(file, 'evening')"), "delivery"
    )
    loaded_counts = {
        name: row.loaded_rows for name, row in evening_reports.items() if row.accepted
    }
    assert loaded_counts == dict.fromkeys(COMPATIBLE_TABLES, 2)
    mismatch = evening_reports["lacks conversion"]
    assert (mismatch.missing_columns, mismatch.extra_columns) == (
        ["conversion"],
        ["converted"],
    )
    rejected = warehouse.read(deliveries.REJECTED_FILES).collect()
    assert sorted(
        row.problem for row in rejected if row.problem == row.delivery
    ) == sorted(INCOMPATIBLE_TABLES)


@pytest.mark.parametrize("job", [deliveries.load_deliveries, ingest.load_raw_table])
def test_missing_source_raises_missing_input_error(warehouse, tmp_path, job):
    with pytest.raises(MissingInputError, match="nowhere"):
        job(warehouse, str(tmp_path / "nowhere"))
