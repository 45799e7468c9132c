"""Helpers for building small test tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from liftgate.operators.population import user_fact
from liftgate.operators.staging import stage_experiment
from liftgate.sources.schemas import SCHEMAS

START = datetime(2025, 3, 3, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``. Missing columns default to null."""
    fields = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), path)
    return str(path)


def user(user_id: int | None, treatment: int | None, **columns) -> dict:
    """Build a raw user row in experiment ``e`` with all flags 0, unless overridden by ``columns``."""
    defaults = {"experiment_id": "e", "conversion": 0, "visit": 0, "exposure": 0}
    timestamps = {"assigned_at": START, "loaded_at": timestamp_at(days=7)}
    return (
        {"user_id": user_id, "treatment": treatment} | defaults | timestamps | columns
    )


def make_user_fact(spark: SparkSession, users: Iterable[dict]) -> DataFrame:
    raw_df = make_df(spark, "experiment_users", users)
    return user_fact(stage_experiment(raw_df, keep=["assigned_at"]))


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict keyed by the given columns, using a tuple for composite keys."""
    return {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in df.collect()
    }
