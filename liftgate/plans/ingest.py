"""Ingestion jobs: export a downloaded trial, load the raw table, and clean uploads."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from liftgate.functions.sql import with_columns, nan_as_null
from liftgate.operators.quality import load_check, missing_profile, table_profile
from liftgate.operators.repairs import deduplicate_user_rows
from liftgate.operators.staging import assign_user_ids, staged_columns, with_export_part
from liftgate.sources.landing import parse_lines
from liftgate.sources.readers import read_source
from liftgate.sources.schemas import FEATURES
from liftgate.sources.user_store import build_users_union_view, write_by_experiment
from liftgate.sources.warehouse import View, Warehouse

TRIAL_EXPORT = "exports.trial_users"
RAW_USERS = "raw.experiment_users"
ALL_USERS = "raw.all_users"


class ValidatedOutput(NamedTuple):
    """A job's output table and its quarantined input rows, each with a rejection reason."""

    kept: DataFrame
    quarantined: DataFrame


def save_with_quarantine(
    warehouse: Warehouse, name: str, valid_df: DataFrame, rejected_df: DataFrame
) -> ValidatedOutput:
    """Overwrite ``analytics.<name>`` and ``quarantine.<name>``."""
    saved_tables = warehouse.save_tables(
        {f"analytics.{name}": valid_df, f"quarantine.{name}": rejected_df}
    )
    return ValidatedOutput(*saved_tables.values())


def save_with_quarantine_views(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    valid_columns: Sequence[str],
    rejected_columns: Sequence[str],
) -> ValidatedOutput:
    """Like :func:`save_with_quarantine`, but with a single write for expensive DataFrames.

    Writes ``df`` to ``raw.judged_<name>`` and defines two views over it. ``analytics.<name>``
    selects ``valid_columns`` from rows with a null ``reason``, and ``quarantine.<name>`` selects
    ``rejected_columns`` and ``reason`` from the rest.
    """
    table = f"raw.judged_{name}"
    views = {
        f"analytics.{name}": View([table], valid_columns, "reason IS NULL"),
        f"quarantine.{name}": View(
            [table], [*rejected_columns, "reason"], "reason IS NOT NULL"
        ),
    }
    with warehouse.run() as run:
        run.write(table, df)
        run.define(views)
    return ValidatedOutput(*map(warehouse.read, views))


def split_export(
    warehouse: Warehouse,
    users_df: DataFrame,
    row_count: int,
    parts: int = 2,
    name: str = "part",
) -> DataFrame:
    """Export users with IDs 1 to ``row_count``, partitioned by ID range."""
    export_df = with_export_part(users_df, row_count, parts, name)
    return warehouse.save_table(TRIAL_EXPORT, export_df, [name])


def export_trial(warehouse: Warehouse, source: str) -> DataFrame:
    """Assign user IDs to a downloaded trial in source order and export it in two partitions."""
    extract_df = read_source(warehouse.spark, source, "source_extract")
    row_count = extract_df.count()
    cleaned_df = with_columns(
        extract_df, **{feature: nan_as_null(feature) for feature in FEATURES}
    )
    users_df = assign_user_ids(cleaned_df, ["source_pos"], row_count).drop("source_pos")
    return split_export(warehouse, users_df, row_count, name="half")


def extract_and_export(warehouse: Warehouse, source: str) -> DataFrame:
    """Profile a downloaded trial, assign user IDs and export it in two partitions."""
    extract_df = read_source(warehouse.spark, source, "source_extract")
    warehouse.save_tables(
        {
            "raw.trial_profile": table_profile(extract_df),
            "raw.trial_missing_values": missing_profile(extract_df),
        }
    )
    return export_trial(warehouse, source)


def load_raw_table(warehouse: Warehouse, source: str) -> DataFrame:
    """Create the namespaces, load the experiment files unchanged, and return the load check."""
    warehouse.create_namespaces("raw", "analytics")
    warehouse.save_table(RAW_USERS, read_source(warehouse.spark, source))
    return load_check(warehouse.read(RAW_USERS))


def store_users(
    warehouse: Warehouse,
    source: str | DataFrame,
    table: str = "users",
    format: str = "parquet",
) -> DataFrame:
    """Write users to a catalog table by experiment, and add it to the ``raw.all_users`` view.

    Creates or fully overwrites ``raw.<table>`` and returns its load check. The view unions all
    tables written by this function. Other jobs can use the view name as their source, so that
    querying or refreshing a subset of experiments scans only those experiments' files.
    """
    name = f"raw.{table}"
    union_view = warehouse.datasets().get(ALL_USERS, build_users_union_view([]))
    users_df = (
        read_source(warehouse.spark, source) if isinstance(source, str) else source
    )
    with warehouse.run() as run:
        write_by_experiment(run, name, users_df, format)
        run.define(
            {ALL_USERS: build_users_union_view(sorted({name, *union_view.sources}))}
        )
    return load_check(warehouse.read(name))


def ingest_uploads(warehouse: Warehouse, source: str) -> ValidatedOutput:
    """Stage the uploaded lines that match the raw schema and quarantine the rest."""
    lines_df = read_source(warehouse.spark, source, "landing_lines")
    parsed_df = parse_lines(lines_df)
    valid_columns = staged_columns(parsed_df.schema, keys=["line_id", "file_name"])
    return save_with_quarantine_views(
        warehouse, "uploaded_users", parsed_df, valid_columns, lines_df.columns
    )


def repair_users(warehouse: Warehouse, source: str) -> ValidatedOutput:
    """Deduplicate by experiment and user, and quarantine rows that cannot be repaired."""
    raw_df = read_source(warehouse.spark, source)
    valid_columns = [*raw_df.columns, "source_rows", "variant"]
    return save_with_quarantine_views(
        warehouse,
        "clean_users",
        deduplicate_user_rows(raw_df),
        valid_columns,
        raw_df.columns,
    )
