"""Queries for ingesting users and incrementally updating user records and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftgate.operators import counts, quality, staging
from liftgate.operators.population import user_fact
from liftgate.plans import increments, ingest
from liftgate.queries.inputs import load_fact, load_staged, create_scratch_job_args
from liftgate.sources.readers import read_table
from liftgate.sources.schemas import MEMBER_KEYS
from liftgate.sources.user_store import read_experiments
from liftgate.sources.warehouse import Warehouse


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw users table with its declared schema."""
    return read_table(spark, data_dir, "experiment_users")


def assign_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign user IDs from 1 to N to the source extract, in source order."""
    return staging.assign_user_ids(
        read_table(spark, data_dir, "source_extract"), ["source_pos"]
    )


def split_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source extract in two parts and return each part's row count and ID range."""
    exported_df = ingest.export_trial(
        *create_scratch_job_args(spark, data_dir, "source_extract")
    )
    return quality.load_check(exported_df, ["half"])


def stage_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign user IDs to the source extract and stage it as the experiment ``trial``."""
    return staging.stage_experiment(
        assign_user_ids(spark, data_dir), experiment_id="trial"
    )


def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast the raw user columns to the staging schema."""
    return load_staged(spark, data_dir)


def save_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the arm counts as a catalog table and read it back by name."""
    warehouse = Warehouse.scratch(spark)
    warehouse.save_table(
        "analytics.arm_counts", counts.arm_counts(load_fact(spark, data_dir))
    )
    return warehouse.read("analytics.arm_counts")


def revised_experiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pre-revision arm counts for revised experiments, reading only their partitions."""
    warehouse, source_path = create_scratch_job_args(
        spark, data_dir, "experiment_users"
    )
    ingest.store_users(warehouse, source_path)
    revisions_df = read_table(spark, data_dir, "user_revisions")
    users_df = read_experiments(
        spark, warehouse.catalog_name(ingest.ALL_USERS), revisions_df
    )
    return counts.arm_counts(user_fact(staging.stage_experiment(users_df)))


def extract_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source extract, assign user IDs, export it in halves and read it back."""
    return ingest.extract_and_export(
        *create_scratch_job_args(spark, data_dir, "source_extract")
    )


def raw_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table and return each experiment's row count and ID range."""
    return ingest.load_raw_table(
        *create_scratch_job_args(spark, data_dir, "experiment_users")
    )


def landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the uploaded lines that match the raw schema; quarantine the rest."""
    return ingest.ingest_uploads(
        *create_scratch_job_args(spark, data_dir, "landing_lines")
    ).kept


def one_row_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's outcomes from the cleaned, deduplicated table."""
    deduplicated_df = ingest.repair_users(
        *create_scratch_job_args(spark, data_dir, "experiment_users")
    ).kept
    outcome_columns = ["conversion", "visit", "exposure"]
    return deduplicated_df.select(
        *MEMBER_KEYS, "variant", *outcome_columns, "loaded_at", "source_rows"
    )


def apply_user_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored users after merging updates, inserts and deletes."""
    revisions_df = read_table(spark, data_dir, "user_revisions")
    merged_df = increments.revise_users(
        *create_scratch_job_args(spark, data_dir, "experiment_users"), revisions_df
    )
    return merged_df.drop("assigned_at", "loaded_at")


def incremental_arm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily arm counts in three incremental loads."""
    return increments.count_new_loads(
        *create_scratch_job_args(spark, data_dir, "experiment_users"), parts=3
    )
