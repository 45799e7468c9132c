"""End-to-end queries that derive rollout decisions from raw user data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftgate.operators import readouts
from liftgate.plans import increments, ingest, models, readout
from liftgate.queries.inputs import load_fact, create_scratch_job_args
from liftgate.sources.readers import read_table
from liftgate.sources.warehouse import Warehouse


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each experiment's lift, interval, validity gates, guardrail and decision."""
    return readout.run_experiment_readout(
        *create_scratch_job_args(spark, data_dir, "experiment_users")
    ).kept


def segment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each ``f0`` tertile's exploratory lift, interval and decision."""
    return readout.run_segment_readout(
        *create_scratch_job_args(spark, data_dir, "experiment_users")
    ).kept


def single_trial_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and load the source extract, then return its overall and per-tertile decisions."""
    return readout.run_single_trial(
        *create_scratch_job_args(spark, data_dir, "source_extract")
    )


def publish_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six dashboard tables and return each table's row and experiment counts."""
    return readout.publish_readout(
        *create_scratch_job_args(spark, data_dir, "experiment_users")
    )


def publish_for_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish counts, decisions and gate signals for eligible users, using their first variant."""
    warehouse, source_path = create_scratch_job_args(
        spark, data_dir, "experiment_users"
    )
    exclusions_df = read_table(spark, data_dir, "user_exclusions")
    readout.publish_readout(warehouse, source_path, exclusions=exclusions_df)
    return readout.published_overview(warehouse)


def publish_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return decisions from a catalog view over two user tables.

    The targeting trials are stored as ORC with uppercase column names to mimic an external system.
    """
    warehouse, source_path = create_scratch_job_args(
        spark, data_dir, "experiment_users"
    )
    trials_df = read_table(spark, data_dir, "targeting_users")
    uppercase_df = trials_df.toDF(*map(str.upper, trials_df.columns))
    ingest.store_users(warehouse, source_path, "experiment_users")
    ingest.store_users(warehouse, uppercase_df, "targeting_users", "orc")
    readout.publish_readout(warehouse, warehouse.catalog_name(ingest.ALL_USERS))
    return readout.published_decisions(warehouse)


def followup_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each eligible user's new arm for experiments that need a follow-up."""
    exclusions_df = read_table(spark, data_dir, "user_exclusions")
    return readout.assign_followups(
        *create_scratch_job_args(spark, data_dir, "experiment_users"), exclusions_df
    )


def reopen_and_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload stored models and readouts and reconcile row and conversion counts per experiment."""
    warehouse, source_path = create_scratch_job_args(
        spark, data_dir, "experiment_users"
    )
    models.build_models(warehouse, source_path)
    readout.decide_on_models(warehouse)
    # Use a new prefix to simulate a later session, with none of the tables in the catalog.
    return models.reconcile_conversions(
        Warehouse(spark, warehouse.root, f"{warehouse.prefix}reopened_")
    )


def decision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return each experiment's end-of-week decisions, flagging changes."""
    feeds = (
        read_table(spark, data_dir, name)
        for name in ("user_revisions", "user_exclusions")
    )
    return readout.backfill_history(
        *create_scratch_job_args(spark, data_dir, "experiment_users"), *feeds
    )


def policy_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's decision under both its registered settings and the defaults."""
    registry_df = read_table(spark, data_dir, "experiments")
    return readouts.policy_readout(load_fact(spark, data_dir), registry_df)


def readout_after_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's decision on eligible users, with excluded user counts per arm."""
    exclusions_df = read_table(spark, data_dir, "user_exclusions")
    return readouts.readout_after_exclusions(load_fact(spark, data_dir), exclusions_df)


def gated_segment_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tertile's decision under its experiment's gates with the overall decision."""
    return readouts.gated_segment_decisions(load_fact(spark, data_dir))


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate experiments, users, decisions and incremental conversions per team and overall."""
    registry_df = read_table(spark, data_dir, "experiments")
    return readouts.portfolio_summary(load_fact(spark, data_dir), registry_df)


def refresh_revised_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh revised experiments and return the results alongside their previous decisions."""
    revisions_df = read_table(spark, data_dir, "user_revisions")
    warehouse, source_path = create_scratch_job_args(
        spark, data_dir, "experiment_users"
    )
    return increments.refresh_readout(warehouse, source_path, revisions_df).select(
        "experiment_id",
        "control_users",
        "treatment_users",
        "conversion_lift",
        "ci_lower",
        "srm_status",
        "balance_status",
        "decision",
        "previous_decision",
        "refreshed",
    )
