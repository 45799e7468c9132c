"""Queries that run each streaming job on the available input files and return its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftgate.functions.sql import aggregate_by
from liftgate.queries.inputs import create_scratch_job_args
from liftgate.sources.readers import read_table
from liftgate.sources.schemas import EXPERIMENT_KEYS
from liftgate.streaming import ingest, monitors, outcomes


def stream_user_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged and quarantined rows per experiment."""
    job = ingest.stage_arriving_users(
        *create_scratch_job_args(spark, data_dir, "experiment_users")
    )
    staged_df = job.result().selectExpr("experiment_id", "string(NULL) AS reason")
    return aggregate_by(
        staged_df.union(job.quarantine.read().select(*staged_df.columns)),
        EXPERIMENT_KEYS,
        staged_rows="count_if(reason IS NULL)",
        null_user_id_rows="count_if(reason = 'null_user_id')",
        null_treatment_rows="count_if(reason = 'null_treatment')",
    )


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated events."""
    return ingest.ingest_events(
        *create_scratch_job_args(spark, data_dir, "outcome_events")
    ).result()


def stream_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision for each experiment and user."""
    return ingest.track_revisions(
        *create_scratch_job_args(spark, data_dir, "user_revisions")
    ).result()


def stream_live_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, lift, confidence interval and guardrail status per experiment."""
    return monitors.monitor_lift(
        *create_scratch_job_args(spark, data_dir, "experiment_users")
    ).result()


def stream_balance_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the covariate balance check for each experiment."""
    return monitors.monitor_balance(
        *create_scratch_job_args(spark, data_dir, "experiment_users")
    ).result()


def stream_srm_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's daily assignment split, flagging sample ratio mismatch (SRM)."""
    registry_df = read_table(spark, data_dir, "experiments")
    job = monitors.monitor_split(
        *create_scratch_job_args(spark, data_dir, "experiment_users"), registry_df
    )
    return job.result()


def stream_conversion_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each conversion to the latest exposure in the preceding 72 hours."""
    job = outcomes.attribute_arriving_conversions(
        *create_scratch_job_args(spark, data_dir, "outcome_events")
    )
    return job.result()


def stream_guardrail_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit lift over sliding 24-hour windows."""
    users_df = read_table(spark, data_dir, "experiment_users")
    job = outcomes.monitor_guardrail(
        *create_scratch_job_args(spark, data_dir, "outcome_events"), users_df
    )
    return job.result()
