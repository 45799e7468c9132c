"""Queries that derive outcome metrics from the event tracking log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftgate.operators import events, sessions
from liftgate.queries.inputs import load_fact
from liftgate.sources.readers import read_table


def outcome_flags_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each user's outcome flags from events in the seven days after assignment."""
    events_df = read_table(spark, data_dir, "outcome_events")
    return events.outcome_flags_from_events(load_fact(spark, data_dir), events_df)


def flag_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored outcome flags with the event log for each arm."""
    events_df = read_table(spark, data_dir, "outcome_events")
    return events.flag_event_reconciliation(load_fact(spark, data_dir), events_df)


def conversion_lag_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion lift for outcome windows of 1 to 14 days."""
    events_df = read_table(spark, data_dir, "outcome_events")
    return events.conversion_lag_curve(load_fact(spark, data_dir), events_df)


def session_metric_lifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift in visits per user, sessions per user and conversions per session."""
    events_df = read_table(spark, data_dir, "outcome_events")
    return sessions.session_metric_lifts(
        sessions.user_activity(load_fact(spark, data_dir), events_df)
    )


def approx_cumulative_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct user counts per event type."""
    return events.approx_cumulative_reach(read_table(spark, data_dir, "outcome_events"))
