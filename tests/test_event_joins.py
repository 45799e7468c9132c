"""Tests that user-event joins bound partition size and are correct for any partition count."""

from __future__ import annotations

import re

import pytest

from liftgate.operators import events
from tests.rows import timestamp_at, make_user_fact, make_df, user


@pytest.fixture
def join_tasks(spark, capsys, no_broadcasts):
    """Helper returning an operator's planned join partition count, with one event per user."""

    def get_join_partition_count(operator, num_users: int) -> int:
        ids = spark.range(num_users).selectExpr(
            "string(id % 3) AS experiment_id", "id AS user_id"
        )
        fact_df = ids.selectExpr(
            "*",
            "IF(user_id % 2 = 0, 'Control', 'Treatment') AS variant",
            "timestamp_seconds(user_id) AS assigned_at",
            *(f"user_id % 2 AS {event_type}_flag" for event_type in events.EVENT_TYPES),
        )
        events_df = ids.selectExpr(
            "*",
            "'conversion' AS event_type",
            "timestamp_seconds(user_id + 1) AS occurred_at",
        )
        operator(fact_df, events_df).explain()
        join_subplan = capsys.readouterr().out.partition("SortMergeJoin")[2]
        return int(re.search(r"hashpartitioning\(.*, (\d+)\)", join_subplan)[1])

    return get_join_partition_count


@pytest.fixture
def spread_tables(spark, monkeypatch, no_broadcasts):
    """User fact and event tables with duplicates and nulls, joined with one task per row."""
    monkeypatch.setattr(events, "ROWS_PER_TASK", 1)
    users = [
        user(1, 0, assigned_at=timestamp_at(days=1)),
        user(1, 1, conversion=1),
        user(2, 0),
        user(3, 0),
    ]
    users += [user(None, 1), user(4, 1, assigned_at=None)]
    event_specs = [
        (1, "conversion", -1),
        (1, " Conversion", 30),
        (2, "visit", 0),
        (2, "conversion", 168),
    ]
    event_specs += [(None, "visit", 1), (4, "visit", 1), (5, "visit", 1)]
    event_rows = [
        {
            "experiment_id": "e",
            "user_id": user_id,
            "event_type": event_type,
            "occurred_at": timestamp_at(hours=hours),
        }
        for user_id, event_type, hours in event_specs
    ]
    return make_user_fact(spark, users * 2), make_df(
        spark, "outcome_events", event_rows * 2
    )


@pytest.fixture
def fewest_tasks(spark, capsys, no_broadcasts):
    """Helper returning the minimum partition count across an operator's shuffles on user_id."""

    def get_min_partition_count(operator, num_users: int) -> int:
        # Hash the ids: Spark knows a range's partitioning and would group raw ids without a shuffle.
        fact_df = spark.range(num_users).selectExpr(
            "string(id % 3) AS experiment_id",
            "xxhash64(id) AS user_id",
            "IF(id % 2 = 0, 'Control', 'Treatment') AS variant",
            "timestamp_seconds(id) AS assigned_at",
            *(f"id % 2 AS {event_type}_flag" for event_type in events.EVENT_TYPES),
        )
        events_df = fact_df.selectExpr(
            "*", "'conversion' AS event_type", "assigned_at AS occurred_at"
        )
        operator(fact_df, events_df).explain()
        partition_counts = re.findall(
            r"hashpartitioning\(.*user_id.*, (\d+)\)", capsys.readouterr().out
        )
        return min(map(int, partition_counts))

    return get_min_partition_count


@pytest.fixture
def crawler_tables(spark, monkeypatch, no_broadcasts):
    """User fact and event tables for a single hot user whose rows span every partition.

    The user is first assigned at hour 100 and has one later Treatment row. Exposures end just
    before assignment, visits start 168 hours after it, and conversions resume 48 hours after it.
    """
    monkeypatch.setattr(events, "ROWS_PER_TASK", 100)
    hours_df = spark.range(0, 400, 1, 8).selectExpr(
        "'e' AS experiment_id", "1L AS user_id", "id"
    )
    fact_df = hours_df.selectExpr(
        "*",
        "IF(id = 399, 'Treatment', 'Control') AS variant",
        "IF(id >= 100, timestamp_seconds(id * 3600), NULL) AS assigned_at",
    )
    events_df = hours_df.selectExpr(
        "*",
        "timestamp_seconds(id * 3600) AS occurred_at",
        """explode(array(
            IF(id < 100, 'exposure', NULL),
            IF(id >= 268, 'visit', NULL),
            IF(id < 100 OR id >= 148, 'conversion', NULL)
        )) AS event_type""",
    )
    return fact_df, events_df


@pytest.mark.parametrize("millions", [20, 200])
def test_reconciliation_joins_at_most_a_million_rows_per_task(join_tasks, millions):
    assert (
        join_tasks(events.flag_event_reconciliation, millions * 10**6) >= 2 * millions
    )


def test_reconciliation_counts_each_user_once_across_partitions(spread_tables):
    result_df = events.flag_event_reconciliation(*spread_tables).filter(
        "flag_name != 'exposure'"
    )
    assert sorted(result_df.collect()) == [
        ("e", "Control", "conversion", 0, 0, 0, 2, None),
        ("e", "Control", "visit", 0, 0, 1, 1, None),
        ("e", "Treatment", "conversion", 1, 0, 0, 0, 1.0),
        ("e", "Treatment", "visit", 0, 0, 0, 1, None),
    ]


@pytest.mark.parametrize("millions", [20, 200])
def test_outcome_flags_join_at_most_a_million_rows_per_task(join_tasks, millions):
    assert (
        join_tasks(events.outcome_flags_from_events, millions * 10**6) >= 2 * millions
    )


def test_outcome_flags_return_one_row_per_user_across_partitions(spread_tables):
    result_df = events.outcome_flags_from_events(*spread_tables).drop(
        "first_assigned_at"
    )
    assert sorted(result_df.collect()) == [
        ("e", 1, "Treatment", 0, 0, 1),
        ("e", 2, "Control", 0, 1, 0),
        ("e", 3, "Control", 0, 0, 0),
    ]


@pytest.mark.parametrize("millions", [20, 200])
def test_lag_curve_joins_at_most_a_million_rows_per_task(join_tasks, millions):
    assert join_tasks(events.conversion_lag_curve, millions * 10**6) >= 2 * millions


def test_lag_curve_counts_each_user_once_across_partitions(spread_tables):
    result_df = events.conversion_lag_curve(*spread_tables).drop("conversion_lift")
    assert sorted(result_df.collect()) == [
        ("e", days, 2, 1, int(days >= 8), int(days >= 2)) for days in range(1, 15)
    ]


@pytest.mark.parametrize(
    "operator", [events.outcome_flags_from_events, events.flag_event_reconciliation]
)
def test_flag_operators_aggregate_at_most_a_million_rows_per_task(
    fewest_tasks, operator
):
    assert fewest_tasks(operator, 200 * 10**6) >= 400


def test_outcome_flags_merge_partial_aggregates_for_hot_user(crawler_tables):
    result_df = events.outcome_flags_from_events(*crawler_tables)
    hour_expr = "unix_seconds(first_assigned_at) DIV 3600"
    assert result_df.selectExpr(
        "variant", hour_expr, *events.EVENT_TYPES
    ).collect() == [("Treatment", 100, 0, 0, 1)]


def test_lag_curve_aggregates_at_most_a_million_rows_per_task(fewest_tasks):
    assert fewest_tasks(events.conversion_lag_curve, 200 * 10**6) >= 400


def test_lag_curve_merges_partial_aggregates_for_hot_user(crawler_tables):
    result_df = events.conversion_lag_curve(*crawler_tables).drop("conversion_lift")
    assert sorted(result_df.collect()) == [
        ("e", days, 0, 1, 0, int(days >= 3)) for days in range(1, 15)
    ]
