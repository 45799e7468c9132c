"""Test that the user-event join shuffles each side once and fully counts skewed users' events."""

from __future__ import annotations

import re

import pytest

from liftgate.operators import sessions
from liftgate.queries import tracking, tracking_sql
from tests.compare import assert_same_rows, run_sql
from tests.rows import timestamp_at, make_user_fact, make_df, user


def make_event(
    event_id: int | None, user_id: int | None, minute: float, **overrides
) -> dict:
    """Build an event row, defaulting to a visit in experiment ``e``, and apply ``overrides``."""
    defaults = {
        "experiment_id": "e",
        "event_type": "visit",
        "occurred_at": timestamp_at(minutes=minute),
    }
    return {"event_id": event_id, "user_id": user_id} | defaults | overrides


def collect_user_activity(spark, users: list[dict], events: list[dict]) -> list[tuple]:
    activity_df = sessions.user_activity(
        make_user_fact(spark, users), make_df(spark, "outcome_events", events)
    )
    return activity_df.orderBy("experiment_id", "user_id").collect()


def test_user_event_join_shuffles_each_side_once(
    spark, sample_dir, monkeypatch, capsys, no_broadcasts
):
    def explain_and_checkpoint(df, original_checkpoint=sessions.checkpoint):
        df.explain()
        return original_checkpoint(df)

    monkeypatch.setattr(sessions, "checkpoint", explain_and_checkpoint)
    tracking.session_metric_lifts(spark, sample_dir)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 2
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)
    assert "HashAggregate" not in plan


@pytest.mark.parametrize("busy_events", [1, 4, 100])
def test_edge_case_counts_are_independent_of_skew_threshold(
    spark, monkeypatch, busy_events
):
    monkeypatch.setattr(sessions, "BUSY_EVENTS", busy_events)
    users = [
        user(1, 0, assigned_at=timestamp_at(days=1)),
        user(1, 1, assigned_at=None),
        user(1, 0),
    ]
    users += [
        user(2, None),
        user(3, 0),
        user(4, 1),
        user(5, 1, assigned_at=None),
        user(None, 1),
    ]
    users += [user(1, 1, experiment_id=None)]
    events = [
        make_event(1, 1, -1),
        make_event(2, 1, 0),
        make_event(3, 1, 30, event_type=" Conversion"),
    ]
    events += [
        make_event(4, 1, 60.01),
        make_event(5, 1, 168 * 60 - 1),
        make_event(6, 1, 168 * 60),
        make_event(2, 1, 0),
    ]
    events += [
        make_event(None, 2, 5),
        make_event(None, 2, 5),
        make_event(7, 2, 5),
        make_event(7, 2, 90),
    ]
    events += [
        make_event(7, 2, 5, event_type="conversion"),
        make_event(8, 3, -5),
        make_event(9, 5, 1),
    ]
    events += [
        make_event(10, None, 1),
        make_event(11, 6, 1),
        make_event(12, 1, 1, experiment_id=None),
    ]
    events += [
        make_event(13, 4, 1, occurred_at=None),
        make_event(14, 4, 1, event_type=None),
    ]
    assert collect_user_activity(spark, users * 2, events) == [
        (None, 1, "Treatment", 0, 0, 0),
        ("e", 1, "Treatment", 3, 1, 3),
        ("e", 2, "Control", 3, 1, 2),
        ("e", 3, "Control", 0, 0, 0),
        ("e", 4, "Treatment", 0, 0, 0),
    ]


def test_counts_all_events_for_skewed_users(spark):
    event_counts = [sessions.BUSY_EVENTS + offset for offset in (-1, 0, 1, 3000)]
    events = [
        make_event(n * 10_000 + minute, n, minute)
        for n in event_counts
        for minute in range(n)
    ]
    actual = collect_user_activity(spark, [user(n, 0) for n in event_counts], events)
    assert actual == [("e", n, "Control", n, 0, 1) for n in event_counts]


def test_lifts_match_sql_with_many_skewed_users(
    spark, odd_dir, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(sessions, "BUSY_EVENTS", 2)
    monkeypatch.setattr(sessions, "USER_BUCKETS", 7)
    expected = run_sql(tracking_sql.SESSION_METRIC_LIFTS, odd_dir)
    assert_same_rows(tracking.session_metric_lifts(spark, odd_dir), expected)


def test_empty_tables_produce_no_activity(spark):
    assert collect_user_activity(spark, [user(1, 0)], []) == [
        ("e", 1, "Control", 0, 0, 0)
    ]
    assert collect_user_activity(spark, [], [make_event(1, 1, 0)]) == []
