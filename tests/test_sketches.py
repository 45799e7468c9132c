"""Test that approximate queries match exact results within their error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from liftgate.queries import gates, models, models_sql, subgroups, tracking
from liftgate.queries.shared_sql import EVENTS, utc_day
from liftgate.sources.schemas import FEATURES
from tests import brute_force
from tests.compare import run_sql
from tests.rows import collect_by_key


def approx_count(exact: int):
    return pytest.approx(exact, abs=max(2, 0.05 * exact))


def assert_is_quantile(values: np.ndarray, actual: float, probability: float) -> None:
    assert actual in values
    assert (values < actual).sum() <= (probability + 0.005) * len(values) + 1
    assert (values <= actual).sum() >= (probability - 0.005) * len(values) - 1


def test_approx_kpis(spark, data_dir):
    expected = run_sql(
        f"""SELECT experiment_id, analysis_type, variant, count(DISTINCT user_id),
                coalesce(sum(conversion), 0)::BIGINT, coalesce(sum(visit), 0)::BIGINT
            FROM ({models_sql.ANALYSIS_VIEWS}) GROUP BY ALL""",
        data_dir,
    )
    actual = collect_by_key(
        models.approx_kpis(spark, data_dir), "experiment_id", "analysis_type", "variant"
    )
    assert len(actual) == expected.num_rows
    for *key, users, conversions, visits in map(dict.values, expected.to_pylist()):
        row = actual[tuple(key)]
        assert (row.approx_users, row.conversions, row.visits) == (
            approx_count(users),
            conversions,
            visits,
        )
        assert row.conversion_rate == (
            conversions / row.approx_users if users else None
        )
        assert row.visit_rate == (visits / row.approx_users if users else None)


def test_approx_cumulative_reach(spark, data_dir):
    expected = run_sql(
        f"""WITH dated AS (SELECT *, {utc_day("occurred_at")} AS own_day FROM {EVENTS})
            SELECT experiment_id, event_type, event_day,
                count(DISTINCT user_id) FILTER (own_day = event_day), count(DISTINCT user_id)
            FROM (SELECT DISTINCT experiment_id, event_type, own_day AS event_day FROM dated)
            JOIN dated USING (experiment_id, event_type) WHERE own_day <= event_day GROUP BY ALL""",
        data_dir,
    )
    reach_df = tracking.approx_cumulative_reach(spark, data_dir)
    actual = collect_by_key(reach_df, "experiment_id", "event_type", "event_day")
    assert len(actual) == expected.num_rows
    for *key, daily, cumulative in map(dict.values, expected.to_pylist()):
        assert actual[tuple(key)][3:] == (approx_count(daily), approx_count(cumulative))


def test_approx_feature_quantiles(spark, data_dir):
    keys = ["experiment_id", "variant", "feature_name"]
    unpivoted_pdf = (
        brute_force.load_users(data_dir)
        .melt(keys[:2], list(FEATURES), "feature_name")
        .dropna()
    )
    groups = unpivoted_pdf.groupby(keys).value
    actual = collect_by_key(
        gates.approx_feature_quantiles(spark, data_dir), *keys, "pct"
    )
    assert len(actual) == 7 * groups.ngroups
    for key, values in groups:
        rows = [actual[*key, pct] for pct in (1, 5, 25, 50, 75, 95, 99)]
        assert rows == sorted(rows, key=lambda row: row.quantile_value)
        for row in rows:
            assert row.n_values == len(values)
            assert_is_quantile(values.to_numpy(), row.quantile_value, row.pct / 100)


def test_approx_segment_counts(spark, data_dir):
    experiments = (
        brute_force.load_users(data_dir).dropna(subset="f0").groupby("experiment_id")
    )
    segments_df = subgroups.approx_segment_counts(spark, data_dir)
    actual = collect_by_key(segments_df, "experiment_id", "segment_name")
    assert len(actual) == 3 * experiments.ngroups
    for experiment_id, group in experiments:
        low, high = actual[experiment_id, "f0_low"][2:4]
        assert_is_quantile(group.f0.to_numpy(), low, 1 / 3)
        assert_is_quantile(group.f0.to_numpy(), high, 2 / 3)
        segment_masks = {
            "f0_low": group.f0 <= low,
            "f0_mid": group.f0.between(low, high, "right"),
            "f0_high": group.f0 > high,
        }
        for segment, mask in segment_masks.items():
            assert actual[experiment_id, segment][2:] == (
                low,
                high,
                *brute_force.arm_counts(group[mask]),
            )
