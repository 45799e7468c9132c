"""Tests that query results on small tables match hand-computed values."""

from __future__ import annotations

from hashlib import sha256
from math import erfc, exp, sqrt

import pytest

from liftgate.operators.trends import lift_trend
from liftgate.sources.schemas import SCHEMAS
from tests.catalog import QUERIES
from tests.rows import timestamp_at, make_user_fact, user, write_rows

# Experiment e: users 1-4 are control and 5-8 treatment. Half of each arm is assigned a day later.
F0 = [1.0, 2.0, 3.0, 4.0] * 2
CONVERSION = [0, 0, 0, 1, 0, 1, 1, 1]
VISIT = [0, 0, 1, 1, 1, 1, 1, 1]
EXPOSURE = [0, 0, 0, 0, 0, 0, 1, 1]
MAIN_USERS = [
    user(
        n,
        int(n > 4),
        f0=f0,
        conversion=c,
        visit=v,
        exposure=x,
        assigned_at=timestamp_at(days=f0 > 2),
    )
    for n, (f0, c, v, x) in enumerate(zip(F0, CONVERSION, VISIT, EXPOSURE), start=1)
]
OTHER_USERS = [
    user(n, int(n in (3, 4, 5, 8, 9)), experiment_id="f", f0=float(n))
    for n in range(1, 11)
]
DIRTY_USERS = [
    user(20, 1, conversion=1),
    user(20, 0, conversion=None),
    user(None, None, exposure=1),
    user(21, 1, conversion=2, assigned_at=timestamp_at(days=-1)),
    user(22, 1),
]
EVENTS = [
    (6, "conversion", 30),
    (5, "visit", 1),
    (5, "visit", 1.5),
    (5, " Visit", 2.01),
    (1, "conversion", 168),
    (4, "visit", 23),
]


def make_report(
    users_per_arm: int, conv_control: int, conv_treatment: int, **columns
) -> dict:
    counts = {
        "n_control": users_per_arm,
        "n_treatment": users_per_arm,
        "visit_control": 0,
        "visit_treatment": 0,
    }
    conversions = {"conv_control": conv_control, "conv_treatment": conv_treatment}
    return {"experiment_id": "r"} | counts | conversions | columns


TABLES = {
    "experiment_users": MAIN_USERS
    + OTHER_USERS
    + [row | {"experiment_id": "dirty"} for row in DIRTY_USERS],
    "experiments": [
        {"experiment_id": "e", "team": " Ads ", "practical_threshold_abs": 0.6},
        {"experiment_id": "f", "expected_share": 0.2},
        {"experiment_id": "dirty", "started_at": timestamp_at()},
    ],
    "source_extract": [row | {"source_pos": 10 * row["user_id"]} for row in MAIN_USERS],
    "user_exclusions": [
        {"user_id": 8, "experiment_id": "e", "flagged_at": timestamp_at(days=21)}
    ],
    "user_revisions": [
        user(1, 0, conversion=1, revision_id=1, revised_at=timestamp_at(days=14))
    ],
    "outcome_events": [
        {
            "event_id": n,
            "experiment_id": "e",
            "user_id": user_id,
            "event_type": event_type,
        }
        | {
            "occurred_at": timestamp_at(hours=hours),
            "received_at": timestamp_at(days=9),
        }
        for n, (user_id, event_type, hours) in [*enumerate(EVENTS)] * 2
    ],
    "reported_counts": [make_report(1000, 100, 110, report_id=1, advertiser="a")],
    "reported_segments": [
        make_report(400, 40, 60, segment_row_id=1, segment_name="a"),
        make_report(500, 50, 50, segment_row_id=2, segment_name="b"),
    ],
}


def lift_with_ci(lift: float, variance: float) -> tuple[float, float, float]:
    return lift, lift - 1.96 * sqrt(variance), lift + 1.96 * sqrt(variance)


def tail(chi_square: float) -> float:
    return erfc(sqrt(chi_square / 2))


E = "experiment_id = 'e'"
F = "experiment_id = 'f'"
D = "experiment_id = 'dirty'"
ALL = "true"
FOLLOW_UP = "Run Follow-up"
STOP = "Do Not Roll Out"
INVESTIGATE = "Investigate Data"
VARIANCE = 2 * (3 / 16) / 4
OVERALL = lift_with_ci(0.5, VARIANCE)
REVISED = lift_with_ci(0.25, (1 / 4 + 3 / 16) / 4)
WITHOUT_8 = lift_with_ci(5 / 12, 2 / 27 + 3 / 64)
REVISED_WITHOUT_8 = lift_with_ci(1 / 6, 2 / 27 + 1 / 16)
MIXTURE_VARIANCE = VARIANCE + 0.001
NOISE_A = (0.09 + 0.1275) / 400
NOISE_B = 0.18 / 500
Q = 0.05**2 / (NOISE_A + NOISE_B)
P_A = tail(0.05**2 / NOISE_A)
CURVE = [
    (1, 0, 1, 0, 0),
    (1, 1, 1, 1, 0),
    (2, 1, 1, 1, 0.5),
    (2, 2, 1, 2, 1),
    (3, 2, 1, 2, 4 / 3),
    (3, 3, 1, 3, 2),
    (4, 3, 1, 3, 2.25),
    (4, 4, 1, 3, 2),
]

# Maps each query to a filter condition followed by its expected rows, sorted, without experiment_id.
EXPECTED = {
    "relative_lift_intervals": (
        E,
        (
            "conversion_rate",
            1,
            3,
            2,
            *(3 * exp(z * sqrt(5 / 6)) - 1 for z in (-1.96, 1.96)),
        ),
        ("visit_rate", 2, 4, 1, 2 * exp(-0.98) - 1, 2 * exp(0.98) - 1),
    ),
    "guardrail_noninferiority": (E, (0.5, 0.01, 0.99, True, "safe")),
    "missing_outcome_bounds": (D, (1, 1, 1 / 3, 1 / 3 - 1 / 2, 2 / 3, False)),
    "exposure_funnel": (
        E,
        ("Control", 4, 0, 0, 0, 1, 0, None, None),
        ("Treatment", 4, 2, 2, 2, 1, 0.5, 1, 1),
    ),
    "complier_effect": (E, (0.5, 0.5, 2, 1, 2 * sqrt(VARIANCE))),
    "covariate_adjusted_lift": (E, (0.3, 0.5, sqrt(VARIANCE), 0.5, sqrt(0.075 / 2))),
    "cumulative_daily_lift": (
        E,
        (timestamp_at().date(), 2, 2, 0, 1, *lift_with_ci(0.5, 1 / 8)),
        (timestamp_at(days=1).date(), 4, 4, 1, 3, *OVERALL),
    ),
    "sequential_test": (
        E,
        (
            2,
            sqrt(MIXTURE_VARIANCE / VARIANCE)
            * exp(-0.000125 / VARIANCE / MIXTURE_VARIANCE),
            None,
        ),
    ),
    "threshold_sensitivity": (
        "policy_no IN (20, 21)",
        (20, 0.005, -0.005, 0, 0, 1, 0, 0),
        (21, 0.01, 0, 0, 1, 0, 0, 1),
    ),
    "followup_sample_size": (
        ALL,
        (0.009, 2.8016 * sqrt(0.1879 / 1000), 2.8016**2 * 0.1879 / 0.009**2),
    ),
    "segment_total_reconciliation": (ALL, (2, "falls_short", 200)),
    "segment_heterogeneity": (
        ALL,
        (2, 0.05 * NOISE_B / (NOISE_A + NOISE_B), Q, tail(Q), 1 - 1 / Q),
    ),
    "segment_false_discovery": (
        ALL,
        (1, P_A, 2 * P_A, 2 * P_A, False),
        (2, 1, 1, 1, False),
    ),
    "experiment_overlap": (ALL, ("e", "f", 8, 2, 0.8)),
    "experiment_interactions": (E, ("f", 8, 1, 0, -1, 0.5)),
    "load_check": (ALL, (23, 1, 22)),
    "not_null_check": (ALL, ("treatment_flag", 1, "fail"), ("user_id", 1, "fail")),
    "unique_check": (ALL, (20, 2)),
    "duplicate_users": (ALL, (20, 2, True)),
    "source_tests": (
        "failures > 0",
        ("not_null_treatment_flag", 1, "fail"),
        ("not_null_user_id", 1, "fail"),
        ("unique_user_id", 1, "fail"),
    ),
    "table_profile": ("column_no = 2", ("f0", 2, "double", 8, 17)),
    "missing_profile": (
        "missing_rank IN (2, 12)",
        ("conversion", 0, 12),
        ("f10", 8, 2),
    ),
    "row_expansion_check": (ALL, (10, 5, 2), (14, 8, 1.75), (20, 10, 2)),
    "balance_diagnostic": (F, ("f0", 0, 0.6, 0, 0, 1)),
    "flag_consistency_audit": (D, (True, 5, 2, 1, 1, 1, 1)),
    "outcome_flags_from_events": (
        "visit + conversion > 0",
        (5, "Treatment", 0, 1, 0),
        (6, "Treatment", 0, 0, 1),
    ),
    "flag_event_reconciliation": (
        f"{E} AND flag_name = 'conversion'",
        ("Control", "conversion", 0, 1, 0, 3, 0),
        ("Treatment", "conversion", 1, 2, 0, 1, 1 / 3),
    ),
    "conversion_lag_curve": (
        f"{E} AND window_days IN (1, 2, 7, 8)",
        (1, 4, 4, 0, 0, 0),
        (2, 4, 4, 0, 1, 0.25),
        (7, 4, 4, 0, 1, 0.25),
        (8, 4, 4, 1, 1, 0),
    ),
    "session_metric_lifts": (
        E,
        ("conversions_per_session", 4, 4, None, 1 / 3, None, None),
        ("sessions_per_user", 4, 4, 0, 0.75, 0.75, sqrt(2.75) / 4),
        ("visits_per_user", 4, 4, 0, 0.75, 0.75, sqrt(6.75) / 4),
    ),
    "policy_readout": (
        E,
        (0.5, 0.6, -0.002, "pass", "pass", *OVERALL[:2], 0.5, STOP, FOLLOW_UP),
    ),
    "readout_after_exclusions": (
        E,
        (0, 1, 4, 3, "fail", "fail", *WITHOUT_8, 0.5, INVESTIGATE),
    ),
    "publish_for_population": (
        f"{E} AND segment_name = 'ALL'",
        ("ALL", 4, 3, 1, 2, 2, 3, 5 / 12, INVESTIGATE, 1 / 14, 0.5 / sqrt(5 / 3), 1),
    ),
    "decision_history": (
        E,
        (
            timestamp_at(days=14).date(),
            4,
            4,
            *OVERALL[:2],
            0.5,
            "pass",
            "pass",
            FOLLOW_UP,
            None,
            False,
        ),
        (
            timestamp_at(days=21).date(),
            4,
            4,
            *REVISED[:2],
            0.5,
            "pass",
            "pass",
            FOLLOW_UP,
            FOLLOW_UP,
            False,
        ),
        (
            timestamp_at(days=28).date(),
            4,
            3,
            *REVISED_WITHOUT_8[:2],
            0.5,
            "fail",
            "fail",
        )
        + (INVESTIGATE, FOLLOW_UP, True),
    ),
    "gated_segment_decisions": (
        E,
        ("f0_high", "pass", "pass", STOP, STOP, FOLLOW_UP, True),
        ("f0_low", "pass", "pass", STOP, STOP, FOLLOW_UP, True),
        ("f0_mid", "pass", "pass", INVESTIGATE, INVESTIGATE, FOLLOW_UP, True),
    ),
    "portfolio_summary": (
        ALL,
        ("ALL", 3, 13, 0, 1, 1, 1, 0, 0),
        ("ads", 1, 8, 0, 0, 1, 0, 0, 0),
        ("unassigned", 2, 13, 0, 1, 0, 1, 0, 0),
    ),
    "single_trial_readout": (
        "segment = 'ALL'",
        (
            "ALL",
            False,
            4,
            4,
            1,
            3,
            *OVERALL,
            tail(0.25 / VARIANCE),
            0.5,
            "pass",
            "pass",
            FOLLOW_UP,
        ),
    ),
    "srm_chi_square": (F, (5, 5, 0.2, 5.625, tail(5.625), "pass")),
    "exclusion_balance": (E, (4, 4, 0, 1, 0.25 / sqrt(7 / 128), "pass")),
    "post_stratified_lift": (E, (3, 8, 3 / 8, 0)),
    "uplift_curve": (
        E,
        *((n, *row, row[-1] - n / 4) for n, row in enumerate(CURVE, start=1)),
    ),
    "all_feature_segment_scan": (
        E,
        ("f0_high", 1, 1, 1, 1, 0, 0),
        ("f0_low", 2, 1, 0, 0, 0, 0),
        ("f0_mid", 1, 2, 0, 2, 1, 0),
    ),
    "feature_distribution_distance": (ALL, ("f0", 4, 4, 0), ("f0", 5, 5, 0.4)),
}


def roughly(value):
    return (
        pytest.approx(value, rel=1e-12, abs=1e-12)
        if type(value) in (int, float)
        else value
    )


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("small")
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, TABLES.get(name, []))
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_values(spark, small_dir, name):
    condition, *expected = EXPECTED[name]
    result_df = QUERIES[name](spark, small_dir).filter(condition)
    actual = sorted(
        result_df.drop(
            "experiment_id", "first_assigned_at", "decision_reason"
        ).collect()
    )
    assert list(map(tuple, actual)) == [tuple(map(roughly, row)) for row in expected]


def test_lift_trend_detects_declining_lift(spark):
    # Treated users convert if assigned on day 0 but not on day 2. Control users never convert.
    users = [
        user(n, n % 2, conversion=int(n % 4 == 1), assigned_at=timestamp_at(days=n & 2))
        for n in range(8)
    ]
    (row,) = lift_trend(make_user_fact(spark, users)).collect()
    assert row[1:] == pytest.approx((-0.5, 0.25, -2, tail(4)))


def test_each_aa_split_uses_one_digit_of_user_hash(spark, small_dir):
    splits = (
        QUERIES["aa_split_tests"](spark, small_dir)
        .filter(E)
        .orderBy("split_no")
        .collect()
    )
    digests = [sha256(b"e:%d" % user_id).hexdigest() for user_id in range(1, 5)]
    for row, digits in zip(splits, zip(*digests), strict=True):
        in_arm_b = [digit >= "8" for digit in digits]
        assert row[2:6] == (
            4 - sum(in_arm_b),
            sum(in_arm_b),
            1 - in_arm_b[3],
            in_arm_b[3],
        )
