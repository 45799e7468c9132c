"""Test a twelve-user example whose results can be verified by hand, plus variations of it."""

from __future__ import annotations

import json

import pytest

from liftgate import Policy
from liftgate.operators import balance, validity
from liftgate.operators.kpis import kpis_by_variant
from liftgate.operators.population import (
    apply_exclusions,
    experiment_population,
    user_fact,
)
from liftgate.operators.readouts import experiment_readout, segment_readout
from liftgate.operators.segments import quantile_segments
from liftgate.operators.staging import stage_experiment
from liftgate.sources.schemas import FEATURES
from tests.rows import collect_by_key, make_user_fact, make_df, user

# (treatment, exposure, visit, conversion, f0, f1) for user IDs 1 to 12
TABLE = [
    (0, 0, 0, 0, 1.0, 10.0),
    (1, 1, 1, 1, 1.0, 12.0),
    (0, 0, 1, 0, 2.0, 20.0),
    (1, 0, 0, 0, 2.0, 22.0),
    (0, 0, 1, 1, 2.0, 30.0),
    (1, 1, 1, 1, 3.0, 32.0),
    (0, 0, 0, 0, 4.0, 40.0),
    (1, 1, 1, 0, 4.0, 42.0),
    (0, 0, 1, 0, 5.0, 50.0),
    (1, 0, 0, 0, 6.0, 52.0),
    (0, 0, 0, 0, None, 60.0),
    (1, 1, 1, 1, None, 62.0),
]
USERS = [
    dict.fromkeys(FEATURES, 0.0)
    | user(user_id, t, exposure=e, visit=v, conversion=c, f0=f0, f1=f1)
    for user_id, (t, e, v, c, f0, f1) in enumerate(TABLE, start=1)
]


def approx(*values: float):
    return pytest.approx(values, abs=1e-6)


def gates(spark, users, policy=Policy()):
    stats_df = balance.experiment_statistics(make_user_fact(spark, users))
    return collect_by_key(validity.validity_checks(stats_df, policy), "check_name")


def test_kpis(spark):
    kpis = collect_by_key(
        kpis_by_variant(make_user_fact(spark, USERS)), "variant", "metric_name"
    )
    expected = {
        "Control": (6, 1, 3),
        "Treatment": (6, 3, 4),
        "Exposed": (4, 3, 4),
        "Not Exposed": (8, 1, 3),
    }
    for variant, (users, conversions, visits) in expected.items():
        assert kpis[variant, "conversion_rate"][4:] == (
            users,
            conversions,
            users,
            conversions / users,
        )
        assert kpis[variant, "visit_rate"][4:] == (users, visits, users, visits / users)


def test_validity_checks(spark):
    checks = gates(spark, USERS)
    assert (checks["SRM"].status, checks["SRM"].signal_value) == ("pass", 0)
    assert (checks["BALANCE"].status, checks["BALANCE"].worst_feature) == ("warn", "f0")
    assert checks["BALANCE"].signal_value == pytest.approx(0.243432, abs=1e-6)


def test_validity_details_are_specific_to_each_check(spark):
    checks_df = validity.validity_checks(
        balance.experiment_statistics(make_user_fact(spark, USERS[1::2]))
    )
    rows = collect_by_key(validity.validity_details(checks_df), "check_name")
    expected_srm = {
        "n_total": 6,
        "n_control": 0,
        "n_treatment": 6,
        "treatment_share": 1.0,
    }
    assert json.loads(rows["SRM"].details) == expected_srm
    assert json.loads(rows["BALANCE"].details) == {
        "pass_threshold": 0.1,
        "fail_threshold": 0.25,
    }


@pytest.mark.parametrize(
    ("include_nulls", "size", "missing"), [(False, 5, 0), (True, 6, 1 / 6)]
)
def test_balance_summary(spark, include_nulls, size, missing):
    summary_df = balance.balance_summary(
        make_user_fact(spark, USERS), include_nulls=include_nulls
    )
    rows = collect_by_key(summary_df, "feature_name", "variant")
    assert rows["f0", "Control"][3:] == approx(size, 2.8, 1.643168, missing, 0)
    assert rows["f0", "Treatment"].difference_vs_control == pytest.approx(0.4)


def test_readout(spark):
    (row,) = experiment_readout(make_user_fact(spark, USERS)).collect()
    lift_stats = (
        row.conversion_lift,
        row.standard_error,
        row.ci_lower,
        row.ci_upper,
        row.p_value,
    )
    assert lift_stats == approx(0.333333, 0.254588, -0.165658, 0.832325, 0.190430)
    assert (row.treatment_exposure_rate, row.decision) == (4 / 6, "Run Follow-up")


def test_tertile_ties_are_broken_by_user_id(spark):
    tiles = collect_by_key(quantile_segments(make_user_fact(spark, USERS)), "user_id")
    assert [tiles[user_id].tile for user_id in sorted(tiles)] == [
        1,
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        3,
    ]


def test_segment_readout(spark):
    rows = collect_by_key(segment_readout(make_user_fact(spark, USERS)), "segment")
    assert (rows["f0_low"].conversion_lift, rows["f0_mid"].ci_lower) == approx(
        0.5, -0.192965
    )
    assert (rows["f0_high"].p_value, rows["f0_high"].decision) == (1, "Do Not Roll Out")


@pytest.mark.parametrize("treatment", [None, 2])
def test_unknown_assignment_counts_as_control(spark, treatment):
    srm = gates(spark, [USERS[0], USERS[1] | {"treatment": treatment}, *USERS[2:]])[
        "SRM"
    ]
    assert (srm.treatment_share, srm.status) == (5 / 12, "fail")


@pytest.mark.parametrize(
    ("treated", "planned", "status"),
    [(504, 0.5, "pass"), (505, 0.5, "fail"), (850, 0.85, "pass")],
)
def test_srm_check_compares_treatment_share_at_full_precision(
    spark, treated, planned, status
):
    users = [user(user_id, int(user_id < treated)) for user_id in range(1000)]
    assert gates(spark, users, Policy(expected_share=planned))["SRM"].status == status


def test_single_arm_experiment_has_validity_checks_but_no_readout(spark):
    checks = gates(spark, USERS[1::2])
    fact_df = make_user_fact(spark, USERS[1::2])
    assert (checks["SRM"].status, checks["BALANCE"].status) == ("fail", "warn")
    assert experiment_readout(fact_df).isEmpty() and segment_readout(fact_df).isEmpty()


def test_balance_signal_is_null_when_control_variance_is_zero(spark):
    users = [
        row | dict.fromkeys(FEATURES, 0.1 + row["treatment"]) for row in USERS * 49
    ]
    check = gates(spark, users)["BALANCE"]
    assert (check.status, check.signal_value, check.worst_feature) == (
        "warn",
        None,
        None,
    )


def test_balance_check_is_skipped_when_all_features_are_null(spark):
    users = [row | dict.fromkeys(FEATURES) for row in USERS]
    assert set(gates(spark, users)) == {"SRM"}
    assert experiment_readout(make_user_fact(spark, users)).first().balance_status == ""


def test_worst_feature_ties_are_broken_lexicographically(spark):
    users = [
        row | {"f0": 0.0, "f2": row["f1"] * 7, "f10": row["f1"] / 3, "f1": 0.0}
        for row in USERS
    ]
    assert gates(spark, users)["BALANCE"].worst_feature == "f10"


def test_explicit_population_filters_users_without_join_fanout(spark):
    staged_df = stage_experiment(
        make_df(spark, "experiment_users", [*USERS[:3], USERS[0], user(None, 1)])
    )
    exclusions_df = make_df(spark, "user_exclusions", [{"user_id": 2}] * 2)
    fact_df = user_fact(
        staged_df, apply_exclusions(experiment_population(staged_df), exclusions_df)
    )
    assert [row.user_id for row in fact_df.orderBy("user_id").collect()] == [1, 1, 3]


def test_explicit_population_overrides_variant(spark):
    staged_df = stage_experiment(
        make_df(spark, "experiment_users", [user(1, 0), user(2, 1)])
    )
    population_df = spark.createDataFrame(
        [("e", 1, "Treatment", True), ("e", 2, "Control", True)],
        "experiment_id string, user_id long, variant string, is_in_analysis boolean",
    )
    fact_df = user_fact(staged_df, population_df).select(
        "user_id", "variant", "treatment_flag"
    )
    assert sorted(fact_df.collect()) == [(1, "Treatment", 1), (2, "Control", 0)]


def test_staging_casts_fractional_and_boolean_flags_to_nearest_integer(spark):
    raw_df = spark.sql(
        """SELECT '9007199254740993' AS user_id, 0.6D AS treatment, true AS exposure,
            -0.5 AS visit, 0.4F AS conversion, 1 AS age"""
    )
    staged_df = stage_experiment(raw_df, ["age"], experiment_id="it's")
    assert staged_df.first() == ("it's", 9007199254740993, 1, 1, -1, 0, 1.0)
    assert {dtype for _, dtype in staged_df.dtypes[1:6]} == {"bigint"}
    with pytest.raises(ValueError, match="lacks the columns experiment_id, f0"):
        stage_experiment(raw_df)
