"""Tests for the SQL expression builders."""

from __future__ import annotations

import math
from datetime import date

import pytest

from liftgate.functions.distributions import chi_square_tail, normal_two_sided_tail
from liftgate.functions.sql import double, label_at, text, utc_date
from tests.odd_tables import SPECIAL_CHARS_ID


def test_normal_tail_matches_erfc_for_extreme_z_scores(spark):
    scores_df = spark.range(-3700, 3700).selectExpr(
        "explode(array(id / 100, id / 1e5, id * 1e6)) AS z"
    )
    for z, tail in scores_df.selectExpr("z", normal_two_sided_tail("z")).collect():
        assert tail == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=5e-13, abs=0)


def test_normal_tail_of_null_is_null(spark):
    assert (
        spark.sql(f"SELECT {normal_two_sided_tail('double(NULL)')}").first()[0] is None
    )


@pytest.mark.parametrize("statistic", [0.0, 0.3, 5.0, 80.0, 1e12])
def test_chi_square_tail_matches_closed_forms(spark, statistic):
    tails_df = spark.range(1).selectExpr(
        *(chi_square_tail(double(statistic), dof) for dof in "124")
    )
    half = statistic / 2
    expected = (
        math.erfc(math.sqrt(half)),
        math.exp(-half),
        math.exp(-half) * (1 + half),
    )
    assert tuple(tails_df.first()) == pytest.approx(expected, abs=1e-13)


def test_literals_round_trip(spark):
    literals = [
        text(SPECIAL_CHARS_ID),
        text("a\tb\r\n"),
        f"1 - {double(-1e-300)}",
        double(0.1),
    ]
    assert spark.sql(f"SELECT {', '.join(literals)}").first() == (
        SPECIAL_CHARS_ID,
        "a\tb\r\n",
        1.0,
        0.1,
    )


def test_label_at_returns_null_for_null_index(spark):
    labels_df = spark.range(3).selectExpr(label_at("int(nullif(id, 0))", ["a", "b"]))
    assert [row[0] for row in labels_df.collect()] == [None, "a", "b"]


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    dates_df = spark.range(-1, 1).selectExpr(utc_date("timestamp_micros(id)"))
    assert [row[0] for row in dates_df.collect()] == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]
