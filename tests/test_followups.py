"""Tests that follow-up assignment is evenly split, balanced, unbiased and reproducible."""

from __future__ import annotations

import pytest

from liftgate.functions.sql import with_columns
from liftgate.operators.followups import assign_followup, followup_balance
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def fact(spark):
    return spark.range(16_002).selectExpr(
        "IF(id % 2 = 0, 'a', 'b') AS experiment_id",
        "id DIV 2 AS user_id",
        "IF(user_id % 5 = 0, 'Treatment', 'Control') AS variant",
        "CASE user_id % 3 WHEN 0 THEN 2D WHEN 1 THEN sqrt(pmod(hash(id), 999)) END AS f0",
    )


def test_matched_pairs_are_randomized_independently_without_bias(fact):
    assigned_df = assign_followup(fact)
    assigned_pdf = assigned_df.toPandas().sort_values(["f0", "user_id"])
    pairs = assigned_pdf.groupby(
        ["previous_variant", "pair_no", "experiment_id"]
    ).variant
    assert (pairs.nunique() == pairs.size()).all() and (pairs.size() == 1).sum() == 2
    treated = (pairs.first() == "Treatment").unstack()
    for draws in (
        treated.a,
        treated.b,
        treated.a == treated.b,
        treated.a == treated.a.shift(),
    ):
        assert abs(draws.sum() - len(draws) / 2) < 2 * len(draws) ** 0.5
    arms = (
        followup_balance(assigned_df)
        .toPandas()
        .drop(columns="variant")
        .groupby("experiment_id")
    )
    assert ((arms.max() - arms.min()) <= [1, 1, 0.05]).all(axis=None)


def test_assignment_depends_on_seed_not_duplicates_or_partitioning(fact):
    baseline_df = assign_followup(fact, seed=5)
    duplicated_df = fact.union(with_columns(fact, f0="f0 + 1")).repartition(7, "f0")
    assert_same_rows(assign_followup(duplicated_df, seed=5), baseline_df)
    assert assign_followup(fact, seed=6).exceptAll(
        baseline_df
    ).count() == pytest.approx(8000, abs=400)
