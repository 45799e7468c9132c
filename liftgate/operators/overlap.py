"""Measure user overlap and interaction effects between experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftgate.distributed.blocks import count_co_occurrences
from liftgate.functions.distributions import rate_variance
from liftgate.functions.sql import with_columns, aggregate_by
from liftgate.operators.population import CONVERTED, TREATED
from liftgate.sources.schemas import MEMBER_KEYS

_EXPERIMENT_PAIR_KEYS = ("experiment_id", "other_experiment_id")


def experiment_overlap(fact: DataFrame) -> DataFrame:
    """Compute shared users, users treated in both and Jaccard index per overlapping pair."""
    pairs = aggregate_by(
        _count_shared_users(fact, state=f"int({TREATED})", min_experiments=1),
        _EXPERIMENT_PAIR_KEYS,
        shared_users="sum(users)",
        treated_in_both="sum(users * state * other_state)",
    )
    # Pairing an experiment with itself gives its total user count.
    experiment_size = "IF(experiment_id = other_experiment_id, shared_users, NULL)"
    pairs_with_sizes = with_columns(
        pairs,
        either=" + ".join(
            f"max({experiment_size}) OVER (PARTITION BY {key})"
            for key in _EXPERIMENT_PAIR_KEYS
        ),
    )
    return pairs_with_sizes.filter("experiment_id < other_experiment_id").selectExpr(
        "experiment_id AS experiment_a",
        "other_experiment_id AS experiment_b",
        "shared_users",
        "treated_in_both",
        "shared_users / (either - shared_users) AS jaccard",
    )


def experiment_interactions(fact: DataFrame) -> DataFrame:
    """Estimate how an experiment's lift among shared users varies by arm of another experiment."""
    shared = with_columns(
        _count_shared_users(
            fact, state=f"int({TREATED}) + 2 * int({CONVERTED})", min_experiments=2
        ),
        sign="IF(state % 2 = 1, 1, -1)",
        other_treated="other_state % 2 = 1",
    )
    cells = aggregate_by(
        shared.filter("experiment_id != other_experiment_id"),
        [*_EXPERIMENT_PAIR_KEYS, "sign", "other_treated"],
        size="sum(users)",
        rate="sum(IF(state >= 2, users, 0)) / sum(users)",
    )
    pairs = aggregate_by(
        cells,
        _EXPERIMENT_PAIR_KEYS,
        cells="count(*)",
        shared_users="sum(size)",
        lift_other_control="sum(sign * rate) FILTER (WHERE NOT other_treated)",
        lift_other_treated="sum(sign * rate) FILTER (WHERE other_treated)",
        standard_error=f"sqrt(sum({rate_variance('rate', 'size')}))",
    )
    return pairs.filter("cells = 4").selectExpr(
        *_EXPERIMENT_PAIR_KEYS,
        "shared_users",
        "lift_other_control",
        "lift_other_treated",
        "lift_other_treated - lift_other_control AS interaction",
        "standard_error",
    )


def _count_shared_users(fact: DataFrame, state: str, min_experiments: int) -> DataFrame:
    """Count shared ``users`` for each pair of experiments and combination of states.

    ``state`` is a SQL expression yielding a single digit, combined by bitwise OR over a user's rows
    in an experiment. This deduplicates first, so each user's basket has one item per experiment.
    """
    states = aggregate_by(
        fact.filter("user_id IS NOT NULL"), MEMBER_KEYS, state=f"bit_or({state})"
    )
    baskets = aggregate_by(
        states, ["user_id"], items="collect_list(concat(state, experiment_id))"
    )
    return count_co_occurrences(
        baskets.filter(f"size(items) >= {min_experiments}")
    ).selectExpr(
        "substr(item, 2) AS experiment_id",
        "int(left(item, 1)) AS state",
        "substr(other, 2) AS other_experiment_id",
        "int(left(other, 1)) AS other_state",
        "baskets AS users",
    )
