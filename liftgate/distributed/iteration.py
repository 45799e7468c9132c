"""Iterative fitting of many groups in parallel, with solver state stored in a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from liftgate.distributed.checkpoints import materialize
from liftgate.functions.solvers import NotConvergedError

MAX_PASSES = 100


def iterate_until_converged(
    initial_df: DataFrame, step_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step_fn`` to a state table until every row has converged (``settled`` is true).

    Each iteration processes only unconverged rows and is materialized to truncate lineage, so
    query plans do not grow and losing an executor costs at most the current iteration.
    """
    state_df = materialize(initial_df)
    for _ in range(MAX_PASSES):
        unconverged_df = state_df.filter("NOT settled")
        if (num_unconverged := unconverged_df.count()) == 0:
            return state_df.drop("settled")
        state_df = materialize(
            step_fn(unconverged_df)
            .unionByName(state_df.filter("settled"))
            .hint("rebalance")
        )
    raise NotConvergedError(
        f"{num_unconverged} groups did not settle in {MAX_PASSES} passes"
    )
