"""Interpretable segments with heterogeneous treatment effects, validated on held-out users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftgate.functions.sql import with_columns, double, aggregate_by
from liftgate.operators.counts import CONVERSION_COUNTS, CONVERSION_HITS
from liftgate.operators.inference import lift_interval
from liftgate.operators.rule_trees import (
    HELD_OUT,
    Growth,
    lift_difference_z_score,
    grow_trees,
    lift,
    assign_nodes,
    rule_text,
)
from liftgate.policy import Z_95
from liftgate.sources.schemas import EXPERIMENT_KEYS, FEATURES

DEFAULT_GROWTH = Growth()


def uplift_tree_segments(
    fact: DataFrame, features: Sequence[str] = FEATURES, growth: Growth = DEFAULT_GROWTH
) -> DataFrame:
    """Return one row per leaf ``rule``. Each input row matches exactly one rule of its experiment.

    A rule is ``ALL`` or a predicate like ``f3 <= 2.5 AND f0 > 1.0``, with non-finite values treated
    as below every threshold. Rules are fitted on the training set, which gives ``train_users`` and
    the optimistically biased ``train_lift``. Counts, lift and confidence interval are computed on
    the holdout set, as for any segment. On that set, ``contrast_z`` tests the rule's lift against
    the rest of the experiment, and ``confirmed`` means the difference is significant at the 95%
    level in the same direction as in training.
    """
    trees = grow_trees(fact.filter(f"NOT {HELD_OUT}"), ["conv"], features, growth).trees
    leaves = aggregate_by(
        assign_nodes(fact.join(trees, "experiment_id", "left"), features, growth.depth),
        [*EXPERIMENT_KEYS, "node"],
        **{
            n: f"sum(IF({HELD_OUT}, {indicator}, 0))"
            for n, indicator in CONVERSION_HITS.items()
        },
        **{
            f"seen_{n}": f"sum(IF({HELD_OUT}, 0, {indicator}))"
            for n, indicator in CONVERSION_HITS.items()
        },
    )
    count_columns = [
        prefix + count for prefix in ("", "seen_") for count in CONVERSION_COUNTS
    ]
    with_complement = with_columns(
        leaves,
        **{
            f"rest_{n}": f"sum({n}) OVER (PARTITION BY experiment_id) - {n}"
            for n in count_columns
        },
    )
    train_direction = f"sign({lift('seen_')} - {lift('rest_seen_')})"
    is_constant = "standard_error = 0 AND conversion_lift = 0"
    return lift_interval(
        with_complement.join(trees, "experiment_id", "left")
    ).selectExpr(
        "experiment_id",
        f"{rule_text('node', features, growth.depth)} AS rule",
        "true AS is_exploratory",
        f"{lift('seen_')} AS train_lift",
        *CONVERSION_COUNTS,
        "conversion_lift",
        *(
            f"IF({is_constant}, 0D, {bound}) AS {bound}"
            for bound in ("ci_lower", "ci_upper")
        ),
        "node AS leaf_id",
        "seen_n_control + seen_n_treatment AS train_users",
        f"{lift_difference_z_score('', 'rest_')} AS contrast_z",
        f"coalesce(contrast_z * {train_direction} > {double(Z_95)}, false) AS confirmed",
    )
