"""Shallow decision trees that segment users by treatment effect, one tree per experiment.

These are honest causal trees (Athey and Imbens, 2016): they are fitted on training users only, so
the holdout set gives unbiased leaf estimates. All trees are grown together, one level per scan,
from histograms over a few candidate cut points per feature. A tree is a map ``splits`` from node to
split. Nodes use heap indexing: 1 is the root, and ``n`` splits into ``2n`` (at or below the cut
point, null or non-finite) and ``2n + 1`` (above it).
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import DataFrame

from liftgate.distributed.checkpoints import materialize
from liftgate.functions.distributions import rate_variance
from liftgate.functions.sql import (
    array,
    pushdown_barrier,
    with_columns,
    double,
    finite_or_null,
    label_at,
    aggregate_by,
)
from liftgate.operators.balance import PERCENTILE_ACCURACY
from liftgate.operators.counts import HITS, sums
from liftgate.sources.schemas import EXPERIMENT_KEYS

# Users with an odd id are held out. All other rows, including null ids, are used for training.
HELD_OUT = "(pmod(user_id, 2) <=> 1)"

FALSE_POSITIVE_RATE = 0.05

# Rounding a cut point may move it past its quantile by at most this fraction of the rows.
ROUNDING_SHARE = 0.01

NO_SPLITS = "CAST(map() AS map<int, struct<feature: int, cut: double>>)"


class Growth(NamedTuple):
    """Hyperparameters for growing trees.

    Attributes:
        depth: Maximum tree depth, and so the maximum number of conditions in a rule.
        bins: Number of quantile bins per feature. Their boundaries are the candidate cut points.
        min_arm_rows: Minimum number of training rows in each arm of a leaf.
        min_z: Minimum z-score of the difference between child lifts required to split a node.
            The default limits the family-wise error rate across a node's candidates to 5%.
    """

    depth: int = 4
    bins: int = 16
    min_arm_rows: int = 25
    min_z: float | None = None


class Forest(NamedTuple):
    """Each experiment's ``splits``, and ``low_`` and ``high_`` counts per candidate root split."""

    trees: DataFrame
    root_cuts: DataFrame


def multiple_testing_critical_z(num_tests: int) -> float:
    """Return the Bonferroni-corrected critical z-score for ``num_tests`` one-sided tests."""
    return NormalDist().inv_cdf(1 - FALSE_POSITIVE_RATE / num_tests)


def grow_trees(
    training: DataFrame,
    outcomes: Sequence[str],
    features: Sequence[str],
    params: Growth,
) -> Forest:
    """Split nodes on the most significant ``conv`` or ``visit`` lift difference meeting ``min_z``."""
    if params.depth < 1 or params.bins < 2:
        raise ValueError("A tree needs a depth of at least 1 and at least 2 bins")
    num_tests = 2 * len(outcomes) * len(features) * (params.bins - 1)
    min_z = (
        multiple_testing_critical_z(num_tests) if params.min_z is None else params.min_z
    )
    max_abs_z = f"array_max({array(f'abs({lift_difference_z_score("low_", "high_", o)})' for o in outcomes)})"
    cuts = array(_candidate_cuts(feature, params.bins) for feature in features)
    trees = materialize(
        aggregate_by(training, EXPERIMENT_KEYS, cuts=cuts, splits=NO_SPLITS)
    )
    level_counts = []
    for level in range(params.depth):
        with_nodes = assign_nodes(
            training.join(trees, "experiment_id"), features, level
        )
        level_counts.append(
            materialize(
                _candidate_split_counts(
                    with_nodes.filter(f"node >= {2**level}"), features, params
                )
            )
        )
        significant_splits = with_columns(level_counts[-1], z=max_abs_z).filter(
            f"z >= {double(min_z)}"
        )
        if significant_splits.isEmpty():
            break
        best_split_expr = "min_by(struct(feature, cut), struct(-z, feature, cut))"
        best_splits = aggregate_by(
            significant_splits, [*EXPERIMENT_KEYS, "node"], split=best_split_expr
        )
        new_splits = aggregate_by(
            best_splits,
            EXPERIMENT_KEYS,
            new="map_from_entries(collect_list(struct(node, split)))",
        )
        joined = trees.join(new_splits, "experiment_id", "left")
        merged_splits = "coalesce(map_concat(splits, new), splits) AS splits"
        trees = materialize(joined.selectExpr(*EXPERIMENT_KEYS, "cuts", merged_splits))
    return Forest(trees.drop("cuts"), level_counts[0])


def assign_nodes(df: DataFrame, features: Sequence[str], depth: int) -> DataFrame:
    """Add the ``node`` that each row reaches after traversing ``depth`` levels of its ``splits``."""
    cases = " ".join(f"WHEN {index} THEN {name}" for index, name in enumerate(features))
    child = f"2 * node + IF({finite_or_null('value')} > split.cut, 1, 0)"
    with_nodes = with_columns(df, node="1")
    for _ in range(depth):
        with_nodes = with_columns(with_nodes, split="try_element_at(splits, node)")
        with_nodes = with_columns(with_nodes, value=f"CASE split.feature {cases} END")
        next_node = pushdown_barrier(next=f"IF(split IS NULL, node, {child})")
        with_nodes = (
            with_nodes.selectExpr("*", next_node)
            .drop("node")
            .withColumnRenamed("next", "node")
        )
    return with_nodes.drop("split", "value")


def rule_text(node: str, features: Sequence[str], depth: int) -> str:
    """Build SQL that renders the conditions from the root to a node, or ``ALL`` for the root."""
    conditions = []
    for height in range(depth, 0, -1):
        split = f"try_element_at(splits, shiftright({node}, {height}))"
        operator = f"IF(getbit({node}, {height - 1}) = 0, ' <= ', ' > ')"
        conditions.append(
            f"concat({label_at(f'{split}.feature + 1', features)}, {operator}, {split}.cut)"
        )
    return f"IF({node} = 1, 'ALL', concat_ws(' AND ', {array(conditions)}))"


def lift(prefix: str, outcome: str = "conv") -> str:
    """Build SQL for the lift from count columns with this prefix; null if an arm is empty."""
    rate = "try_divide({0}{1}_{2}, {0}n_{2})".format
    return (
        f"({rate(prefix, outcome, 'treatment')} - {rate(prefix, outcome, 'control')})"
    )


def lift_difference_z_score(prefix_a: str, prefix_b: str, outcome: str = "conv") -> str:
    """Build SQL for the z-score of the lift difference between two sets of prefixed count columns.

    The variances use rates with one success and one failure added (Agresti and Caffo, 2000), so
    that a small arm with no successes does not get zero variance.
    """
    variances = (
        rate_variance(
            f"(({prefix}{outcome}_{arm} + 1) / ({prefix}n_{arm} + 2))",
            f"{prefix}n_{arm}",
        )
        for prefix in (prefix_a, prefix_b)
        for arm in ("control", "treatment")
    )
    return f"({lift(prefix_a, outcome)} - {lift(prefix_b, outcome)}) / sqrt({' + '.join(variances)})"


def _candidate_cuts(feature: str, bins: int) -> str:
    """Build SQL for rounded cut points at or just above each interior quantile of the feature."""
    quantiles = (
        min(step / bins + offset, 1)
        for offset in (0, ROUNDING_SHARE)
        for step in range(1, bins)
    )
    percentile_args = f"{finite_or_null(feature)}, {array(map(double, quantiles))}, {PERCENTILE_ACCURACY}"
    lower_bounds, upper_bounds = (
        f"slice(percentile_approx({percentile_args}), {start}, {bins - 1})"
        for start in (1, bins)
    )
    exponent = "floor(log10(high - low))"
    rounded = f"try_cast(ceil(try_divide(low, pow(10, {exponent}))) || 'e' || {exponent} AS double)"
    cut = f"IF({rounded} >= low AND {rounded} < high, {rounded}, low)"
    return f"zip_with({lower_bounds}, {upper_bounds}, (low, high) -> {cut})"


def _candidate_split_counts(
    with_nodes: DataFrame, features: Sequence[str], params: Growth
) -> DataFrame:
    """Count both sides of each candidate ``cut`` that meets ``min_arm_rows``, per node and feature."""
    values = with_nodes.selectExpr(
        "*", f"posexplode({array(features)}) AS (feature, value)"
    )
    bin_cases = " ".join(
        f"WHEN value <= own[{i}] THEN own[{i}]" for i in range(params.bins - 1)
    )
    bin_expr = f"CASE WHEN {finite_or_null('value')} IS NULL THEN own[0] {bin_cases} END AS cut"
    binned = values.selectExpr("*", "cuts[feature] AS own", bin_expr)
    histogram = aggregate_by(
        binned, [*EXPERIMENT_KEYS, "node", "feature", "cut"], **sums(HITS)
    )
    partition_by = "PARTITION BY experiment_id, node, feature"
    running_sums = {
        name: f"sum({name}) OVER ({partition_by} ORDER BY cut NULLS LAST)"
        for name in HITS
    }
    split_counts = with_columns(
        histogram,
        **{f"low_{name}": expr for name, expr in running_sums.items()},
        **{
            f"high_{name}": f"sum({name}) OVER ({partition_by}) - {running_sums[name]}"
            for name in HITS
        },
    )
    smallest_arm = (
        "least(low_n_control, low_n_treatment, high_n_control, high_n_treatment)"
    )
    return split_counts.filter(f"{smallest_arm} >= {max(params.min_arm_rows, 1)}").drop(
        *HITS
    )
