"""Learn interpretable rollout targeting rules that satisfy the visit guardrail.

A *policy* is a tree from :mod:`liftgate.operators.rule_trees` plus the ``leaves`` to treat. Its
*effect* on an outcome is the treated rows' share of the experiment times their lift: the rollout's
incremental outcome per user across the whole experiment.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from liftgate.distributed.checkpoints import materialize
from liftgate.functions.distributions import rate_variance
from liftgate.functions.sql import alias_expressions, with_columns, double, aggregate_by
from liftgate.operators.balance import experiment_statistics
from liftgate.operators.counts import HITS, sums
from liftgate.operators.rule_trees import (
    HELD_OUT,
    NO_SPLITS,
    Forest,
    Growth,
    grow_trees,
    lift,
    assign_nodes,
    rule_text,
    multiple_testing_critical_z,
)
from liftgate.operators.settings import with_registered_policy
from liftgate.operators.validity import grade_gates
from liftgate.policy import DEFAULT_POLICY, Z_95, Policy
from liftgate.sources.schemas import EXPERIMENT_KEYS, FEATURES

# Every subset of a tree's leaves is evaluated, so keep the depth small.
RULE_TREE_GROWTH = Growth(depth=3)

# Selection bias inflates a rule's estimated gain over treating everyone. Its score is penalized by
# the margin of error of that gain, capped at this fraction of its effect.
MAX_MARKDOWN = 0.15


def learn_rollout_rules(
    fact: DataFrame,
    registry: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Learn a policy per experiment and return it with ``valid``, ``visit_floor`` and ``rules``.

    The candidates are all users, each side of each feature cut point, and each subset of leaves of
    a tree that splits training users by conversion or visit lift. A candidate qualifies if the
    lower confidence bound of its conversion effect, adjusted for multiple testing, meets the
    practical threshold and its visit effect meets the floor. If treating everyone would violate the
    floor, the search favours candidates close to it, so the visit effect's lower bound must meet it
    too. The candidate with the highest penalized conversion effect is selected. No users are
    treated if none qualifies or the experiment fails a validity gate under its registered
    settings. Holdout outcomes are never used.
    """
    statistics = with_registered_policy(
        experiment_statistics(fact, features), registry, policy
    )
    settings = grade_gates(statistics).selectExpr(
        *EXPERIMENT_KEYS,
        "NOT ('fail' <=> srm_status OR 'fail' <=> balance_status) AS valid",
        "guardrail_visit_floor_abs AS visit_floor",
        "practical_threshold_abs AS practical",
    )
    experiments = materialize(settings)
    valid = experiments.filter("valid")
    training = fact.filter(f"NOT {HELD_OUT}").join(valid, "experiment_id", "left_semi")
    forest = grow_trees(training, ["conv", "visit"], features, RULE_TREE_GROWTH)
    num_tests = 2 * len(features) * (RULE_TREE_GROWTH.bins - 1) + 2 ** (
        2**RULE_TREE_GROWTH.depth
    )
    candidates = _with_effects(
        _candidate_policies(training, forest, features).join(valid, "experiment_id")
    )
    treat_all_meets_floor = f"{lift('all_', 'visit')} >= visit_floor"
    qualified = with_columns(
        candidates,
        z=f"IF(leaves = array(1), {double(Z_95)}, {double(multiple_testing_critical_z(num_tests))})",
    ).filter(
        f"""least(n_control, n_treatment) >= {RULE_TREE_GROWTH.min_arm_rows}
        AND visit_lift - IF({treat_all_meets_floor}, 0, z * visit_error) >= visit_floor
        AND conversion_lift > 0 AND conversion_lift - z * conversion_error >= practical"""
    )
    score = f"conversion_lift - least(z * gain_error, {double(MAX_MARKDOWN)} * conversion_lift)"
    sort_key = (
        f"struct({score}, -size(splits), leaves, sort_array(map_entries(splits)))"
    )
    best = aggregate_by(
        qualified, EXPERIMENT_KEYS, best=f"max_by(struct(splits, leaves), {sort_key})"
    )
    selected = (
        experiments.drop("practical")
        .join(best, "experiment_id", "left")
        .selectExpr(
            "* EXCEPT (best)", "best.splits", "coalesce(best.leaves, array()) AS leaves"
        )
    )
    return materialize(_with_rules(selected, features))


def apply_rollout_rules(
    users: DataFrame, policies: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add a ``treat`` flag marking users who match a rule from :func:`learn_rollout_rules`."""
    joined = users.join(
        policies.select(*EXPERIMENT_KEYS, "splits", "leaves"), "experiment_id", "left"
    )
    with_nodes = assign_nodes(joined, features, RULE_TREE_GROWTH.depth)
    flagged = with_columns(with_nodes, treat="array_contains(leaves, node) <=> true")
    return flagged.drop("splits", "leaves", "node")


def targeted_rollout_policy(
    fact: DataFrame,
    registry: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Run :func:`learn_rollout_rules` and evaluate each experiment's rules on the holdout set.

    ``treated_share``, ``conversion_lift`` and ``visit_lift`` are the treated group's share and
    effects. ``gain_over_all`` is the gain from targeting relative to treating everyone, with
    standard error ``gain_error``. The effect is zero for a group with an empty arm.
    """
    policies = learn_rollout_rules(fact, registry, policy, features)
    counts = aggregate_by(
        apply_rollout_rules(fact.filter(HELD_OUT), policies, features),
        EXPERIMENT_KEYS,
        **{name: f"sum(IF(treat, {indicator}, 0))" for name, indicator in HITS.items()},
        **{f"all_{name}": total for name, total in sums(HITS).items()},
    )
    return _with_effects(policies.join(counts, "experiment_id", "left")).selectExpr(
        "experiment_id",
        "valid",
        "visit_floor",
        "rules",
        f"coalesce({_share('')}, 0D) AS treated_share",
        "conversion_lift",
        "visit_lift",
        "gain_over_all",
        "gain_error",
        "visit_lift >= visit_floor AS guardrail_pass",
    )


def _candidate_policies(
    training: DataFrame, forest: Forest, features: Sequence[str]
) -> DataFrame:
    """Enumerate candidate policies with training counts for targeted rows and ``all_`` totals."""
    with_nodes = assign_nodes(
        training.join(forest.trees, "experiment_id"), features, RULE_TREE_GROWTH.depth
    )
    leaf_counts = materialize(
        aggregate_by(with_nodes, [*EXPERIMENT_KEYS, "node"], **sums(HITS))
    )
    sum_exprs = {name: f"sum({name})" for name in HITS}
    totals = aggregate_by(leaf_counts, EXPERIMENT_KEYS, **sum_exprs)
    with_bitmasks = with_columns(
        leaf_counts,
        bit="row_number() OVER (PARTITION BY experiment_id ORDER BY node) - 1",
        sets="shiftleft(1, int(count(*) OVER (PARTITION BY experiment_id)))",
    ).selectExpr("*", "explode(sequence(1, sets - 1)) AS members")
    leaf_subsets = aggregate_by(
        with_bitmasks.filter("getbit(members, bit) = 1"),
        [*EXPERIMENT_KEYS, "members"],
        leaves="sort_array(collect_list(node))",
        **sum_exprs,
    )
    candidate_dfs = [
        with_columns(totals, splits=NO_SPLITS, leaves="array(1)"),
        leaf_subsets.join(forest.trees, "experiment_id"),
    ]
    for side, node in ("low", 2), ("high", 3):
        stump = {"splits": "map(1, struct(feature, cut))", "leaves": f"array({node})"}
        candidate_dfs.append(
            with_columns(forest.root_cuts, **stump, **{n: f"{side}_{n}" for n in HITS})
        )
    columns = [*EXPERIMENT_KEYS, "splits", "leaves", *HITS]
    candidates = reduce(DataFrame.union, (df.select(columns) for df in candidate_dfs))
    prefixed_totals = totals.selectExpr(
        *EXPERIMENT_KEYS, *alias_expressions({f"all_{name}": name for name in HITS})
    )
    return candidates.join(prefixed_totals, "experiment_id")


def _with_effects(counts: DataFrame) -> DataFrame:
    """Add the targeted group's effects and the gain over treating everyone, with standard errors."""

    def effect_expr(prefix: str, outcome: str) -> str:
        return f"coalesce({_share(prefix)} * {lift(prefix, outcome)}, 0D)"

    def standard_error_expr(prefix: str, outcome: str) -> str:
        sizes = {arm: f"{prefix}n_{arm}" for arm in ("control", "treatment")}
        rates = {
            n: f"try_divide({prefix}{outcome}_{arm}, {n})" for arm, n in sizes.items()
        }
        variance = " + ".join(rate_variance(rate, size) for size, rate in rates.items())
        return f"coalesce({_share(prefix)} * sqrt({variance}), 0D)"

    return with_columns(
        with_columns(
            counts, **{f"rest_{name}": f"all_{name} - {name}" for name in HITS}
        ),
        conversion_lift=effect_expr("", "conv"),
        conversion_error=standard_error_expr("", "conv"),
        visit_lift=effect_expr("", "visit"),
        visit_error=standard_error_expr("", "visit"),
        gain_over_all=f"0 - {effect_expr('rest_', 'conv')}",
        gain_error=standard_error_expr("rest_", "conv"),
    )


def _share(prefix: str) -> str:
    return f"try_divide({prefix}n_control + {prefix}n_treatment, all_n_control + all_n_treatment)"


def _with_rules(policies: DataFrame, features: Sequence[str]) -> DataFrame:
    """Render the leaves as ``rules`` text, merging siblings into their parent's shorter rule."""
    merged = (
        "transform(nodes, n -> IF(array_contains(nodes, n ^ 1), shiftright(n, 1), n))"
    )
    policies = with_columns(policies, nodes="leaves")
    for _ in range(RULE_TREE_GROWTH.depth):
        policies = with_columns(policies, nodes=f"sort_array(array_distinct({merged}))")
    rules = f"transform(nodes, n -> {rule_text('n', features, RULE_TREE_GROWTH.depth)})"
    return with_columns(policies, rules=rules).drop("nodes")
