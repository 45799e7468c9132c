"""Build the analysis population, variant assignments and analysis views.

The *user fact* table is the staged table plus each row's ``variant`` and eligibility. It is not
deduplicated, so a user is counted once per row. :mod:`liftgate.operators.quality` detects duplicate
users and :mod:`liftgate.operators.repairs` resolves them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftgate.distributed.joins import null_safe_join
from liftgate.functions.sql import (
    alias_expressions,
    array,
    normalize_label,
    with_columns,
    fan_out,
    is_set,
    or_default,
    struct,
    aggregate_by,
)
from liftgate.sources.schemas import EXPERIMENT_KEYS, FEATURES, MEMBER_KEYS

# Row predicates for the user fact table. These never evaluate to null.
TREATED = "(variant = 'Treatment')"
EXPOSED = is_set("exposure_flag")
VISITED = is_set("visit_flag")
CONVERTED = is_set("conversion_flag")

_ELIGIBLE = {"is_in_analysis": "true", "exclude_reason": "string(NULL)"}
_OUTCOMES = {
    "exposure": "exposure_flag",
    "visit": "visit_flag",
    "conversion": "conversion_flag",
}


def variant_label(is_treated: str) -> str:
    """Return a SQL expression for the arm name, with Control if ``is_treated`` is false or null."""
    return f"IF({is_treated}, 'Treatment', 'Control')"


_ASSIGNED_VARIANT = variant_label(is_set("treatment_flag"))
ITT_VIEW = {"analysis_type": "'ITT'", "variant": "variant"}
EXPOSURE_VIEW = {
    "analysis_type": "'Exposure View'",
    "variant": f"IF({EXPOSED}, 'Exposed', 'Not Exposed')",
}


def population_columns(keys: Sequence[str] = EXPERIMENT_KEYS) -> list[str]:
    """Return the select expressions for :func:`experiment_population`."""
    return [
        *keys,
        "user_id",
        f"{_ASSIGNED_VARIANT} AS variant",
        *alias_expressions(_ELIGIBLE),
    ]


def fact_columns(
    staged_cols: Sequence[str], keys: Sequence[str] = EXPERIMENT_KEYS
) -> list[str]:
    """Return the select expressions for :func:`user_fact`, given the staged table's columns."""
    other_cols = [column for column in staged_cols if column not in (*keys, "user_id")]
    return [
        *keys,
        "user_id",
        f"{_ASSIGNED_VARIANT} AS variant",
        *other_cols,
        *alias_expressions(_ELIGIBLE),
    ]


def view_columns(keys: Sequence[str] = EXPERIMENT_KEYS) -> list[str]:
    """Return the select expressions for :func:`analysis_views`."""
    return [
        *keys,
        "user_id",
        fan_out([ITT_VIEW, EXPOSURE_VIEW]),
        *alias_expressions(_OUTCOMES),
    ]


def experiment_population(
    staged: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Return each row's variant and eligibility. All users are eligible by default."""
    return staged.selectExpr(*population_columns(keys))


def user_fact(
    staged: DataFrame,
    population: DataFrame | None = None,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Return staged rows with their variant, optionally limited to eligible ``population`` users.

    Without a population this is a projection. Otherwise the population determines each user's
    ``variant``, and ``treatment_flag`` is overwritten to match. The population is deduplicated before
    the join, with Control taking precedence, and rows with a null user ID are dropped. The result
    is a single lazy plan, so Spark can broadcast a small population or split skewed join keys.
    """
    if population is not None:
        join_keys = [*keys, "user_id"]
        eligible = population.filter("is_in_analysis AND user_id IS NOT NULL")
        assignments = aggregate_by(
            eligible, join_keys, _flag="min(bigint(variant <=> 'Treatment'))"
        )
        included = null_safe_join(staged, assignments, join_keys, "inner")
        staged = with_columns(included, treatment_flag="_flag").drop("_flag")
    return staged.selectExpr(*fact_columns(staged.columns, keys))


def first_assignment_population(staged: DataFrame) -> DataFrame:
    """Return one row per experiment and non-null user ID, with the earliest assigned variant.

    Null ``assigned_at`` values sort last, and ties resolve to Control. All users are eligible.
    """
    first_variant = f"min(struct(assigned_at IS NULL, assigned_at, {_ASSIGNED_VARIANT} AS variant)).variant"
    users = aggregate_by(
        staged.filter("user_id IS NOT NULL"), MEMBER_KEYS, variant=first_variant
    )
    return with_columns(users, **_ELIGIBLE)


def apply_exclusions(df: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Update ``is_in_analysis`` and ``exclude_reason`` in a population or fact table.

    The earliest matching entry in ``exclusions`` supplies the reason. Rows that were already
    excluded remain excluded.
    """
    exclusion_expr = struct(
        {
            "undated": "flagged_at IS NULL",
            "flagged_at": "flagged_at",
            "reason": or_default(normalize_label("exclude_reason"), "unspecified"),
        }
    )
    return with_columns(
        with_first_exclusion(df, exclusions, exclusion_expr),
        is_in_analysis="is_in_analysis AND exclusion IS NULL",
        exclude_reason="coalesce(exclude_reason, exclusion.reason)",
    ).drop("exclusion")


def with_first_exclusion(
    df: DataFrame, exclusions: DataFrame, exclusion_expr: str
) -> DataFrame:
    """Add ``exclusion``: the minimum ``exclusion_expr`` over matching exclusions, or null if none.

    An exclusion applies to one experiment, or to all of them if ``experiment_id`` is null.
    Exclusions are first aggregated to one row per user, with a map keyed by experiment, so a single
    join handles both global and per-experiment exclusions.
    """
    earliest = aggregate_by(
        exclusions.filter("user_id IS NOT NULL"),
        MEMBER_KEYS,
        listing=f"min({exclusion_expr})",
    )
    map_entries = "collect_list(struct(experiment_id, listing)) FILTER (WHERE experiment_id IS NOT NULL)"
    per_user = aggregate_by(
        earliest,
        ["user_id"],
        _everywhere="min(listing) FILTER (WHERE experiment_id IS NULL)",
        _by_experiment=f"map_from_entries({map_entries})",
    )
    first_exclusion = (
        "least(_everywhere, try_element_at(_by_experiment, experiment_id))"
    )
    joined = null_safe_join(df, per_user, ["user_id"])
    return with_columns(joined, exclusion=first_exclusion).drop(
        "_everywhere", "_by_experiment"
    )


def itt_view(fact: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS) -> DataFrame:
    """Label users by assigned arm. This is the only causal view, so decisions rely on it alone."""
    return fact.selectExpr(*keys, "user_id", *alias_expressions(ITT_VIEW | _OUTCOMES))


def exposure_view(fact: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS) -> DataFrame:
    """Label users by exposure. Exposure is not randomized, so this view is diagnostic only."""
    return fact.selectExpr(
        *keys, "user_id", *alias_expressions(EXPOSURE_VIEW | _OUTCOMES)
    )


def analysis_views(fact: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS) -> DataFrame:
    """Stack the ITT and exposure views in a single scan, producing two rows per fact row."""
    return fact.selectExpr(*view_columns(keys))


def members(fact: DataFrame, **aggregates: str) -> DataFrame:
    """Return one row per experiment and non-null user ID, in Treatment if any row is treated."""
    identified = fact.filter("user_id IS NOT NULL")
    return aggregate_by(
        identified,
        MEMBER_KEYS,
        variant=variant_label(f"bool_or({TREATED})"),
        **aggregates,
    )


def fold_index(num_folds: int, features: Sequence[str] = FEATURES) -> str:
    """Return a SQL expression for a row's cross-validation fold, from 0 to ``num_folds - 1``.

    Hashes the user ID, or the experiment ID and features if it is null, so duplicates share a fold.
    """
    fallback_hash = f"xxhash64(experiment_id, {array(features)})"
    return f"int(pmod(IF(user_id IS NULL, {fallback_hash}, xxhash64(user_id)), {num_folds}))"
