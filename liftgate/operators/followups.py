"""Re-randomize users for a follow-up experiment using a matched-pair design.

Previously treated users may respond differently, and engagement drives conversion. Users with
similar engagement are paired within each previous arm and randomized within the pair. This balances
both factors by design rather than in expectation, so the follow-up passes its validity checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftgate.distributed.checkpoints import checkpoint
from liftgate.distributed.ordering import OrderedBuckets
from liftgate.functions.sql import with_columns, finite_or_null, aggregate_by, text
from liftgate.operators.population import members, variant_label, with_first_exclusion
from liftgate.sources.schemas import EXPERIMENT_KEYS, MEMBER_KEYS


def assign_followup(
    fact: DataFrame,
    exclusions: DataFrame | None = None,
    seed: int = 0,
    feature: str = "f0",
) -> DataFrame:
    """Assign a new ``variant`` to each non-excluded user with a non-null ID, per experiment.

    A user's ``previous_variant`` is Treatment if any of their rows is treated, and their ``feature``
    is its minimum finite value. Within each experiment and previous variant, users are sorted by
    feature (nulls last) and ID, and consecutive users form pairs numbered by ``pair_no``. One user
    per pair is randomly assigned to treatment; an unpaired last user has a 50% chance. Assignment
    uses a hash of the seed and the pair, so it is deterministic across retries and row orderings.
    """
    users = members(fact, **{feature: f"min({finite_or_null(feature)})"})
    if exclusions is not None:
        users = with_first_exclusion(users, exclusions, "true").filter(
            "exclusion IS NULL"
        )
    # Replace nulls with a sentinel so users missing the feature are also distributed across tasks.
    engagement_expr = f"coalesce({feature}, double('Infinity')) AS engagement"
    eligible = checkpoint(
        users.selectExpr(
            *MEMBER_KEYS, "variant AS previous_variant", feature, engagement_expr
        )
    )
    strata = [*EXPERIMENT_KEYS, "previous_variant"]
    sort_keys = ["engagement", "user_id"]
    ranked = OrderedBuckets.of(eligible, strata, sort_keys).running(
        eligible, {"place": ("sum", "1")}
    )
    pair_key = (
        f"concat_ws(':', {text(str(seed))}, previous_variant, pair_no, experiment_id)"
    )
    first_is_treated = f"(sha2({pair_key}, 256) < '8')"
    return with_columns(ranked, pair_no="(place + 1) DIV 2").selectExpr(
        *MEMBER_KEYS,
        "previous_variant",
        feature,
        "pair_no",
        f"{variant_label(f'{first_is_treated} = (place % 2 = 1)')} AS variant",
    )


def followup_balance(assignment: DataFrame, feature: str = "f0") -> DataFrame:
    """Count total and previously treated users and average the feature per experiment and new arm."""
    return aggregate_by(
        assignment,
        [*EXPERIMENT_KEYS, "variant"],
        users="count(*)",
        treated_before="count_if(previous_variant = 'Treatment')",
        mean_value=f"avg({feature})",
    )
