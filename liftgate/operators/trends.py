"""Experiment metrics over time, grouped by UTC assignment date.

User rows are aggregated to daily counts first, so window functions process one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftgate.functions.distributions import normal_two_sided_tail
from liftgate.functions.sql import (
    with_columns,
    double,
    period_number,
    aggregate_by,
    utc_date,
)
from liftgate.operators.counts import (
    CONVERSION_COUNTS,
    CONVERSION_HITS,
    FLAG_SUMS,
    sums,
)
from liftgate.operators.inference import lift_interval
from liftgate.operators.population import CONVERTED, TREATED
from liftgate.sources.schemas import COUNTS, EXPERIMENT_KEYS

EXPERIMENT_DAY = (*EXPERIMENT_KEYS, "assigned_day")


def daily_arm_counts(fact: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Compute the six counts per experiment and assignment day, falling back to the load day."""
    dated = with_columns(
        fact, assigned_day=utc_date("coalesce(assigned_at, loaded_at)")
    )
    keys = [*EXPERIMENT_DAY, *extra_keys]
    return aggregate_by(dated, keys, **sums(FLAG_SUMS), last_loaded_at="max(loaded_at)")


def merge_daily_counts(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge two :func:`daily_arm_counts` results by summing counts per experiment and day."""
    return aggregate_by(
        first.unionByName(second),
        EXPERIMENT_DAY,
        **{count: f"sum({count})" for count in COUNTS},
        last_loaded_at="max(last_loaded_at)",
    )


def cumulative_daily_lift(
    fact: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Return cumulative counts, lift and confidence interval for each day with assignments."""
    return _cumulative_daily_statistics(fact, keys).select(
        *keys,
        "assigned_day",
        *CONVERSION_COUNTS,
        "conversion_lift",
        "ci_lower",
        "ci_upper",
    )


def sequential_test(
    fact: DataFrame,
    mixing_variance: float = 0.001,
    alpha: float = 0.05,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Compute an always-valid p-value under daily peeking, and the earliest stopping day.

    This is the mixture sequential probability ratio test of Johari, Pekelis and Walsh (2015), with
    a normal prior of ``mixing_variance`` on the lift. A day counts as an interim look once both
    arms have users and the outcome variance is nonzero.
    """
    prior = double(mixing_variance)
    variance = "nullif(standard_error * standard_error, 0)"
    exponent = f"-{prior} * pow(conversion_lift, 2) / (2 * {variance} * ({variance} + {prior}))"
    score = f"sqrt(({variance} + {prior}) / {variance}) * exp({exponent})"
    daily_statistics = _cumulative_daily_statistics(fact, keys, keep_undated=True)
    return aggregate_by(
        with_columns(
            daily_statistics, score=f"IF(assigned_day IS NULL, NULL, {score})"
        ),
        keys,
        looks="count(score)",
        always_valid_p="least(min(score), 1D)",
        first_stop_day=f"min(assigned_day) FILTER (WHERE score <= {double(alpha)})",
    )


def lift_trend(fact: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS) -> DataFrame:
    """Test for a linear trend in lift across daily assignment cohorts.

    A declining lift suggests a novelty effect, in which case the overall lift overstates the
    impact of a rollout. ``lift_per_day`` is the difference between the arms' least-squares slopes
    of conversion on day. Only experiments where both arms span multiple days are included.
    """
    dated = with_columns(
        fact.filter("assigned_at IS NOT NULL"),
        day=period_number("assigned_at", 24),
        y=f"int({CONVERTED})",
    )
    arm_slopes = aggregate_by(
        dated,
        [*keys, "variant"],
        days="max(day) - min(day) + 1",
        slope="try_divide(covar_pop(y, day), var_pop(day))",
        noise="try_divide(avg(y) * (1 - avg(y)), count(*) * var_pop(day))",
    )
    trends = aggregate_by(
        arm_slopes.filter("days > 1"),
        keys,
        arms="count(*)",
        lift_per_day=f"sum(IF({TREATED}, slope, -slope))",
        standard_error="sqrt(sum(noise))",
    )
    scored = with_columns(
        trends.filter("arms = 2"), z_score="try_divide(lift_per_day, standard_error)"
    )
    return with_columns(scored, p_value=normal_two_sided_tail("z_score")).drop("arms")


def _cumulative_daily_statistics(
    fact: DataFrame, keys: Sequence[str], keep_undated: bool = False
) -> DataFrame:
    """Compute cumulative daily counts and intervals. Null dates sort last, affecting no real day."""
    df = fact if keep_undated else fact.filter("assigned_at IS NOT NULL")
    dated = with_columns(df, assigned_day=utc_date("assigned_at"))
    daily_counts = aggregate_by(dated, [*keys, "assigned_day"], **sums(CONVERSION_HITS))
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY assigned_day NULLS LAST)"
    return lift_interval(
        with_columns(
            daily_counts, **{n: f"sum({n}) {window}" for n in CONVERSION_COUNTS}
        )
    )
