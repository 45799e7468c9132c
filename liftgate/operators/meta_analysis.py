"""Meta-analysis of lifts: heterogeneity, multiple testing correction and shrinkage.

The data may be heavily skewed toward one experiment or advertiser, so whole groups are never
windowed or collected. Group statistics are aggregated and then joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftgate.distributed.checkpoints import checkpoint
from liftgate.distributed.iteration import iterate_until_converged
from liftgate.distributed.joins import null_safe_join
from liftgate.distributed.ordering import OrderedBuckets
from liftgate.functions.distributions import chi_square_tail
from liftgate.functions.sql import with_columns, double, fan_out, aggregate_by
from liftgate.sources.schemas import EXPERIMENT_KEYS

# Relative convergence tolerance for the between-experiment variance estimate.
VARIANCE_TOLERANCE = 1e-5


def segment_heterogeneity(
    results: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Test each experiment's segment lifts for heterogeneity using Cochran's Q.

    Squared deviations from the pooled lift are computed in a second pass. Weights can reach 1e12,
    so the one-pass formula would suffer from catastrophic cancellation.
    """
    lifts = results.filter("is_exploratory AND standard_error > 0").selectExpr(
        *keys, "conversion_lift", "1 / (standard_error * standard_error) AS weight"
    )
    pooled = aggregate_by(
        lifts,
        keys,
        segments="count(*)",
        pooled_lift="sum(weight * conversion_lift) / sum(weight)",
    )
    joined = null_safe_join(lifts, pooled.filter("segments > 1"), keys, "inner")
    q_statistics = aggregate_by(
        with_columns(joined, gap="conversion_lift - pooled_lift"),
        [*keys, "segments", "pooled_lift"],
        q_statistic="sum(weight * gap * gap)",
    )
    return with_columns(
        q_statistics,
        p_value=chi_square_tail("q_statistic", "(segments - 1)"),
        i_squared="IF(q_statistic > segments - 1, 1 - (segments - 1) / q_statistic, 0D)",
    )


def segment_false_discovery(results: DataFrame, rate: float = 0.05) -> DataFrame:
    """Compute Benjamini-Hochberg adjusted p-values for the exploratory segments.

    ``q_in_experiment`` uses one experiment's segments as the test family; ``q_overall`` uses all
    segments. ``discovery`` flags significance at an overall false discovery rate of ``rate``.
    """
    exploratory = results.filter("is_exploratory").select(
        "segment_row_id", *EXPERIMENT_KEYS, "p_value"
    )
    tests = checkpoint(exploratory).filter("p_value IS NOT NULL")
    tests_by_family = tests.selectExpr(
        "p_value",
        fan_out(
            [
                {"overall": "false", "experiment_id": "experiment_id"},
                {"overall": "true", "experiment_id": "NULL"},
            ]
        ),
    )
    family_keys = ["overall", "experiment_id"]
    q_values = checkpoint(
        _benjamini_hochberg(tests_by_family, family_keys, 2 * tests.count())
    )
    in_experiment = q_values.filter("NOT overall")
    experiment_q = in_experiment.selectExpr(
        *EXPERIMENT_KEYS, "p_value", "q_value AS q_in_experiment"
    )
    overall_q = q_values.filter("overall").selectExpr("p_value", "q_value AS q_overall")
    adjusted = null_safe_join(tests, experiment_q, [*EXPERIMENT_KEYS, "p_value"])
    adjusted = null_safe_join(adjusted, overall_q, ["p_value"])
    return with_columns(adjusted, discovery=f"q_overall <= {double(rate)}")


def _benjamini_hochberg(
    tests: DataFrame, family_keys: Sequence[str], row_count: int
) -> DataFrame:
    """Compute ``q_value`` per distinct p-value using two running aggregates in descending order."""
    keyed = with_columns(tests, descending="-p_value")
    buckets = OrderedBuckets.of(keyed, family_keys, ["descending"], row_count)
    tie_counts = aggregate_by(keyed, [*family_keys, "descending"], ties="count(*)")
    running_counts = buckets.running(
        tie_counts, {"as_large": ("sum", "ties")}, totals={"tests": "ties"}
    )
    ratios = running_counts.selectExpr(
        *family_keys,
        "descending",
        "abs(descending) * (tests / (tests - as_large + ties)) AS ratio",
    )
    adjusted = buckets.running(checkpoint(ratios), {"q_value": ("min", "ratio")})
    return adjusted.selectExpr(*family_keys, "abs(descending) AS p_value", "q_value")


def shrunken_lifts(results: DataFrame, group_col: str = "advertiser") -> DataFrame:
    """Shrink each lift toward its group's pooled lift, with more shrinkage for noisier estimates.

    Selecting winners from noisy estimates overstates their lifts. The between-experiment variance
    of each group is estimated using the method of Paule and Mandel (1982).
    """
    lifts = checkpoint(
        results.filter("standard_error > 0").selectExpr(
            "experiment_id",
            group_col,
            "conversion_lift",
            "standard_error * standard_error AS noise",
        )
    )
    initial_state = aggregate_by(
        lifts,
        [group_col],
        between_variance="0D",
        pooled_lift="sum(conversion_lift / noise) / sum(1 / noise)",
        settled="count(*) = 1",
    )
    fitted = iterate_until_converged(
        initial_state, lambda state: _variance_step(lifts, state, group_col)
    )
    reliability = "between_variance / (between_variance + noise)"
    return null_safe_join(lifts, fitted, [group_col]).selectExpr(
        "experiment_id",
        group_col,
        "conversion_lift",
        "between_variance",
        "pooled_lift",
        f"pooled_lift + (conversion_lift - pooled_lift) * ({reliability}) AS shrunken_lift",
    )


def _variance_step(lifts: DataFrame, state: DataFrame, group_col: str) -> DataFrame:
    """Run one Newton iteration toward solving ``1 / Q = 1 / (k - 1)``.

    ``1 / Q`` is concave and nearly linear in the variance, so the estimate converges from below
    without overshooting, in few iterations at any scale. Each sum is named after its product of the
    weight ``w`` and the residual ``r`` from the previous pooled lift, e.g. ``wr`` is ``sum(w * r)``.
    """
    weighted = with_columns(
        null_safe_join(lifts, state, [group_col], "inner"),
        w="1 / (noise + between_variance)",
        r="conversion_lift - pooled_lift",
    )
    moments = aggregate_by(
        weighted,
        [group_col, "between_variance", "pooled_lift"],
        degrees="count(*) - 1",
        w="sum(w)",
        wr="sum(w * r)",
        wrr="sum(w * r * r)",
        ww="sum(w * w)",
        wwr="sum(w * w * r)",
        wwrr="sum(w * w * r * r)",
    )
    updates = moments.selectExpr(
        "*",
        "wr / w AS shift",
        "wrr - shift * wr AS q",
        "wwrr - shift * (2 * wwr - shift * ww) AS descent",
        "IF(q > degrees, (q / degrees - 1) * q / descent, 0D) AS step",
    )
    return updates.selectExpr(
        group_col,
        "between_variance + step AS between_variance",
        f"step <= {double(VARIANCE_TOLERANCE)} * between_variance AS settled",
        "pooled_lift + shift - IF(settled, step * (wwr - shift * ww) / w, 0) AS pooled_lift",
    )
