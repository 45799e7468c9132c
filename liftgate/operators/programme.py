"""Programme-level analyses of experiments for which only aggregate counts are available."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from liftgate.functions.sql import double, fan_out, aggregate_by, text
from liftgate.operators.decisions import (
    DECISIONS,
    EXPLORATORY,
    assess_experiments,
    deciding_rule,
    decision_counts,
    decision_for_rule,
)
from liftgate.operators.inference import check_counts
from liftgate.sources.schemas import COUNTS, EXPERIMENT_KEYS

PRACTICAL_THRESHOLDS = (0.0, 0.0005, 0.001, 0.002, 0.005, 0.01)
VISIT_FLOORS = (0.0, -0.001, -0.002, -0.005)

# Minimum detectable effect in standard errors, at 95% confidence and 80% power: 1.96 + 0.8416.
POWER_FACTOR = 2.8016


def threshold_sensitivity(
    valid_counts: DataFrame,
    practical_thresholds: Sequence[float] = PRACTICAL_THRESHOLDS,
    visit_floors: Sequence[float] = VISIT_FLOORS,
) -> DataFrame:
    """Count decisions by type for each pair of thresholds, and how many would change."""
    policies_expr = fan_out(
        {
            "policy_no": str(policy_no),
            "min_practical_lift": double(lift),
            "min_visit_lift_floor": double(floor),
        }
        for policy_no, (lift, floor) in enumerate(
            product(practical_thresholds, visit_floors), start=1
        )
    )
    policy_grid = valid_counts.sparkSession.sql(f"SELECT {policies_expr}")
    alternative = decision_for_rule(
        deciding_rule("min_practical_lift", "min_visit_lift_floor")
    )
    decisions = (
        assess_experiments(valid_counts)
        .selectExpr("*", policies_expr)
        .selectExpr(*policy_grid.columns, "decision", f"{alternative} AS alternative")
    )
    return aggregate_by(
        decisions.unionByName(policy_grid, allowMissingColumns=True),
        policy_grid.columns,
        **decision_counts("alternative"),
        changed="count_if(alternative != decision)",
    )


def followup_sample_size(valid_counts: DataFrame) -> DataFrame:
    """Estimate the per-arm sample size to confirm each inconclusive experiment's observed margin."""
    inconclusive = assess_experiments(valid_counts).filter(
        f"decision = {text(DECISIONS['run_follow_up'])}"
    )
    factor = double(POWER_FACTOR)
    variance_sum = " + ".join(
        f"{arm}_conversion_rate * (1 - {arm}_conversion_rate)"
        for arm in ("treatment", "control")
    )
    return inconclusive.selectExpr(
        "experiment_id",
        "conversion_lift - practical_threshold_abs AS margin",
        f"{factor} * standard_error AS detectable_margin",
        f"IF(margin < 1e-9, NULL, pow({factor} / margin, 2) * ({variance_sum})) AS users_per_arm",
    )


def segment_total_reconciliation(totals: DataFrame, segments: DataFrame) -> DataFrame:
    """Reconcile each experiment's segment counts against its reported totals.

    Totals and negated segment counts are summed in a single aggregation. Counts are cast to
    decimal to avoid 64-bit integer overflow.
    """
    cast_templates = {
        "total": "CAST({0} AS decimal(20, 0)) AS {0}",
        "part": "-CAST({0} AS decimal(20, 0))",
    }
    total_counts = check_counts(totals).selectExpr(
        "experiment_id",
        "'total' AS role",
        "problem IS NOT NULL AS faulty",
        *map(cast_templates["total"].format, COUNTS),
    )
    segment_counts = segments.selectExpr(
        "experiment_id",
        f"IF({EXPLORATORY}, 'part', 'whole')",
        " OR ".join(f"{count} IS NULL" for count in COUNTS),
        *map(cast_templates["part"].format, COUNTS),
    )
    differences = aggregate_by(
        total_counts.union(segment_counts),
        EXPERIMENT_KEYS,
        has_total="count_if(role = 'total') = 1 AND NOT bool_or(role = 'total' AND faulty)",
        segment_rows="count_if(role = 'part')",
        incomplete="bool_or(role = 'part' AND faulty)",
        **{count: f"sum({count}) FILTER (WHERE role != 'whole')" for count in COUNTS},
    )
    is_comparable = "has_total AND segment_rows > 0 AND NOT incomplete"
    return differences.selectExpr(
        "experiment_id",
        "segment_rows",
        f"""CASE
            WHEN NOT has_total THEN 'no_valid_total'
            WHEN segment_rows = 0 THEN 'no_segments'
            WHEN incomplete THEN 'missing_count'
            WHEN least({", ".join(COUNTS)}) < 0 THEN 'exceeds'
            WHEN greatest({", ".join(COUNTS)}) > 0 THEN 'falls_short'
            ELSE 'matches'
        END AS status""",
        f"IF({is_comparable}, try_cast(n_control + n_treatment AS bigint), NULL) AS unsegmented_users",
    )
