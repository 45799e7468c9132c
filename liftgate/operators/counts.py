"""Sufficient statistics for an experiment: users, conversions and visits per arm.

These are plain sums, so map-side aggregation shuffles only one row per group from each task,
regardless of data skew across experiments.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from liftgate.functions.sql import is_set, aggregate_by
from liftgate.operators.population import CONVERTED, TREATED
from liftgate.sources.schemas import COUNTS, EXPERIMENT_KEYS

ARM_SIZES = COUNTS[:2]
CONVERSION_COUNTS = COUNTS[:4]
BOTH_ARMS = "n_control > 0 AND n_treatment > 0"


def per_arm_expressions(**values: str) -> dict[str, str]:
    """Split each expression into ``<name>_control`` and ``<name>_treatment`` (0 in the other arm)."""
    measures = {}
    for name, value in values.items():
        measures[f"{name}_control"] = f"IF({TREATED}, 0, {value})"
        measures[f"{name}_treatment"] = f"IF({TREATED}, {value}, 0)"
    return measures


def sums(measures: Mapping[str, str]) -> dict[str, str]:
    """Build a ``sum`` aggregate expression for each measure."""
    return {name: f"sum({value})" for name, value in measures.items()}


# The decision path sums the raw flag values, so corrupt flags surface as out-of-range counts.
# The supplementary estimators count hits: rows whose flag is exactly 1.
FLAG_SUMS = per_arm_expressions(
    n="1", conv="coalesce(conversion_flag, 0)", visit="coalesce(visit_flag, 0)"
)
CONVERSION_HITS = per_arm_expressions(n="1", conv=f"int({CONVERTED})")
HITS = CONVERSION_HITS | per_arm_expressions(visit=f"int({is_set('visit_flag')})")

ARM_MEASURES = FLAG_SUMS | {
    "exposure_sum": f"IF({TREATED}, exposure_flag, NULL)",
    "exposure_rows": f"int({TREATED} AND exposure_flag IS NOT NULL)",
}
EXPOSURE_RATE = "try_divide(exposure_sum, exposure_rows) AS exposure_rate_treatment"


def arm_counts(fact: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS) -> DataFrame:
    """Compute per-arm counts and the treatment exposure rate. Null outcomes count as 0."""
    return aggregate_by(fact, keys, **sums(ARM_MEASURES)).selectExpr(
        *keys, *COUNTS, EXPOSURE_RATE
    )


def hit_counts(fact: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS) -> DataFrame:
    """Count users, conversions and visits (flag = 1) per arm, for groups that have both arms."""
    return aggregate_by(fact, keys, **sums(HITS)).filter(BOTH_ARMS)
