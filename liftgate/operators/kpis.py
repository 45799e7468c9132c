"""Conversion and visit rates per variant for the intent-to-treat and exposure views.

Both views are aggregated directly from the fact table and only the results are stacked, which
halves the number of rows shuffled for the distinct count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftgate.functions.sql import fan_out, aggregate_by, text
from liftgate.operators.population import EXPOSED, TREATED
from liftgate.sources.schemas import EXPERIMENT_KEYS

# 2^14 HyperLogLog registers give a 0.8% standard error; low cardinalities are nearly exact.
SKETCH_BITS = 14

_VARIANTS = (
    ("ITT", "Control", f"NOT {TREATED}"),
    ("ITT", "Treatment", TREATED),
    ("Exposure View", "Not Exposed", f"NOT {EXPOSED}"),
    ("Exposure View", "Exposed", EXPOSED),
)
_VARIANT_BITS = " | ".join(
    f"IF({predicate}, {1 << bit}, 0)" for bit, (*_, predicate) in enumerate(_VARIANTS)
)


def kpis_by_variant(
    fact: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Return a ``conversion_rate`` row and a ``visit_rate`` row per view and variant.

    The numerator sums the flag over all rows. The denominator is the exact distinct user count,
    computed by shuffling each user once as an ID and a bitmask of their variants.
    """
    # Emit two records per row in one scan: one for the user count, one for the per-variant sums.
    flags = ("conversion_flag", "visit_flag")
    fan_out_expr = fan_out(
        [
            {"user_id": "user_id", "cell": "0", **dict.fromkeys(flags, "bigint(NULL)")},
            {
                "user_id": "bigint(NULL)",
                "cell": "variants",
                **{flag: flag for flag in flags},
            },
        ]
    )
    partials = aggregate_by(
        _with_variant_bits(fact, keys).selectExpr(*keys, "variants", fan_out_expr),
        [*keys, "user_id", "cell"],
        variants="bit_or(variants)",
        **{flag: f"sum({flag})" for flag in flags},
    )
    totals = _aggregate_by_variant(
        partials,
        keys,
        users="count(user_id)",
        conversions="sum(conversion_flag)",
        visits="sum(visit_flag)",
    )
    metrics_expr = fan_out(
        {"metric_name": text(name), "metric_numerator": numerator}
        for name, numerator in (
            ("conversion_rate", "conversions"),
            ("visit_rate", "visits"),
        )
    )
    return totals.selectExpr("*", metrics_expr).selectExpr(
        *keys,
        "analysis_type",
        "variant",
        "metric_name",
        "users",
        "metric_numerator",
        "users AS metric_denominator",
        "try_divide(metric_numerator, users) AS metric_value",
    )


def approx_kpis(fact: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS) -> DataFrame:
    """Return one row per view and variant, estimating users with HLL to avoid shuffling IDs."""
    sketches = aggregate_by(
        _with_variant_bits(fact, keys),
        [*keys, "variants"],
        conversions="sum(coalesce(conversion_flag, 0))",
        visits="sum(coalesce(visit_flag, 0))",
        sketch=f"hll_sketch_agg(user_id, {SKETCH_BITS})",
    )
    totals = _aggregate_by_variant(
        sketches,
        keys,
        conversions="sum(conversions)",
        visits="sum(visits)",
        sketch="hll_union_agg(sketch)",
    )
    return totals.selectExpr(
        "*",
        "hll_sketch_estimate(sketch) AS approx_users",
        "try_divide(conversions, approx_users) AS conversion_rate",
        "try_divide(visits, approx_users) AS visit_rate",
    ).drop("sketch")


def _with_variant_bits(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    return fact.selectExpr(
        *keys,
        "user_id",
        f"{_VARIANT_BITS} AS variants",
        "conversion_flag",
        "visit_flag",
    )


def _aggregate_by_variant(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute the aggregates for each variant, omitting variants with no rows."""
    per_variant_expr = fan_out(
        {"analysis_type": text(view), "variant": text(variant)}
        | {
            name: f"{aggregate} FILTER (WHERE getbit(variants, {bit}) = 1)"
            for name, aggregate in {"size": "count(*)", **aggregates}.items()
        }
        for bit, (view, variant, _) in enumerate(_VARIANTS)
    )
    return (
        df.groupBy(*keys).agg(F.expr(per_variant_expr)).filter("size > 0").drop("size")
    )
