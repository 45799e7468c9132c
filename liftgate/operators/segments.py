"""Exploratory analysis by quantiles of a pre-treatment feature.

Quantiles are computed over both arms together, excluding null and non-finite values. Ties are
broken by user id and then by the flags, so segment assignment is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftgate.distributed.checkpoints import materialize
from liftgate.distributed.joins import null_safe_join
from liftgate.distributed.tiles import assign_tiles, sum_by_tile
from liftgate.functions.sql import (
    array,
    with_columns,
    fan_out,
    finite_or_null,
    is_finite,
    label_at,
    aggregate_by,
    text,
)
from liftgate.operators.balance import PERCENTILE_ACCURACY
from liftgate.operators.counts import (
    ARM_MEASURES,
    BOTH_ARMS,
    CONVERSION_COUNTS,
    CONVERSION_HITS,
    EXPOSURE_RATE,
    sums,
)
from liftgate.operators.inference import lift_interval
from liftgate.sources.schemas import COUNTS, EXPERIMENT_KEYS, FEATURES

TERTILES = ("low", "mid", "high")

_CONVERSION_TIEBREAKERS = ("user_id", "treatment_flag", "conversion_flag", "variant")
_ALL_TIEBREAKERS = (*_CONVERSION_TIEBREAKERS, "visit_flag", "exposure_flag")


def quantile_segments(
    fact: DataFrame,
    feature: str = "f0",
    labels: Sequence[str] = TERTILES,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Return each user's id, flags and feature with an exact equal-count ``tile`` and its name."""
    finite_rows = fact.filter(is_finite(feature))
    tiled = assign_tiles(
        finite_rows, keys, [feature, *_ALL_TIEBREAKERS], len(labels), fact.count()
    )
    return with_columns(tiled, segment_name=_segment_name(text(feature), labels))


def segment_counts(
    fact: DataFrame,
    feature: str = "f0",
    labels: Sequence[str] = TERTILES,
    keys: Sequence[str] = EXPERIMENT_KEYS,
    row_count: int | None = None,
) -> DataFrame:
    """Return arm counts per segment of :func:`quantile_segments`, without labelling every user.

    Pass the fact table's ``row_count``, if known, to avoid an extra scan.
    """
    finite_rows = fact.filter(is_finite(feature))
    num_rows = row_count or fact.count()
    totals = sum_by_tile(
        finite_rows,
        keys,
        [feature, *_ALL_TIEBREAKERS],
        len(labels),
        ARM_MEASURES,
        num_rows,
    )
    return totals.selectExpr(
        *keys,
        "'ITT' AS analysis_type",
        f"{_segment_name(text(feature), labels)} AS segment_name",
        *COUNTS,
        EXPOSURE_RATE,
    )


def all_feature_segment_scan(
    fact: DataFrame,
    features: Sequence[str] = FEATURES,
    labels: Sequence[str] = TERTILES,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Compute the lift in each quantile of each feature, sharing scans across all features."""
    values = fact.selectExpr(
        "*", f"posexplode({array(features)}) AS (_feature, _value)"
    )
    totals = sum_by_tile(
        values.filter(is_finite("_value")),
        [*keys, "_feature"],
        ["_value", *_CONVERSION_TIEBREAKERS],
        len(labels),
        CONVERSION_HITS,
        fact.count() * len(features),
    )
    return lift_interval(totals).selectExpr(
        *keys,
        f"{_segment_name(label_at('_feature + 1', features), labels)} AS segment",
        *CONVERSION_COUNTS,
        "conversion_lift",
        "standard_error",
    )


def post_stratified_lift(
    fact: DataFrame,
    feature: str = "f0",
    num_tiles: int = 3,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Compute the size-weighted mean of per-stratum lifts, correcting for chance imbalance.

    The strata are the feature's tiles plus one for null or non-finite values. Strata with only one
    arm are excluded.
    """
    finite_rows = fact.filter(is_finite(feature))
    order_by = [feature, *_CONVERSION_TIEBREAKERS]
    tile_counts = sum_by_tile(
        finite_rows, keys, order_by, num_tiles, CONVERSION_HITS, fact.count()
    ).drop("tile")
    missing_counts = aggregate_by(
        fact.filter(f"{finite_or_null(feature)} IS NULL"), keys, **sums(CONVERSION_HITS)
    )
    size = "(n_control + n_treatment)"
    return aggregate_by(
        lift_interval(tile_counts.unionByName(missing_counts).filter(BOTH_ARMS)),
        keys,
        strata="count(*)",
        n_rows=f"sum({size})",
        stratified_lift=f"sum({size} * conversion_lift) / sum({size})",
        standard_error=f"sqrt(sum(pow({size} * standard_error, 2))) / sum({size})",
    )


def uplift_curve(
    fact: DataFrame, score: str = "f0", keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Compute the Qini curve: incremental conversions from treating the top deciles of ``score``.

    Counts are cumulative from the highest-scoring decile. ``gain_over_random`` is relative to
    treating the same number of randomly selected users.
    """
    scored = with_columns(fact.filter(is_finite(score)), _descending=f"-{score}")
    order_by = ["_descending", *_CONVERSION_TIEBREAKERS]
    deciles = sum_by_tile(scored, keys, order_by, 10, CONVERSION_HITS, fact.count())
    partition_by = f"PARTITION BY {', '.join(keys)}"
    cumulative = deciles.selectExpr(
        *keys,
        "tile AS decile",
        *(
            f"sum({count}) OVER ({partition_by} ORDER BY tile) AS {count}"
            for count in CONVERSION_COUNTS
        ),
    )
    expected = "try_divide(double(conv_control) * n_treatment, n_control)"
    share = f"(n_control + n_treatment) / max(n_control + n_treatment) OVER ({partition_by})"
    total_gain = f"max_by(extra_conversions, decile) OVER ({partition_by})"
    return with_columns(
        with_columns(cumulative, extra_conversions=f"conv_treatment - {expected}"),
        gain_over_random=f"extra_conversions - {total_gain} * ({share})",
    )


def approx_segment_counts(
    fact: DataFrame, feature: str = "f0", keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Compute exact counts between approximate tertile cut points.

    Equal values always share a segment, so the cut points can be used as targeting rules and a
    segment can be empty.
    """
    finite_rows = fact.filter(is_finite(feature))
    tertiles = (
        f"percentile_approx({feature}, array(1 / 3, 2 / 3), {PERCENTILE_ACCURACY})"
    )
    cuts = aggregate_by(
        finite_rows, keys, low_cut=f"{tertiles}[0]", high_cut=f"{tertiles}[1]"
    )
    tiled = with_columns(
        null_safe_join(finite_rows, materialize(cuts), keys, "inner"),
        tile=f"1 + int({feature} > low_cut) + int({feature} > high_cut)",
    )
    tile_counts = aggregate_by(
        tiled, [*keys, "low_cut", "high_cut", "tile"], **sums(CONVERSION_HITS)
    )
    explode_segments = fan_out(
        {"segment_name": text(f"{feature}_{label}"), "own": f"int(tile = {tile})"}
        for tile, label in enumerate(TERTILES, start=1)
    )
    return aggregate_by(
        tile_counts.selectExpr("*", explode_segments),
        [*keys, "segment_name", "low_cut", "high_cut"],
        **{count: f"sum({count} * own)" for count in CONVERSION_COUNTS},
    )


def _segment_name(feature_name: str, labels: Sequence[str]) -> str:
    return f"concat({feature_name}, '_', {label_at('tile', labels)})"
