"""Pre-treatment covariate balance between the control and treatment arms.

Only finite feature values are used. Where possible, features are aggregated in wide format and
only the small result is unpivoted, so each row is processed once rather than once per feature.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftgate.distributed.checkpoints import materialize
from liftgate.distributed.joins import null_safe_join
from liftgate.distributed.ordering import sorted_spans
from liftgate.functions.distributions import lift_variance
from liftgate.functions.sql import (
    array,
    with_columns,
    double,
    fan_out,
    finite_or_null,
    aggregate_by,
    text,
)
from liftgate.operators.counts import (
    ARM_MEASURES,
    ARM_SIZES,
    EXPOSURE_RATE,
    per_arm_expressions,
    sums,
)
from liftgate.operators.population import TREATED, variant_label
from liftgate.sources.schemas import COUNTS, EXPERIMENT_KEYS, FEATURES

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# Sampling noise in the CDF difference shrinks with sqrt(n), so an experiment's histogram grid has
# this many bins per standard deviation, times sqrt(n). The grid does not affect the KS distances.
CELLS_PER_DEVIATION = 2

# Only this many of the largest experiments get a grid, which bounds the broadcast table size.
# The rest fall back to sorting all their values.
MAX_GRIDS = 10_000

_ARMS = ("control", "treatment")


def unpivot_features(
    fact: DataFrame,
    features: Sequence[str] = FEATURES,
    keep: Sequence[str] = (*EXPERIMENT_KEYS, "user_id", "variant"),
    include_nulls: bool = False,
) -> DataFrame:
    """Unpivot features to long format, dropping missing values unless ``include_nulls`` is set."""
    unpivot_expr = fan_out(
        {"feature_name": text(f), "feature_value": finite_or_null(f)} for f in features
    )
    long_df = fact.selectExpr(*keep, unpivot_expr)
    return long_df if include_nulls else long_df.filter("feature_value IS NOT NULL")


def arm_statistics(
    fact: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Compute per-arm counts and arrays of feature counts, means and sample standard deviations.

    This is the only aggregation of user rows that the gates and the decision need, and it supports
    streaming. A constant feature gets its exact value and a standard deviation of exactly 0, which
    merging floating-point moments would not guarantee.
    """
    cleaned_df = with_columns(
        fact,
        treated=TREATED,
        **{feature: finite_or_null(feature) for feature in features},
    )
    return aggregate_by(
        cleaned_df,
        [*keys, "treated"],
        **sums(ARM_MEASURES),
        size="count(*)",
        sizes=array(f"count({f})" for f in features),
        means=array(f"IF(min({f}) = max({f}), min({f}), avg({f}))" for f in features),
        stds=array(
            f"IF(min({f}) = max({f}) AND std({f}) IS NOT NULL, 0D, std({f}))"
            for f in features
        ),
    )


def merge_arm_statistics(
    parts: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Merge partial :func:`arm_statistics` aggregates into one row per arm.

    Means are offset by the smallest partial mean, so a constant feature stays exactly constant.
    """
    arm_keys = [*keys, "treated"]
    feature_indices = range(len(features))
    min_means = array(
        f"min(means[{i}]) OVER (PARTITION BY {', '.join(arm_keys)})"
        for i in feature_indices
    )
    sizes, means, stds = [], [], []
    for i in feature_indices:
        size = f"sum(sizes[{i}])"
        offset = f"(means[{i}] - origins[{i}])"
        mean_offset = f"try_divide(sum(sizes[{i}] * {offset}), {size})"
        ss_within = f"sum((sizes[{i}] - 1) * pow(coalesce(stds[{i}], 0), 2))"
        ss_between = f"greatest(sum(sizes[{i}] * pow({offset}, 2)) - {size} * pow({mean_offset}, 2), 0)"
        sizes.append(size)
        means.append(f"min(means[{i}]) + {mean_offset}")
        stds.append(
            f"IF({size} > 1, sqrt(({ss_within} + {ss_between}) / ({size} - 1)), NULL)"
        )
    return aggregate_by(
        with_columns(parts, origins=min_means),
        arm_keys,
        **{name: f"sum({name})" for name in (*ARM_MEASURES, "size")},
        sizes=array(sizes),
        means=array(means),
        stds=array(stds),
    )


def combine_arms(
    arms: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Pivot :func:`arm_statistics` to one row per experiment with counts and ``feature_gaps``.

    ``feature_gaps`` has an entry for each feature with a value in either arm. ``std_diff`` is
    scaled by the control standard deviation, so it is null if the feature is constant in control.
    """
    pivoted_df = aggregate_by(
        arms,
        keys,
        **{name: f"sum({name})" for name in ARM_MEASURES},
        control_means="max(means) FILTER (WHERE NOT treated)",
        control_stds="max(stds) FILTER (WHERE NOT treated)",
        treatment_means="max(means) FILTER (WHERE treated)",
    )
    feature_gaps_expr = f"""array_compact(transform({array(map(text, features))}, (name, i) ->
        IF(coalesce(control_means[i], treatment_means[i]) IS NULL, NULL, named_struct(
            'feature_name', name,
            'control_std', control_stds[i],
            'diff_vs_control', treatment_means[i] - control_means[i],
            'std_diff', try_divide(treatment_means[i] - control_means[i], control_stds[i])
        ))))"""
    return pivoted_df.selectExpr(
        *keys, *COUNTS, EXPOSURE_RATE, f"{feature_gaps_expr} AS feature_gaps"
    )


def experiment_statistics(
    fact: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Compute arm counts and feature mean differences per experiment in one fact table scan."""
    return combine_arms(arm_statistics(fact, features, keys), features, keys)


def standardized_differences(
    statistics: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Explode ``feature_gaps`` from :func:`experiment_statistics` into one row per feature."""
    return statistics.selectExpr(*keys, "inline_outer(feature_gaps)").filter(
        "feature_name IS NOT NULL"
    )


def balance_summary(
    fact: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = EXPERIMENT_KEYS,
    include_nulls: bool = False,
) -> DataFrame:
    """Compute count, mean, standard deviation and difference from control per feature and arm.

    By default, missing values are dropped, so ``missing_rate`` is 0 and an arm with no values has
    no row. With ``include_nulls``, they count as users and the actual missing rate is reported.
    """
    return summarize_balance(
        arm_statistics(fact, features, keys), features, keys, include_nulls
    )


def summarize_balance(
    arms: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = EXPERIMENT_KEYS,
    include_nulls: bool = False,
) -> DataFrame:
    """Build :func:`balance_summary` from precomputed :func:`arm_statistics`."""
    with_control_df = with_columns(
        arms,
        control_means=f"max(IF(treated, NULL, means)) OVER (PARTITION BY {', '.join(keys)})",
    )
    user_count = "size" if include_nulls else "sizes[i]"
    exploded_df = with_control_df.selectExpr(
        "*", f"posexplode({array(map(text, features))}) AS (i, feature_name)"
    )
    summary = exploded_df.filter(f"{user_count} > 0").selectExpr(
        *keys,
        "feature_name",
        f"{variant_label('treated')} AS variant",
        f"{user_count} AS n_users",
        "means[i] AS mean_value",
        "stds[i] AS std_value",
        f"({user_count} - sizes[i]) / {user_count} AS missing_rate",
        "means[i] - control_means[i] AS difference_vs_control",
    )
    return summary.sortWithinPartitions(*keys, "feature_name", "variant")


def balance_diagnostic(
    summary: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Pivot :func:`balance_summary` by arm and rank features by absolute raw mean difference.

    Features that cannot be compared rank first, since they most need investigation.
    """
    pivoted_df = aggregate_by(
        summary,
        [*keys, "feature_name"],
        control_diff=f"max(difference_vs_control) FILTER (WHERE NOT {TREATED})",
        treatment_diff=f"max(difference_vs_control) FILTER (WHERE {TREATED})",
        control_missing_rate=f"max(missing_rate) FILTER (WHERE NOT {TREATED})",
        treatment_missing_rate=f"max(missing_rate) FILTER (WHERE {TREATED})",
    )
    order_by = "round(abs(treatment_diff), 8) DESC NULLS FIRST, feature_name"
    return with_columns(
        pivoted_df,
        diff_rank=f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})",
    )


def missingness_balance(
    fact: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Compute each feature's actual missing rate per arm and the z-score of the difference."""
    missing_measures = per_arm_expressions(
        n="1", **{f: f"int({finite_or_null(f)} IS NULL)" for f in features}
    )
    rates_expr = fan_out(
        {
            "feature_name": text(feature),
            "n_control": "n_control",
            "n_treatment": "n_treatment",
            "control_missing_rate": f"try_divide({feature}_control, n_control)",
            "treatment_missing_rate": f"try_divide({feature}_treatment, n_treatment)",
        }
        for feature in features
    )
    standard_error = (
        f"sqrt({lift_variance('control_missing_rate', 'treatment_missing_rate')})"
    )
    return with_columns(
        aggregate_by(fact, keys, **sums(missing_measures)).selectExpr(
            *keys, rates_expr
        ),
        z_score=f"try_divide(treatment_missing_rate - control_missing_rate, {standard_error})",
    )


def feature_distribution_distance(
    fact: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov (KS) distance between the arms for each feature.

    This detects imbalance even when the means are equal. A histogram first locates the range with
    the maximum CDF difference. Tied values are merged into one CDF step, as is each tail outside
    that range. The steps are sorted once into short spans, and the CDFs are evaluated at every
    step only in spans that could contain the maximum.
    """
    group_keys = [*keys, "feature_name"]
    grids = materialize(_build_feature_grids(fact, features, keys))
    row_count = grids.selectExpr("sum(_rows)").first()[0] or 0
    merged_tails_df = _merge_tails(fact, grids, features, keys)
    long_df = unpivot_features(merged_tails_df, features, [*keys, "variant"])
    value_counts = aggregate_by(
        long_df, [*group_keys, "feature_value"], **sums(per_arm_expressions(step="1"))
    )
    cdf_steps = sorted_spans(
        value_counts, [*group_keys, "feature_value"], row_count * len(features)
    )
    candidate_spans = materialize(_prune_ranges(cdf_steps, group_keys, "_span"))
    cumulative_window = (
        f"OVER (PARTITION BY {', '.join(group_keys)}, _span ORDER BY feature_value)"
    )
    cdf_differences = with_columns(
        null_safe_join(cdf_steps, candidate_spans, [*group_keys, "_span"], "inner"),
        gap=_cdf_difference(*(f"sum(step_{arm}) {cumulative_window}" for arm in _ARMS)),
    )
    return aggregate_by(
        cdf_differences, [*group_keys, *ARM_SIZES], ks_distance="max(gap)"
    )


def _build_feature_grids(
    fact: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute each experiment's grid ID and feature bin widths (null for constant features)."""
    bins_per_std = f"({CELLS_PER_DEVIATION} * sqrt(count(*)))"
    bin_widths = array(
        f"nullif(std({_compress_outliers(f)}) / {bins_per_std}, 0)" for f in features
    )
    grids = aggregate_by(fact, keys, _rows="count(*)", _widths=bin_widths)
    return with_columns(grids, _grid="monotonically_increasing_id()")


def _compress_outliers(feature: str) -> str:
    """Build a monotonic signed log transform of finite values, so outliers barely widen bins."""
    return f"(signum({feature}) * log1p(abs({finite_or_null(feature)})))"


def _merge_tails(
    fact: DataFrame, grids: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Replace values below and above the candidate bins with one sentinel value per tail.

    This preserves every CDF difference within those bins, including the maximum.
    """

    def broadcast_join_fact(lookup_df: DataFrame) -> DataFrame:
        broadcast_df = F.broadcast(lookup_df)
        return (
            null_safe_join(fact, broadcast_df, keys)
            if keys
            else fact.join(broadcast_df, how="left")
        )

    largest_grids = grids.orderBy(F.desc("_rows"), "_grid").limit(MAX_GRIDS)
    bin_exprs = [
        f"floor({_compress_outliers(f)} / _widths[{i}])" for i, f in enumerate(features)
    ]
    step_exprs = per_arm_expressions(step="1")
    binned_df = with_columns(
        broadcast_join_fact(largest_grids), **step_exprs
    ).selectExpr("_grid", *step_exprs, f"posexplode({array(bin_exprs)}) AS (i, cell)")
    candidate_bins = _prune_ranges(
        binned_df.filter("cell IS NOT NULL"), ["_grid", "i"], "cell"
    )
    bin_bounds = aggregate_by(
        candidate_bins,
        ["_grid"],
        _first=array(f"min(cell) FILTER (WHERE i = {i})" for i in range(len(features))),
        _last=array(f"max(cell) FILTER (WHERE i = {i})" for i in range(len(features))),
    )
    candidate_ranges = materialize(bin_bounds.join(largest_grids, "_grid"))
    sentinel = double(sys.float_info.max)
    replacement_exprs = {
        f: f"CASE WHEN {bin_expr} < _first[{i}] THEN -{sentinel} WHEN {bin_expr} > _last[{i}] THEN {sentinel} "
        f"ELSE {f} END"
        for i, (f, bin_expr) in enumerate(zip(features, bin_exprs))
    }
    return with_columns(broadcast_join_fact(candidate_ranges), **replacement_exprs)


def _prune_ranges(
    cdf_steps: DataFrame, group_keys: Sequence[str], part: str
) -> DataFrame:
    """Return the ranges of CDF steps that could contain each group's maximum CDF difference.

    Per-range totals give the exact difference at each range boundary and an upper bound inside it.
    """
    partition_by = f"PARTITION BY {', '.join(group_keys)}"
    parts = with_columns(
        aggregate_by(
            cdf_steps, [*group_keys, part], **{arm: f"sum(step_{arm})" for arm in _ARMS}
        ),
        **{f"n_{arm}": f"sum({arm}) OVER ({partition_by})" for arm in _ARMS},
        **{
            f"{arm}_before": f"sum({arm}) OVER ({partition_by} ORDER BY {part}) - {arm}"
            for arm in _ARMS
        },
    )
    lower_bound_df = with_columns(
        parts, reached=f"max({_cdf_difference(*_ARMS)}) OVER ({partition_by})"
    )
    upper_bound = f"greatest({_cdf_difference(*_ARMS)}, {_cdf_difference('control', '0')}, {_cdf_difference('0', 'treatment')})"
    return lower_bound_df.filter(f"{upper_bound} >= reached")


def _cdf_difference(control: str, treatment: str) -> str:
    """Build SQL for the absolute CDF difference, given each arm's cumulative count in a range."""
    control_cdf = f"try_divide(control_before + {control}, n_control)"
    return (
        f"abs({control_cdf} - try_divide(treatment_before + {treatment}, n_treatment))"
    )


def approx_feature_quantiles(
    fact: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = EXPERIMENT_KEYS,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles per arm and feature in one scan using mergeable sketches."""
    probabilities = array(double(percentile / 100) for percentile in percentiles)
    arms = aggregate_by(
        fact,
        [*keys, "variant"],
        sizes=array(f"count({finite_or_null(f)})" for f in features),
        quantiles=array(
            f"percentile_approx({finite_or_null(f)}, {probabilities}, {PERCENTILE_ACCURACY})"
            for f in features
        ),
    )
    return (
        arms.selectExpr(
            "*", f"posexplode({array(map(text, features))}) AS (i, feature_name)"
        )
        .filter("sizes[i] > 0")
        .selectExpr("*", f"posexplode({array(map(str, percentiles))}) AS (j, pct)")
        .selectExpr(
            *keys,
            "variant",
            "feature_name",
            "pct",
            "sizes[i] AS n_values",
            "quantiles[i][j] AS quantile_value",
        )
    )
