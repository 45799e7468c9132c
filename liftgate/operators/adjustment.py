"""Model-based checks and adjustments for covariate imbalance between the groups being compared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftgate.distributed.blocks import apply_scalar_udf
from liftgate.distributed.checkpoints import materialize
from liftgate.distributed.joins import null_safe_join
from liftgate.distributed.regression import (
    as_struct,
    binary_entropy,
    compute_feature_scales,
    fit_logistic,
    fit_ridge,
    linear_predictor,
    standardize,
)
from liftgate.functions.distributions import logistic
from liftgate.functions.solvers import raking_weights
from liftgate.functions.sql import with_columns, finite_or_null, aggregate_by
from liftgate.operators.counts import (
    BOTH_ARMS,
    CONVERSION_COUNTS,
    CONVERSION_HITS,
    sums,
)
from liftgate.operators.population import CONVERTED, EXPOSED, TREATED
from liftgate.sources.schemas import EXPERIMENT_KEYS, FEATURES


def assignment_predictability(
    fact: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Measure how well the features predict treatment assignment, as a joint test of balance.

    Under true randomization ``deviance_drop`` is approximately chi-square with one degree of
    freedom per usable feature. A much larger value means that assignment depended on the features.
    """
    labelled = fact.selectExpr(*keys, f"int({TREATED}) AS treated", *features)
    scales = compute_feature_scales(
        labelled, features, keys, group_rows="count(*)", group_hits="sum(treated)"
    )
    scaled = standardize(labelled, scales, features, keys)
    base_loss = binary_entropy("(group_hits / group_rows)")
    slopes = f"slice(coefficients, 2, {len(features)})"
    has_nonzero_slope = f"exists({slopes}, slope -> slope != 0)"
    return fit_logistic(scaled, keys, "treated", features).selectExpr(
        *keys,
        "group_rows AS n_rows",
        f"IF({has_nonzero_slope}, least(loss / group_rows, {base_loss}), {base_loss}) AS log_loss",
        f"{base_loss} AS base_log_loss",
        "2 * group_rows * (base_log_loss - log_loss) AS deviance_drop",
        f"{slopes} AS slopes",
    )


def regression_adjusted_lift(
    fact: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Estimate the lift from one outcome model per arm, each predicting for all users (Lin, 2013).

    The standardized features average 0 over the experiment, so a model's mean prediction is its
    intercept, and no further pass is needed to score the users.
    """
    labelled = fact.selectExpr(
        *keys, f"{TREATED} AS treated", f"int({CONVERTED}) AS y", *features
    )
    scaled = standardize(
        labelled, compute_feature_scales(labelled, features, keys), features, keys
    )
    models = fit_ridge(scaled, [*keys, "treated"], ["y"], features)
    rate_expr = "max(coefficients[0][0]) FILTER (WHERE {})".format
    adjusted = aggregate_by(
        models,
        keys,
        adjusted_control_rate=rate_expr("NOT treated"),
        adjusted_treatment_rate=rate_expr("treated"),
        adjusted_lift=f"{rate_expr('treated')} - {rate_expr('NOT treated')}",
        standard_error="sqrt(sum(squared_errors[0] / pow(totals[0], 2)))",
    )
    return adjusted.filter("adjusted_lift IS NOT NULL")


def exposure_adjusted_effect(
    fact: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Compare exposed users with propensity-weighted controls.

    Users who see a change are more active to begin with. To correct this selection bias, an
    exposure model is fitted on the treated arm, and each control is weighted by their predicted
    probability of exposure.
    """
    labelled = fact.selectExpr(
        *keys,
        f"{TREATED} AS treated",
        f"int({TREATED} AND {EXPOSED}) AS exposed",
        f"int({CONVERTED}) AS y",
        *features,
    )
    scales = compute_feature_scales(
        labelled,
        features,
        keys,
        group_rows="count_if(treated)",
        group_hits="sum(exposed)",
        exposed_rate="avg(y) FILTER (WHERE exposed = 1)",
    )
    scaled = standardize(labelled, scales, features, keys)
    models = fit_logistic(scaled.filter("treated"), keys, "exposed", features)
    coefficients = models.selectExpr(
        *keys, f"{as_struct('coefficients', features)} AS model"
    )
    controls = with_columns(
        null_safe_join(scaled.filter("NOT treated"), coefficients, keys, "inner"),
        weight=logistic(linear_predictor("model", features)),
    )
    rates = aggregate_by(
        controls,
        [*keys, "exposed_rate"],
        control_rate="avg(y)",
        comparable_control_rate="try_divide(sum(weight * y), sum(weight))",
    )
    return with_columns(rates, adjusted_effect="exposed_rate - comparable_control_rate")


def rebalanced_lift(
    fact: DataFrame,
    features: Sequence[str] = FEATURES[:3],
    keys: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Estimate the lift after raking the control arm to the treated arm's feature marginals.

    Each feature is binarized as above its mean or not. Weights depend only on these indicators, so
    raking runs on the counts of their combinations, all of which must occur in both arms.
    """
    means = aggregate_by(
        fact, keys, **{f"_mean_{f}": f"avg({finite_or_null(f)})" for f in features}
    )
    bit_exprs = (
        f"IF({finite_or_null(f)} > _mean_{f}, {1 << bit}, 0)"
        for bit, f in enumerate(features)
    )
    binned = with_columns(
        null_safe_join(fact, materialize(means), keys, "inner"),
        cell=" + ".join(bit_exprs),
    )
    cells = aggregate_by(binned, [*keys, "cell"], **sums(CONVERSION_HITS)).filter(
        BOTH_ARMS
    )
    contingency_tables = aggregate_by(
        cells,
        keys,
        cells=f"sort_array(collect_list(struct(cell, {', '.join(CONVERSION_COUNTS)})))",
        treatment_rate="sum(conv_treatment) / sum(n_treatment)",
        control_rate="sum(conv_control) / sum(n_control)",
    ).filter(f"size(cells) = {2 ** len(features)}")
    weights = apply_scalar_udf(
        raking_weights, "array<double>", "cells.n_control", "cells.n_treatment"
    )
    sum_expr = "aggregate(zip_with(weights, cells, (w, cell) -> {}), 0D, (a, b) -> a + b)".format
    weight_sum = sum_expr("w * cell.n_control")
    return contingency_tables.withColumn("weights", weights).selectExpr(
        *keys,
        "treatment_rate",
        "control_rate",
        f"{sum_expr('w * cell.conv_control')} / {weight_sum} AS weighted_control_rate",
        "treatment_rate - weighted_control_rate AS rebalanced_lift",
        f"pow({weight_sum}, 2) / {sum_expr('w * w * cell.n_control')} AS effective_control_rows",
    )
