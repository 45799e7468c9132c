"""Per-group regularized linear and logistic regression, for any number and size of groups."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row

from liftgate.distributed.blocks import (
    fit_per_group,
    apply_scalar_udf,
    sum_block_statistics,
)
from liftgate.distributed.checkpoints import materialize
from liftgate.distributed.iteration import iterate_until_converged
from liftgate.distributed.joins import null_safe_join
from liftgate.functions.solvers import (
    cross_products,
    logistic_fit,
    logistic_sums,
    newton_step,
    ridge_fit,
)
from liftgate.functions.sql import (
    array,
    with_columns,
    double,
    finite_or_null,
    struct,
    aggregate_by,
)

# Maximum expected number of rows fitted in a single task: about 10 MB with a dozen predictors.
PILOT_ROWS = 100_000

_NEWTON_STATE_SCHEMA = (
    "coefficients array<double>, fallback array<double>, objective double, loss double, "
    "settled boolean"
)


def compute_feature_scales(
    rows: DataFrame, features: Sequence[str], keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute each feature's ``<name>_mean`` and ``<name>_scale``, plus ``aggregates``, per group.

    Non-finite values are ignored. The scale is the reciprocal of the population standard
    deviation, or 0 for a constant feature.
    """
    scale_exprs = {}
    for feature in features:
        value = finite_or_null(feature)
        stddev = f"IF(min({value}) < max({value}), {finite_or_null(f'stddev_pop({value})')}, NULL)"
        scale_exprs[f"{feature}_mean"] = (
            f"coalesce({finite_or_null(f'avg({value})')}, 0D)"
        )
        scale_exprs[f"{feature}_scale"] = f"coalesce(try_divide(1, {stddev}), 0D)"
    return aggregate_by(rows, keys, **scale_exprs, **aggregates)


def standardize(
    rows: DataFrame, scales_df: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Join :func:`compute_feature_scales` output and convert features to z-scores, 0 if missing."""
    return _apply_z_scores(
        null_safe_join(rows, materialize(scales_df), keys, "inner"), features
    )


def standardize_overall(
    rows: DataFrame, features: Sequence[str], **aggregates: str
) -> tuple[DataFrame, Row]:
    """Standardize features across all rows. Also return a Row of the scales and ``aggregates``."""
    scales = compute_feature_scales(rows, features, [], **aggregates).first()
    literals = {
        name: double(scales[name]) for name in scales.asDict() if name not in aggregates
    }
    return (
        _apply_z_scores(with_columns(rows, **literals), features).drop(*literals),
        scales,
    )


def _apply_z_scores(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    z_scores = {
        f: f"coalesce(({finite_or_null(f)} - {f}_mean) * {f}_scale, 0D)"
        for f in features
    }
    return with_columns(rows, **z_scores)


def as_struct(coefficients: str, predictors: Sequence[str]) -> str:
    """Return SQL that converts a coefficient array to a struct.

    Struct field access generates less code than array indexing. The JVM does not JIT-compile a
    stage whose loop exceeds 8 kB, which makes it run about 50 times slower.
    """
    names = ["intercept", *predictors]
    return struct({name: f"{coefficients}[{i}]" for i, name in enumerate(names)})


def linear_predictor(model: str, predictors: Sequence[str]) -> str:
    """Return SQL for the intercept plus weighted predictors of a model from :func:`as_struct`."""
    return f"({model}.intercept + {' + '.join(f'{model}.{name} * {name}' for name in predictors)})"


def fit_ridge(
    rows: DataFrame,
    keys: Sequence[str],
    outcomes: Sequence[str],
    predictors: Sequence[str],
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression per group and outcome in one pass, with L2 ``penalty`` on the slopes.

    Returns ``coefficients`` (intercept first) and ``squared_errors``, each with one entry per
    outcome, and ``totals``: the group's row count followed by the sum of each predictor.
    """
    cross_products_df = sum_block_statistics(
        rows, keys, [*predictors, *outcomes], cross_products
    )
    fit_col = apply_scalar_udf(
        ridge_fit,
        "coefficients array<array<double>>, squared_errors array<double>",
        "sums",
        str(len(outcomes)),
        double(penalty),
    )
    return cross_products_df.withColumn("fit", fit_col).selectExpr(
        *keys, "fit.*", f"slice(sums, 1, {len(predictors) + 1}) AS totals"
    )


def fit_logistic(
    rows: DataFrame,
    keys: Sequence[str],
    label: str,
    predictors: Sequence[str],
    pilot_rows: int | None = None,
) -> DataFrame:
    """Fit an L2-regularized logistic regression per group using Newton's method.

    The objective is log loss plus half the sum of squared slopes. Each row must include
    ``group_rows`` and ``group_hits``, its group's row count and number of positive 0/1 labels.
    Single-class groups have no optimum and are excluded.

    Groups of up to ``pilot_rows`` rows (default ``PILOT_ROWS``) are solved in a single task. Larger
    groups are warm-started from a pilot sample of that size, then fitted on *all* their rows with
    distributed Newton iterations. Both paths use the same convergence tolerance, so the threshold
    affects cost but not the result.

    Returns ``coefficients`` (intercept first), the total log ``loss`` and both count columns.
    """
    count_cols = ["group_rows", "group_hits"]
    train_df = rows.filter("group_hits > 0 AND group_hits < group_rows")
    train_df = train_df.select(*keys, *count_cols, label, *predictors)

    def fit_pilot(block: np.ndarray, group_rows: int, group_hits: int, **_) -> dict:
        return logistic_fit(block, group_hits / group_rows)

    def run_newton_iteration(state_df: DataFrame) -> DataFrame:
        models_df = state_df.selectExpr(
            *keys, f"{as_struct('coefficients', predictors)} AS model"
        )
        scored_df = with_columns(
            null_safe_join(train_df, models_df, keys, "inner"),
            log_odds=linear_predictor("model", predictors),
        )
        sums_df = sum_block_statistics(
            scored_df, keys, [label, "log_odds", *predictors], logistic_sums
        )
        step_col = apply_scalar_udf(
            newton_step,
            _NEWTON_STATE_SCHEMA,
            "sums",
            "coefficients",
            "fallback",
            "objective",
        )
        updated_df = null_safe_join(sums_df, state_df, keys, "inner").withColumn(
            "step", step_col
        )
        return updated_df.select(*keys, *count_cols, "step.*")

    pilot_rows = pilot_rows or PILOT_ROWS
    pilot_df = train_df.filter(f"rand(0) * group_rows < {pilot_rows}")
    is_fully_sampled = f"group_rows <= {pilot_rows}"
    base_rate = "(group_hits / group_rows)"
    # Backtrack if the pilot fit does not beat the intercept-only (base rate) model.
    initial_df = with_columns(
        fit_per_group(
            pilot_df,
            [*keys, *count_cols],
            [label, *predictors],
            fit_pilot,
            _NEWTON_STATE_SCHEMA,
        ),
        settled=f"settled AND {is_fully_sampled}",
        fallback=array(
            [f"ln({base_rate} / (1 - {base_rate}))", *["0D"] * len(predictors)]
        ),
        objective=f"group_rows * {binary_entropy(base_rate)}",
    )
    return iterate_until_converged(initial_df, run_newton_iteration).select(
        *keys, *count_cols, "coefficients", "loss"
    )


def binary_entropy(base_rate: str) -> str:
    """Return SQL for the mean log loss of predicting the base rate for every row."""
    return f"(-{base_rate} * ln({base_rate}) - (1 - {base_rate}) * ln(1 - {base_rate}))"
