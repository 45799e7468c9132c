"""Uplift modelling: each user's conversion probability with and without treatment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftgate.distributed.checkpoints import materialize
from liftgate.distributed.joins import null_safe_join
from liftgate.distributed.regression import fit_logistic, standardize_overall
from liftgate.functions.distributions import logistic
from liftgate.functions.sql import (
    array,
    clamp,
    pushdown_barrier,
    with_columns,
    aggregate_by,
    weighted_sum,
)
from liftgate.operators.population import CONVERTED, TREATED, fold_index
from liftgate.sources.schemas import EXPERIMENT_KEYS, FEATURES

# Shrinkage prior: an experiment's own rate gets half the weight at this many expected conversions.
PRIOR_CONVERSIONS = 4
MAX_Z_SCORE = 4
MIN_PROBABILITY = 1e-6

# One pooled model is fitted per fold and arm. Its index is 2 * fold, plus 1 for the treatment arm.
_MODEL_INDICES = range(4)


def uplift_scores(fact: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Predict each row's out-of-sample conversion probability in both arms, and the uplift.

    For each arm, one logistic model is pooled across all experiments, so that small ones borrow
    strength. Each experiment then gets a log-odds offset based on its observed versus expected
    conversions. Predictions are cross-fitted: each of two folds is scored by the other's models.
    """
    labelled = fact.selectExpr(
        pushdown_barrier(
            **{
                name: name
                for name in ["experiment_id", "user_id", "variant", *features]
            },
            y=f"int({CONVERTED})",
            model_no=f"2 * {fold_index(2, features)} + int({TREATED})",
        )
    )
    scaled, totals = standardize_overall(
        labelled,
        features,
        sizes=array(f"count_if(model_no = {index})" for index in _MODEL_INDICES),
        hits=array(
            f"count_if(model_no = {index} AND y = 1)" for index in _MODEL_INDICES
        ),
    )
    model_input = with_columns(
        scaled,
        **{feature: clamp(feature, -MAX_Z_SCORE, MAX_Z_SCORE) for feature in features},
        fold="shiftright(model_no, 1)",
        group_rows=f"get({array(f'{size}L' for size in totals.sizes)}, model_no)",
        group_hits=f"get({array(f'{conversions}L' for conversions in totals.hits)}, model_no)",
    )
    log_odds = _shared_log_odds(model_input, features)
    offsets = with_columns(_experiment_shifts(model_input, log_odds), fold="1 - fold")

    def predict_probability(arm: int) -> str:
        pooled_log_odds = f"IF(fold = 0, {log_odds[2 + arm]}, {log_odds[arm]})"
        return logistic(f"{pooled_log_odds} + coalesce(shift_{arm}, 0)")

    with_offsets = null_safe_join(
        model_input, materialize(offsets), [*EXPERIMENT_KEYS, "fold"]
    )
    return with_columns(
        with_offsets, chance_0=predict_probability(0), chance_1=predict_probability(1)
    ).selectExpr(
        "experiment_id",
        "user_id",
        "variant",
        "y = 1 AS converted",
        f"{clamp('chance_0', MIN_PROBABILITY, 1 - MIN_PROBABILITY)} AS p_control",
        f"{clamp('chance_1', MIN_PROBABILITY, 1 - MIN_PROBABILITY)} AS p_treatment",
        "p_treatment - p_control AS uplift",
    )


def _shared_log_odds(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Fit the four models and return log-odds expressions, using 0 if the outcome is constant."""
    models = fit_logistic(df, ["model_no"], "y", features)
    coefficients = dict(
        models.select("model_no", "coefficients").take(len(_MODEL_INDICES))
    )
    return [
        weighted_sum(coefficients.get(index, [0.0]), features)
        for index in _MODEL_INDICES
    ]


def _experiment_shifts(df: DataFrame, log_odds: Sequence[str]) -> DataFrame:
    """Compute observed-to-expected log odds ratios per experiment, fold and arm, shrunk toward 0."""

    def smoothed_log_ratio(observed: str, expected: str) -> str:
        prior = PRIOR_CONVERSIONS
        return f"ln((sum({observed}) + {prior}) / (sum({expected}) + {prior}))"

    model_cases = " ".join(
        f"WHEN {index} THEN {log_odds[index]}" for index in _MODEL_INDICES
    )
    arm_offsets = aggregate_by(
        with_columns(df, p=logistic(f"CASE model_no {model_cases} END")),
        [*EXPERIMENT_KEYS, "fold", "model_no"],
        shift=f"{smoothed_log_ratio('y', 'p')} - {smoothed_log_ratio('1 - y', '1 - p')}",
    )
    pivot_exprs = {
        f"shift_{arm}": f"max(shift) FILTER (WHERE model_no % 2 = {arm})"
        for arm in (0, 1)
    }
    return aggregate_by(arm_offsets, [*EXPERIMENT_KEYS, "fold"], **pivot_exprs)
