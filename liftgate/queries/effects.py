"""Additional treatment effect and uncertainty estimates for each experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftgate.operators import adjustment, estimators, overlap, randomization, trends
from liftgate.queries.inputs import load_fact


def relative_lift_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the relative lift in conversions and visits, with 95% confidence intervals."""
    return estimators.relative_lift_intervals(load_fact(spark, data_dir))


def guardrail_noninferiority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a non-inferiority test on the visit guardrail."""
    return estimators.guardrail_noninferiority(load_fact(spark, data_dir))


def exposure_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's funnel: assignment, exposure, visit and conversion."""
    return estimators.exposure_funnel(load_fact(spark, data_dir))


def complier_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the causal effect per exposed user and the incremental conversions."""
    return estimators.complier_effect(load_fact(spark, data_dir))


def covariate_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lift using ``f0`` as a covariate for variance reduction (CUPED)."""
    return estimators.covariate_adjusted_lift(load_fact(spark, data_dir))


def cumulative_daily_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative lift and its confidence interval as of each enrolment day."""
    return trends.cumulative_daily_lift(load_fact(spark, data_dir))


def sequential_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an always-valid p-value for daily monitoring and the earliest stopping day."""
    return trends.sequential_test(load_fact(spark, data_dir))


def experiment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of experiments that share users."""
    return overlap.experiment_overlap(load_fact(spark, data_dir))


def experiment_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise interaction effects between experiments among their shared users."""
    return overlap.experiment_interactions(load_fact(spark, data_dir))


def bootstrap_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lift with a bootstrap standard error and confidence interval."""
    return randomization.bootstrap_lift_interval(load_fact(spark, data_dir))


def permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift and its exact randomization p-value."""
    return randomization.permutation_test(load_fact(spark, data_dir))


def regression_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lift with regression adjustment for all twelve features."""
    return adjustment.regression_adjusted_lift(load_fact(spark, data_dir))


def exposure_adjusted_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exposed users with the control users who would likely have been exposed."""
    return adjustment.exposure_adjusted_effect(load_fact(spark, data_dir))


def rebalanced_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lift after raking the control arm on ``f0``, ``f1`` and ``f2``."""
    return adjustment.rebalanced_lift(load_fact(spark, data_dir))


def lift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for a trend in lift across enrolment days, such as a novelty effect."""
    return trends.lift_trend(load_fact(spark, data_dir))


def missing_outcome_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute worst- and best-case bounds on the lift given null or invalid conversion flags."""
    return estimators.missing_outcome_bounds(load_fact(spark, data_dir))
