"""Experiment validity checks: sample ratio mismatch (SRM) and covariate balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftgate.operators import adjustment, balance, randomization, validity
from liftgate.operators.counts import arm_counts
from liftgate.operators.settings import with_registered_policy
from liftgate.queries.inputs import load_fact
from liftgate.sources.readers import read_table


def feature_values_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per user and feature, keeping only finite values."""
    return balance.unpivot_features(load_fact(spark, data_dir))


def unpivot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per user and feature, keeping missing values as nulls."""
    return balance.unpivot_features(load_fact(spark, data_dir), include_nulls=True)


def balance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev and difference from the control mean per feature and arm."""
    return balance.balance_summary(load_fact(spark, data_dir))


def balance_diagnostic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's features by their raw difference between the arms."""
    return balance.balance_diagnostic(balance_summary(spark, data_dir))


def standardized_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's difference between the arms, in control standard deviations."""
    return balance.standardized_differences(
        _load_experiment_statistics(spark, data_dir)
    )


def balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the covariate balance gate for each experiment."""
    return validity.balance_check(_load_experiment_statistics(spark, data_dir))


def srm_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the sample ratio mismatch gate for each experiment."""
    return validity.srm_check(_load_experiment_statistics(spark, data_dir))


def validity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's SRM and balance gate results, with details."""
    return validity.validity_checks(_load_experiment_statistics(spark, data_dir))


def validity_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both gate results per experiment, with each gate's metrics as a JSON object."""
    return validity.validity_details(validity_checks(spark, data_dir))


def validity_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the SRM and balance gate statuses to one row per experiment."""
    return validity.validity_status(validity_checks(spark, data_dir))


def results_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's arm counts, gate statuses and thresholds."""
    return validity.results_input(_load_experiment_statistics(spark, data_dir))


def srm_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of each experiment's split against its registered treatment share."""
    counts_df = arm_counts(load_fact(spark, data_dir))
    registry_df = read_table(spark, data_dir, "experiments")
    return validity.srm_chi_square(with_registered_policy(counts_df, registry_df))


def missingness_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's missing rate per arm and test whether the rates differ."""
    return balance.missingness_balance(load_fact(spark, data_dir))


def feature_distribution_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov distance between the arms."""
    return balance.feature_distribution_distance(load_fact(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven approximate percentiles of each feature per arm."""
    return balance.approx_feature_quantiles(load_fact(spark, data_dir))


def assignment_predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each experiment's features predict treatment assignment."""
    return adjustment.assignment_predictability(load_fact(spark, data_dir))


def aa_split_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 64 A/A tests within each control arm to estimate the false positive rate."""
    return randomization.aa_split_tests(load_fact(spark, data_dir))


def _load_experiment_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.experiment_statistics(load_fact(spark, data_dir))
