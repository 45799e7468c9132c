"""Queries for the experiment population, analysis views, arm counts and KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftgate.operators import counts, kpis, population
from liftgate.plans.models import build_models
from liftgate.queries.inputs import load_fact, load_staged, create_scratch_job_args
from liftgate.sources.readers import read_table


def experiment_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's variant, marking all users as eligible."""
    return population.experiment_population(load_staged(spark, data_dir))


def population_with_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the exclusion list and return each row's variant, eligibility and exclusion reason."""
    exclusions_df = read_table(spark, data_dir, "user_exclusions")
    return population.apply_exclusions(
        experiment_population(spark, data_dir), exclusions_df
    )


def user_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user fact table with each row's flags, features, variant and eligibility."""
    return population.user_fact(load_staged(spark, data_dir))


def itt_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intent-to-treat view, labelling each row by its assigned arm."""
    return population.itt_view(load_fact(spark, data_dir))


def exposure_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exposure view, labelling each row as exposed or not exposed."""
    return population.exposure_view(load_fact(spark, data_dir))


def analysis_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the intent-to-treat and exposure views."""
    return population.analysis_views(load_fact(spark, data_dir))


def arm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users, conversions and visits per arm for each experiment."""
    return counts.arm_counts(load_fact(spark, data_dir))


def kpis_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion and visit rates per view and variant over exact distinct users."""
    return kpis.kpis_by_variant(load_fact(spark, data_dir))


def approx_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion and visit rates per view and variant over approximate distinct users."""
    return kpis.approx_kpis(load_fact(spark, data_dir))


def model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine staging, intermediate and mart models and return their row counts."""
    return build_models(*create_scratch_job_args(spark, data_dir, "experiment_users"))
