"""Data profiling and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftgate.operators import population, quality, validity
from liftgate.queries.inputs import load_fact, load_staged
from liftgate.sources.readers import read_table, table_path


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloaded trial's shape and its stored (not declared) column types."""
    return quality.table_profile(
        spark.read.parquet(table_path(data_dir, "source_extract"))
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 columns of the downloaded trial with the most missing values."""
    return quality.missing_profile(
        spark.read.parquet(table_path(data_dir, "source_extract"))
    )


def load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw row count and user ID range across all experiments."""
    return quality.load_check(read_table(spark, data_dir, "experiment_users"), keys=[])


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null user IDs and null treatment flags in the staged rows."""
    return quality.not_null_check(load_staged(spark, data_dir))


def unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user IDs that are duplicated within an experiment."""
    return quality.unique_check(load_staged(spark, data_dir))


def duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate users per experiment, flagging those that appear in both arms."""
    return quality.duplicate_users(load_fact(spark, data_dir))


def source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user ID and assignment tests for each experiment."""
    return quality.source_tests(load_staged(spark, data_dir))


def row_expansion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of eligible users' analysis view rows to population rows per experiment."""
    exclusions_df = read_table(spark, data_dir, "user_exclusions")
    fact_df = load_fact(spark, data_dir)
    eligible_df = population.apply_exclusions(fact_df, exclusions_df).filter(
        "is_in_analysis"
    )
    return quality.row_expansion_check(population.analysis_views(eligible_df), fact_df)


def flag_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with invalid flags or assignment times per experiment."""
    registry_df = read_table(spark, data_dir, "experiments")
    return quality.flag_consistency_audit(load_fact(spark, data_dir), registry_df)


def exclusion_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether both arms of each experiment have the same exclusion rate."""
    exclusions_df = read_table(spark, data_dir, "user_exclusions")
    flagged_df = population.apply_exclusions(load_fact(spark, data_dir), exclusions_df)
    return validity.exclusion_balance(flagged_df)
