"""Load tables from a data directory and prepare them as operator inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftgate.operators.inference import filter_valid_counts
from liftgate.operators.population import user_fact
from liftgate.operators.staging import stage_experiment
from liftgate.sources.readers import read_table, table_path
from liftgate.sources.warehouse import Warehouse


def load_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the experiment users."""
    return stage_experiment(read_table(spark, data_dir, "experiment_users"))


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user fact table, including each row's assignment timestamp."""
    raw_df = read_table(spark, data_dir, "experiment_users")
    return user_fact(stage_experiment(raw_df, keep=["assigned_at"]))


def load_all_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user fact table from the union of the experiments and large targeting trials."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("experiment_users", "targeting_users")
    )
    return user_fact(stage_experiment(DataFrame.unionByName(*tables)))


def load_accepted_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reported counts that are valid for inference."""
    return filter_valid_counts(read_table(spark, data_dir, "reported_counts"))


def create_scratch_job_args(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[Warehouse, str]:
    """Return a job's first two arguments: a scratch warehouse and the source table path."""
    return Warehouse.scratch(spark), table_path(data_dir, table)
