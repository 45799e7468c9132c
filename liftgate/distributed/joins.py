"""Join helpers that leave the join strategy to Spark and skew handling to adaptive execution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join using null-safe equality, as in ``groupBy``, keeping the left side's join keys.

    Also prefer this when ``right`` was just grouped by the same keys. A regular equi-join would
    reuse that shuffle, and Spark only splits skewed partitions if each side has its own shuffle.
    """
    key_aliases = {key: f"_right_{key}" for key in on}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*key_aliases.values())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
