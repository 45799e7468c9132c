"""User tables partitioned by experiment, so queries read only the experiments they need.

The partition key is a hash of the experiment ID. The raw ID is unsuitable: an empty one would be
read back as null, and a long one would exceed the directory name length limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from liftgate.distributed.checkpoints import materialize
from liftgate.functions.sql import with_columns, aggregate_by
from liftgate.sources.readers import build_expected_schema, is_catalog_name, read_raw
from liftgate.sources.schemas import EXPERIMENT_KEYS, SCHEMAS
from liftgate.sources.warehouse import Run, View

PARTITION_COLUMN = "experiment_key"
_PARTITION_EXPRS = {PARTITION_COLUMN: "xxhash64(experiment_id)"}


def write_by_experiment(
    run: Run, name: str, users_df: DataFrame, format: str = "parquet"
) -> None:
    """Write one partition per experiment. Adaptive execution splits large ones across tasks."""
    rebalanced_df = with_columns(users_df, **_PARTITION_EXPRS).hint(
        "rebalance", PARTITION_COLUMN
    )
    run.write(name, rebalanced_df, [PARTITION_COLUMN], format)


def build_users_union_view(table_names: Sequence[str]) -> View:
    """Build a view that unions tables written by :func:`write_by_experiment`.

    The view's predicate is true for every row. It lets the optimizer prune to a single partition
    for a plain ``WHERE experiment_id = '...'``.
    """
    columns = [
        *build_expected_schema(SCHEMAS["experiment_users"]).types,
        PARTITION_COLUMN,
    ]
    return View(
        list(table_names),
        columns,
        f"{PARTITION_COLUMN} = {_PARTITION_EXPRS[PARTITION_COLUMN]}",
    )


def read_experiments(
    spark: SparkSession, source: str, experiments_df: DataFrame
) -> DataFrame:
    """Read the users whose ``experiment_id`` appears in ``experiments_df``.

    If the source is partitioned by experiment, dynamic partition pruning skips other experiments.
    """
    if is_catalog_name(spark, source):
        users_df = read_raw(spark, source, format="table")
        source_df = spark.table(source)
    else:
        users_df = source_df = read_raw(spark, source)
    join_keys = (
        [PARTITION_COLUMN, *EXPERIMENT_KEYS]
        if PARTITION_COLUMN in source_df.columns
        else [*EXPERIMENT_KEYS]
    )
    ids_df = materialize(
        with_columns(
            aggregate_by(experiments_df, EXPERIMENT_KEYS, mentions="count(*)"),
            **_PARTITION_EXPRS,
        )
    )
    # Dynamic partition pruning needs a build side that is known to be small and has a filter.
    return source_df.join(ids_df.filter("mentions > 0"), join_keys, "left_semi").to(
        users_df.schema
    )
