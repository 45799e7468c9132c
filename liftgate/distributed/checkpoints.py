"""Checkpoint intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from liftgate.sources.paths import escape_glob, create_temp_dir

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_CHECKPOINT_ENV_VAR = "LIFTGATE_LOCAL_CHECKPOINTS"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave the setting out. It then uses ``$LIFTGATE_LOCAL_CHECKPOINTS``, or
    else a folder in its ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        default_dir = (
            f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
        )
        checkpoint_dir = os.environ.get(LOCAL_CHECKPOINT_ENV_VAR, default_dir)
    if (
        active_dir is None
        or urlparse(checkpoint_dir).path.rstrip("/") + "/" not in active_dir + "/"
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, giving the planner accurate size statistics.

    Prefer this to :func:`checkpoint` for an aggregate that is joined back to its source. Spark
    would otherwise estimate it to be as large as the source, and only correct that after
    shuffling all the source rows. The files are kept for the lifetime of the application.
    """
    spark = df.sparkSession
    path = create_temp_dir(spark, get_checkpoint_dir(spark).rstrip("/"))
    df.write.parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(escape_glob(path))
