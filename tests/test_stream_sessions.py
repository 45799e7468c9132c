"""Test that stateful streams run in an isolated session that inherits the caller's config."""

from __future__ import annotations

from pyspark.sql import SparkSession

from liftgate import Warehouse
from liftgate.streaming.monitors import monitor_lift
from liftgate.streaming.runner import STATE_PARTITIONS, create_stateful_session
from tests.rows import user, write_rows

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def session_on_running_app(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a session configured as the builder would for an already running application."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.newSession(), conf)


def test_stateful_session_inherits_config_without_modifying_parent(spark, tmp_path):
    parent = session_on_running_app(
        spark, {"spark.checkpoint.dir": str(tmp_path), SHUFFLE_PARTITIONS_KEY: "500"}
    )
    child = create_stateful_session(parent)
    assert child.conf.get("spark.checkpoint.dir") == str(tmp_path)
    assert (
        child.conf.get(SHUFFLE_PARTITIONS_KEY),
        parent.conf.get(SHUFFLE_PARTITIONS_KEY),
    ) == (str(STATE_PARTITIONS), "500")


def test_monitor_runs_when_parent_session_has_spark_core_config(spark, tmp_path):
    warehouse = Warehouse.scratch(
        session_on_running_app(spark, {"spark.executor.memory": "2g"})
    )
    users = [user(1, 0, conversion=1), user(2, 1)]
    job = monitor_lift(
        warehouse, write_rows(tmp_path / "users", "experiment_users", users)
    )
    assert job.result().select("n_control", "conv_control").collect() == [(1, 1)]
