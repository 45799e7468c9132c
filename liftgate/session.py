"""SparkSession builder with default settings tuned for the library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance and operational settings only; none of them affects query results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit off-heap memory: each batch of strings is held three times (as Arrow vectors,
    # as a serialized stream and in the Python worker).
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Sketches are aggregated per experiment and arm; the default threshold of 128 groups
    # would force a fallback to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # The JVM does not JIT-compile methods above this bytecode size, so such stages run
    # faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running with ``spark-submit``."""
    builder = SparkSession.builder.appName("liftgate")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**SESSION_SETTINGS, **(config_overrides or {})}
    ).getOrCreate()
