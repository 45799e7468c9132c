"""Intermediate tables on shared cluster storage, scoped to a single operator call."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from liftgate.distributed.checkpoints import checkpoint, get_checkpoint_dir

# Makes Spark delete shuffle files when a write finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# By default, Parquet buffers at least 100 rows and keeps min/max statistics per row group, and
# Spark decodes 4096 rows per batch, all on the heap. A batch never spans row groups, so small row
# groups bound memory use for both the reader and the writer.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 * 1024**2,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.column.statistics.enabled": False,
}


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. The config must not affect query results."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


class ScratchDirectory:
    """A temporary directory for Parquet tables, deleted when the ``with`` block exits.

    A materialized table survives executor loss and has a known size. Spark broadcasts it only if it
    fits the session's broadcast threshold; otherwise adaptive execution handles skewed join keys.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = posixpath.join(
            get_checkpoint_dir(spark), f"scratch-{uuid4().hex}"
        )
        self._numbers = count()

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        path.getFileSystem(hadoop_conf).delete(path, True)

    def table(
        self, rows: DataFrame, partition_by: str | None = None, large_rows: bool = False
    ) -> DataFrame:
        """Materialize ``rows`` as Parquet. The result is readable until the ``with`` block exits.

        Set ``large_rows`` for rows of about 1 MB each to write and read only a few at a time.
        """
        path = posixpath.join(self._folder, str(next(self._numbers)))
        options = _SMALL_ROW_GROUPS if large_rows else {}
        with setting(self._spark, _SHUFFLE_CLEANUP, "true"):
            rows.write.options(**options).parquet(path, partitionBy=partition_by)
        return self._spark.read.schema(rows.schema).parquet(path)

    def result(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`table`, but return a checkpoint that stays valid while it is referenced."""
        return checkpoint(self.table(rows))
