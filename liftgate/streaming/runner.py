"""Shared helpers for configuring and starting streaming jobs and reading their output."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from liftgate.distributed.joins import shuffle_partitions
from liftgate.sources.paths import exists
from liftgate.sources.readers import read_source, read_stream
from liftgate.sources.schemas import REQUIRED_COLUMNS, SCHEMAS
from liftgate.sources.tables import BatchTable, KeyedTable, PartitionedTable

# State is one row per experiment or day, so thousands of state stores would only add files per batch.
STATE_PARTITIONS = 8

Table = BatchTable | KeyedTable | PartitionedTable


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limit for a file stream.

    Attributes:
        interval: Time between batches, such as ``"5 minutes"``. If unset, the stream processes all
            available files and stops, resuming from its checkpoint on the next run.
        batch_bytes: Maximum input bytes per batch, so that a backlog is committed incrementally.
    """

    interval: str | None = None
    batch_bytes: int = 256 * 1024**3


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and its output tables."""

    query: StreamingQuery
    table: Table
    quarantine: Table | None = None

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.table.read()


def open_stream(
    spark: SparkSession,
    source: str,
    table_name: str,
    trigger_config: Pace,
    also: Sequence[str] = (),
) -> DataFrame:
    """Read the files at ``source`` as a stream with the schema of ``table_name``.

    Each file must have the table's required columns and those in ``also``. Existing files are
    validated immediately. With a trigger interval, later files are validated as they are read.
    """
    if exists(spark, source):
        read_source(spark, source, table_name, also)
    required_columns = (
        (*REQUIRED_COLUMNS[table_name], *also) if trigger_config.interval else ()
    )
    return read_stream(
        spark, source, SCHEMAS[table_name], trigger_config.batch_bytes, required_columns
    )


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Clone the session and cap its shuffle partitions, which set the number of state stores."""
    # Copying configs individually would fail on static ones, which only a builder can set.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set(
        "spark.sql.shuffle.partitions", min(shuffle_partitions(spark), STATE_PARTITIONS)
    )
    return session


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    table: Table,
    trigger_config: Pace,
    output_mode: str = "append",
    quarantine: Table | None = None,
) -> StreamJob:
    """Start a query that passes each batch and its id to ``write_batch``.

    The checkpoint is stored under the path of ``table``. After a restart, Spark replays the
    uncommitted batch with the same id, so writes must be idempotent for exactly-once results.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{table.path}/stream")
        .trigger(**trigger)
    )
    return StreamJob(writer.start(), table, quarantine)
