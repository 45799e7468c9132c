"""Incrementally updated tables backed by plain, append-only Parquet."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from secrets import randbits, token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from liftgate.functions.sql import with_columns, identifier, aggregate_by
from liftgate.sources.paths import exists, escape_glob, glob_paths

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table under ``path/rows``. Reads return the highest version of each key.

    Upserts are idempotent, so an interrupted writer can simply retry its last write. Only writers
    need ``keys``; readers get them from the schema metadata in the files.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return exists(self.spark, f"{self.path}/rows/_SUCCESS")

    def upsert(self, df: DataFrame, version: int | str) -> None:
        """Upsert rows, which must be unique by key. ``version`` is an integer or SQL expression."""
        if not self.keys:
            raise ValueError(f"Name the keys of {self.path} to write to it")
        versioned_df = with_columns(
            df, _version=f"{version}L" if isinstance(version, int) else version
        )
        _append(
            versioned_df.withMetadata("_version", {"keys": list(self.keys)}),
            f"{self.path}/rows",
        )

    def history(self) -> DataFrame:
        """Return all rows ever written, each with its ``_version``."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self.spark.read.parquet(escape_glob(f"{self.path}/rows"))

    def read(self, condition: str = "true") -> DataFrame:
        """Filter :meth:`history` by ``condition``, then return the latest row for each key."""
        history_df = self.history()
        keys = history_df.schema["_version"].metadata["keys"]
        columns = history_df.columns[:-1]
        values = ", ".join(identifier(name) for name in columns if name not in keys)
        latest_df = aggregate_by(
            history_df.filter(condition),
            keys,
            _latest=f"max_by(struct({values}), _version)",
        )
        return latest_df.select(*keys, "_latest.*").select(*map(identifier, columns))


@dataclass(frozen=True)
class BatchTable:
    """Unkeyed streaming output, stored in one directory per micro-batch and attempt."""

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless an earlier attempt has already committed it."""
        if not self._finished(str(batch_id)):
            attempt_dir = f"{self.path}/batch-{batch_id}/{token_hex(4)}"
            df.write.option(_SUCCESS_MARKER_OPTION, True).parquet(attempt_dir)

    def read(self) -> DataFrame:
        """Read the rows of all committed attempts."""
        if not (committed_dirs := self._finished("*")):
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self.spark.read.parquet(*committed_dirs)

    def _finished(self, batch_pattern: str) -> list[str]:
        markers = glob_paths(self.spark, self.path, f"batch-{batch_pattern}/*/_SUCCESS")
        return [
            escape_glob(f"{self.path}/{batch}/{attempt}")
            for batch, attempt, _ in markers
        ]


@dataclass(frozen=True)
class PartitionedTable:
    """A table under ``path/rows``, partitioned by the integer expression ``partition``.

    Writes read no existing data and reads list only the requested partitions, so neither gets more
    expensive as the table grows. An interrupted write may leave partial output. Writers must
    therefore check for existing rows first, or provide a ``merge`` that makes retries idempotent.

    Attributes:
        merge: Deduplicates the stored rows to one per key at read time.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str
    merge: Callable[[DataFrame], DataFrame] | None = None

    def exists(self) -> bool:
        """Return whether any write has started."""
        return exists(self.spark, f"{self.path}/rows")

    def append(self, df: DataFrame) -> None:
        """Append rows. Adaptive query execution splits large partitions across several files."""
        columns = StructType.fromDDL(self.schema).names
        rebalanced_df = df.selectExpr(*columns, f"{self.partition} AS part").hint(
            "rebalance", "part"
        )
        _append(rebalanced_df, f"{self.path}/rows", "part")

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of the rows in ``df``."""
        return {row[0] for row in df.selectExpr(self.partition).distinct().collect()}

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        subdirs = (
            ["rows"]
            if partitions is None
            else [f"rows/part={part}" for part in partitions]
        )
        paths = (f"{self.path}/{subdir}" for subdir in subdirs)
        existing_paths = [
            escape_glob(path) for path in paths if exists(self.spark, path)
        ]
        df = self.spark.read.schema(self.schema).parquet(*existing_paths).drop("part")
        return self.merge(df) if self.merge else df


def _append(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    # With the default attempt ID, this write would also commit files staged by a killed write.
    writer = df.write.option("mapreduce.job.application.attempt.id", randbits(30) + 1)
    writer.option(_SUCCESS_MARKER_OPTION, True).parquet(
        path, mode="append", partitionBy=partition_by
    )
