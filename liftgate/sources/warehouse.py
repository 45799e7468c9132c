"""Storage for job output tables, and their catalog registration for SQL clients.

Each *run* of a job writes its tables to a new directory and commits by writing a *marker*, a small
manifest with the current location of every dataset in the warehouse. Readers use the latest marker,
so commits are atomic, an aborted run changes nothing, and a run can read the tables it replaces.
A warehouse supports one run at a time and never deletes data.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from liftgate.distributed.checkpoints import get_checkpoint_dir
from liftgate.functions.sql import text
from liftgate.sources.paths import (
    write_text_atomically,
    exists,
    escape_glob,
    glob_paths,
    qualify_path,
    read_text,
)
from liftgate.sources.readers import InputError, is_catalog_name
from liftgate.sources.scans import SINGLE_WRITE_KEY
from liftgate.sources.tables import BatchTable, KeyedTable, PartitionedTable

# Namespaces that are registered in the catalog. Others are read through a snapshot.
CATALOG_LAYERS = ("raw", "analytics", "quarantine")


class MissingDatasetError(InputError):
    """A requested table or view does not exist in the warehouse."""


class TableFiles(NamedTuple):
    """A table's files. ``location`` is relative to the warehouse root unless ``outside`` is set."""

    location: str
    schema: str
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    outside: bool = False


class View(NamedTuple):
    """A ``UNION ALL`` of ``columns`` from each source, filtered by ``condition``.

    The sources are warehouse datasets, or external catalog names if ``outside`` is set.
    """

    sources: Sequence[str]
    columns: Sequence[str]
    condition: str = "true"
    outside: bool = False


Datasets = dict[str, TableFiles | View]


@dataclass(frozen=True)
class Warehouse:
    """A directory of datasets on shared storage, each named ``namespace.name``.

    Jobs use the ``raw``, ``analytics`` and ``quarantine`` namespaces for datasets that they fully
    replace, and ``live`` for tables that they update incrementally, outside any run.

    Attributes:
        spark: The Spark session.
        root: The root directory, on any file system that Spark can write to.
        prefix: Prepended to each catalog namespace to avoid collisions between warehouses.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the checkpoint directory, with a unique catalog prefix."""
        run_id = f"run_{uuid.uuid4().hex[:12]}"
        return cls(
            spark,
            f"{get_checkpoint_dir(spark).rstrip('/')}/liftgate/{run_id}",
            f"{run_id}_",
        )

    def path(self, name: str) -> str:
        """Return the directory of a namespace or live table."""
        return f"{self.root.rstrip('/')}/{name.replace('.', '/')}"

    def catalog_name(self, name: str) -> str:
        """Return the catalog name of a dataset or namespace."""
        return self.prefix + name

    def keyed_table(self, name: str, keys: Sequence[str] = ()) -> KeyedTable:
        """Open a live results table from any session. Only writers need to pass ``keys``."""
        return KeyedTable(self.spark, self.path(name), keys)

    def batch_table(self, name: str) -> BatchTable:
        """Open a live table that a stream appends to."""
        return BatchTable(self.spark, self.path(name))

    def partitioned_table(
        self,
        name: str,
        schema: str,
        partition_expr: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> PartitionedTable:
        """Open a partitioned, append-only live table."""
        return PartitionedTable(
            self.spark, self.path(name), schema, partition_expr, merge
        )

    @contextmanager
    def run(self) -> Iterator[Run]:
        """Replace datasets atomically, committing only if the block exits without an error."""
        run = Run(self)
        yield run
        existing_objects = self._taken_names(run.datasets)
        version = self._last_marker()
        datasets = self._marked(version) | run.datasets
        manifest = json.dumps(
            {name: entry._asdict() for name, entry in datasets.items()}, indent=1
        )
        write_text_atomically(self.spark, self._marker(version + 1), manifest)
        self._register(run.datasets, existing_objects)

    def save_table(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        format: str = "parquet",
    ) -> DataFrame:
        """Create or replace a table, creating its namespace if needed, and read it back."""
        with self.run() as run:
            return run.write(name, rows, partition_by, format)

    def save_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Create or replace several tables in a single run. See :meth:`save_table`."""
        with self.run() as run:
            return run.write_all(tables)

    def datasets(self) -> Datasets:
        """Return the dataset definitions as of the last committed run."""
        return self._marked(self._last_marker())

    def snapshot(self, *names: str) -> list[DataFrame]:
        """Read a consistent snapshot of tables, even during a commit, without using the catalog."""
        datasets = self.datasets()
        self._require(
            names, [name for name in datasets if isinstance(datasets[name], TableFiles)]
        )
        return [self.open(datasets[name]) for name in names]

    def attach(self, *required: str) -> list[str]:
        """Register the datasets in this session's catalog and return their names.

        Nothing is written, and no metastore is needed. Views that depend on an external table
        missing from this session are skipped. :class:`MissingDatasetError` is raised, before the
        catalog changes, if a ``required`` dataset is unavailable.
        """
        available = {}
        for name, entry in _sort_by_dependency(self.datasets()).items():
            if isinstance(entry, TableFiles) or all(
                (
                    is_catalog_name(self.spark, source)
                    if entry.outside
                    else source in available
                )
                for source in entry.sources
            ):
                available[name] = entry
        self._require(required, available)
        self._register(available, self._taken_names(available))
        return sorted(available)

    def read(self, name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self.spark.table(self.catalog_name(name))

    def superseded(self) -> list[str]:
        """List directories of replaced tables and aborted runs, for a retention job to delete."""
        current_dirs = {
            entry.location
            for entry in self.datasets().values()
            if isinstance(entry, TableFiles)
        }
        all_dirs = {
            "/".join(parts) for parts in glob_paths(self.spark, self.root, "runs/*/*")
        }
        return [
            f"{self.root.rstrip('/')}/{directory}"
            for directory in sorted(all_dirs - current_dirs)
        ]

    def location(self, files: TableFiles) -> str:
        """Return the full path of a table's files."""
        return (
            files.location
            if files.outside
            else f"{self.root.rstrip('/')}/{files.location}"
        )

    def open(self, files: TableFiles) -> DataFrame:
        """Read a table's files."""
        return self.spark.read.load(
            escape_glob(self.location(files)), files.format, files.schema
        )

    def create_namespaces(self, *namespaces: str) -> None:
        """Create the namespaces if they do not exist."""
        for namespace in namespaces:
            name = self.catalog_name(namespace)
            location = qualify_path(self.spark, self.path(namespace))
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {text(location)}"
            )

    def _marker(self, version: int) -> str:
        return f"{self.path('markers')}/{version:09d}.json"

    def _last_marker(self) -> int:
        """Return the latest marker version, or 0 if there is none.

        Versions are consecutive from 1, so an exponential search avoids listing the directory.
        """

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._marker(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _marked(self, version: int) -> Datasets:
        manifest = (
            json.loads(read_text(self.spark, self._marker(version))) if version else {}
        )
        return {
            name: (View if "sources" in e else TableFiles)(**e)
            for name, e in manifest.items()
        }

    def _require(self, names: Iterable[str], available: Iterable[str]) -> None:
        if missing := [name for name in names if name not in available]:
            raise MissingDatasetError(f"{self.root} lacks {', '.join(missing)}")

    def _taken_names(self, datasets: Datasets) -> dict[str, str]:
        """Map the datasets' existing catalog names to their object type, ``TABLE`` or ``VIEW``.

        A name conflict with a managed table is an error, since dropping it would delete its files.
        """
        catalog = self.spark.catalog
        names = map(self.catalog_name, _sort_by_dependency(datasets))
        table_types = {
            n: catalog.getTable(n).tableType for n in names if catalog.tableExists(n)
        }
        if conflicts := [
            name
            for name, kind in table_types.items()
            if kind not in ("EXTERNAL", "VIEW")
        ]:
            raise ValueError(
                f"{conflicts[0]} exists and is not a table of this warehouse"
            )
        return {
            name: "VIEW" if kind == "VIEW" else "TABLE"
            for name, kind in table_types.items()
        }

    def _register(
        self, datasets: Datasets, existing_objects: Mapping[str, str]
    ) -> None:
        """Register datasets, dropping all old entries first so the catalog never mixes two runs."""
        sorted_datasets = _sort_by_dependency(datasets)
        self.create_namespaces(*{name.partition(".")[0] for name in sorted_datasets})
        for name, kind in existing_objects.items():
            self.spark.sql(f"DROP {kind} {name}")
        for name, entry in sorted_datasets.items():
            (
                self._register_files
                if isinstance(entry, TableFiles)
                else self._register_view
            )(name, entry)

    def _register_files(self, name: str, files: TableFiles) -> None:
        """Register an external table over existing files without copying or modifying them."""
        table = self.catalog_name(name)
        location = text(qualify_path(self.spark, self.location(files)))
        partition_clause = (
            f"PARTITIONED BY ({', '.join(files.partition_by)})"
            if files.partition_by
            else ""
        )
        table_spec = f"({files.schema}) USING {files.format} {partition_clause}"
        options = f"OPTIONS ({text(SINGLE_WRITE_KEY)} = 'true')"
        self.spark.sql(
            f"CREATE TABLE {table} {table_spec} {options} LOCATION {location}"
        )
        if files.partition_by:
            self.spark.catalog.recoverPartitions(table)

    def _register_view(self, name: str, view: View) -> None:
        union_sql = " UNION ALL ".join(
            f"SELECT {', '.join(view.columns)} FROM {source} WHERE {view.condition}"
            for source in (
                view.sources if view.outside else map(self.catalog_name, view.sources)
            )
        )
        self.spark.sql(f"CREATE VIEW {self.catalog_name(name)} AS {union_sql}")


class Run:
    """The datasets staged for commit by a single run. See :meth:`Warehouse.run`."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.datasets: Datasets = {}
        self._warehouse = warehouse
        self._folder = f"runs/{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        format: str = "parquet",
    ) -> DataFrame:
        """Write a table to the run directory and read it back for use within the run."""
        schema = rows.schema.toNullable().toDDL()
        files = TableFiles(f"{self._folder}/{name}", schema, format, list(partition_by))
        rows.write.save(
            self._warehouse.location(files), format, partitionBy=files.partition_by
        )
        self.datasets[name] = files
        return self._warehouse.open(files)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently. See :meth:`write`."""
        with ThreadPoolExecutor(len(tables)) as pool:
            with_session = inheritable_thread_target(self._warehouse.spark)
            futures = [
                pool.submit(with_session(self.write), *table)
                for table in tables.items()
            ]
        return {name: future.result() for name, future in zip(tables, futures)}

    def define(self, datasets: Datasets) -> None:
        """Add views, or tables over existing files, without writing any data."""
        self.datasets |= datasets


def _sort_by_dependency(datasets: Datasets) -> Datasets:
    """Topologically sort the datasets in ``CATALOG_LAYERS`` so each view follows its sources."""
    entries = {
        name: entry
        for name, entry in datasets.items()
        if name.partition(".")[0] in CATALOG_LAYERS
    }
    dependencies = {
        name: entry.sources if isinstance(entry, View) and not entry.outside else ()
        for name, entry in entries.items()
    }
    return {
        name: entries[name]
        for name in TopologicalSorter(dependencies).static_order()
        if name in entries
    }
