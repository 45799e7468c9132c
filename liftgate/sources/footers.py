"""Validate each file against a declared schema using only its footer metadata.

With an explicit schema, Spark reads a column missing from a file as nulls, and a null outcome
counts as no outcome. A single misnamed column in one file could therefore silently change a lift.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_collections import JavaArray
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from liftgate.distributed.checkpoints import checkpoint
from liftgate.sources.paths import escape_glob, qualify_path

# Pickle this module by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Self-describing formats, which store a schema in each file.
FORMATS = ("parquet", "orc")

# Up to this many footers are faster to read on the driver than in a Spark job.
FEW_FILES = 16

# Maximum number of concurrent jobs used to inspect files that only Spark can open.
SCHEMA_JOBS = 32

# Stored types that can be read losslessly as each declared type.
_COMPATIBLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "double": ("float", "int", "smallint", "tinyint"),
    "timestamp": ("timestamp_ntz",),
}
_ARROW_SCHEMES = {"s3a": "s3"}
_REPORT_SCHEMA = pa.schema(
    {"file": pa.string(), "row_count": pa.int64()}
    | {
        f"{category}_columns": pa.list_(pa.string())
        for category in ("missing", "mistyped", "extra")
    }
    | {"problem": pa.string()}
)


class ExpectedSchema(NamedTuple):
    """Declared ``types`` keyed by lowercase column name, and the ``required`` column names."""

    types: Mapping[str, str]
    required: Sequence[str]

    def compare(
        self, actual_schema: StructType, partition_columns: Sequence[str] = ()
    ) -> dict:
        """Return the schema differences and any ``problem``, ignoring column case and order.

        Extra columns are allowed. ``partition_columns`` count as present without being in the file.
        """
        types_by_name = defaultdict(list)
        for field in actual_schema:
            types_by_name[field.name.lower()].append(field.dataType.simpleString())
        actual_types = {
            name: " and ".join(types_by_name[name]) for name in sorted(types_by_name)
        }
        missing = sorted(set(self.required) - {*actual_types, *partition_columns})
        mistyped = [
            name
            for name, dtype in actual_types.items()
            if dtype
            not in (
                declared := self.types.get(name, dtype),
                *_COMPATIBLE_TYPES.get(declared, ()),
            )
        ]
        errors = [
            f"lacks {', '.join(sorted(missing, key=self.required.index))}"
        ] * bool(missing)
        errors += [
            f"has {name} as {actual_types[name]}, not {self.types[name]}"
            for name in mistyped
        ]
        return {
            "missing_columns": missing,
            "mistyped_columns": mistyped,
            "extra_columns": [name for name in actual_types if name not in self.types],
            "problem": "; ".join(errors) or None,
        }


def inspect_files(
    spark: SparkSession,
    source: str,
    expected: ExpectedSchema,
    format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Report the ``row_count`` and :meth:`ExpectedSchema.compare` result per Parquet or ORC file.

    Executors read the footers with Arrow. Files that Arrow cannot open, such as those on a
    Hadoop-only file system, fall back to Spark's reader. If both fail, the file is reported as
    unreadable in ``problem``.
    """
    listing = spark.read.load(source, "binaryFile", **options).select("path")
    return _FileSchemaValidator.of(
        spark, expected, format, options.get("basePath", source)
    ).in_tasks(listing)


def find_invalid_files(
    spark: SparkSession,
    uris: JavaArray,
    format: str,
    expected: ExpectedSchema,
    most: int,
    base: str | None = None,
) -> list[tuple[str, str]]:
    """Validate ``uris`` and return up to ``most`` ``(file, problem)`` pairs, sorted by file.

    Partition directories under ``base`` may provide required columns.
    """
    validator = _FileSchemaValidator.of(spark, expected, format, base)
    if len(uris) > FEW_FILES:
        reports_df = validator.in_tasks(_build_file_listing(spark, uris))
        return reports_df.select("file", "problem").dropna().orderBy("file").take(most)
    reports = validator.by_arrow([unquote(uri) for uri in uris])
    reports += validator.by_spark(
        spark, [report["file"] for report in reports if "row_count" not in report]
    )
    return sorted(
        (report["file"], report["problem"])
        for report in reports
        if report.get("problem")
    )[:most]


def _build_file_listing(spark: SparkSession, uris: JavaArray) -> DataFrame:
    """Build a ``path`` DataFrame without copying the URIs to Python or listing the files again."""
    uri_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(uris)
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uri_dataset = spark._jsparkSession.createDataset(uri_seq, encoder)
    path_expr = "url_decode(replace(value, '+', '%2B')) AS path"
    return DataFrame(uri_dataset.toDF(), spark).selectExpr(path_expr)


class _FileSchemaValidator(NamedTuple):
    """Validates file schemas. Directories below ``depth``, if set, may add partition columns."""

    expected: ExpectedSchema
    format: str
    depth: int | None

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        expected: ExpectedSchema,
        format: str,
        base: str | None,
    ) -> _FileSchemaValidator:
        depth = (
            None
            if base is None
            else _split_uri(qualify_path(spark, base))[1].count("/")
        )
        return cls(expected, format, depth)

    def in_tasks(self, listing: DataFrame) -> DataFrame:
        """Validate each ``path`` with Arrow on the executors, falling back to Spark's reader."""

        def inspect_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    self.by_arrow(batch["path"].to_pylist()), _REPORT_SCHEMA
                )

        spark = listing.sparkSession
        paths_df = listing.coalesce(spark.sparkContext.defaultParallelism)
        reports_df = checkpoint(
            paths_df.mapInArrow(inspect_batches, from_arrow_schema(_REPORT_SCHEMA))
        )
        fallback_files = [
            row.file
            for row in reports_df.where("row_count IS NULL").select("file").collect()
        ]
        fallback_reports = pa.Table.from_pylist(
            self.by_spark(spark, fallback_files), _REPORT_SCHEMA
        )
        return reports_df.where("row_count IS NOT NULL").union(
            spark.createDataFrame(fallback_reports)
        )

    def by_arrow(self, files: Sequence[str]) -> list[dict]:
        """Return a report per file using Arrow. Unreadable files get only the ``file`` key."""
        fs_cache, reports = {}, []
        for file in files:
            root, path = _split_uri(file)
            try:
                if root not in fs_cache:
                    fs_cache[root] = FileSystem.from_uri(root)
                file_system, base = fs_cache[root]
                footer = pq.read_metadata(
                    base.rstrip("/") + path, filesystem=file_system
                )
                actual_schema = from_arrow_schema(footer.schema.to_arrow_schema())
                reports.append(self._report(file, actual_schema, footer.num_rows))
            except (pa.ArrowException, OSError, PySparkException):
                reports.append({"file": file})
        return reports

    def by_spark(self, spark: SparkSession, files: Sequence[str]) -> list[dict]:
        """Return a report per file using Spark's reader."""

        def inspect_file(file: str) -> dict:
            try:
                df = spark.read.load(escape_glob(file), self.format)
                return self._report(file, df.schema, df.count())
            except (PySparkException, Py4JJavaError):
                read_error = {"problem": f"cannot be read as {self.format}"}
                return self._report(file, StructType(), 0) | read_error

        with ThreadPoolExecutor(SCHEMA_JOBS) as pool:
            return list(pool.map(inspect_file, files))

    def _report(self, file: str, actual_schema: StructType, row_count: int) -> dict:
        directories = (
            []
            if self.depth is None
            else _split_uri(file)[1].split("/")[self.depth + 1 : -1]
        )
        partition_columns = [
            name.partition("=")[0].lower() for name in directories if "=" in name
        ]
        return {"file": file, "row_count": row_count} | self.expected.compare(
            actual_schema, partition_columns
        )


def _split_uri(file: str) -> tuple[str, str]:
    """Split a file URI into an Arrow-compatible file system root and the path within it."""
    scheme, host, path, *_ = urlsplit(quote(file, safe="/:@"))
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/", unquote(path)
