"""Batch and streaming readers that enforce a declared schema."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from liftgate.functions.sql import with_columns
from liftgate.sources.footers import FORMATS, ExpectedSchema, find_invalid_files
from liftgate.sources.scans import FileScan, find_unvalidated_scans
from liftgate.sources.schemas import REQUIRED_COLUMNS, SCHEMAS, TIMESTAMP_COLUMNS

# Maximum number of files listed in an error message.
MAX_REPORTED_FILES = 20

# Sentinel values, by type, that mark a column as missing from a streamed file. Booleans have none.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9123456789123456789L",
    "double": "-1.23456789e308D",
    "string": "'(a column that the file lacks)'",
    "timestamp": "TIMESTAMP '1601-02-03 04:05:06.123456Z'",
}

# By default Spark ignores CSV header names and maps columns by position.
_STRICT_OPTIONS = {"csv": {"enforceSchema": "false"}}
_CATALOG_NAME_PATTERN = re.compile(r"(\w+|`[^`]+`)(\.(\w+|`[^`]+`)){0,2}", re.ASCII)


class InputError(ValueError):
    """A job's input is invalid. The job stopped before overwriting any valid results."""


class MissingInputError(InputError):
    """The input file, directory, table or view does not exist."""


class EmptyInputError(InputError):
    """The input has no rows."""


class SchemaError(InputError):
    """A file or table is missing a required column or has an incompatible column type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return posixpath.join(data_dir, f"{name}.parquet")


def build_expected_schema(
    schema: str, required: Sequence[str] | None = None
) -> ExpectedSchema:
    """Build an expected schema from DDL. By default only ``TIMESTAMP_COLUMNS`` are optional."""
    types = {
        f.name.lower(): f.dataType.simpleString() for f in StructType.fromDDL(schema)
    }
    return ExpectedSchema(
        types,
        (
            [n for n in types if n not in TIMESTAMP_COLUMNS]
            if required is None
            else required
        ),
    )


def read_raw(
    spark: SparkSession,
    source: str,
    schema: str = SCHEMAS["experiment_users"],
    format: str = "parquet",
    required: Sequence[str] | None = None,
    **options: str,
) -> DataFrame:
    """Read files in any Spark format, or a catalog table or view with ``format="table"``.

    Columns are matched by name, ignoring case and order. :class:`SchemaError` identifies the table,
    or each Parquet or ORC file, that is missing a ``required`` column or has an incompatible column
    type. The files underlying a table or view are validated too.

    CSV columns must be in the declared order. With ``header="true"``, a header mismatch on a column
    being read fails the task with an error that names the file.
    """
    expected = build_expected_schema(schema, required)
    try:
        if format == "table":
            return _read_validated_table(spark, source, expected).to(
                StructType.fromDDL(schema)
            )
        options = _STRICT_OPTIONS.get(format, {}) | options
        df = spark.read.load(source, format, schema, **options)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise
        raise MissingInputError(
            f"There is no file, folder, table or view {source}"
        ) from None
    if format in FORMATS:
        scan = FileScan(df._jdf.inputFiles(), format, expected)
        _validate_file_schemas(spark, source, [scan], options.get("basePath", source))
    return df


def _read_validated_table(
    spark: SparkSession, name: str, expected: ExpectedSchema
) -> DataFrame:
    df = spark.table(name)
    if problem := expected.compare(df.schema)["problem"]:
        raise SchemaError(f"{name} does not fit its schema: it {problem}")
    _validate_file_schemas(
        spark, name, find_unvalidated_scans(df.select(*expected.required))
    )
    return df


def _validate_file_schemas(
    spark: SparkSession,
    source: str,
    scans: Iterable[FileScan],
    base_path: str | None = None,
) -> None:
    errors = {
        error
        for scan in scans
        for error in find_invalid_files(spark, *scan, MAX_REPORTED_FILES, base_path)
    }
    if errors:
        details = "".join(
            f"\n  {file} {problem}"
            for file, problem in sorted(errors)[:MAX_REPORTED_FILES]
        )
        raise SchemaError(f"{source} does not fit its schema:{details}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the declared tables from a data directory."""
    return read_source(spark, table_path(data_dir, name), name)


def read_source(
    spark: SparkSession,
    source: str,
    name: str = "experiment_users",
    also: Sequence[str] = (),
) -> DataFrame:
    """Read a job's input with the schema of table ``name``, from the catalog or else from Parquet.

    ``also`` lists additional columns that this job requires. An empty ``experiment_users`` catalog
    table is treated as not yet loaded and is rejected.
    """
    format = "table" if is_catalog_name(spark, source) else "parquet"
    df = read_raw(
        spark, source, SCHEMAS[name], format, (*REQUIRED_COLUMNS[name], *also)
    )
    return (
        require_non_empty(df, source)
        if (format, name) == ("table", "experiment_users")
        else df
    )


def is_catalog_name(spark: SparkSession, source: str) -> bool:
    """Return whether ``source`` names a table or view in the session catalog."""
    try:
        return bool(
            _CATALOG_NAME_PATTERN.fullmatch(source)
        ) and spark.catalog.tableExists(source)
    except AnalysisException:
        return False


def read_stream(
    spark: SparkSession,
    source: str,
    schema: str,
    batch_bytes: int,
    required: Sequence[str] = (),
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, or stream a single file.

    Future files cannot be validated up front. Instead, ``required`` columns default to a sentinel
    that never occurs in real data, and a batch that reads it fails with an error naming the file.
    """
    read_schema = StructType.fromDDL(schema)
    guards = {}
    for field in read_schema:
        if field.name in required and (
            sentinel := _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString())
        ):
            field.metadata = {"EXISTS_DEFAULT": sentinel}
            error_expr = f"raise_error(_metadata.file_path || ' lacks {field.name}')"
            guards[field.name] = (
                f"IF({field.name} = {sentinel}, {error_expr}, {field.name})"
            )
    # By default Spark skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(read_schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    # The file source accepts only a directory or a glob; a single-name glob also matches a file.
    df = reader.parquet(re.sub(r"/([\w.\-]+)/?$", r"/{\1}", source))
    return with_columns(df, **guards) if guards else df


def require_non_empty(df: DataFrame, source: str) -> DataFrame:
    """Return ``df``, or raise :class:`EmptyInputError` if it has no rows."""
    if df.isEmpty():
        raise EmptyInputError(f"{source} holds no rows, so there is nothing to analyse")
    return df
