"""Find the files underlying a table or view, and the columns read from them.

The catalog stores one schema per table and never validates the files against it. A view may rename
columns, join or union tables, so each file's expected schema is derived from the physical plan.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_collections import JavaArray
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from liftgate.sources.footers import FORMATS, ExpectedSchema

# Option marking a table as produced by a single write, so all of its files match its schema.
SINGLE_WRITE_KEY = "liftgate.single_write"

# Other types can differ between the plan and the footer, e.g. a struct with pruned nested fields.
_COMPARED_TYPES = ("bigint", "boolean", "double", "string", "timestamp")


class FileScan(NamedTuple):
    """A scan's file URIs (kept in the JVM), file format and expected schema."""

    files: JavaArray
    format: str
    expected: ExpectedSchema


def find_unvalidated_scans(df: DataFrame) -> Iterator[FileScan]:
    """Yield the Parquet and ORC scans of ``df`` whose files may not match their table's schema.

    Partition columns and columns with a table default are not required in the files.
    """
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.getClass().getSimpleName() != "FileSourceScanExec":
            continue
        relation = leaf.relation()
        format = relation.fileFormat().toString().lower()
        if format in FORMATS and not relation.options().contains(SINGLE_WRITE_KEY):
            read_schema = StructType.fromJson(json.loads(leaf.requiredSchema().json()))
            yield FileScan(
                relation.inputFiles(),
                format,
                _expected_schema_from_columns(read_schema),
            )


def _expected_schema_from_columns(columns: StructType) -> ExpectedSchema:
    types = {column.name.lower(): column.dataType.simpleString() for column in columns}
    return ExpectedSchema(
        {name: dtype for name, dtype in types.items() if dtype in _COMPARED_TYPES},
        [
            column.name.lower()
            for column in columns
            if "EXISTS_DEFAULT" not in column.metadata
        ],
    )
