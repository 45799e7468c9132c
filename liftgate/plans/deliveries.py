"""Ingest external deliveries, accepting only those whose files all pass schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftgate.distributed.checkpoints import materialize
from liftgate.functions.sql import with_columns, aggregate_by
from liftgate.plans.ingest import RAW_USERS
from liftgate.sources.footers import inspect_files
from liftgate.sources.paths import exists, escape_glob, qualify_path
from liftgate.sources.readers import (
    InputError,
    MissingInputError,
    build_expected_schema,
)
from liftgate.sources.schemas import SCHEMAS
from liftgate.sources.warehouse import View, Warehouse

DELIVERED_FILES = "raw.delivered_files"
REJECTED_FILES = "quarantine.delivered_files"


def load_deliveries(warehouse: Warehouse, source: str) -> DataFrame:
    """Overwrite the raw table with deliveries whose files are all valid, and report on each file.

    A delivery is a file or directory directly under ``source``. It is loaded all or nothing, since
    a partial load would silently bias the counts. Column case and order are ignored, and extra
    columns are dropped. Each raw row records its ``source_file``.

    Returns ``raw.delivered_files``, which has each file's ``delivery``, ``row_count``, missing,
    mistyped and extra columns, ``problem``, whether its delivery was ``accepted``, and
    ``loaded_rows``. ``quarantine.delivered_files`` lists the files that failed validation. Nothing
    is overwritten unless ``loaded_rows`` matches ``row_count`` for every accepted file.
    """
    spark = warehouse.spark
    schema = SCHEMAS["experiment_users"]
    if not exists(spark, source):
        raise MissingInputError(f"There is no folder {source}")
    root = qualify_path(spark, source)
    files = with_columns(
        inspect_files(
            spark,
            escape_glob(root),
            build_expected_schema(schema),
            recursiveFileLookup="true",
        ),
        delivery=f"substring_index(substr(file, {len(root) + 2}), '/', 1)",
    )
    delivery_status = aggregate_by(files, ["delivery"], accepted="count(problem) = 0")
    file_status = materialize(files.join(delivery_status, "delivery"))
    # Read only the validated paths, to exclude files that arrived after validation.
    accepted_paths = [
        escape_glob(row.file)
        for row in file_status.filter("accepted").select("file").collect()
    ]
    users = spark.read.schema(schema).parquet(*accepted_paths, recursiveFileLookup=True)
    with warehouse.run() as run:
        raw = run.write(
            RAW_USERS, with_columns(users, source_file="_metadata.file_path")
        )
        loaded_counts = aggregate_by(
            raw, ["source_file"], loaded_rows="count(*)"
        ).selectExpr(
            "url_decode(replace(source_file, '+', '%2B')) AS file", "loaded_rows"
        )
        with_counts = file_status.join(loaded_counts, "file", "left").fillna(
            0, "loaded_rows"
        )
        report = run.write(DELIVERED_FILES, with_counts)
        if mismatch := report.filter("accepted AND loaded_rows != row_count").first():
            raise InputError(f"{mismatch.file} has changed since it was checked")
        view_columns = ["delivery", "file", "problem"]
        run.define(
            {
                REJECTED_FILES: View(
                    [DELIVERED_FILES], view_columns, "problem IS NOT NULL"
                )
            }
        )
    return report
