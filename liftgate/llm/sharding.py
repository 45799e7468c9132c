"""Reshard a stored corpus, using minimum-cost flow to minimize the bytes moved.

A shard is a list of Parquet files, and a :class:`Layout` lists the files of all shards. The
transfer plan is computed from the shard sizes and assigns contiguous row ranges to target shards.
Only files that lose rows are rewritten, each by the tasks that read it, so text is never shuffled.
The driver holds one entry per file and per transfer, comparable to Spark's own file listing.

A row's size is the UTF-8 length of its ``text`` plus ``ROW_OVERHEAD``; null text has length 0.
Rows are identified by file and row index, so nulls in any column, ties and duplicates need no
special handling, and all columns are preserved. Nothing is deleted, so old layouts stay readable.
"""

from __future__ import annotations

import json
import re
import time
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import accumulate, batched, pairwise
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftgate.functions.sql import with_columns, aggregate_by
from liftgate.llm.columns import unique_column_name
from liftgate.llm.transfers import Transfer, plan_transfers, settle_split_rows
from liftgate.sources.paths import escape_glob, glob_paths

ROW_OVERHEAD = 16

# Rows per block when locating a split point: find the block first, then the row within it.
BLOCK_ROWS = 4096

# Maximum number of files or row ranges per scan, which bounds the broadcast size.
RANGES_PER_SCAN = 20_000

_MANIFEST_SCHEMA = "shard int, uri string, rows long, size long, largest long"


class ShardFile(NamedTuple):
    """A file in a shard, with its row count, total row size and maximum row size."""

    shard: int
    uri: str
    rows: int
    size: int
    largest: int


class Layout(NamedTuple):
    """The schema of a corpus and its files, ordered by shard and then by slot."""

    schema: StructType
    files: list[ShardFile]


class _RowRange(NamedTuple):
    """A contiguous range of rows in a file, and its target shard."""

    uri: str
    first_row: int
    end_row: int
    shard: int


def infer_layout(spark: SparkSession, source: str) -> Layout:
    """Infer a layout with one shard per file of a Parquet table. An empty table has no shards.

    The largest files get the lowest shard ids, so they stay in place if the shard count is reduced.
    """
    schema = spark.read.parquet(source).schema
    if schema != spark.read.parquet(source, recursiveFileLookup=True).schema:
        raise ValueError(
            f"{source} keeps columns in folder names, which its files would lose"
        )
    files = sorted(
        _measure(spark.read.schema(schema).parquet(source)), key=lambda f: -f.size
    )
    return Layout(
        schema, [file._replace(shard=shard) for shard, file in enumerate(files)]
    )


def load_layout(spark: SparkSession, target: str) -> Layout:
    """Load the layout written by the latest successful :func:`reshard` into ``target``."""
    success_markers = sorted(glob_paths(spark, target, "*/manifest/_SUCCESS"))
    if not success_markers:
        raise FileNotFoundError(f"No resharding into {target} has finished")
    manifest = spark.read.parquet(
        escape_glob(f"{target}/{success_markers[-1][0]}/manifest")
    )
    schema = StructType.fromJson(json.loads(manifest.schema["uri"].metadata["schema"]))
    return Layout(schema, [ShardFile(*row[1:]) for row in sorted(manifest.collect())])


def read_shards(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read all rows, adding or replacing ``size``, ``shard`` and a gapless per-shard ``slot``."""
    row_counts, slot_offsets = Counter(), []
    for file in layout.files:
        slot_offsets.append((file.uri, file.shard, row_counts[file.shard]))
        row_counts[file.shard] += file.rows
    scans = _scan_files(
        spark, layout.schema, slot_offsets, "uri string, shard int, first_slot long"
    )
    data_cols = [
        name
        for name in layout.schema.names
        if name.lower() not in ("size", "shard", "slot")
    ]
    slot = F.expr("first_slot + row AS slot")
    return reduce(DataFrame.union, scans).select(
        *_original_columns(data_cols), "size", "shard", slot
    )


def reshard(
    spark: SparkSession,
    layout: Layout,
    capacities: int | Sequence[int],
    target: str,
    tolerance: float = 0.0,
    site_of: Callable[[int], Hashable] | None = None,
) -> Layout:
    """Rebalance shards in proportion to ``capacities``, or evenly if it is a shard count.

    Each shard ends up within one row of its planned size. A row larger than every shard's target
    size gets a dedicated shard, and the remaining rows are spread over the other shards. With too
    few rows, some shards stay empty. New files go to a new directory under ``target``, and the
    manifest for :func:`load_layout` is written last, so an interrupted run leaves the current
    layout intact. See :func:`plan_transfers` for ``tolerance`` and ``site_of``.
    """
    capacity_by_shard = dict(
        enumerate([1] * capacities if isinstance(capacities, int) else capacities)
    )
    if min(capacity_by_shard.values(), default=0) <= 0 or not 0 <= tolerance <= 1:
        raise ValueError(
            "Give at least one shard, positive capacities and a tolerance from 0 to 1"
        )
    offset_index = _FileOffsetIndex(spark, layout)
    oversized = offset_index.take_oversized_rows(capacity_by_shard)
    available = {
        shard: capacity
        for shard, capacity in capacity_by_shard.items()
        if shard not in oversized.values()
    }
    transfers = plan_transfers(
        offset_index.shard_sizes(), available, tolerance, site_of
    )
    unchanged_files, ranges_to_rewrite = [], []
    for file, ranges in offset_index.ranges(transfers, oversized):
        if all(row_range.shard == file.shard for row_range in ranges):
            unchanged_files.append(file)
        else:
            ranges_to_rewrite += ranges
    output_dir = f"{target.rstrip('/')}/{time.time_ns()}"
    rewritten_files = _rewrite_ranges(
        spark, layout.schema, ranges_to_rewrite, output_dir
    )
    files = sorted(unchanged_files + rewritten_files, key=lambda file: file.shard)
    if _totals(files) != _totals(layout.files):
        raise RuntimeError(
            "The files of the corpus have changed since their layout was recorded"
        )
    manifest_rows = [(i, *file) for i, file in enumerate(files)]
    manifest = _create_local_df(
        spark, manifest_rows, f"number long, {_MANIFEST_SCHEMA}"
    ).coalesce(1)
    manifest.withMetadata("uri", {"schema": layout.schema.json()}).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    ).parquet(f"{output_dir}/manifest")
    return Layout(layout.schema, files)


class _FileOffsetIndex:
    """Global row and byte offsets over the concatenated files of a layout."""

    def __init__(self, spark: SparkSession, layout: Layout) -> None:
        self._spark, (self._schema, self._files) = spark, layout
        self._numbers = {file.uri: i for i, file in enumerate(self._files)}
        self._first_rows = [0, *accumulate(file.rows for file in self._files)]
        self._sizes = [file.size for file in self._files]
        self._size_on_line = "size"

    def take_oversized_rows(self, capacities: dict[int, int]) -> dict[int, int]:
        """Exclude oversized rows from the byte offsets and map each to a dedicated shard."""
        total_size, total_capacity = sum(self._sizes), sum(capacities.values())
        ranked_shards = sorted(capacities, key=capacities.get)[::-1]
        if all(
            file.largest * total_capacity <= total_size * capacities[ranked_shards[0]]
            for file in self._files
        ):
            return {}
        source_df = _read_parquet_files(self._spark, self._schema, self._numbers)
        sizes_df = _with_row_metadata(source_df).select("size", "uri", "row")
        largest_rows = sizes_df.orderBy(F.desc("size"), "uri", "row").take(
            len(capacities)
        )
        oversized = {}
        for shard, (size, uri, row) in zip(ranked_shards, largest_rows):
            if size * total_capacity <= total_size * capacities[shard]:
                break
            total_size, total_capacity = (
                total_size - size,
                total_capacity - capacities[shard],
            )
            oversized[self._first_rows[self._numbers[uri]] + row] = shard
            self._sizes[self._numbers[uri]] -= size
            self._size_on_line = f"IF(size < {size}, size, 0)"
        return oversized

    def shard_sizes(self) -> Counter[int]:
        """Return the size in bytes of each source shard, minus any excluded oversized rows."""
        sizes = Counter()
        for file, size in zip(self._files, self._sizes):
            sizes[file.shard] += size
        return sizes

    def ranges(
        self, transfers: Sequence[Transfer], oversized: dict[int, int]
    ) -> Iterator[tuple[ShardFile, list[_RowRange]]]:
        """Yield each file and its ranges, split at transfer boundaries and ``oversized`` rows."""
        end_rows = self._end_rows(transfers)
        boundaries = sorted(
            {*end_rows, *self._first_rows, *oversized, *(row + 1 for row in oversized)}
        )
        for file, start in zip(self._files, self._first_rows):
            file_bounds = boundaries[
                bisect_right(boundaries, start)
                - 1 : bisect_right(boundaries, start + file.rows)
            ]
            ranges = []
            for low, high in pairwise(file_bounds):
                shard = (
                    oversized[low]
                    if low in oversized
                    else transfers[bisect_right(end_rows, low)].target
                )
                ranges.append(_RowRange(file.uri, low - start, high - start, shard))
            yield file, ranges

    def _end_rows(self, transfers: Sequence[Transfer]) -> list[int]:
        """Return the exclusive end row of every transfer except the last."""
        file_offsets = [0, *accumulate(self._sizes)]
        boundaries = list(accumulate(transfer.size for transfer in transfers[:-1]))
        file_indices = [bisect_right(file_offsets, offset) - 1 for offset in boundaries]
        split_points = [
            (self._files[i].uri, offset - file_offsets[i])
            for i, offset in zip(file_indices, boundaries)
        ]
        row_lookup = self._rows_at(
            [(uri, offset) for uri, offset in split_points if offset > 0]
        )
        boundary_rows = []
        for file_index, split_point in zip(file_indices, split_points):
            row, start, end = row_lookup.get(split_point, (0, 0, 0))
            span = file_offsets[file_index] + start, file_offsets[file_index] + end
            boundary_rows.append((self._first_rows[file_index] + row, span))
        transfer_by_span = settle_split_rows(
            transfers, (span for _, span in boundary_rows if span[0] < span[1])
        )
        return [
            row + (transfer_by_span.get(span, i + 1) <= i)
            for i, (row, span) in enumerate(boundary_rows)
        ]

    def _rows_at(
        self, split_points: list[tuple[str, int]]
    ) -> dict[tuple[str, int], tuple[int, int, int]]:
        """Map each ``(uri, offset)`` to the index and byte range of the row containing it."""
        rows_df = _with_row_metadata(
            _read_parquet_files(
                self._spark, self._schema, (uri for uri, _ in split_points)
            )
        )
        blocks_df = aggregate_by(
            with_columns(
                rows_df, size=self._size_on_line, block=f"row DIV {BLOCK_ROWS}"
            ),
            ["uri", "block"],
            bytes="sum(size)",
            sizes="sort_array(collect_list(struct(row, size)))",
        )
        offsets_df = with_columns(
            blocks_df,
            before="sum(bytes) OVER (PARTITION BY uri ORDER BY block) - bytes",
        )
        joined_df = offsets_df.join(
            _create_local_df(self._spark, split_points, "uri string, offset long"),
            "uri",
        )
        matched_blocks_df = joined_df.where(
            "offset >= before AND offset < before + bytes"
        )
        row_ends_df = with_columns(
            matched_blocks_df.selectExpr("uri", "offset", "before", "inline(sizes)"),
            end="before + sum(size) OVER (PARTITION BY uri, offset ORDER BY row)",
        )
        matched_rows_df = row_ends_df.where("offset >= end - size AND offset < end")
        matches = matched_rows_df.selectExpr(
            "uri", "offset", "row", "end - size", "end"
        ).collect()
        return {row[:2]: row[2:] for row in matches}


def _rewrite_ranges(
    spark: SparkSession, schema: StructType, ranges: list[_RowRange], output_dir: str
) -> list[ShardFile]:
    """Write one partition per range and input split, named so that paths sort in row order."""
    if not ranges:
        return []
    empty_df = _read_parquet_files(spark, schema, [])
    shard_col = unique_column_name(empty_df, "shard")
    run_col = unique_column_name(empty_df, "run")
    indexed_ranges = [(*row_range, i) for i, row_range in enumerate(ranges)]
    range_ddl = "uri string, first_row long, end_row long, shard int, number int"
    for scan_df in _scan_files(spark, schema, indexed_ranges, range_ddl):
        in_range_df = scan_df.where("row >= first_row AND row < end_row")
        output_df = with_columns(
            in_range_df, run="concat(lpad(number, 9, '0'), 'x', lpad(split, 15, '0'))"
        )
        output_df.sortWithinPartitions("shard", "run", "row").select(
            *_original_columns(schema.names),
            F.col("shard").alias(shard_col),
            F.col("run").alias(run_col),
        ).write.parquet(
            f"{output_dir}/rows", mode="append", partitionBy=[shard_col, run_col]
        )
    written_df = spark.read.schema(schema).parquet(
        escape_glob(f"{output_dir}/rows"), recursiveFileLookup=True
    )
    shard_pattern = re.compile(r"=(\d+)/[^/]+/[^/]+$")
    return [
        file._replace(shard=int(shard_pattern.search(file.uri)[1]))
        for file in _measure(written_df)
    ]


def _scan_files(
    spark: SparkSession, schema: StructType, entries: list[tuple], entry_ddl: str
) -> Iterator[DataFrame]:
    """Read files in batches and join their rows to ``entries``, whose first field is the URI."""
    for batch in batched(entries, RANGES_PER_SCAN) if entries else [()]:
        df = _with_row_metadata(
            _read_parquet_files(spark, schema, (entry[0] for entry in batch))
        )
        yield df.join(F.broadcast(_create_local_df(spark, batch, entry_ddl)), "uri")


def _read_parquet_files(
    spark: SparkSession, schema: StructType, uris: Iterable[str]
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        *(escape_glob(unquote(uri)) for uri in sorted(set(uris)))
    )


def _with_row_metadata(df: DataFrame) -> DataFrame:
    """Nest each row under ``original`` and add its size, file URI, row index and split offset."""
    metadata = df.metadataColumn("_metadata")
    return df.select(
        F.struct("*").alias("original"),
        F.expr(f"coalesce(octet_length(text), 0) + {ROW_OVERHEAD}L AS size"),
        metadata["file_path"].alias("uri"),
        metadata["row_index"].alias("row"),
        metadata["file_block_start"].alias("split"),
    )


def _original_columns(names: Iterable[str]) -> list[Column]:
    return [F.col("original")[name].alias(name) for name in names]


def _measure(df: DataFrame) -> list[ShardFile]:
    """Collect statistics for each non-empty file, sorted by URI and assigned to shard 0."""
    aggregations = {"rows": "count(*)", "size": "sum(size)", "largest": "max(size)"}
    files = aggregate_by(_with_row_metadata(df), ["uri"], **aggregations).collect()
    return [ShardFile(0, *file) for file in sorted(files)]


def _totals(files: Sequence[ShardFile]) -> tuple[int, int]:
    return sum(file.rows for file in files), sum(file.size for file in files)


def _create_local_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))
