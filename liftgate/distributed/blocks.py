"""Helpers for running NumPy computations over Arrow batches on executors."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from liftgate.functions.sql import aggregate_by

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task flushes its partial sums once it has buffered this many groups.
MAX_OPEN_GROUPS = 30_000

# Maximum number of cells in the incidence matrix for one block of baskets.
MAX_INCIDENCE_CELLS = 1 << 24


def apply_scalar_udf(func: Callable, result_type: str, *arguments: str) -> Column:
    """Apply a scalar numeric function to each row of an aggregated table using an Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), arrow_type
        )

    return F.arrow_udf(apply, spark_type)(*map(F.expr, arguments))


def apply_vectorized_udf(func: Callable, *arguments: str) -> Column:
    """Apply a NumPy function to each Arrow batch. It must return one matrix row per input row."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = func(*(column.to_numpy(zero_copy_only=False) for column in columns))
        offsets = np.arange(len(results) + 1, dtype=np.int32) * results.shape[1]
        return pa.ListArray.from_arrays(offsets, results.ravel())

    return F.arrow_udf(apply, ArrayType(DoubleType()))(*map(F.expr, arguments))


def as_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert non-null numeric columns to a matrix of doubles."""
    return np.array([batch[name].to_numpy() for name in columns], dtype=float).T


def fit_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    fit_fn: Callable,
    result_type: str,
) -> DataFrame:
    """Call ``fit_fn(matrix, **key)`` on each group and return its result fields with the keys.

    Each group is loaded as one matrix in a single task, so the caller must bound the group size.
    """
    schema = StructType(
        [*(rows.schema[key] for key in keys), *StructType.fromDDL(result_type)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        key = {name: group[name][0].as_py() for name in keys}
        return pa.Table.from_pylist(
            [key | fit_fn(as_matrix(group, columns), **key)], arrow_schema
        )

    return rows.select(*keys, *columns).groupBy(*keys).applyInArrow(fit_group, schema)


def sum_block_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    statistic_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Compute an additive statistic over blocks of rows and return its ``sums`` per group.

    Input rows are not shuffled. Each task partially aggregates its partition to one vector per
    group, and each group's partial vectors are then merged incrementally.
    """
    keys = list(keys)
    schema = StructType([rows.schema[key] for key in keys]).add(
        "sums", ArrayType(DoubleType())
    )
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(totals: dict) -> pa.RecordBatch:
        records = [dict(zip(keys, key), sums=sums) for key, sums in totals.items()]
        return pa.RecordBatch.from_pylist(records, arrow_schema)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, np.ndarray] = {}
        for batch in batches:
            matrix = as_matrix(batch, columns)
            for key, indices in _row_indices_by_key(batch, keys):
                totals[key] = totals.get(key, 0) + statistic_fn(matrix[indices])
            if len(totals) >= MAX_OPEN_GROUPS:
                yield to_record_batch(totals)
                totals = {}
        yield to_record_batch(totals)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            key = tuple(batch[name][0].as_py() for name in keys)
            total += (
                batch["sums"]
                .flatten()
                .to_numpy()
                .reshape(batch.num_rows, -1)
                .sum(axis=0)
            )
        yield to_record_batch({key: total})

    partial_sums_df = rows.select(*keys, *columns).mapInArrow(reduce_partition, schema)
    return partial_sums_df.groupBy(*keys).applyInArrow(merge_partial_sums, schema)


def _row_indices_by_key(
    batch: pa.RecordBatch, keys: list[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    indexed_table = pa.table(batch.select(keys)).append_column(
        "row", [np.arange(batch.num_rows)]
    )
    groups = indexed_table.group_by(keys, use_threads=False).aggregate(
        [("row", "list")]
    )
    key_values = zip(*(groups[key].to_pylist() for key in keys))
    return zip(
        key_values, (indices.values.to_numpy() for indices in groups["row_list"])
    )


def count_co_occurrences(baskets: DataFrame) -> DataFrame:
    """Count the ``baskets`` containing each pair of co-occurring items.

    ``baskets`` has one array column, ``items``, of distinct strings. The counts are the Gram
    matrix of the basket-by-item incidence matrix. Each task computes it for its own blocks, which
    avoids exploding baskets into pairs, however large they are. The output includes both
    orderings of each pair, as well as self-pairs.
    """

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _incidence_products(batch["items"])

    partial_counts_df = baskets.select("items").mapInArrow(
        count_partition_pairs, "item string, other string, baskets long"
    )
    return aggregate_by(partial_counts_df, ["item", "other"], baskets="sum(baskets)")


def _incidence_products(baskets: pa.ListArray) -> Iterator[pa.RecordBatch]:
    """Yield non-zero co-occurrence counts by summing the incidence rows that contain each item."""
    encoded = baskets.flatten().dictionary_encode()
    item_names = encoded.dictionary
    item_indices = encoded.indices.to_numpy()
    if len(baskets) > 1 and len(baskets) * len(item_names) > MAX_INCIDENCE_CELLS:
        yield from _incidence_products(baskets[: len(baskets) // 2])
        yield from _incidence_products(baskets[len(baskets) // 2 :])
        return
    basket_indices = np.repeat(
        np.arange(len(baskets)), baskets.value_lengths().to_numpy()
    )
    incidence = np.zeros((len(baskets), len(item_names)), np.uint8)
    incidence[basket_indices, item_indices] = 1
    baskets_by_item = np.split(
        basket_indices[np.argsort(item_indices)],
        np.cumsum(np.bincount(item_indices))[:-1],
    )
    chunk_size = MAX_INCIDENCE_CELLS // 16 // max(len(item_names), 1) + 1
    for start in range(0, len(item_names), chunk_size):
        chunk = baskets_by_item[start : start + chunk_size]
        counts = np.stack([incidence[rows].sum(0, np.int32) for rows in chunk])
        left, right = counts.nonzero()
        yield pa.record_batch(
            [
                item_names.take(start + left),
                item_names.take(right),
                counts[left, right].astype(np.int64),
            ],
            ["item", "other", "baskets"],
        )
