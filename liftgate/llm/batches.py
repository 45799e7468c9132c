"""Apply Python functions to a text column in size-bounded slices of Arrow batches."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftgate.llm.arrays import lengths_to_offsets, runs
from liftgate.llm.columns import unique_column_name
from liftgate.session import SESSION_SETTINGS

# Text bytes per slice; the last text may exceed the limit. Working memory scales with this value.
SLICE_BYTES = 2 * 1024**2

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = SESSION_SETTINGS[ARROW_BATCH_SETTING]

# Takes a slice's texts and any extra columns, and returns the output columns keyed by name.
SliceFunction = Callable[..., Mapping[str, object]]


def with_text_columns(
    df: DataFrame,
    func: SliceFunction,
    schema: str,
    text_col: str = "text",
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``func`` with one value per input text."""
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = _apply_to_slices(func, arrow_schema, *columns)
        return (
            pa.Table.from_batches(results, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    udf_col = F.arrow_udf(process_batch, struct_type).asNondeterministic()(
        F.col(text_col).cast("binary"), *extra_cols
    )
    temp_col = unique_column_name(df, "result")
    fields = {name: F.col(temp_col)[name] for name in struct_type.names}
    return df.withColumn(temp_col, udf_col).withColumns(fields).drop(temp_col)


def map_texts(
    df: DataFrame,
    func: SliceFunction,
    schema: str,
    text_col: str = "text",
    *extra_cols: Column,
) -> DataFrame:
    """Apply ``func`` to each slice of texts, producing any number of output rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _apply_to_slices(func, arrow_schema, *batch.columns)

    return df.select(F.col(text_col).cast("binary"), *extra_cols).mapInArrow(
        process_partition, schema
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless already set. Results are unaffected.

    Intended for sessions not created by ``build_session``; no operator calls it. The setting is
    not restored afterwards, because Spark only reads it at query execution time.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)


def slices(texts: pa.Array, *extra_cols: pa.Array) -> Iterator[tuple]:
    """Yield consecutive column slices, with texts as a list of bytes and null texts as empty."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    for start, length in zip(*runs(byte_offsets // SLICE_BYTES)):
        text_slice = [text or b"" for text in texts.slice(start, length).to_pylist()]
        yield text_slice, *(column.slice(start, length) for column in extra_cols)
    _release_memory()


def _release_memory() -> None:
    """Return freed memory to the OS, so reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _apply_to_slices(
    func: SliceFunction, schema: pa.Schema, *columns: pa.Array
) -> Iterator[pa.RecordBatch]:
    for args in slices(*columns):
        yield pa.RecordBatch.from_pydict(func(*args), schema)


def broadcast_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Broadcast ``args`` and return a getter that calls ``factory`` once per Python worker.

    Workers retain broadcast values between tasks, so the instance and its caches are reused.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the values between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
