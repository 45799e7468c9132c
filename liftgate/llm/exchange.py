"""Hash shuffle for workloads with roughly one record per word of the corpus.

A record is a hash and two small integers. Per-row overhead would be several times that payload,
so all records from one sender to one bucket are packed into a single row, a *shuffle block*.

The bucket count grows with the corpus while a sender's input does not, so blocks would shrink to
single records if each sender wrote to every bucket. Fan-out is therefore capped at ``MAX_FAN_OUT``.
Beyond that, the shuffle runs in multiple *levels*. Each level resolves one digit of the bucket ID,
and intermediate relays merge records with equal hashes before forwarding them. This keeps blocks
large at any scale and limits skew: no relay or bucket receives a hot key from more than a few
thousand senders.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftgate.distributed.joins import shuffle_partitions
from liftgate.llm.arrays import mix64, lengths_to_offsets, runs, argsort_hashes
from liftgate.llm.batches import map_texts, to_binary_array

# Bytes of input text per bucket, so bucket size does not grow with the corpus.
BUCKET_BYTES = 4 * 1024**2

# Approximate cap on buckets per task, so task size does not grow with the corpus either.
BUCKETS_PER_TASK = 64

# One level covers 20 GB of text, and two levels cover 100 TB.
MAX_FAN_OUT = 5000

SHUFFLE_BLOCK_SCHEMA = "bucket long, hashes binary, tags binary, numbers binary"


class Records(NamedTuple):
    """Columns of equal length: unsigned hashes, tags such as IDs, and non-negative numbers."""

    hashes: np.ndarray
    tags: np.ndarray
    numbers: np.ndarray

    def take(self, indexer: np.ndarray) -> Records:
        """Select records by index array or boolean mask."""
        return Records(*(column[indexer] for column in self))

    def totals(self) -> Records:
        """Aggregate sorted records by hash, taking the minimum tag and summing the numbers."""
        starts, _ = runs(self.hashes)
        tags = np.minimum.reduceat(self.tags, starts)
        return Records(self.hashes[starts], tags, np.add.reduceat(self.numbers, starts))


class ShuffleRouter(NamedTuple):
    """Routes records to ``fan_out ** levels`` buckets."""

    fan_out: int
    levels: int

    @classmethod
    def for_text(cls, spark: SparkSession, text_bytes: int) -> ShuffleRouter:
        """Size a router for the text, with the fewest levels and at least one bucket per task."""
        min_buckets = max(text_bytes // BUCKET_BYTES + 1, shuffle_partitions(spark))
        levels = next(
            levels for levels in count(1) if MAX_FAN_OUT**levels >= min_buckets
        )
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**levels >= min_buckets),
            levels,
        )

    @property
    def buckets(self) -> int:
        """The number of buckets, which is also the number of relays per level."""
        return self.fan_out**self.levels

    def send(self, records: Records, sender: int) -> dict[str, object]:
        """Pack records into ``SHUFFLE_BLOCK_SCHEMA`` columns. ``sender`` should be a unique ID."""
        return self._pack(records, int(mix64(np.array([sender]))[0]), 0)

    def relay(
        self,
        blocks: pa.Table,
        level: int,
        merge_fn: Callable[[Records], Records] | None,
    ) -> pa.Table:
        """Repack one relay's incoming blocks for ``level``, optionally merging their records."""
        records = _unpack_records(blocks)
        address = blocks["bucket"][0].as_py()
        return pa.table(
            self._pack(merge_fn(records) if merge_fn else records, address, level)
        )

    def deliver(
        self,
        blocks_df: DataFrame,
        reduce_fn: Callable[[Records], Mapping[str, object]],
        schema: str,
        merge_fn: Callable[[Records], Records] | None = None,
    ) -> DataFrame:
        """Shuffle records by hash and return the rows produced by ``reduce_fn``.

        ``reduce_fn`` is called per bucket and ``merge_fn`` per relay, both with records sorted by
        hash. ``merge_fn`` must return only a few records per hash, regardless of how ties are
        ordered. Records it assigns a new hash stay together, but are not grouped with any others.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def make_relay_fn(level: int) -> Callable[[pa.Table], pa.Table]:
            def relay_blocks(blocks: pa.Table) -> pa.Table:
                return self.relay(blocks, level, merge_fn)

            return relay_blocks

        def reduce_bucket(blocks: pa.Table) -> pa.Table:
            return pa.Table.from_pydict(
                reduce_fn(_unpack_records(blocks)), arrow_schema
            )

        for level in range(1, self.levels):
            blocks_df = self._by_bucket(blocks_df).applyInArrow(
                make_relay_fn(level), SHUFFLE_BLOCK_SCHEMA
            )
        return self._by_bucket(blocks_df).applyInArrow(reduce_bucket, schema)

    def _by_bucket(self, blocks_df: DataFrame) -> GroupedData:
        """Group by ``bucket``, repartitioning if the session has too few shuffle partitions."""
        num_partitions = self.buckets // BUCKETS_PER_TASK
        if num_partitions > shuffle_partitions(blocks_df.sparkSession):
            blocks_df = blocks_df.repartition(num_partitions, "bucket")
        return blocks_df.groupBy("bucket")

    def _pack(self, records: Records, address: int, level: int) -> dict[str, object]:
        """Pack records into one shuffle block per destination.

        Each level shifts one digit of the hash into the address, so the final address depends only
        on the hash. Each tag is XOR-encoded against the previous tag in its block.
        """
        digits = (
            records.hashes // np.uint64(self.fan_out**level) % np.uint64(self.fan_out)
        )
        order = argsort_hashes(digits << 32)
        hashes, tags, numbers = records.take(order)
        starts, sizes = runs(digits[order])
        offsets = lengths_to_offsets(sizes)
        prev_tags = np.roll(tags, 1)
        prev_tags[starts] = 0
        return {
            "bucket": digits[order[starts]].view(np.int64)
            + address * self.fan_out % self.buckets,
            "hashes": to_binary_array(hashes, offsets),
            "tags": _to_varints(tags ^ prev_tags, offsets),
            "numbers": _to_varints(numbers, offsets),
        }


class Exchange:
    """Hash shuffle over a corpus, with one sender per batch. Skips rows with a null ``doc_id``."""

    def __init__(self, docs: DataFrame) -> None:
        self._docs = docs.where("doc_id IS NOT NULL")
        text_bytes = self._docs.selectExpr("sum(octet_length(text))").first()[0] or 0
        self.routes = ShuffleRouter.for_text(docs.sparkSession, text_bytes)

    def reduce_by_hash(
        self,
        map_fn: Callable[[list[bytes], np.ndarray], Records],
        reduce_fn: Callable[[Records], Mapping[str, object]],
        schema: str,
        merge_fn: Callable[[Records], Records] | None = None,
    ) -> DataFrame:
        """Map texts to records, then shuffle and reduce them with :meth:`ShuffleRouter.deliver`.

        ``map_fn`` receives the texts and IDs of one batch, with duplicate rows removed. It must
        emit each hash only a few times per batch so that hot keys do not overload a bucket.
        """
        router = self.routes

        def map_batch(texts: list[bytes], doc_ids: pa.Array) -> Mapping[str, object]:
            distinct_texts, ids = zip(*dict.fromkeys(zip(texts, doc_ids.to_pylist())))
            sender = hash((ids, sum(map(len, texts)), TaskContext.get().partitionId()))
            return router.send(
                map_fn(list(distinct_texts), np.array(ids, np.int64)), sender
            )

        blocks_df = map_texts(
            self._docs,
            map_batch,
            SHUFFLE_BLOCK_SCHEMA,
            "text",
            F.col("doc_id").cast("long"),
        )
        return router.deliver(blocks_df, reduce_fn, schema, merge_fn)


def _unpack_records(blocks: pa.Table) -> Records:
    """Decode shuffle blocks into records sorted by hash."""
    sizes = pc.binary_length(blocks["hashes"]).to_numpy() // 8
    prefix_xor = np.bitwise_xor.accumulate(_from_varints(blocks["tags"]))
    xor_before_block = np.append(0, prefix_xor)[lengths_to_offsets(sizes)[:-1]]
    records = Records(
        _concat_bytes(blocks["hashes"]).view(np.uint64),
        prefix_xor ^ np.repeat(xor_before_block, sizes),
        _from_varints(blocks["numbers"]),
    )
    return records.take(argsort_hashes(records.hashes))


def _to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode as LEB128 varints: 7 bits per byte, lowest first, high bit set for continuation."""
    remaining = values.astype(np.uint64)
    widths = np.ones(len(remaining), np.int64)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        widths += remaining >= 1 << bits
    byte_offsets = lengths_to_offsets(widths)
    encoded = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = remaining > 127
        encoded[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return to_binary_array(encoded, byte_offsets[offsets])


def _from_varints(column: pa.ChunkedArray) -> np.ndarray:
    encoded = _concat_bytes(column)
    end_positions = np.flatnonzero(encoded < 128)
    widths = np.diff(end_positions, prepend=-1)
    values = encoded[end_positions].astype(np.int64)
    for offset in range(1, widths.max()):
        pending = np.flatnonzero(widths > offset)
        values[pending] = (
            values[pending] << 7 | encoded[end_positions[pending] - offset] & 127
        )
    return values


def _concat_bytes(column: pa.ChunkedArray) -> np.ndarray:
    size = pc.sum(pc.binary_length(column)).as_py()
    return np.frombuffer(pa.concat_arrays(column.chunks).buffers()[2], np.uint8, size)
