"""Pack documents into training sequences using shortest-pack-first histogram packing.

Chunks of equal length are interchangeable, so packing is planned from the length histogram alone
(Krell et al., 2021). The size of the plan depends on the sequence length, not the corpus size. Each
chunk is then assigned a position based on its rank among chunks of the same length.

Some length distributions leave large gaps under any packing. In that case, the plan removes the
least-filled sequences and redistributes their chunks into the remaining gaps, splitting those
chunks further.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftgate.distributed.checkpoints import materialize
from liftgate.distributed.joins import shuffle_partitions
from liftgate.functions.sql import with_columns, aggregate_by
from liftgate.llm.arrays import lengths_to_offsets
from liftgate.llm.batches import map_texts, broadcast_per_worker, to_binary_array
from liftgate.llm.subwords import Encoder, read_tokenizer

ID_BYTES = 4


class PackingPattern(NamedTuple):
    """A sequence layout, as (length, repeats) runs, and the number of sequences that use it."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, num_sequences: int) -> PackingPattern:
        """Return a pattern for ``num_sequences`` of these sequences with one chunk appended."""
        *earlier_runs, (last_length, repeats) = self.runs
        runs = (
            (*earlier_runs, (last_length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return PackingPattern(self.filled + length, runs, num_sequences)


class Slot(NamedTuple):
    """Destination of a token range from the chunks of one ``length``, concatenated in rank order.

    The tokens fill ``width`` positions starting at ``offset`` in consecutive sequences, beginning
    with ``first_sequence``. The first ``taken`` of those positions belong to other slots.
    """

    length: int
    first_token: int
    end_token: int
    first_sequence: int
    offset: int
    width: int
    taken: int = 0


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 1
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers) per chunk; other columns are dropped. A null or empty text yields one chunk
    containing only ``end_id``. Rows with a null or duplicate ``doc_id`` are chunked like any other.
    """
    get_encoder = broadcast_per_worker(
        docs.sparkSession, Encoder, read_tokenizer(tokenizer)
    )

    def encode_batch(texts: list[bytes], doc_ids: pa.Array) -> dict[str, object]:
        ids, lengths = get_encoder().encode(texts)
        terminated_ids = np.insert(ids, np.cumsum(lengths), end_id).astype(
            "<u4", copy=False
        )
        return {
            "doc_id": doc_ids,
            "ids": to_binary_array(terminated_ids, lengths_to_offsets(lengths + 1)),
        }

    schema = "doc_id long, ids binary"
    tokenized_df = map_texts(
        docs, encode_batch, schema, "text", F.col("doc_id").cast("long")
    )
    with_counts_df = with_columns(
        tokenized_df, doc_tokens=f"octet_length(ids) DIV {ID_BYTES}"
    )
    chunks_df = with_counts_df.selectExpr(
        "*", f"explode(sequence(0L, doc_tokens - 1, {capacity}L)) AS start"
    )
    return chunks_df.selectExpr(
        "doc_id",
        "start",
        f"least(doc_tokens - start, {capacity}) AS length",
        "doc_tokens",
        f"substring(ids, int(start * {ID_BYTES} + 1), {capacity * ID_BYTES}) AS ids",
    )


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int = 2048,
    min_fill: float = 0.995,
    keep_ids: bool = True,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Chunks require ``doc_id``, ``start`` and a ``length`` between 1 and ``capacity``. They are split
    as needed to reach the ``min_fill`` ratio or the minimum number of sequences; ``min_fill=0``
    disables splitting. Each fragment has its own ``start``, ``length`` and ``ids`` and inherits all
    other columns. If ``ids`` is present, an ``ids_crc32`` checksum is added, which replaces ``ids``
    unless ``keep_ids`` is set.

    Ties in length are broken by ``doc_id`` and ``start``, so the result is independent of row order.
    Duplicate rows are each assigned a position. Empty input produces empty output.
    """
    spark = chunks_df.sparkSession
    # Lengths can be heavily skewed, so salt them to rank chunks of the same length in parallel.
    salt_sql = f"pmod(xxhash64(doc_id, start), {shuffle_partitions(spark)}) AS cell"
    ids_exprs = ["ids", "crc32(ids) AS ids_crc32"] if "ids" in chunks_df.columns else []
    metadata_col = F.struct("*").dropFields("ids").alias("piece")
    salted_df = materialize(
        chunks_df.select(
            metadata_col, *map(F.expr, ["bigint(length) length", salt_sql, *ids_exprs])
        )
    )
    bucket_sizes_df = aggregate_by(salted_df, ["length", "cell"], size="count(*)")
    valid_length_sql = f"IF(length BETWEEN 1 AND {capacity}, length, NULL)"
    histogram = dict(salted_df.groupBy(F.expr(valid_length_sql)).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    intact_slots, gap_slots = plan_slots(
        plan_patterns(histogram, capacity), capacity, min_fill
    )
    if ids_exprs and not keep_ids:
        may_be_split = F.col("length").isin({slot.length for slot in gap_slots})
        salted_df = salted_df.withColumn("ids", F.when(may_be_split, F.col("ids")))

    bucket_offset_sql = (
        "sum(size) OVER (PARTITION BY length ORDER BY cell) - size AS before"
    )
    rank_in_bucket_sql = "row_number() OVER (PARTITION BY length, cell ORDER BY piece.doc_id, piece.start)"
    with_offsets_df = salted_df.join(
        bucket_sizes_df.selectExpr("length", "cell", bucket_offset_sql),
        ["length", "cell"],
    )
    ranked_df = with_columns(
        with_offsets_df, token=f"(before + {rank_in_bucket_sql} - 1) * length"
    )
    fragments_df = _assign_slots(ranked_df, [*intact_slots, *gap_slots])
    column_overrides = {"start": "piece.start + skipped", "length": "size"}
    if ids_exprs:
        fragment_ids_sql = (
            f"substring(ids, int(skipped * {ID_BYTES} + 1), int(size * {ID_BYTES}))"
        )
        column_overrides |= {"ids": fragment_ids_sql} if keep_ids else {}
        column_overrides["ids_crc32"] = (
            f"IF(size = length, ids_crc32, crc32({fragment_ids_sql}))"
        )
    column_overrides |= {"sequence_id": "sequence_id", "offset": "offset"}
    columns = {
        name.lower(): F.col("piece")[name].alias(name)
        for name in chunks_df.columns
        if name != "ids"
    }
    columns |= {name: F.expr(sql).alias(name) for name, sql in column_overrides.items()}
    return fragments_df.select(*columns.values())


def assemble_sequences(
    packed_df: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` and chunk ``offsets``."""
    grouped_df = aggregate_by(
        packed_df,
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
        n_tokens="sum(length)",
    )
    pad_hex = pad_id.to_bytes(ID_BYTES, "little").hex()
    concat_ids_sql = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    return grouped_df.selectExpr(
        "sequence_id",
        f"concat({concat_ids_sql}, unhex(repeat('{pad_hex}', int({capacity} - n_tokens)))) AS ids",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign chunk lengths, longest first, to the least-filled sequences.

    New sequences take as many chunks of a length as fit, so very frequent lengths pack efficiently.
    Each length splits at most one pattern or creates at most two, giving at most ``2 * capacity``.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].filled + length <= capacity:
            shortest = heappop(patterns)
            num_assigned = min(remaining, shortest.sequences)
            heappush(patterns, shortest.extended(length, num_assigned))
            if num_assigned < shortest.sequences:
                heappush(
                    patterns,
                    shortest._replace(sequences=shortest.sequences - num_assigned),
                )
            remaining -= num_assigned
        num_full, remainder = divmod(remaining, capacity // length)
        for repeats, num_sequences in (capacity // length, num_full), (remainder, 1):
            if repeats and num_sequences:
                heappush(
                    patterns,
                    PackingPattern(
                        length * repeats, ((length, repeats),), num_sequences
                    ),
                )
    return sorted(patterns, reverse=True)


def plan_slots(
    patterns: list[PackingPattern], capacity: int, min_fill: float
) -> tuple[list[Slot], list[Slot]]:
    """Return slots for the fullest sequences, and slots that move the rest into the widest gaps.

    ``patterns`` must be sorted fullest first. There is one slot per run, with fewer than
    √(2 · capacity) runs per pattern, plus at most one extra slot per pattern.
    """
    total_tokens = sum(pattern.filled * pattern.sequences for pattern in patterns)
    sequence_budget = (
        int(total_tokens / capacity / min_fill) if min_fill else total_tokens
    )
    max_sequences = max(sequence_budget, -(-total_tokens // capacity))
    allocated = Counter()
    next_sequence = 0
    intact_slots = []
    gaps = []
    overflow_tokens = Counter()

    def allocate_tokens(length: int, num_tokens: int) -> tuple[int, int, int]:
        allocated[length] += num_tokens
        return length, allocated[length] - num_tokens, allocated[length]

    def fill_gaps() -> Iterator[Slot]:
        occupied = 0
        for length, remaining in sorted(overflow_tokens.items(), reverse=True):
            while remaining:
                first_sequence, num_sequences, width = gaps[-1]
                num_tokens = min(remaining, num_sequences * width - occupied)
                yield Slot(
                    *allocate_tokens(length, num_tokens),
                    first_sequence,
                    capacity - width,
                    width,
                    occupied,
                )
                remaining = remaining - num_tokens
                occupied = occupied + num_tokens
                if occupied == num_sequences * width:
                    gaps.pop()
                    occupied = 0

    for pattern in patterns:
        num_retained = min(pattern.sequences, max_sequences - next_sequence)
        offset = 0
        for length, repeats in pattern.runs:
            width = length * repeats
            intact_slots += [
                Slot(
                    *allocate_tokens(length, width * num_retained),
                    next_sequence,
                    offset,
                    width,
                )
            ] * (num_retained > 0)
            overflow_tokens[length] += width * (pattern.sequences - num_retained)
            offset += width
        if num_retained and offset < capacity:
            gaps.append((next_sequence, num_retained, capacity - offset))
        next_sequence += num_retained
    return intact_slots, list(fill_gaps())


def _assign_slots(ranked_df: DataFrame, slots: list[Slot]) -> DataFrame:
    """Return each fragment's ``size``, offset in its chunk (``skipped``) and sequence position."""
    columns = np.array(slots, np.int64).reshape(-1, len(Slot._fields)).T
    slots_df = ranked_df.sparkSession.createDataFrame(
        pa.table(list(columns), names=Slot._fields)
    )
    # The chunk covers positions [low, high) of the slot, indexed across all of the slot's sequences.
    overlaps_df = with_columns(
        ranked_df.join(F.broadcast(slots_df), "length"),
        low="greatest(token, first_token) - first_token + taken",
        high="least(token + length, end_token) - first_token + taken",
    ).filter("low < high")
    return with_columns(
        overlaps_df.selectExpr(
            "*", "explode(sequence(low DIV width, (high - 1) DIV width)) AS step"
        ),
        size="least(high, (step + 1) * width) - greatest(low, step * width)",
        skipped="greatest(low, step * width) - taken + first_token - token",
        sequence_id="first_sequence + step",
        offset="offset + greatest(low - step * width, 0)",
    )
