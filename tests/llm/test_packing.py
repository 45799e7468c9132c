from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftgate.llm import queries
from liftgate.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_patterns,
    plan_slots,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words


def validated_sequence_lengths(chunks) -> list[int]:
    """Return each sequence's token count, asserting that ids and offsets are contiguous."""
    sorted_chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    sequence_lengths = []
    for sequence_id, group in groupby(sorted_chunks, lambda chunk: chunk.sequence_id):
        offsets, lengths = zip(*((chunk.offset, chunk.length) for chunk in group))
        assert (sequence_id, offsets) == (
            len(sequence_lengths),
            (0, *accumulate(lengths[:-1])),
        )
        sequence_lengths.append(sum(lengths))
    return sequence_lengths


def test_assigns_chunk_to_shortest_pack():
    patterns = plan_patterns({7: 1, 6: 2, 3: 1}, capacity=10)
    expected = [(((6, 1), (3, 1)), 1), (((7, 1),), 1), (((6, 1),), 1)]
    assert [(pattern.runs, pattern.sequences) for pattern in patterns] == expected


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
@settings(deadline=None, database=None)
def test_plan_covers_histogram_with_bounded_pattern_count(histogram):
    patterns = plan_patterns(histogram, capacity=32)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.filled
            == sum(length * repeats for length, repeats in pattern.runs)
            <= 32
        )
        for length, repeats in pattern.runs:
            packed_counts[length] += repeats * pattern.sequences
    assert packed_counts == histogram and len(patterns) <= 64


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 9)))
@settings(deadline=None, database=None)
def test_histogram_plan_matches_worst_fit_decreasing(histogram):
    sequence_lengths = []
    for length in sorted(histogram, reverse=True):
        for _ in range(histogram[length]):
            if min(sequence_lengths, default=32) + length > 32:
                sequence_lengths.append(0)
            sequence_lengths[sequence_lengths.index(min(sequence_lengths))] += length
    planned_lengths = [
        p.filled
        for p in plan_patterns(histogram, capacity=32)
        for _ in range(p.sequences)
    ]
    assert sorted(planned_lengths) == sorted(sequence_lengths)


@pytest.mark.parametrize("lengths", [[1100], range(1025, 1400), [700]])
def test_plan_reaches_min_fill_for_poorly_fitting_lengths(lengths):
    histogram = dict.fromkeys(lengths, 10**9)
    whole_slots, split_slots = plan_slots(
        plan_patterns(histogram, 2048), 2048, min_fill=0.995
    )
    n_sequences = max(
        s.first_sequence + (s.end_token - s.first_token) // s.width for s in whole_slots
    )
    n_tokens = sum(
        slot.end_token - slot.first_token for slot in whole_slots + split_slots
    )
    assert n_tokens == sum(lengths) * 10**9 >= 0.995 * 2048 * n_sequences


@pytest.mark.parametrize("keep_ids", [True, False])
def test_splitting_chunks_to_fill_gaps_is_lossless(spark, keep_ids):
    sizes = [*[1100] * 150, *range(1025, 1400, 5), *[700] * 30, 3]
    ids = [
        np.arange(n, n + size, dtype="<u4").tobytes() for n, size in enumerate(sizes)
    ]
    rows = [(n, 0, size, ids[n]) for n, size in enumerate(sizes)]
    chunks_df = spark.createDataFrame(
        rows, "doc_id long, start long, length long, ids binary"
    )
    parts = pack_chunks(chunks_df, keep_ids=keep_ids).orderBy("start").collect()
    doc_offsets = [0] * len(sizes)
    for part in parts:
        expected_ids = ids[part.doc_id][4 * part.start :][: 4 * part.length]
        assert (part.start, part.ids_crc32) == (
            doc_offsets[part.doc_id],
            zlib.crc32(expected_ids),
        )
        assert part.asDict().get("ids") == (expected_ids if keep_ids else None)
        doc_offsets[part.doc_id] += part.length
    sequence_lengths = validated_sequence_lengths(parts)
    assert (
        doc_offsets == sizes
        and max(sequence_lengths) == 2048
        and np.mean(sequence_lengths) > 0.98 * 2048
    )


def test_documents_round_trip_through_packed_sequences(
    spark, small_slices, library_ids
):
    texts = (
        EDGE_CASE_TEXTS
        + ["same length"] * 100
        + [" ".join(random_words(n, n)) for n in range(40)]
    )
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(spark, enumerate(texts)), capacity=64), capacity=64
    )
    sequences = assemble_sequences(packed_df, capacity=64).collect()
    ids = {row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences}
    chunks = packed_df.orderBy("start").collect()
    restored = [[] for _ in texts]
    for chunk in chunks:
        restored[chunk.doc_id] += ids[chunk.sequence_id][chunk.offset :][: chunk.length]
    assert restored == [[*library_ids(text), 1] for text in texts]
    assert (
        {len(sequence) for sequence in ids.values()}
        == {max(validated_sequence_lengths(chunks))}
        == {64}
    )


def test_rejects_chunk_exceeding_capacity(spark):
    chunks_df = spark.createDataFrame(
        [(1, 0, 9)], "doc_id long, start long, length long"
    )
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_chunks(chunks_df, capacity=8)


def test_packs_sample_corpus_with_little_padding(spark, sample_dir, library_ids):
    docs = queries.read_corpus_table(spark, sample_dir).collect()
    ids = {row.doc_id: np.array([*library_ids(row.text), 1], "<u4") for row in docs}
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    for chunk in chunks:
        assert chunk.doc_tokens == len(ids[chunk.doc_id])
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
    sequence_lengths = validated_sequence_lengths(chunks)
    assert sum(sequence_lengths) == sum(map(len, ids.values()))
    assert max(sequence_lengths) == 2048 and np.mean(sequence_lengths) > 0.98 * 2048
