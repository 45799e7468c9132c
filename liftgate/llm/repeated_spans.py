"""Deduplicate text spans across documents using de Bruijn graph compaction.

1. Every k-mer of words is an *edge* of the corpus's de Bruijn graph, and every document is a walk
   in it. One shuffle by k-mer finds the edges shared by multiple walks.
2. An edge's *bundle* is the set of walks through it, each identified by a document and its offset
   relative to the first document. A node with an incoming and an outgoing edge of the same bundle
   is non-branching: no walk merges, diverges or ends there. Joining edges on their nodes finds the
   branching nodes. The path between two of them is compacted into one, regardless of its length or
   number of copies.
3. Each path is mapped back to its span in every document that contains it, and the span's words are
   hashed. Only spans with equal digests are duplicates, so k-mer hash collisions remove nothing.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftgate.functions.sql import with_columns, aggregate_by
from liftgate.llm.arrays import (
    HashTable,
    run_start_mask,
    range_coverage_mask,
    mix64,
    runs,
    argsort_hashes,
)
from liftgate.llm.batches import map_texts, to_list_array, with_text_columns
from liftgate.llm.columns import unique_column_name
from liftgate.llm.exchange import Exchange, Records
from liftgate.llm.scratch import ScratchDirectory
from liftgate.llm.words import Words

# To limit skew, salt k-mers that occur in more than this many documents of one slice or relay.
MAX_KMERS_PER_HASH = 2

_SPANS = "collect_set(struct(start, length))"
_SPAN_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, length: long>>"


def remove_repeated_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove from ``text`` every ``window``-word span also found in a document with a smaller ID.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, and the remaining text keeps its formatting. Adds ``n_words`` (before removal),
    ``n_removed`` and the ``removed`` spans, each with its ``start`` and ``length`` in words.

    Null text becomes an empty string. Duplicates within a document, or between rows with the same
    ID, do not trigger removal. Rows with a null ID are excluded from matching. Every row is
    returned, even if all its text is removed. Texts are processed in full regardless of length, and
    empty input produces empty output.

    ``docs`` is read several times, and a retried task must see its rows in the same order, so pass
    a stored or checkpointed DataFrame rather than the result of a shuffle.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    match_col = unique_column_name(docs, "found")
    with ScratchDirectory(docs.sparkSession) as scratch:
        schema = "bundle long, position int, doc_id long, shift int"
        extract_kmers = partial(_extract_kmers, window)
        graph = scratch.table(
            Exchange(docs).reduce_by_hash(
                extract_kmers, _shared_edges, schema, _salt_sorted_kmers
            )
        )
        walks = (
            graph.filter("doc_id IS NOT NULL")
            .select("bundle", "doc_id", "shift")
            .distinct()
        )
        paths = _compact_paths(graph.filter("doc_id IS NULL"))
        doc_paths = scratch.table(walks).join(scratch.table(paths), "bundle")
        spans = with_columns(
            doc_paths, start="node + shift", length=f"edges + {window - 1}"
        )
        duplicates = _verify_repeated_spans(docs, spans, scratch)
        spans_to_remove = scratch.result(
            duplicates.selectExpr(f"struct(*) AS {match_col}")
        )
    join_condition = (
        f"doc_id = {match_col}.doc_id AND xxhash64(text) = {match_col}.text_hash"
    )
    joined = docs.join(spans_to_remove, F.expr(join_condition), "left")
    remove_spans = partial(_remove_spans, window)
    return with_text_columns(
        joined, remove_spans, _SPAN_REMOVAL_SCHEMA, "text", F.col(match_col).spans
    ).drop(match_col)


def _extract_kmers(window: int, texts: list[bytes], doc_ids: np.ndarray) -> Records:
    """Return the first position of each k-mer in each text, tagged with the document ID."""
    words = Words(texts)
    starts, hashes = words.windows(window)
    rows = words.rows[starts]
    order = argsort_hashes(hashes)
    kmers = Records(hashes, doc_ids[rows], starts - words.offsets[rows])
    return _salt_hot_kmers(kmers, order[run_start_mask(hashes[order], rows[order])])


def _salt_sorted_kmers(kmers: Records) -> Records:
    return _salt_hot_kmers(kmers, np.arange(len(kmers.hashes)))


def _salt_hot_kmers(kmers: Records, order: np.ndarray) -> Records:
    """Salt hot k-mers so that at most ``MAX_KMERS_PER_HASH`` records share an unsalted hash.

    ``order`` holds the indices of the records to keep, sorted by hash. A hot k-mer's records are
    grouped under one hash salted with their document IDs. The record with the smallest ID is also
    emitted under the unsalted hash as the group's representative.
    """
    is_selected = np.zeros(len(kmers.hashes), bool)
    is_selected[order] = True
    _, sizes = runs(kmers.hashes[order])
    hot_indices = order[np.repeat(sizes > MAX_KMERS_PER_HASH, sizes)]
    hot_indices = hot_indices[np.lexsort(kmers.take(hot_indices)[::-1])]
    starts, sizes = runs(kmers.hashes[hot_indices])
    representatives = kmers.take(hot_indices[starts])
    salts = np.add.reduceat(mix64(~kmers.tags[hot_indices]), starts)
    kmers.hashes[hot_indices] = np.repeat(mix64(representatives.hashes ^ salts), sizes)
    return Records(*map(np.concatenate, zip(kmers.take(is_selected), representatives)))


def _shared_edges(kmers: Records) -> dict[str, object]:
    """Emit a row per shared edge, with its position in its first document, and a row per walk."""
    _, sizes = runs(kmers.hashes)
    shared = kmers.take(np.repeat(sizes > 1, sizes))
    hashes, doc_ids, positions = shared.take(np.lexsort(shared[::-1]))
    starts, sizes = runs(hashes)
    shifts = positions - np.repeat(positions[starts], sizes)
    walk_hashes = mix64(mix64(~doc_ids).view(np.int64) + 2 * shifts + 1)
    bundles = np.add.reduceat(walk_hashes, starts).view(np.int64)

    is_first_in_bundle = np.zeros(len(bundles), bool)
    is_first_in_bundle[np.unique(bundles, return_index=True)[1]] = True
    walk_mask = np.repeat(is_first_in_bundle, sizes)
    values = np.concatenate([positions[starts], shifts[walk_mask]]).astype(np.int32)
    is_edge = np.arange(len(values)) < len(bundles)
    return {
        "bundle": np.concatenate([bundles, np.repeat(bundles, sizes)[walk_mask]]),
        "position": pa.array(values, mask=~is_edge),
        "doc_id": pa.array(
            np.concatenate([doc_ids[starts], doc_ids[walk_mask]]), mask=is_edge
        ),
        "shift": pa.array(values, mask=is_edge),
    }


def _compact_paths(edges: DataFrame) -> DataFrame:
    """Return each maximal non-branching path's ``bundle``, first ``node`` and number of ``edges``.

    A bundle's nodes are positions in one document, so document length bounds each window partition.
    """
    outgoing = edges.selectExpr("bundle", "position AS node", "true AS is_left")
    incoming = edges.selectExpr("bundle", "position + 1 AS node", "true AS is_entered")
    nodes = outgoing.join(incoming, ["bundle", "node"], "full")
    branching = nodes.filter("is_left IS NULL OR is_entered IS NULL")
    paths = with_columns(
        branching, edges="lead(node) OVER (PARTITION BY bundle ORDER BY node) - node"
    )
    return paths.filter("is_left AND edges > 0").select("bundle", "node", "edges")


def _verify_repeated_spans(
    docs: DataFrame, spans: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return spans whose digest also occurs under a smaller ID, grouped by ID and text hash."""
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    candidates = texts.join(
        scratch.table(aggregate_by(spans, ["doc_id"], spans=_SPANS)), "doc_id"
    )
    schema = "doc_id long, text_hash long, start int, length int, digest binary"
    extra_columns = F.col("doc_id"), F.xxhash64("text"), F.col("spans")
    hashed_spans = scratch.table(
        map_texts(candidates, _hash_spans, schema, "text", *extra_columns)
    )
    min_doc_ids = scratch.table(
        aggregate_by(hashed_spans, ["digest"], owner="min(doc_id)")
    )
    duplicates = hashed_spans.join(min_doc_ids, "digest").filter("doc_id > owner")
    return aggregate_by(duplicates, ["doc_id", "text_hash"], spans=_SPANS)


def _hash_spans(
    texts: list[bytes], doc_ids: pa.Array, text_hashes: pa.Array, spans: pa.Array
) -> dict[str, object]:
    """Compute a 128-bit digest of the words in each span."""
    words = Words([b" ".join(text.split()) for text in texts])
    flat_spans = np.stack(_flatten_spans(spans))
    rows, starts, lengths = flat_spans[
        :, flat_spans[1] + flat_spans[2] <= words.counts[flat_spans[0]]
    ]
    start_indices = words.offsets[rows] + starts
    byte_ranges = zip(
        words.starts[start_indices].tolist(),
        words.ends[start_indices + lengths - 1].tolist(),
    )
    return {
        "doc_id": doc_ids.take(rows),
        "text_hash": text_hashes.take(rows),
        "start": starts,
        "length": lengths,
        "digest": [
            xxhash.xxh3_128_digest(words.data[start:end]) for start, end in byte_ranges
        ],
    }


def _remove_spans(
    window: int, texts: list[bytes], spans: pa.Array
) -> dict[str, object]:
    """Remove every window within the spans, including later occurrences in the same text."""
    words = Words(texts)
    rows, starts, lengths = _flatten_spans(spans)
    start_indices, hashes = words.windows(window)
    hashes ^= mix64(words.rows[start_indices])
    in_span = range_coverage_mask(
        words.offsets[rows] + starts, lengths - window + 1, len(words)
    )[start_indices]
    duplicate_hashes = np.unique(hashes[in_span])
    is_duplicate = (
        HashTable.of(duplicate_hashes, np.zeros(len(duplicate_hashes), np.int64)).get(
            hashes
        )
        == 0
    )
    is_removed = range_coverage_mask(start_indices[is_duplicate], window, len(words))

    start_indices, lengths = runs(is_removed, words.rows)
    start_indices, lengths = (
        start_indices[is_removed[start_indices]],
        lengths[is_removed[start_indices]],
    )
    rows = words.rows[start_indices]
    # Include each span's trailing whitespace, up to the next word or the end of the text.
    byte_starts = words.starts[start_indices] - words.text_starts[rows]
    byte_ends = (
        np.append(words.starts, len(words.data))[start_indices + lengths]
        - words.text_starts[rows]
    )
    offsets = np.searchsorted(start_indices, words.offsets)
    remaining = [
        b"".join(
            text[a:b]
            for a, b in zip(
                [0, *byte_ends[low:high]], [*byte_starts[low:high], len(text)]
            )
        )
        for text, low, high in zip(texts, offsets, offsets[1:])
    ]
    removed = pa.record_batch(
        {"start": start_indices - words.offsets[rows], "length": lengths}
    )
    return {
        "text": pa.array(remaining, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": words.totals(is_removed),
        "removed": to_list_array(removed.to_struct_array(), offsets),
    }


def _flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a list column of spans into row index, start and length arrays."""
    rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    return rows, starts, lengths
