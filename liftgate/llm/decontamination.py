"""Detect and remove training documents that overlap with a benchmark, using suffix arrays.

1. Each corpus slice is a shard with its own suffix array, built in the task that reads it so that
   no text is shuffled. Each benchmark suffix is searched up to a *window* of words. Suffixes with
   a common prefix share one binary search, however many templated items contain them. Suffixes
   whose leading words do not occur in the shard are skipped.
2. Each document is annotated with its *hits*: the distinct matching windows and their positions.
   This is enough to filter it, and the size does not depend on how many items share a window.
3. For reporting, documents are deduplicated by hit pattern, keyed by the ``quotation`` column.
   Only distinct patterns are joined with the items, and their hits are merged into maximal matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftgate.distributed.checkpoints import checkpoint
from liftgate.functions.sql import with_columns, aggregate_by
from liftgate.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    ranges,
    argsort_hashes,
)
from liftgate.llm.batches import (
    map_texts,
    broadcast_per_worker,
    slices,
    to_list_array,
    with_text_columns,
)
from liftgate.llm.columns import (
    pack_passthrough_columns,
    filter_by_text,
    unpack_passthrough_columns,
)
from liftgate.llm.suffix_array import SuffixArray
from liftgate.llm.words import NOT_ALPHANUMERIC, Words

# Maximum bytes of benchmark text per broadcast. Each worker needs about four times this in memory.
# Larger benchmarks require additional passes over the corpus.
BLOCK_BYTES = 64 * 1024**2

_HITS_TYPE = "array<struct<place: long, length: long, window: long>>"

# Count the words covered by at least one hit. Hits must be sorted by position.
_MATCHED_WORDS_SQL = """aggregate(
    hits,
    named_struct('words', 0L, 'reached', 0L),
    (seen, hit) -> named_struct(
        'words',
        seen.words + greatest(hit.place + hit.length - greatest(hit.place, seen.reached), 0),
        'reached',
        greatest(seen.reached, hit.place + hit.length)),
    seen -> seen.words)"""

# Replace each hit's absolute position with its distance in words from the previous hit, capped at 2.
_HIT_PATTERN_SQL = """transform(hits, (hit, number) -> named_struct(
    'step', least(hit.place - get(hits, number - 1).place, 2), 'window', hit.window))"""

_MATCHES_SQL = """sort_array(transform(chains, chain -> named_struct(
    'start', hits[chain.hit].place,
    'length', chain.length,
    'item_id', chain.item_id,
    'item_start', chain.item_start)))"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find each document's verbatim ``matches`` against a benchmark's ``(item_id, text)`` rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are
    compared by 64-bit hash. Matches are maximal and span at least ``window`` words, or an entire
    item if it is shorter. Each match has its ``start`` in the document, its ``length``, the
    ``item_id`` as a string and the ``item_start``. Positions and lengths are measured in words.

    The output drops ``text`` and also adds ``n_words``, ``n_hit`` (words covered by any match),
    ``contaminated``, ``longest_match``, ``n_items`` (number of matched IDs) and ``items_sha256``
    (a hash of the sorted IDs). ``matches`` is only computed if that column is read.

    Null or empty texts and items produce no matches, nor does an empty benchmark. Items are
    deduplicated, and items with a null ID can still match. Each document row is checked
    independently and in full, regardless of its ID or length. Empty input produces no rows.
    """
    items = _distinct_items(benchmark)
    doc_hits = _with_hits(pack_passthrough_columns(docs), items, window).drop("text")
    flagged = checkpoint(
        with_columns(doc_hits, n_hit=_MATCHED_WORDS_SQL, contaminated="size(hits) > 0")
    )
    contaminated = with_columns(
        flagged.filter("contaminated"),
        quotation=f"sha2(string({_HIT_PATTERN_SQL}), 256)",
    )
    hit_patterns = aggregate_by(
        contaminated, ["quotation"], pattern=f"first({_HIT_PATTERN_SQL})"
    )
    reports = checkpoint(_build_match_reports(hit_patterns, items, window))
    matched = with_columns(
        contaminated.join(reports, "quotation"), matches=_MATCHES_SQL
    )
    no_match_defaults = {
        "longest_match": "0L",
        "n_items": "0L",
        "items_sha256": "sha2('', 256)",
    }
    clean = with_columns(
        flagged.filter("NOT contaminated"), **no_match_defaults, matches="array()"
    )
    return unpack_passthrough_columns(
        matched.select(clean.columns).union(clean).drop("hits")
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the original rows for which :func:`find_contamination` would find no match."""
    items = _distinct_items(benchmark)
    return filter_by_text(
        docs, lambda df: _with_hits(df, items, window), "size(hits) = 0"
    )


class _SuffixIndex:
    """Suffixes of a block of items, deduplicated by leading window and sorted by prefix hash."""

    def __init__(self, texts: pa.Array, window: int) -> None:
        self._opening = -(-window // 2)
        tokenized = (
            Words(text_slice, NOT_ALPHANUMERIC, lower=True)
            for (text_slice,) in slices(texts)
        )
        parts = [_extract_suffixes(words, window) for words in tokenized]
        symbols, starts, lengths = zip(*parts)
        offsets = lengths_to_offsets(np.array([len(part) for part in symbols])).astype(
            np.int32
        )
        self._symbols = np.concatenate(symbols)
        lengths = np.concatenate(lengths)
        starts = np.concatenate(
            [part + offset for part, offset in zip(starts, offsets)]
        )
        window_hashes = np.concatenate([_hash_windows(*part) for part in parts])
        del parts, symbols
        order = argsort_hashes(window_hashes)
        unique_indices = np.sort(order[run_start_mask(window_hashes[order])])
        del window_hashes, order
        starts, lengths = starts[unique_indices], lengths[unique_indices]
        # Items shorter than the prefix length get hash 0, which passes every shard's prefilter.
        prefix_hashes = np.zeros(len(starts), np.uint64)
        has_prefix = lengths >= self._opening
        prefix_hashes[has_prefix] = _openings(self._symbols, self._opening)[
            starts[has_prefix]
        ]
        order = np.argsort(prefix_hashes)
        self._openings = prefix_hashes[order]
        self._starts = starts[order]
        self._lengths = lengths[order]

    def search(self, texts: list[bytes]) -> dict[str, object]:
        """Build a suffix array for one shard and return each text's word count and hits."""
        words = Words(texts, NOT_ALPHANUMERIC, lower=True)
        symbols, text_starts = _append_sentinels(
            words, np.arange(len(texts), dtype=np.uint64)
        )
        shard_prefixes = np.sort(
            np.append(_openings(symbols, self._opening), np.uint64(0))
        )
        shard_prefixes = shard_prefixes[run_start_mask(shard_prefixes)]
        left, right = (
            self._openings.searchsorted(shard_prefixes, side)
            for side in ("left", "right")
        )
        candidates = ranges(left, right - left)
        starts = self._starts[candidates]
        lengths = self._lengths[candidates]
        suffix_array = SuffixArray(symbols)
        low, high = suffix_array.find(self._symbols, starts, lengths)

        positions = suffix_array.order[ranges(low, high - low)]
        order = np.argsort(positions)
        positions = positions[order]
        suffixes = np.repeat(np.arange(len(starts)), high - low)[order]
        offsets = np.searchsorted(positions, text_starts)
        fields = {
            "place": positions - np.repeat(text_starts[:-1], np.diff(offsets)),
            "length": lengths[suffixes].astype(np.int64),
            "window": _hash_windows(
                self._symbols, starts[suffixes], lengths[suffixes]
            ).view(np.int64),
        }
        hits = to_list_array(pa.record_batch(fields).to_struct_array(), offsets)
        return {"n_words": words.counts, "hits": hits}


def _append_sentinels(
    words: Words, sentinels: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes with a sentinel after each text, and each text's start offset."""
    starts = words.offsets + np.arange(len(words.offsets))
    return np.insert(words.hashes, words.offsets[1:], sentinels), starts


def _extract_suffixes(
    items: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the items' symbols and the start and window length of each suffix that can match."""
    symbols, starts = _append_sentinels(items, np.iinfo(np.uint64).max)
    lengths = np.minimum(items.counts, window).astype(np.int32)
    counts = np.where(lengths > 0, items.counts - lengths + 1, 0)
    return symbols, ranges(starts[:-1], counts).astype(np.int32), lengths.repeat(counts)


def _hash_windows(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > offset)
        hashes[active] = mix64(hashes[active] ^ symbols[starts[active] + offset])
    return hashes


def _openings(symbols: np.ndarray, length: int) -> np.ndarray:
    """Compute a cheap polynomial hash of the ``length`` symbols starting at each position."""
    hashes = symbols.copy()
    for offset in range(1, length):
        hashes *= np.uint64(0x100000001B3)
        hashes[:-offset] += symbols[offset:]
    return hashes


def _distinct_items(benchmark: DataFrame) -> DataFrame:
    non_null = benchmark.filter("text IS NOT NULL")
    return non_null.selectExpr(
        "string(item_id) AS item_id", "binary(text) AS text"
    ).distinct()


def _with_hits(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Add the ``n_words`` and ``hits`` columns, with hits sorted by position."""
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")

    def search_block(df: DataFrame, block: pa.Array) -> DataFrame:
        get_index = broadcast_per_worker(df.sparkSession, _SuffixIndex, block, window)
        schema = f"n_words long, hits {_HITS_TYPE}"
        return with_text_columns(df, lambda texts: get_index().search(texts), schema)

    blocks = _iter_item_blocks(items)
    docs = search_block(docs, next(blocks))
    for block in blocks:
        docs = search_block(
            checkpoint(docs.withColumnRenamed("hits", "earlier")), block
        )
        docs = with_columns(docs, hits="array_union(earlier, hits)").drop("earlier")
    return with_columns(docs, hits="sort_array(hits)")


def _iter_item_blocks(items: DataFrame) -> Iterator[pa.Array]:
    """Yield item texts in one or more blocks. Only a single-item block can exceed the size limit."""
    total_bytes = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = (
        items.select("text")
        .repartition(total_bytes // BLOCK_BYTES + 1, "text")
        .distinct()
    )
    block, block_size = [b""], 0
    for (text,) in (
        texts.toLocalIterator() if total_bytes > BLOCK_BYTES else texts.collect()
    ):
        if block_size and block_size + len(text) > BLOCK_BYTES:
            yield pa.array(block)
            block, block_size = [], 0
        block.append(bytes(text))
        block_size += len(text)
    yield pa.array(block)


def _item_windows(
    window: int, texts: list[bytes], items: pa.Array
) -> dict[str, object]:
    words = Words(texts, NOT_ALPHANUMERIC, lower=True)
    symbols, starts, lengths = _extract_suffixes(words, window)
    item_starts = words.offsets + np.arange(len(words.offsets))
    item_indices = np.searchsorted(item_starts, starts, "right") - 1
    return {
        "window": _hash_windows(symbols, starts, lengths).view(np.int64),
        "item": items.take(item_indices),
        "item_start": starts - item_starts[item_indices],
        "length": lengths,
    }


def _build_match_reports(
    hit_patterns: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """Report each pattern's matched items and ``chains`` of hits consecutive in document and item."""
    schema = (
        "window long, item struct<id: string, text: long>, item_start long, length int"
    )
    item_key = F.expr("named_struct('id', item_id, 'text', xxhash64(text))")
    windows = map_texts(items, partial(_item_windows, window), schema, "text", item_key)
    hits = hit_patterns.selectExpr(
        "quotation", "posexplode(pattern) AS (hit, entry)"
    ).selectExpr(
        "quotation",
        "hit",
        "entry.window",
        "sum(entry.step) OVER (PARTITION BY quotation ORDER BY hit) AS spot",
    )
    alignment_keys = ["quotation", "item", "shift"]
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(alignment_keys)} ORDER BY spot)"
    )
    aligned = with_columns(hits.join(windows, "window"), shift="item_start - spot")
    chains = aggregate_by(
        with_columns(aligned, run=f"spot - {row_number_expr}"),
        [*alignment_keys, "run"],
        hit="min(hit)",
        length="count(*) + min(length) - 1",
        item_start="min(item_start)",
    )
    item_ids_expr = "sort_array(collect_set(item.id))"
    return aggregate_by(
        chains,
        ["quotation"],
        longest_match="max(length)",
        n_items=f"bigint(size({item_ids_expr}))",
        items_sha256=f"sha2(array_join({item_ids_expr}, ','), 256)",
        chains="collect_list(struct(hit, length, item.id AS item_id, item_start))",
    )
