"""Dictionary-encode a corpus and compute exact context counts for selected phrases.

Word IDs are assigned by joining on spelling, and phrase IDs by a trie over those word IDs, so both
are collision-free. Only the selected phrases are broadcast, never the vocabulary. Each task holds
only a few slices in memory at a time, regardless of how many it processes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftgate.distributed.joins import shuffle_partitions
from liftgate.functions.sql import with_columns, aggregate_by
from liftgate.llm.arrays import HashTable, mix64, lengths_to_offsets, runs, unmix64
from liftgate.llm.batches import map_texts, broadcast_per_worker, to_list_array
from liftgate.llm.exchange import SHUFFLE_BLOCK_SCHEMA, Records, ShuffleRouter
from liftgate.llm.scratch import ScratchDirectory
from liftgate.llm.words import Words

WORD_DELIMITERS = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

# A key packs a trie node ID, a side bit and a word ID. Word ID 0 is a phrase boundary or rare word.
WORD_BITS = 40
MAX_NODES = 1 << 22
_PRECEDING_WORD_FLAG = 1 << WORD_BITS

# Estimated shuffle cost of one counted occurrence, in equivalent bytes of input text.
_OCCURRENCE_BYTES = 6


class EncodedCorpus(NamedTuple):
    """Dictionary-encoded corpus slices and the vocabulary of frequent words.

    Attributes:
        slices: One row per slice, with ``text`` encoded as slice-local IDs and ``words`` mapping
            those to global word IDs.
        vocabulary: One row per ``word`` ID, with its ``lang``, ``spelling`` and ``count``, and the
            language's total word count ``n``.
    """

    slices: DataFrame
    vocabulary: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, min_count: int, scratch: ScratchDirectory
    ) -> EncodedCorpus:
        """Encode ``text``, with IDs for words seen at least ``min_count`` times in a ``lang``."""
        entry_type = "struct<lang: string, spelling: binary, count: long>"
        schema = f"text binary, entries array<{entry_type}>"
        encoded = map_texts(docs, _encode_slice, schema, "text", F.col("lang"))
        with_slice_ids = with_columns(encoded, slice="monotonically_increasing_id()")
        slices = scratch.table(with_slice_ids, large_rows=True)
        exploded = slices.selectExpr("slice", "posexplode(entries) AS (place, entry)")
        entries = exploded.selectExpr("slice", "place + 1 AS own", "entry.*")
        counts = scratch.table(
            aggregate_by(entries, ["lang", "spelling"], count="sum(count)")
        )
        totals = scratch.table(aggregate_by(counts, ["lang"], n="sum(count)"))

        num_partitions = shuffle_partitions(docs.sparkSession)
        frequent = counts.filter(f"count >= {min_count}").join(totals, "lang")
        row_index_expr = f"monotonically_increasing_id() % {1 << 33}"
        word_id_expr = f"{row_index_expr} * {num_partitions} + spark_partition_id() + 1"
        repartitioned = frequent.repartition(num_partitions, "lang", "spelling")
        vocabulary = scratch.table(with_columns(repartitioned, word=word_id_expr))
        known = entries.join(
            vocabulary.select("lang", "spelling", "word"), ["lang", "spelling"]
        )
        # Cogroup handles one slice at a time. Aggregating would hold many slices' lists on the heap.
        texts = slices.select("slice", "text").groupBy("slice")
        id_mappings = known.selectExpr("slice AS owner", "own", "word").groupBy("owner")
        output_schema = "slice long, text binary, words binary"
        with_word_ids = texts.cogroup(id_mappings).applyInArrow(
            _attach_vocabulary, output_schema
        )
        return cls(scratch.table(with_word_ids, large_rows=True), vocabulary)

    def count_around(
        self, phrases: DataFrame, max_words: int, min_count: int
    ) -> DataFrame:
        """Compute the counts needed to score and extend the given phrases in a single pass.

        ``phrases`` has at most :func:`max_phrases_per_trie` rows of ``words`` and their count
        ``a``. The result has columns ``words``, ``side``, ``word`` and ``count``, and omits counts
        below ``min_count``. ``side`` is one of:

        - ``after``: the word follows a phrase of fewer than ``max_words`` words.
        - ``before``: the word precedes such a phrase. The count is exact if it precedes every
          occurrence of the phrase, and a lower bound otherwise.
        - ``alone``: ``words`` is a proper suffix of a phrase.
        """
        phrase_table = phrases.select("words", "a").toArrow()
        word_lists = phrase_table["words"].combine_chunks()
        padded = np.zeros((len(word_lists), max_words), np.int64)
        padded[
            np.arange(max_words) < word_lists.value_lengths().to_numpy()[:, None]
        ] = word_lists.flatten()
        spark = phrases.sparkSession
        get_trie = broadcast_per_worker(spark, _Trie, padded)
        router = ShuffleRouter.for_text(
            spark, int(phrase_table["a"].to_numpy().sum()) * _OCCURRENCE_BYTES
        )

        def map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for slice_id, text, id_mapping in zip(*batch.columns):
                    local_ids = np.frombuffer(text.as_buffer(), np.uint32)
                    local_to_global = np.frombuffer(id_mapping.as_buffer(), np.int64)
                    yield pa.record_batch(
                        router.send(
                            get_trie().count(local_ids, local_to_global),
                            slice_id.as_py(),
                        )
                    )

        def reduce_counts(counts: Records) -> dict[str, object]:
            frequent = (totals := counts.totals()).take(totals.numbers >= min_count)
            return get_trie().spell(unmix64(frequent.hashes)) | {
                "count": frequent.numbers
            }

        blocks = self.slices.select("slice", "text", "words").mapInArrow(
            map_slices, SHUFFLE_BLOCK_SCHEMA
        )
        schema = "words array<long>, side string, word long, count long"
        return router.deliver(blocks, reduce_counts, schema, Records.totals)


def max_phrases_per_trie(max_words: int) -> int:
    """Return how many phrases fit in one trie, assuming a node for every n-gram of each phrase."""
    return (MAX_NODES - 1) // (max_words * (max_words + 1) // 2)


def _encode_slice(texts: list[bytes], langs: pa.Array) -> dict[str, object]:
    """Encode a slice as 1-based local IDs, with 0 at phrase boundaries, plus their dictionary."""
    words = Words(texts, WORD_DELIMITERS + PHRASE_DELIMITERS, lower=True)
    offsets = np.append(np.stack([words.starts, words.ends], axis=1), len(words.data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.data)]
    with_gaps = pa.Array.from_buffers(pa.large_binary(), 2 * len(words), buffers)
    spellings = with_gaps.take(np.arange(0, len(with_gaps), 2)).dictionary_encode()
    languages = langs.dictionary_encode()
    pairs = languages.indices.to_numpy()[words.rows].astype(np.int64) << 32
    encoded_pairs = pa.array(pairs | spellings.indices.to_numpy()).dictionary_encode()
    local_ids = encoded_pairs.indices.to_numpy()
    pairs = encoded_pairs.dictionary.to_numpy()
    entries = {
        "lang": languages.dictionary.take(pairs >> 32),
        "spelling": spellings.dictionary.take(pairs & 0xFFFFFFFF).cast(pa.binary()),
        "count": np.bincount(local_ids),
    }
    boundaries = np.searchsorted(
        words.starts, np.flatnonzero(words.marks(PHRASE_DELIMITERS))
    )
    text = np.insert(local_ids + 1, np.union1d(boundaries, words.offsets), 0).astype(
        np.uint32
    )
    entry_list = to_list_array(
        pa.record_batch(entries).to_struct_array(), np.array([0, len(pairs)])
    )
    return {"text": [text.tobytes()], "entries": entry_list}


def _attach_vocabulary(one_slice: pa.Table, known: pa.Table) -> pa.Table:
    """Add a slice's local-to-global word ID mapping. Return no rows if all its words are rare."""
    id_mappings = []
    if len(known):
        local_ids = np.frombuffer(one_slice["text"][0].as_buffer(), np.uint32)
        local_to_global = np.zeros(local_ids.max() + 1, np.int64)
        local_to_global[known["own"].to_numpy()] = known["word"].to_numpy()
        id_mappings.append(local_to_global.tobytes())
    return one_slice.slice(0, len(id_mappings)).append_column(
        "words", pa.array(id_mappings, pa.binary())
    )


def _edge_key(nodes: np.ndarray, word_ids: np.ndarray | int) -> np.ndarray:
    return nodes << WORD_BITS + 1 | word_ids


class _Trie:
    """A suffix trie over phrases given as zero-padded rows of word IDs. Node 0 is the root."""

    def __init__(self, phrases: np.ndarray) -> None:
        num_phrases, self._depth = phrases.shape
        nodes = np.zeros((self._depth, num_phrases), np.int64)
        levels = [np.zeros(1, np.int64)]
        for depth in range(self._depth):
            words = phrases.T[depth:]
            frontier = nodes[: self._depth - depth]
            keys, inverse = np.unique(
                _edge_key(frontier, words)[words > 0], return_inverse=True
            )
            frontier[words > 0] = sum(map(len, levels)) + inverse
            levels.append(keys)
        self._keys = np.concatenate(levels)
        self._children = HashTable.of(
            mix64(self._keys[1:]), np.arange(1, len(self._keys))
        )
        self._grows, self._is_suffix = np.zeros((2, len(self._keys)), bool)
        self._grows[nodes[0, phrases[:, -1] == 0]] = True
        self._is_suffix[nodes[1:]] = True

    def count(self, local_ids: np.ndarray, local_to_global: np.ndarray) -> Records:
        """Traverse the trie from every position in a slice at once and count the matching keys."""
        text = local_to_global[local_ids]
        nodes = self._children.get(mix64(local_to_global))[local_ids]
        positions = np.arange(len(text))
        keys = []
        counts = []
        for length in range(1, self._depth + 1):
            positions = positions[nodes > 0]
            nodes = nodes[nodes > 0]
            next_words = text[positions + length]
            can_extend = self._grows[nodes]
            edge_keys = _edge_key(nodes, next_words)
            matched_keys = edge_keys[can_extend & (next_words > 0)], _edge_key(
                nodes[self._is_suffix[nodes]], 0
            )
            key_counts = [np.unique(np.concatenate(matched_keys), return_counts=True)]
            if length > 1:
                key_counts.append(
                    _find_single_word_nodes(
                        _edge_key(
                            nodes[can_extend],
                            text[positions[can_extend] - 1] | _PRECEDING_WORD_FLAG,
                        )
                    )
                )
            keys += (unique_keys for unique_keys, _ in key_counts)
            counts += (frequencies for _, frequencies in key_counts)
            nodes = self._children.get(mix64(edge_keys))
        hashes = mix64(np.concatenate(keys))
        return Records(hashes, np.zeros(len(hashes), np.int64), np.concatenate(counts))

    def spell(self, keys: np.ndarray) -> dict[str, object]:
        """Decode each key into its node's ``words``, its ``side`` and its ``word``."""
        context_words = keys % _PRECEDING_WORD_FLAG
        side = np.select(
            [keys & _PRECEDING_WORD_FLAG > 0, context_words > 0],
            ["before", "after"],
            "alone",
        )
        words = np.zeros((len(keys), self._depth), np.int64)
        for position in reversed(range(self._depth)):
            keys = self._keys[keys >> WORD_BITS + 1]
            words[:, position] = keys % _PRECEDING_WORD_FLAG
        word_lists = to_list_array(
            words[words > 0], lengths_to_offsets((words > 0).sum(axis=1))
        )
        return {"words": word_lists, "side": side, "word": context_words}


def _find_single_word_nodes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and counts of nodes that occur with exactly one distinct word."""
    unique_keys, counts = np.unique(keys, return_counts=True)
    starts, sizes = runs(unique_keys >> WORD_BITS + 1)
    return unique_keys[starts[sizes == 1]], counts[starts[sizes == 1]]
