"""Count byte-pair encoding (BPE) tokens without materializing them.

Each merge combines two symbols into one, so the token count is the number of initial symbols minus
the number of merges applied. Token ids are never looked up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from liftgate.llm.arrays import HashTable
from liftgate.llm.batches import broadcast_per_worker, with_text_columns
from liftgate.llm.subwords import PreTokenizer, read_tokenizer, get_or_compute
from liftgate.llm.words import Words

# Each worker resets its token count cache once it holds this many words.
MEMO_WORDS = 1 << 21


def count_tokens(
    docs: DataFrame, tokenizer: str | None = None, limit: int = 2048
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` columns without a shuffle.

    Counts match the ``tokenizers`` library for the byte-level BPE file ``tokenizer``, with no
    special tokens added; a special token already in the text counts as one. Texts are never
    truncated, null or empty texts count as 0, and duplicate rows are counted independently. Empty
    input produces empty output.
    """
    tokenizer_json = read_tokenizer(tokenizer)
    _require_plain_bpe(json.loads(tokenizer_json))
    get_counter = broadcast_per_worker(docs.sparkSession, TokenCounter, tokenizer_json)

    def count_batch(texts: list[bytes]) -> dict[str, object]:
        n_tokens = get_counter().count(texts)
        return {
            "n_bytes": list(map(len, texts)),
            "n_tokens": n_tokens,
            "over_limit": n_tokens > limit,
        }

    return with_text_columns(
        docs, count_batch, "n_bytes long, n_tokens long, over_limit boolean"
    )


def count_merges(
    initial_symbols: Sequence[str], ranks: Mapping[tuple[str, str], int]
) -> int:
    """Count BPE merges, applying the lowest-ranked adjacent pair first and the leftmost on ties.

    Symbols are stored in a linked list and candidate pairs in a heap, so a word of any length takes
    ``O(n log n)`` time. Heap entries invalidated by an earlier merge are skipped when popped.
    """
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, pairwise(initial_symbols)))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    # The None sentinel follows the last symbol and, as index -1, also precedes the first.
    symbols = [*initial_symbols, None]
    prev_index = list(range(-1, len(initial_symbols)))
    next_index = list(range(1, len(symbols)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        symbols[left] = merged = symbols[left] + symbols[right]
        symbols[right] = None
        next_index[left] = successor = next_index[right]
        prev_index[successor] = left
        if (rank := get_rank((symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts tokens from a tokenizer's merge ranks, caching the count for each word."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._steps = PreTokenizer(tokenizer_json)
        self._memo = HashTable(MEMO_WORDS)

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self._steps.by_word:
            return np.array(
                [self._count_one(text.decode(errors="replace")) for text in texts]
            )
        if self._memo.room == 0:
            self._memo = HashTable(MEMO_WORDS)
        words = Words(texts)
        return words.totals(get_or_compute(self._memo, words, self._count_one))

    def _count_one(self, text: str) -> int:
        n_tokens = 0
        pretokens = self._steps.split_plain(text)
        if pretokens is None:
            segments = self._special.split(text)
            n_tokens = len(segments) - 1
            pretokens = [
                pretoken
                for segment in segments
                if segment
                for pretoken in self._steps.split(segment)
            ]
        for pretoken in pretokens:
            symbols = [*pretoken[:-1], pretoken[-1] + self._word_end]
            n_tokens += len(symbols) - count_merges(symbols, self._ranks)
        return n_tokens


def _require_plain_bpe(config: dict) -> None:
    """Raise ``ValueError`` if the tokenizer's counts depend on more than its merge ranks."""
    model = config["model"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError(
            "Only byte-level BPE tokenizers can be counted by their merges"
        )
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [option for option in options if model.get(option)]
    unsupported += [
        flag for flag in flags if any(token[flag] for token in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"Tokenizers that use {', '.join(unsupported)} are not supported"
        )
