"""Encode text to subword ids using a ``tokenizers`` file and a per-worker word cache."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from liftgate.llm.arrays import HashTable, ranges
from liftgate.llm.words import Words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Each worker caches the first words it sees, which include the frequent ones. The cache is reset
# after computing MAX_CACHED_IDS ids, in case the word distribution has drifted.
MEMO_WORDS = 1 << 19
MAX_CACHED_IDS = 1 << 24

# Pipeline of tokenizers that lowercase and drop whitespace. It processes each word independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin-1 words with optional trailing punctuation can be pre-tokenized without a library call.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition, by default from ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


def vocabulary_size(tokenizer_json: str) -> int:
    """Return the maximum token id plus one."""
    return max(Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1


class PreTokenizer:
    """The normalization and pre-tokenization steps that run before BPE merges.

    Attributes:
        library: The underlying tokenizer, with truncation and padding disabled.
        by_word: Whether tokenizing word by word is equivalent to tokenizing the whole text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        config = json.loads(tokenizer_json)
        steps = [
            *(config["normalizer"] or {}).get("normalizers", []),
            *(config["pre_tokenizer"] or {}).get("pretokenizers", []),
        ]
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self.by_word = steps == _WORD_NORMALIZERS and all(
            re.fullmatch(r"<\S+>", t) for t in added_tokens
        )
        letters = (
            filter(_PLAIN_WORD.fullmatch, map(chr, range(256))) if self.by_word else ()
        )
        self._spelling = {ord(letter): self.split(letter)[0] for letter in letters}

    def split(self, text: str) -> list[str]:
        """Split text into pre-tokens in the tokenizer's alphabet. Merges never span pre-tokens."""
        if self.library.normalizer is not None:
            text = self.library.normalizer.normalize_str(text)
        return [
            pretoken
            for pretoken, _ in self.library.pre_tokenizer.pre_tokenize_str(text)
        ]

    def split_plain(self, word: str) -> tuple[str, ...] | None:
        """Split a plain word 10x faster than :meth:`split`, or return ``None`` if unsupported."""
        match = self.by_word and _PLAIN_WORD.fullmatch(word)
        if not match:
            return None
        letters, punctuation = match.groups()
        normalized = (
            letters.lower() if letters.isascii() else letters.translate(self._spelling)
        )
        return (normalized, punctuation) if punctuation else (normalized,)


def get_or_compute(
    cache: HashTable, words: Words, compute: Callable[[str], int]
) -> np.ndarray:
    """Return the value for each word, calling ``compute`` only on cache misses."""
    values = cache.get(words.hashes)
    misses = np.flatnonzero(values < 0)
    hashes, first_indices, inverse = np.unique(
        words.hashes[misses], return_index=True, return_inverse=True
    )
    uncached_words = [
        word.decode(errors="replace") for word in words.spell(misses[first_indices])
    ]
    computed = np.fromiter(map(compute, uncached_words), np.int64, len(uncached_words))
    cache.add(hashes, computed)
    values[misses] = computed[inverse]
    return values


class Encoder:
    """A caching encoder that matches ``tokenizers`` with ``add_special_tokens=False``."""

    def __init__(self, tokenizer_json: str) -> None:
        self._steps = PreTokenizer(tokenizer_json)
        self._merge = self._steps.library.model.tokenize
        self._forget()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._steps.by_word:
            ids_per_text = [
                self._by_library(text.decode(errors="replace")) for text in texts
            ]
            return np.concatenate(ids_per_text).astype(np.uint32), np.array(
                [len(ids) for ids in ids_per_text]
            )
        if self._computed > MAX_CACHED_IDS:
            self._forget()
        words = Words(texts)
        n_cached_ids = len(self._ids)
        was_full = self._memo.room == 0
        packed_spans = get_or_compute(self._memo, words, self._store)
        starts = packed_spans >> 32
        lengths = packed_spans & 0xFFFFFFFF
        ids = np.frombuffer(self._ids, np.uint32)[ranges(starts, lengths)]
        self._computed += len(self._ids) - n_cached_ids
        if was_full:
            del self._ids[n_cached_ids:]
        return ids, words.totals(lengths)

    def _forget(self) -> None:
        self._memo, self._ids, self._computed = HashTable(MEMO_WORDS), array("I"), 0

    def _store(self, word: str) -> int:
        """Append the word's ids. Return their offset (high 32 bits) and count (low 32 bits)."""
        start = len(self._ids)
        pretokens = self._steps.split_plain(word)
        if pretokens is None:
            self._ids.fromlist(self._by_library(word))
        else:
            self._ids.fromlist(
                [token.id for pretoken in pretokens for token in self._merge(pretoken)]
            )
        return start << 32 | len(self._ids) - start

    def _by_library(self, text: str) -> list[int]:
        return self._steps.library.encode(text, add_special_tokens=False).ids
