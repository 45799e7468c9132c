"""Vectorized word tokenization of a batch of texts, stored as offsets into one buffer."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import xxhash

from liftgate.llm.arrays import mix64, lengths_to_offsets

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Words up to this many bytes are hashed in bulk, eight bytes at a time; longer ones individually.
_BULK_BYTES = 32
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """UTF-8 texts split on ASCII ``separators``, which must include the space.

    Attributes:
        data: The concatenated texts, each surrounded by spaces.
        text_starts: The start offset of each text in ``data``, plus that of a would-be next text.
        starts, ends: The start and end offsets of each word in ``data``.
        offsets: The number of words before each text, followed by the total word count.
        counts: The number of words in each text.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITE_SPACE,
        lower: bool = False,
    ) -> None:
        data = b" ".join([b"", *texts, b" " * 8])
        self.data = data.lower() if lower else data
        self.text_starts = (
            lengths_to_offsets(np.array([len(text) + 1 for text in texts], np.int64))
            + 1
        )
        in_word = self.marks(
            bytes(byte for byte in range(256) if byte not in separators)
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.leading_bytes(8) ^ lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(lengths > 8)
        for offset in range(8, _BULK_BYTES, 8):
            chunk = self._load(
                self.starts[long_words] + offset, lengths[long_words] - offset
            )
            hashes[long_words] = mix64(hashes[long_words] ^ chunk)
            long_words = long_words[lengths[long_words] > offset + 8]
        hashes[long_words] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spell(long_words)), np.uint64
        )
        return hashes

    def leading_bytes(self, count: int) -> np.ndarray:
        """Return each word's first ``count`` bytes, at most eight, packed into one integer."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, count))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``length`` words within one text."""
        count = max(len(self) - length + 1, 0)
        hashes = self.hashes[:count].copy()
        for step in range(1, length):
            hashes *= _HASH_MULTIPLIER
            hashes += self.hashes[step : step + count]
        window_starts = np.flatnonzero(self.rows[:count] == self.rows[length - 1 :])
        return window_starts, mix64(hashes[window_starts])

    def spell(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the words at the given indices."""
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.data[start:end] for start, end in spans]

    def marks(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes of ``data`` that are in ``byte_values``."""
        table = bytes(byte in byte_values for byte in range(256))
        return np.frombuffer(self.data.translate(table), bool)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or flags within each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def _load(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[positions] & _PREFIX_MASKS[np.minimum(lengths, 8)]
