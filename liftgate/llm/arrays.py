"""NumPy utilities for ragged arrays and 64-bit hashes."""

from __future__ import annotations

import numpy as np

# The (shift, multiplier) pairs of the SplitMix64 finalizer.
_MIXING_STEPS = (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is a bijection."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in _MIXING_STEPS:
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def unmix64(hashes: np.ndarray) -> np.ndarray:
    """Invert :func:`mix64`, returning the original values as signed integers."""
    values = hashes ^ hashes >> 31 ^ hashes >> 62
    for shift, multiplier in reversed(_MIXING_STEPS):
        values *= np.uint64(pow(multiplier, -1, 1 << 64))
        values ^= values >> shift ^ values >> 2 * shift
    return values.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def range_coverage_mask(
    starts: np.ndarray, lengths: np.ndarray | int, size: int
) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any range. Ranges may overlap."""
    start_counts = np.bincount(starts, minlength=size + 1)
    end_counts = np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of hashes at a third of the usual cost.

    Each hash's lowest bits are replaced with its index, so that a plain sort yields the order. A
    second sort is needed only if two hashes differ in those bits alone.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    order = (np.sort(packed) & index_mask).astype(np.int64)
    sorted_hashes = hashes[order]
    if np.any(sorted_hashes[1:] < sorted_hashes[:-1]):
        return order[np.argsort(sorted_hashes, kind="stable")]
    return order


class HashTable:
    """A vectorized, fixed-capacity map from non-zero hashes to non-negative integers."""

    def __init__(self, capacity: int) -> None:
        num_slots = 1 << max(2 * capacity - 1, 1).bit_length()
        self.room = capacity
        self._keys = np.zeros(num_slots, np.uint64)
        self._values = np.full(num_slots, -1, np.int64)

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray) -> HashTable:
        """Build a table from distinct hashes and their values, with no spare capacity."""
        table = cls(len(hashes))
        table.add(hashes, values)
        return table

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or -1 if it is missing."""
        return self._values[self._probe(hashes)]

    def add(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Insert new, distinct hashes, dropping any that exceed the remaining capacity."""
        hashes = hashes[: self.room]
        values = values[: self.room]
        self.room -= len(hashes)
        while len(hashes):
            slots = self._probe(hashes)
            self._keys[slots] = hashes
            inserted = self._keys[slots] == hashes
            self._values[slots[inserted]] = values[inserted]
            hashes = hashes[~inserted]
            values = values[~inserted]

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """Find each hash's slot by linear probing, or the first empty slot if it is missing."""
        slot_mask = len(self._keys) - 1
        slots = hashes.view(np.int64) & slot_mask
        keys = self._keys[slots]
        pending = np.flatnonzero((keys != hashes) & (keys != 0))
        while len(pending):
            slots[pending] = next_slots = (slots[pending] + 1) & slot_mask
            keys = self._keys[next_slots]
            pending = pending[(keys != hashes[pending]) & (keys != 0)]
        return slots
