"""A word-level suffix array over a shard of texts, with vectorized batch search."""

from __future__ import annotations

import numpy as np

from liftgate.llm.arrays import run_start_mask


class SuffixArray:
    """A suffix array over ``symbols``; ``order`` holds the suffix offsets in lexicographic order.

    Each text in ``symbols`` must end with a unique sentinel that does not occur in any query.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        """Build the array by prefix doubling. Each pass sorts only the suffixes still tied."""
        size = len(symbols)
        self.symbols = symbols
        self.order = np.arange(size)
        ranks = np.zeros(size, np.int64)
        tied = np.arange(size)
        keys = symbols
        prefix_length = 1
        while len(tied):
            sort_order = np.argsort(keys)
            self.order[tied] = suffixes = self.order[tied[sort_order]]
            is_run_start = run_start_mask(keys[sort_order])
            ranks[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
            still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
            tied = tied[still_tied]
            suffixes = suffixes[still_tied]
            keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
            prefix_length *= 2

    def find(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``order`` range matching each query suffix's first ``lengths`` symbols."""
        first_symbols = self.symbols[self.order]
        low = np.searchsorted(first_symbols, query[starts], "left")
        high = np.searchsorted(first_symbols, query[starts], "right")
        active = np.arange(len(starts))
        for depth in range(1, lengths.max(initial=0)):
            active = active[(low[active] < high[active]) & (lengths[active] > depth)]
            targets = query[starts[active] + depth]
            low[active] = self._bisect(
                low[active], high[active], depth, targets, np.less
            )
            high[active] = self._bisect(
                low[active], high[active], depth, targets, np.less_equal
            )
        return low, high

    def _bisect(
        self,
        low: np.ndarray,
        high: np.ndarray,
        depth: int,
        targets: np.ndarray,
        compare: np.ufunc,
    ) -> np.ndarray:
        """Find each range's first suffix where ``compare(symbol, target)`` fails at ``depth``."""
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            too_low = compare(self.symbols[self.order[middle] + depth], targets[active])
            low[active[too_low]] = middle[too_low] + 1
            high[active[~too_low]] = middle[~too_low]
            active = active[low[active] < high[active]]
        return low
