"""Polynomial rolling hashes over an array, computed in constant time per span."""

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class SpanHashes:
    """Polynomial prefix sums of non-negative integers. Equal spans get equal 64-bit hashes."""

    def __init__(self, values: np.ndarray):
        terms = values.astype(np.uint64)
        terms += 1
        terms *= _powers(_BASE, len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._shifts = _powers(_INVERSE_BASE, len(values) + 1)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the hash of each half-open span ``[start, end)``."""
        hashes = self._sums[ends] - self._sums[starts]
        hashes *= self._shifts[starts]
        hashes ^= hashes >> 32
        hashes *= _MIX_MULTIPLIER
        return hashes

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``width`` values."""
        num_windows = max(len(self._sums) - width, 0)
        return self.of(slice(0, num_windows), slice(width, width + num_windows))
