"""Elias-Fano coded sorted numbers in flat buffers.

High parts are a bit vector in which the i-th set bit stands at its value plus
i; low parts are stored in whole bytes.  Buffers are used in place, so a list
can lie in a mapped file or in a batch received from another process.  All
searches take arrays of questions.
"""

from __future__ import annotations

import numpy as np


class EliasFano:
    """A sorted list of unsigned 64-bit numbers."""

    def __init__(self, size: int, low: np.ndarray, high: np.ndarray):
        self.size, self.low, self.high = size, low, high
        ones = np.bitwise_count(high).astype(np.int64)
        self._ones = np.cumsum(ones)
        self._zeros = np.cumsum(64 - ones)

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        width = min(7, -(-max(0, (top // max(1, n)).bit_length()) // 8))
        low = values.view(np.uint8).reshape(-1, 8)[:, :width].copy()
        heights = (values >> np.uint64(8 * width)).astype(np.int64)
        length = n + (top >> (8 * width)) + 1
        bits = np.zeros(-(-length // 64) * 64, np.uint8)
        bits[heights + np.arange(n)] = 1
        return cls(n, low, np.packbits(bits, bitorder="little").view(np.uint64))

    def buffers(self) -> tuple[np.ndarray, np.ndarray]:
        return self.low, self.high

    @property
    def nbytes(self) -> int:
        return self.low.nbytes + self.high.nbytes

    def _select(self, rank: np.ndarray, ones: bool) -> np.ndarray:
        """Positions of the set or unset bits with these ranks, from 0."""
        totals = self._ones if ones else self._zeros
        word = np.searchsorted(totals, rank, side="right")
        left = (rank - np.where(word > 0, totals[word - 1], 0)).astype(np.uint64)
        bits = self.high[word] if ones else ~self.high[word]
        at = word.astype(np.int64) * 64
        for half in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.uint64)
            beyond = left >= below
            left = np.where(beyond, left - below, left)
            bits = np.where(beyond, bits >> np.uint64(half), bits)
            at += half * beyond
        return at

    def _low(self, index: np.ndarray) -> np.ndarray:
        parts = np.zeros((len(index), 8), np.uint8)
        parts[:, : self.low.shape[1]] = self.low[index]
        return parts.view(np.uint64).ravel()

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        heights = (self._select(index, ones=True) - index).astype(np.uint64)
        return (heights << np.uint64(8 * self.low.shape[1])) | self._low(index)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first number not below each value (``size`` if none), and whether it equals it."""
        if not self.size:
            return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
        shift = np.uint64(8 * self.low.shape[1])
        height = (values >> shift).astype(np.int64)
        last = int(self._zeros[-1]) - 1
        within = height <= last
        height = np.minimum(height, last)
        end = self._select(height, ones=False) - height
        at = np.where(height > 0, self._select(np.maximum(height - 1, 0), ones=False) - np.maximum(height - 1, 0), 0)
        wanted = values & ((np.uint64(1) << shift) - np.uint64(1))
        stop = end.copy()
        while (open_ := np.flatnonzero(at < stop)).size:
            middle = (at[open_] + stop[open_]) // 2
            less = self._low(middle) < wanted[open_]
            at[open_] = np.where(less, middle + 1, at[open_])
            stop[open_] = np.where(less, stop[open_], middle)
        at = np.where(within, at, self.size)
        found = within & (at < end)
        found[found] = self._low(at[found]) == wanted[found]
        return at, found
