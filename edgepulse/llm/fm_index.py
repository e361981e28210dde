"""A compressed full-text index over sequences of numbers, searched for many patterns at once.

The Burrows-Wheeler transform of the text is held in a wavelet matrix of packed bits
with running counts. Suffixes are ordered by their first 16 symbols, which is enough
for patterns of up to 15.
"""

from __future__ import annotations

import numpy as np

LONGEST_PATTERN = 15


class _Bits:
    """A bit vector with rank queries: the ones before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate((packed, np.zeros(16 - len(packed) % 8, np.uint8))).view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        inside = self.words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(inside)


class FMIndex:
    """Index of ``text``, an array of symbols from 0 on; 0 ends a sequence."""

    def __init__(self, text: np.ndarray):
        size = len(text)
        rank = text.astype(np.int64)
        for step in (1, 2, 4, 8):
            ahead = np.zeros(size, np.int64)
            ahead[: size - step] = rank[step:] + 1
            rank = np.unique(rank * (ahead.max(initial=0) + 1) + ahead, return_inverse=True)[1]
        self.suffixes = np.argsort(rank, kind="stable")
        counts = np.bincount(text)
        self.first = np.cumsum(counts) - counts
        row = text[self.suffixes - 1]  # the symbol before each suffix; the last one before the first
        self.levels, symbols, start = [], np.arange(len(counts)), np.zeros(len(counts), np.int64)
        for bit in range(max(1, int(text.max(initial=0)).bit_length()) - 1, -1, -1):
            set_ = (row >> bit & 1).astype(bool)
            level = (bit, _Bits(set_), int(size - set_.sum()))
            self.levels.append(level)
            start = self._descend(level, symbols, start)
            row = np.concatenate((row[~set_], row[set_]))
        self.start = start

    @staticmethod
    def _descend(level: tuple, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        bit, bits, zeros = level
        ones = bits.ones(at)
        return np.where(symbols >> bit & 1, zeros + ones, at - ones)

    def extend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """One step of backward search: where suffixes start that put ``symbols`` before those at ``at``."""
        for level in self.levels:
            at = self._descend(level, symbols, at)
        return self.first[symbols] + at - self.start[symbols]

    def search(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffix intervals [low, high) of the patterns of ``length`` symbols at ``starts`` of ``text``.

        A pattern stops early once at most one suffix is left; its interval is then
        that of its longest end compared so far.
        """
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.suffixes))
        active = np.arange(len(starts))
        for place in range(length - 1, -1, -1):
            symbols = text[starts[active] + place]
            low[active], high[active] = self.extend(symbols, low[active]), self.extend(symbols, high[active])
            active = active[high[active] - low[active] > 1]
        return low, high
