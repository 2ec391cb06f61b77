"""A compressed full-text index over words, searched for many patterns at once.

The Burrows-Wheeler transform of the text is kept in a wavelet matrix of packed
bits (Ferragina and Manzini, FOCS 2000; Claude and Navarro, SPIRE 2012).
Backward search extends a pattern by one word to the left and narrows the range
of suffixes that begin with it. Suffixes are sorted by their first ``order``
words, which is enough for patterns up to that length.

For a run of overlapping windows the search goes on where the last window left
it: one word is put before the range, and the range widens again to all suffixes
that share ``order`` words. So each further window costs one step.
"""

from __future__ import annotations

import numpy as np


class _Bits:
    """A bit vector with constant-time counts of set bits before a position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))[:-1]
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & below)


class FMIndex:
    """Index of a text of word numbers.

    Suffixes with the same first ``order`` words form a class; ``classes`` has the
    first row of each.
    """

    def __init__(self, text: np.ndarray, order: int):
        self.order = order
        _, rank = np.unique(text, return_inverse=True)
        width = 1
        while width < order:
            step = min(width, order - width)
            ahead = np.zeros(len(rank), np.int64)
            ahead[:-step] = rank[step:] + 1
            _, rank = np.unique(rank * (len(rank) + 1) + ahead, return_inverse=True)
            width += step
        self.suffixes = np.argsort(rank, kind="stable")
        self.class_of_row = rank[self.suffixes]
        self.classes = np.flatnonzero(np.append(True, self.class_of_row[1:] != self.class_of_row[:-1]))
        column = text[self.suffixes - 1]
        self.levels: list[tuple[int, _Bits]] = []
        for level in range(int(text.max(initial=0)).bit_length() - 1, -1, -1):
            bit = (column >> level) & 1
            self.levels.append((level, _Bits(bit)))
            column = np.concatenate([column[bit == 0], column[bit == 1]])
        counts = np.bincount(text, minlength=int(text.max(initial=0)) + 1)
        self.first = np.cumsum(counts) - counts
        symbols = np.arange(len(counts))
        self.base = self._descend(symbols, np.zeros(len(counts), np.int64))

    def _descend(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits in self.levels:
            ones = bits.ones(at)
            at = np.where((words >> level) & 1, bits.zeros + ones, at - ones)
        return at

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes after putting ``words`` before each pattern."""
        shift = self.first[words] - self.base[words]
        return self._descend(words, low) + shift, self._descend(words, high) + shift

    def find(self, text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each ``text[end - length:end]``; empty if none do."""
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.suffixes))
        live = np.arange(len(ends))
        for step in range(1, length + 1):
            words = text[ends[live] - step]
            low[live], high[live] = self.extend(words, low[live], high[live])
            live = live[low[live] < high[live]]
        return low, high

    def find_runs(self, text: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Class of each window in runs of ``counts`` overlapping windows of ``order`` words.

        The last window of a run ends before ``ends``. All windows must occur in the
        indexed text. Answers stand run by run, from left to right.
        """
        low, _ = self.find(text, ends, self.order)
        found = np.empty(counts.sum(), np.int64)
        place = np.cumsum(counts) - 1
        reached = self.class_of_row[low]
        found[place] = reached
        for step in range(1, counts.max(initial=0)):
            more = counts > step
            ends, counts, place, reached = ends[more], counts[more], place[more], reached[more]
            words = text[ends - self.order - step]
            row = self._descend(words, self.classes[reached]) + self.first[words] - self.base[words]
            reached = self.class_of_row[row]
            found[place - step] = reached
        return found
