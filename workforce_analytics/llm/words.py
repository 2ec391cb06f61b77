"""Word and word-window hashes of many texts at once, for use inside tasks.

A word is a maximal run of bytes outside space and the control characters 9
to 13, which is what ``bytes.split()`` yields. Hashes are polynomial sums
modulo 2**64 taken from running totals, so every window of a text costs the
same few array operations whatever its length. Texts are hashed in blocks of
a few hundred kilobytes, so the arrays stay in the processor's cache and a
batch of short texts costs no more than one long text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_BYTES = 1 << 18
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (xor-shift and multiply)."""
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    out = np.ones(max(n, 1), np.uint64)
    filled = 1
    while filled < n:
        step = min(filled, n - filled)
        factor = np.uint64(pow(base, filled, 1 << 64))
        out[filled:filled + step] = out[:step] * factor
        filled += step
    return out[:n]


class RunHasher:
    """Hashes of runs ``values[start:end]`` that do not depend on where a run stands."""

    def __init__(self, base: int):
        self.base = base
        self.power = _powers(base, 0)
        self.inverse = _powers(base, 0)

    def __call__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        n = len(values)
        if n >= len(self.power):
            size = max(2 * n, 1 << 16)
            self.power = _powers(self.base, size)
            self.inverse = _powers(pow(self.base, -1, 1 << 64), size)
        totals = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self.power[:n], out=totals[1:])
        lengths = (ends - starts).astype(np.uint64)
        return mix((totals[ends] - totals[starts]) * self.inverse[starts] + lengths)


class WordHasher:
    """Hashes words of texts, and windows of words."""

    def __init__(self):
        self._bytes = RunHasher(_BYTE_BASE)
        self._words = RunHasher(_WORD_BASE)
        self._values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))
        self._space = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

    def spans(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every word."""
        gap = np.ones(len(data) + 2, bool)
        gap[1:-1] = self._space[np.frombuffer(data, np.uint8)]
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        return edges[::2], edges[1::2]

    def words(self, data: bytes) -> np.ndarray:
        """One 64-bit hash per word, in order."""
        return self.runs(data, *self.spans(data))

    def runs(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each run of bytes."""
        return self._bytes(self._values[np.frombuffer(data, np.uint8)], starts, ends)

    def blocks(self, texts: Sequence[bytes]) -> Iterator[tuple[int, bytes, np.ndarray]]:
        """Blocks ``(first text, joined bytes, begins)``; text ``first + i`` begins
        at byte ``begins[i]`` and a line break parts it from the next."""
        first = 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and (last == first or size + len(texts[last]) < BLOCK_BYTES):
                size += len(texts[last]) + 1
                last += 1
            begins = np.cumsum([0] + [len(t) + 1 for t in texts[first:last]])
            yield first, b"\n".join(texts[first:last]), begins
            first = last

    def texts(self, texts: Sequence[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Blocks ``(first text, word hashes, offsets)``; text ``first + i`` owns
        the words from ``offsets[i]`` up to ``offsets[i + 1]``."""
        for first, data, begins in self.blocks(texts):
            starts, ends = self.spans(data)
            yield first, self.runs(data, starts, ends), np.searchsorted(starts, begins)

    def word_runs(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each run of words."""
        return self._words(words, starts, ends)

    def windows(self, words: np.ndarray, length: int) -> np.ndarray:
        """Hash of each run of ``length`` consecutive words; empty if there are fewer."""
        starts = np.arange(max(0, len(words) - length + 1))
        return self._words(words, starts, starts + length)


# A to Z become lower case; digits, signs and control characters become spaces.
# Bytes of non-ASCII letters stay.
LETTERS = bytes(
    b if b >= 128 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256)
)
