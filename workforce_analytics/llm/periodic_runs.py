"""Runs: stretches of a text that repeat a group of words two times or more.

A run is a stretch whose words equal those ``period`` places on, with the smallest
such period, that no neighbouring word extends. All runs of a text are found by
block convolution. At each scale the text is cut into blocks of 2, 4, 8, ... words.
Where squared differences between a block and the text after it add up to zero, the
block occurs again; a number-theoretic transform yields these sums for all distances
at once, in whole numbers. Each distance found is then extended to both sides by
comparing words.

Blocks of ``n`` words serve the periods from ``2n - 1`` to ``4n - 2``: a run of two such
periods holds a whole block and its repetition, wherever the cuts fall. The work per
text grows as ``n log(n)**2`` for any text. A block is left out of the transform if one
of its words does not return within the longest of these distances, or if it and
all these distances lie in a run whose period is no longer than the block: there
it could only find multiples of that period.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIME = 15 * 2**27 + 1  # transforms of up to 2**27 values; products fit 64 bits
_GENERATOR = 31
_P = np.uint64(PRIME)
# Texts are searched together up to so many words, and transformed up to so many values.
_WORDS = 1 << 15
_VALUES = 1 << 17
_NEVER = 1 << 60


@lru_cache(maxsize=128)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """Powers 0 to ``size / 2`` of a primitive root of unity of order ``size``, as a column."""
    root = pow(_GENERATOR, (PRIME - 1) // size, PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    out = np.ones(size // 2, np.uint64)
    filled = 1
    while filled < len(out):
        out[filled:2 * filled] = out[:filled] * np.uint64(pow(root, filled, PRIME)) % _P
        filled *= 2
    return out[:, None]


def _less(values: np.ndarray) -> np.ndarray:
    """Values below two times the prime, brought below it: the difference wraps round if negative."""
    return np.minimum(values, values - _P)


def transform(values: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each column; the result is in bit-reversed order."""
    rows, columns = values.shape
    size = rows
    while size > 1:
        parts = values.reshape(rows // size, 2, size // 2, columns)
        out = np.empty_like(parts)
        out[:, 0] = _less(parts[:, 0] + parts[:, 1])
        out[:, 1] = (parts[:, 0] + _P - parts[:, 1]) * _roots(size, False) % _P
        values, size = out, size // 2
    return values.reshape(rows, columns)


def inverse_transform(values: np.ndarray) -> np.ndarray:
    """Undo ``transform``, but for a factor: each result is multiplied by the number of rows."""
    rows, columns = values.shape
    size = 2
    while size <= rows:
        parts = values.reshape(rows // size, 2, size // 2, columns)
        turned = parts[:, 1] * _roots(size, True) % _P
        out = np.empty_like(parts)
        out[:, 0] = _less(parts[:, 0] + turned)
        out[:, 1] = _less(parts[:, 0] + _P - turned)
        values, size = out, size * 2
    return values.reshape(rows, columns)


def repeated_blocks(
    text: np.ndarray, squares: np.ndarray, starts: np.ndarray, length: int, nearest: int, farthest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Which blocks occur again, and at which distance.

    ``text`` ends with a value that occurs nowhere else; ``squares`` are the running
    sums of its squared values. A sum that is a multiple of the prime without being
    zero gives a distance too many, never one too few.
    """
    size = 4 * length
    block = np.zeros((size, len(starts)), np.uint64)
    # Reversed, so that the product of the transforms sums products at equal places.
    block[-np.arange(length) % size] = text[starts + np.arange(length)[:, None]]
    after = text.take(starts + nearest + np.arange(size)[:, None], mode="clip")
    products = inverse_transform(transform(block) * transform(after) % _P)
    factor = np.uint64(2 * pow(size, -1, PRIME) % PRIME)
    at = starts + np.arange(nearest, farthest + 1)[:, None]
    last = len(squares) - 1
    sums = (
        squares[starts + length] - squares[starts]
        + squares[np.minimum(at + length, last)] - squares[np.minimum(at, last)]
    )
    same = sums % _P == products[:farthest - nearest + 1] * factor % _P
    distance, which = np.nonzero(same & (at + length <= last - 1))
    return which, distance + nearest


def extent(text: np.ndarray, start: int, distance: int) -> tuple[int, int]:
    """The stretch around ``start`` whose words all equal those ``distance`` places on."""
    first, last, step = start, start, 16
    while True:
        here = text[last:last + step]
        there = text[last + distance:last + distance + step]
        differ = here[:len(there)] != there
        if differ.any():
            last += int(differ.argmax())
            break
        last += len(there)
        if len(there) < step:
            break
        step *= 2
    step = 16
    while first > 0:
        low = max(0, first - step)
        differ = text[low:first] != text[low + distance:first + distance]
        if differ.any():
            first -= int(differ[::-1].argmax())
            break
        first, step = low, step * 2
    return first, last


def find_runs(codes: np.ndarray, shortest: int = 12) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``shortest`` words, in order.

    ``codes`` holds a positive number for each word, the same for equal words.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    again = np.flatnonzero(codes[order[1:]] == codes[order[:-1]])
    gap = np.full(n, _NEVER)
    gap[order[again]] = order[again + 1] - order[again]
    text = np.append(codes, 0).astype(np.uint64)
    squares = np.append(np.uint64(0), np.cumsum(text * text % _P))
    found: dict[tuple[int, int], int] = {}
    # Where the run of a short period ends that a word lies in.
    covered = np.zeros(n, np.int64)
    # A run of at least six words holds a block of two for each period up to six.
    length, nearest = (2 if shortest >= 6 else 1), 1
    while 2 * nearest <= n:
        farthest = 4 * length - 2
        blocks = n // length
        alive = (gap[:blocks * length] <= farthest).reshape(blocks, length).all(axis=1)
        for (start, end), period in found.items():
            if period <= length:
                np.maximum(covered[start:end], end, out=covered[start:end])
        starts = np.flatnonzero(alive) * length
        starts = starts[covered[starts] < starts + farthest + length]
        done: dict[int, int] = {}
        step = max(1, _VALUES // (4 * length))
        for i in range(0, len(starts), step):
            part = starts[i:i + step]
            which, distances = repeated_blocks(text, squares, part, length, nearest, farthest)
            found_at = part[which]
            fresh = covered[found_at] < found_at + distances + length
            found_at, distances = found_at[fresh], distances[fresh]
            order = np.lexsort((distances, found_at))
            for start, distance in zip(found_at[order].tolist(), distances[order].tolist()):
                if start < done.get(distance, 0):
                    continue
                first, last = extent(codes, start, distance)
                done[distance] = last
                if last - first >= max(distance, shortest - distance):
                    # A multiple of a period spans the same words as the period.
                    key = (first, last + distance)
                    found[key] = min(distance, found.get(key, distance))
        length, nearest = 2 * length, farthest + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _searched(texts: list[bytes], shortest: int) -> Iterator[tuple[list, bytes]]:
    """Runs of each text, and its words without the repetitions."""
    words = [t.split() for t in texts]
    ends = np.cumsum([len(w) for w in words])
    # The place of its last occurrence numbers a word; no two texts share a number.
    codes = np.empty(ends[-1], np.int64)
    for own, end in zip(words, ends.tolist()):
        number = dict(zip(own, range(end - len(own) + 1, end + 1)))
        codes[end - len(own):end] = [number[w] for w in own]
    runs: list[list] = [[] for _ in texts]
    for start, size, period in find_runs(codes, shortest):
        owner = int(np.searchsorted(ends, start, "right"))
        runs[owner].append((start - int(ends[owner]) + len(words[owner]), size, period))
    for own, of_text in zip(words, runs):
        if of_text:
            kept = np.ones(len(own), bool)
            for start, size, period in of_text:
                kept[start + period:start + size] = False
            own = [own[i] for i in np.flatnonzero(kept)]
        yield of_text, b" ".join(own)


def periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 12
) -> DataFrame:
    """All runs of each whole text, and the text without its repetitions.

    Words are runs of anything but space and the control characters 9 to 13,
    numbered from 0. Returns one row for each input row, whatever its id: the id,
    ``runs`` (an array of ``start``, ``length`` and ``period``, ordered by start and
    period) and ``collapsed``, the words joined by single spaces without those that any run
    contains after its first period. A null text has no words, and a text without words
    has no runs and an empty ``collapsed``. Texts of any length that Spark holds in a
    string are searched whole.
    """

    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed binary")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, waiting, size = [], [], 0
            for text in batch:
                waiting.append(text or b"")
                size += len(waiting[-1])
                if size > 6 * _WORDS:
                    out += _searched(waiting, shortest)
                    waiting, size = [], 0
            if waiting:
                out += _searched(waiting, shortest)
            yield pd.DataFrame({
                **{c: [[run[i] for run in runs] for runs, _ in out] for i, c in enumerate(("starts", "lengths", "periods"))},
                "collapsed": [collapsed for _, collapsed in out],
            })

    found = docs.select(F.col(id_col), search(F.col(text_col).cast("binary")).alias("found"))
    runs = F.arrays_zip(
        F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"), F.col("found.periods").alias("period")
    )
    return found.select(id_col, runs.alias("runs"), F.col("found.collapsed").cast("string").alias("collapsed"))


def run_figures(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row of figures for each result of ``periodic_runs``.

    ``n_runs``; of the longest run (the first of several) ``start``, ``length``, ``period``
    and ``exponent_milli``, its length in thousandths of the period, null without a
    run; and checksums of the list of runs and of the collapsed text.
    """
    longest = F.expr(
        "array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))"
    )
    listed = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        id_col, "n_runs",
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )
