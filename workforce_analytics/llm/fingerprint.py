"""Lempel-Ziv fingerprints: documents that compress alike look alike.

Each text is cut into short words (long ones into pieces of eight characters)
and parsed from left to right into phrases, a phrase being the shortest run of
words not yet in the text's dictionary. The hashed phrase
set is summarised by one minimum per bin (one-permutation min-hashing), written
as a hexadecimal string. The likeness of two fingerprints estimates the share
of phrases the texts have in common (Raff and Nicholas, KDD 2017; Li, Owen and
Zhang, NIPS 2012).

A null text counts as empty. Texts without a phrase have a fingerprint of empty
bins; two such fingerprints are fully alike, and one is unlike any other.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import RunHasher, mix

BINS = 128
_CHAR_BASE = 0xA24BAED4963EE407
_EMPTY = 0xFFFF
_WORDS = re.compile(r"\s?\S{1,8}|\s").findall


def phrases(text: str) -> list[str]:
    """The dictionary phrases of a text, in order; an unfinished last one is left out."""
    seen: dict[str, None] = {}
    phrase = ""
    for word in _WORDS(text):
        phrase += word
        if phrase not in seen:
            seen[phrase] = None
            phrase = ""
    return list(seen)


def signature(text: str, hasher: RunHasher, bins: int = BINS) -> np.ndarray:
    """Smallest 16-bit phrase hash of each bin; 65535 marks an empty bin."""
    out = np.full(bins, _EMPTY, np.uint16)
    found = phrases(text)
    if found:
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        hashes = hasher(mix(chars.astype(np.uint64) + np.uint64(1)), np.append(0, ends[:-1]), ends)
        hashes.sort()
        hashes = hashes[::-1]  # the smallest of a bin is assigned last and stays
        values = np.minimum(hashes >> np.uint64(32 + 16), np.uint64(_EMPTY - 1))
        out[(hashes % np.uint64(bins)).astype(np.int64)] = values.astype(np.uint16)
    return out


def fingerprints(*texts: Column | str, bins: int = BINS) -> Column:
    """Array of the fingerprints of several text columns.

    Texts that recur in a batch, in whichever column, are parsed once.
    """

    @F.pandas_udf("array<string>")
    def parse(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        hasher = RunHasher(_CHAR_BASE)
        for columns in batches:
            done: dict[str, str] = {}
            for text in itertools.chain(*columns):
                text = text or ""
                if text not in done:
                    done[text] = signature(text, hasher, bins).astype(">u2").tobytes().hex()
            yield pd.Series([[done[t or ""] for t in row] for row in zip(*columns)])

    # A second argument keeps the call in its form for one text column, too.
    return F.slice(parse(*texts, F.lit("")), 1, len(texts))


def fingerprint(text: Column | str, bins: int = BINS) -> Column:
    """Fingerprint of a text column."""
    return fingerprints(text, bins=bins)[0]


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimated share of common phrases of two fingerprints of equal size, 0 to 1.

    Null when either fingerprint is null.
    """

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        known = (a.notna() & b.notna()).to_numpy()
        out = np.full(len(a), np.nan)
        if known.any():
            x, y = (
                np.frombuffer(bytes.fromhex("".join(s[known])), ">u2").reshape(known.sum(), -1)
                for s in (a, b)
            )
            both_empty = ((x == _EMPTY) & (y == _EMPTY)).sum(axis=1)
            used = x.shape[1] - both_empty
            same = (x == y).sum(axis=1) - both_empty
            out[known] = np.where(used > 0, same / np.maximum(used, 1), 1.0)
        return pd.Series(out).astype(object).where(known, None)

    return compare(left, right)
