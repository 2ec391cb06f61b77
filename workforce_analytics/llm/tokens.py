"""Token ids of many texts with a byte-level BPE vocabulary, for use inside tasks.

A space or line break between two words always starts a new token, so texts are
cut there and each distinct piece is encoded once and remembered. Ids equal
those of the ``tokenizers`` library for the same file: a token that the file adds to
the vocabulary, such as an end marker, is one id wherever its string stands.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence

import numpy as np

from .words import BLOCK_BYTES, RunHasher, mix

# The vocabulary's split pattern, as its publishers state it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space that only some libraries treat as such: texts with it are not cut.
_RARE_SPACE = re.compile("[\x1c-\x1f\x85\xa0  -     　]")
_SLOTS = 1 << 21
_POOL = 1 << 24


def encoder(tokenizer_file: str):
    """A ``tiktoken`` encoder with the vocabulary of a byte-level ``tokenizers`` file,
    and the ids of its added tokens."""
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary, added = content["model"]["vocab"], {t["content"]: t["id"] for t in content["added_tokens"]}
    # Printable bytes stand for themselves, the others for characters from 256 up.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {
        bytes(byte_of[c] for c in token): rank
        for token, rank in vocabulary.items()
        if token not in added
    }
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), added


class TextEncoder:
    """Encodes texts, remembering the pieces it has met in tables of fixed size."""

    def __init__(self, tokenizer_file: str):
        found, self._added = encoder(tokenizer_file)
        self._encode = found.encode_ordinary
        # Longer strings first, as the text is cut at the longest one that fits.
        strings = sorted(self._added, key=len, reverse=True)
        self._cut = re.compile("(" + "|".join(map(re.escape, strings)) + ")").split if strings else lambda t: [t]
        self._hash = RunHasher(0xC2B2AE3D27D4EB4F)
        self._byte = mix(np.arange(1, 257, dtype=np.uint64))
        self._gap = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(_SLOTS, np.uint64)
        self._starts = np.zeros(_SLOTS, np.int64)
        self._sizes = np.zeros(_SLOTS, np.int64)
        self._pool = np.zeros(1 << 16, np.uint32)
        self._used = 0

    def _learn(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._encode(p.decode()) for p in pieces]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        end = self._used + int(sizes.sum())
        if end > len(self._pool):
            self._pool = np.concatenate([self._pool, np.zeros(max(end, len(self._pool)), np.uint32)])
        self._pool[self._used:end] = np.fromiter((i for x in ids for i in x), np.uint32, end - self._used)
        starts = self._used + np.append(0, np.cumsum(sizes)[:-1])
        self._used = end
        return starts, sizes

    def _cuts(self, codes: np.ndarray) -> np.ndarray:
        """Positions inside a block before which a token surely starts."""
        gap = self._gap[codes]
        alone = np.zeros(len(codes), bool)
        alone[1:-1] = gap[1:-1] & ~gap[:-2] & ~gap[2:]
        breaks = np.flatnonzero(alone & (codes == 10))
        return np.concatenate([np.flatnonzero(alone & (codes == 32)), breaks, breaks + 1])

    def texts(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        parts = [self._cut(t) for t in texts]
        plain = self._plain([p for own in parts for p in own[::2]])
        for own in parts:
            ids = [next(plain)]
            for token in own[1::2]:
                ids += [np.array([self._added[token]], np.uint32), next(plain)]
            yield ids[0] if len(ids) == 1 else np.concatenate(ids)

    def _plain(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """The ids of each text without added tokens, in order."""
        at = 0
        while at < len(texts):
            block, size = [], 0
            while at < len(texts) and (not block or size + len(texts[at]) < BLOCK_BYTES):
                block.append(texts[at])
                size += len(texts[at])
                at += 1
            yield from self._block(block)

    def _block(self, texts: list[str]) -> Iterator[np.ndarray]:
        if self._used > _POOL:
            self._forget()
        raw = [t.encode("utf-8", "replace") for t in texts]
        begins = np.append(0, np.cumsum([len(r) for r in raw]))
        data = b"".join(raw)
        if not data:
            yield from (np.zeros(0, np.uint32) for _ in texts)
            return
        codes = np.frombuffer(data, np.uint8)
        cuts = self._cuts(codes)
        for i, text in enumerate(texts):
            if _RARE_SPACE.search(text):
                cuts = cuts[(cuts <= begins[i]) | (cuts >= begins[i + 1])]
        cuts = np.unique(np.concatenate([cuts, begins]))
        first, last = cuts[:-1], cuts[1:]
        keys = self._hash(self._byte[codes], first, last) | np.uint64(1)
        slots = (keys >> np.uint64(64 - 21)).astype(np.int64)
        starts, sizes = self._starts[slots], self._sizes[slots]
        missed = np.flatnonzero(self._keys[slots] != keys)
        if len(missed):
            new, where, back = np.unique(keys[missed], return_index=True, return_inverse=True)
            where = missed[where]
            new_starts, new_sizes = self._learn([data[a:b] for a, b in zip(first[where], last[where])])
            starts[missed], sizes[missed] = new_starts[back], new_sizes[back]
            slots = slots[where]
            self._keys[slots], self._starts[slots], self._sizes[slots] = new, new_starts, new_sizes
            # Pieces that share a slot: the last one assigned must own all three entries.
            clash = self._keys[slots] != new
            self._keys[slots[clash]] = 0
        ends = np.cumsum(sizes)
        ids = self._pool[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1])]
        bounds = np.append(0, ends)[np.searchsorted(cuts, begins)]
        yield from (ids[a:b] for a, b in zip(bounds[:-1], bounds[1:]))
