"""Benchmark questions in training documents, also with other numbers and names.

Texts are reduced to templates: numbers, names and units become placeholders and
all other words lower case. Windows of a document are looked up among those of the
benchmark, both word for word and as templates. Where one is found, document and
item are laid side by side and all windows that agree are counted, also those made
mostly of placeholders. The same value behind a placeholder must always change to the
same other value; windows where it changes otherwise than in most places are not
counted. Different values may become equal. Windows that agree word for word always
count.

A name is a capitalised word other than an article, a question word or the like.
One that opens a sentence may be a name or a plain word and is looked up as both.

An item is found if ``SHARE`` of its windows are, or ``RUN`` consecutive words as they
are. Items of fewer than ``SHORTEST`` words are found only word for word and whole.
Null and empty texts match nothing.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import WordHasher

WINDOW = 8
SHORTEST = 5
SHARE = 0.5
RUN = 13
# Items looked for in one pass over the documents; each task holds their templates.
ITEMS_PER_PASS = 20_000
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml l gal s sec min h hr hour hours minute minutes day days week weeks "
    "year years meter meters metre metres kilometers miles feet inches grams kilograms pounds liters litres "
    "dollars cents euros percent degrees kmh mph"
).split()
# Capitalised or not, these are no names.
NEVER_NAMES = (
    "a an the this that these those what which who whom whose when where why how if is are was were do does did can "
    "could should would will may must has have had i you he she it we they my your his her its our their there in on "
    "at of to for from by with and or but not no so then as each every all some any "
    "der die das ein eine wer wie wo wann warum welche welcher welches wenn ist sind "
    "le la les un une qui que quoi quel quelle quels quelles comment pourquoi combien est sont si "
    "el los las una qué quién cuál cuáles cómo cuándo dónde cuánto cuántos cuántas es son"
).split()
NUMBER, NAME, UNIT = 1, 2, 3
_SEPARATORS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_IS_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_IS_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_ENDS_SENTENCE = np.isin(np.arange(256), [10, 33, 46, 63])
_IN_NUMBER = np.isin(np.arange(256), [44, 46])


class TemplateReader:
    """Turns texts into word codes, with placeholders for numbers, names and units."""

    def __init__(self):
        self.hasher = WordHasher()
        self.units = np.sort(self.hasher.words(" ".join(UNITS).encode()))
        self.never_names = np.sort(self.hasher.words(" ".join(NEVER_NAMES).encode()))

    def template(self, data: bytes, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word hashes, codes with sentence openers as words, codes with them as names, and the texts' offsets."""
        codes = np.frombuffer(data, np.uint8)
        plain = np.frombuffer(data.translate(_SEPARATORS).lower(), np.uint8).copy()
        digit = _IS_DIGIT[codes]
        inside = np.zeros(len(codes), bool)
        inside[1:-1] = _IN_NUMBER[codes[1:-1]] & digit[:-2] & digit[2:]
        plain[inside] = codes[inside]
        text = plain.tobytes()
        starts, ends = self.hasher.spans(text)
        values = self.hasher.runs(text, starts, ends)
        marks = np.append(0, np.cumsum(_ENDS_SENTENCE[codes] & ~inside))
        before = np.append(0, ends[:-1]) if len(ends) else ends
        opens = marks[starts] > marks[before]
        offsets = np.searchsorted(starts, begins)
        opens[offsets[:-1][offsets[:-1] < len(starts)]] = True
        named = values.copy()
        named[np.isin(values, self.units)] = UNIT
        if len(starts):
            named[digit[starts]] = NUMBER
        plain_openers = named.copy()
        capital = np.flatnonzero(_IS_UPPER[codes[starts]])
        capital = capital[~np.isin(values[capital], self.never_names)]
        named[capital] = NAME
        plain_openers[capital[~opens[capital]]] = NAME
        return values, plain_openers, named, offsets


@dataclass
class Item:
    item_id: int
    codes: np.ndarray
    values: np.ndarray
    length: int


@dataclass
class WindowTable:
    """Hashes of windows in order, and where in which item they stand."""

    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray

    def __post_init__(self):
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.items, self.places = self.keys[order], self.items[order], self.places[order]
        # Most windows of a document are settled by one look into this table.
        self.known = np.zeros(1 << max(16, (16 * len(order)).bit_length()), bool)
        self.known[self._slots(self.keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64(len(self.known) - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the keys are known, with the first and last entry of each."""
        at = np.flatnonzero(self.known[self._slots(keys)])
        first, last = (np.searchsorted(self.keys, keys[at], side) for side in ("left", "right"))
        return at, first, last


def whole_windows(good: np.ndarray, length: int) -> np.ndarray:
    """Whether all words of each window are good."""
    return np.lib.stride_tricks.sliding_window_view(good, length).all(axis=1)


def usual_changes(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Whether each old value changes to the new value it has most often; in a tie it stays as it is."""
    pairs = list(zip(old.tolist(), new.tolist()))
    votes = Counter(pairs)
    usual = dict(sorted(votes, key=lambda pair: (votes[pair], pair[0] == pair[1])))
    return np.array([usual[a] == b for a, b in pairs], bool)


class Benchmark:
    """Some items, indexed by the hashes of their windows: word for word and as templates."""

    def __init__(self, rows: list[tuple[int, str]]):
        reader = TemplateReader()
        self.items, entries = [], defaultdict(list)
        for item_id, text in rows:
            data = (text or "").encode()
            values, plain_openers, codes, _ = reader.template(data, np.array([0, len(data) + 1]))
            length = min(WINDOW, len(codes))
            if not length:
                continue
            for words in (values, plain_openers, codes):
                plain = np.lib.stride_tricks.sliding_window_view(words > UNIT, length).sum(axis=1)
                # A template of placeholders alone says nothing; one without any is the words themselves.
                telling = (plain * 2 >= length) & (plain < length) & (length >= SHORTEST)
                places = np.flatnonzero(telling | (words is values))
                keys = reader.hasher.windows(words, length)[places]
                entries[length].append((keys, np.full(len(places), len(self.items)), places))
            self.items.append(Item(item_id, codes, values, length))
        self.windows = {n: WindowTable(*map(np.concatenate, zip(*parts))) for n, parts in entries.items()}

    def line_up(self, readings: list[np.ndarray], offsets: np.ndarray, hasher: WordHasher) -> np.ndarray:
        """Distinct rows ``(text, item, shift)`` where texts and items share a window."""
        found = [np.empty((0, 3), np.int64)]
        for length, table in self.windows.items():
            for words in readings:
                at, first, last = table.find(hasher.windows(words, length))
                text = np.searchsorted(offsets, at, side="right") - 1
                counts = np.where(at + length <= offsets[text + 1], last - first, 0)
                entry = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                shift = np.repeat(at, counts) - table.places[entry]
                found.append(np.stack([np.repeat(text, counts), table.items[entry], shift], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def find(
        self, values: np.ndarray, plain_openers: np.ndarray, codes: np.ndarray, offsets: np.ndarray, hasher: WordHasher
    ) -> Iterator[tuple]:
        """``(text, item id, share of its windows, verbatim)`` for the items in a block of texts."""
        rows = self.line_up([values, plain_openers, codes], offsets, hasher).tolist()
        for (text, number), shifts in groupby(rows, key=lambda row: row[:2]):
            item = self.items[number]
            found = np.zeros(len(item.codes) - item.length + 1, bool)
            exact, long_run = found.copy(), False
            for *_, shift in shifts:
                at = np.arange(len(item.codes)) + shift
                inside = (at >= offsets[text]) & (at < offsets[text + 1])
                at = at.clip(0, len(values) - 1)
                same = inside & (item.values == values[at])
                slots = inside & (item.codes <= UNIT) & (item.codes == codes[at])
                exact |= whole_windows(same, item.length)
                long_run |= len(same) >= RUN and whole_windows(same, RUN).any()
                alike = whole_windows(same | slots, item.length)
                words = np.unique(np.add.outer(np.flatnonzero(alike), np.arange(item.length)))
                words = words[slots[words]]
                good = same | slots
                good[words] = usual_changes(item.values[words], values[at[words]])
                found |= whole_windows(good, item.length)
            found |= exact
            if long_run or found.mean() >= SHARE:
                yield text, item.item_id, found.mean(), bool((found == exact).all())


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item found in it.

    Returns the document's id, ``item_id``, ``share`` (of the item's windows that
    were found) and ``verbatim`` (false if numbers, names or units were changed).
    Documents without an id are left out.
    The documents are read once per ``ITEMS_PER_PASS`` items, without a shuffle.
    """
    items = benchmark.select(F.col(item_id_col).cast("long").alias("i"), F.col(item_text_col).alias("t")).distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    texts = docs.dropna(subset=[id_col]).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))

    def search(known: Benchmark):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            reader = TemplateReader()
            for batch in batches:
                ids, rows = batch["id"].to_numpy(), []
                for first, data, begins in reader.hasher.blocks([t or b"" for t in batch["text"]]):
                    readings = reader.template(data, begins)
                    for text, *match in known.find(*readings, reader.hasher):
                        rows.append((ids[first + text], *match))
                yield pd.DataFrame(rows, columns=["id", "item_id", "share", "verbatim"])

        return run

    found = None
    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("i", "t"), F.lit(passes)) == number).collect()
        matches = texts.mapInPandas(
            search(Benchmark([tuple(r) for r in part])), "id long, item_id long, share double, verbatim boolean"
        )
        found = matches if found is None else found.union(matches)
    return found.withColumnRenamed("id", id_col)


def contaminated_documents(spark, root: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return find_benchmark_items(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    )
