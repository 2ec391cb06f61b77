"""Removal of passages that an earlier document already contains.

A passage is a window of consecutive words. Comparing all windows of all
documents at once would shuffle the corpus many times over, so the work narrows:

1. Each window is represented by its anchor, the smallest hash among its short
   word groups. Equal windows have equal anchors. Neighbouring windows mostly
   share one, and those that do form a segment.
2. Anchors of a single document are settled. Equal segments are copies: only the
   first document's needs a closer look.
3. Anchors with different segments go to shards. Each shard builds an FM-index
   over the words of its segments, and backward search finds for every window
   the first document that has it.

Anchors with more segments than two times ``BLOCK`` are dealt into blocks, and
pairs of blocks are searched by tasks of their own, so a passage that countless documents
share never fills a task. Sets of anchors travel as bit tables of fixed size; a
false hit there costs time but changes no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import materialize
from .bit_table import bit_table, in_table, maybe_in
from .blocks import in_block_pairs
from .fm_index import FMIndex
from .words import WordHasher

GROUP = 10
BLOCK = 8192
# Windows searched one after the other.
STRETCH = 256


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def segments(words: np.ndarray, window: int, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each segment of a text."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, int), np.empty(0, int)
    group = min(GROUP, window)
    anchors = sliding_minimum(hasher.windows(words, group), window - group + 1).view(np.int64)
    starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    return anchors[starts], starts, np.diff(np.append(starts, len(anchors)))


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50,
    keep_spacing: bool = False,
) -> DataFrame:
    """Remove each word covered by a window that also starts in a document with a smaller id.

    Words are runs of anything but space and the control characters 9 to 13.
    Returns the id, ``n_words``, ``n_removed`` and ``kept``: the remaining words
    joined by single spaces. With ``keep_spacing`` texts that lose nothing are
    returned as they are. ``id_col`` must be a unique whole number;
    rows without one are left out. A null text has no words.
    """
    texts = docs.dropna(subset=[id_col]).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("t"))

    def by_document(batches: Iterator[pd.DataFrame]):
        hasher = WordHasher()
        for batch in batches:
            ids = batch["id"].to_numpy()
            for first, words, offsets in hasher.texts([t or b"" for t in batch["t"]]):
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    if b - a >= window:
                        yield ids[first + i], words[a:b], hasher

    def in_batches(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
        """Join per-document arrays into frames; the first value is the document's id."""
        kept, size = [], 0
        for key, *values in rows:
            if len(values[0]):
                kept.append([np.full(len(values[0]), key), *values])
                size += len(values[0])
            if size > 20_000:
                yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*kept)))))
                kept, size = [], 0
        if kept:
            yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*kept)))))

    def find_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            for key, words, hasher in by_document(batches):
                anchor, start, count = segments(words, window, hasher)
                content = hasher.word_runs(words, start, start + count + window - 1).view(np.int64)
                yield key, anchor, content, start, count

        yield from in_batches(rows(), ["id", "anchor", "content", "start", "count"])

    every = materialize(
        texts.mapInPandas(find_segments, "id long, anchor long, content long, start int, count int"), "segments"
    )
    # Copies of a segment follow the first document that has it.
    distinct = every.groupBy("anchor", "content").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shared = materialize(
        distinct.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("first").alias("a"), F.max("last").alias("b"))
        .filter("a < b").select("anchor", "n"),
        "shared",
    )
    found = every.filter(maybe_in(bit_table(shared, "anchor"), "anchor"))
    mixed = shared.filter("n > 1")
    mixed_table = bit_table(mixed, "anchor")
    unsettled_ids = found.filter(maybe_in(mixed_table, "anchor")).select(F.xxhash64("id").alias("hash"))
    ids_table = bit_table(unsettled_ids, "hash")

    def find_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, words, hasher in by_document(batches):
            anchor, start, count = segments(words, window, hasher)
            hit = in_table(mixed_table, anchor)
            if hit.any():
                anchor, start, end = anchor[hit], start[hit], (start + count + window - 1)[hit]
                yield pd.DataFrame({
                    "anchor": anchor, "content": hasher.word_runs(words, start, end).view(np.int64),
                    "first": key, "words": [words[a:b].tobytes() for a, b in zip(start, end)],
                })

    unsettled = (
        texts.filter(maybe_in(ids_table, F.xxhash64("id")))
        .mapInPandas(find_words, "anchor long, content long, first long, words binary")
        .groupBy("anchor", "content")
        .agg(F.min("first").alias("first"), F.first("words").alias("words"))
        .join(mixed, "anchor")
    )
    shards = max(1, -(-mixed.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // BLOCK))
    # Small groups share a shard; pairs of blocks of a large one are shards of their own.
    dealt = in_block_pairs(unsettled, "anchor", "content", BLOCK).select(
        "content", "first", "words",
        F.when(F.col("n") > 2 * BLOCK, F.col("group"))
        .otherwise(F.pmod(F.xxhash64("anchor"), F.lit(shards))).alias("shard"),
    )

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        """First document of each window of each segment, as far as this shard knows."""
        parts = [np.frombuffer(w, np.uint64) for w in rows["words"]]
        lengths = np.array([len(p) for p in parts])
        firsts = rows["first"].to_numpy()
        words = np.concatenate(parts)
        _, numbers = np.unique(words, return_inverse=True)
        # Word number 0 parts the segments and is in no pattern.
        begins = np.cumsum(lengths + 1) - lengths - 1
        text = np.zeros(begins[-1] + lengths[-1] + 1, np.int64)
        places = np.arange(len(numbers)) + np.repeat(np.arange(len(parts)), lengths)
        text[places] = numbers + 1
        counts = lengths - window + 1
        index = FMIndex(text, window)
        # Long segments are searched in stretches, side by side.
        pieces = -(-counts // STRETCH)
        number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        sizes = np.minimum(np.repeat(counts, pieces) - number * STRETCH, STRETCH)
        ends = np.repeat(begins, pieces) + number * STRETCH + sizes + window - 1
        document = np.repeat(firsts, lengths + 1)[index.suffixes]
        owners = np.minimum.reduceat(document, index.classes)[index.find_runs(text, ends, sizes)]
        return pd.DataFrame({
            "content": rows["content"].to_numpy(), "owners": np.split(owners, np.cumsum(counts)[:-1]),
        })

    # Searching costs far more than its rows weigh, so the number of tasks follows the shards.
    searched = dealt.repartition(4 * shards, "shard").groupBy("shard").applyInPandas(
        search, "content long, owners array<long>"
    )
    # Blocks of one anchor answer separately; the smallest id counts.
    owners = searched.groupBy("content").agg(F.collect_set("owners").alias("all")).select(
        "content",
        F.expr("aggregate(all, all[0], (x, y) -> zip_with(x, y, (a, b) -> least(a, b)))").alias("owners"),
    )
    first = found.groupBy("content").agg(F.min("id").alias("first"))
    repeated = (
        found.join(first, "content")
        .join(owners, "content", "left")
        .select("id", "start", "count", F.coalesce("owners", F.array("first")).alias("owners"))
        .filter(F.exists("owners", lambda o: o < F.col("id")))
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "count", "owners")).alias("runs"))
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text, runs in batch[["id", "t", "runs"]].itertuples(index=False):
                words = (text or b"").split()
                if runs is None:
                    out.append((key, len(words), 0, text if keep_spacing else b" ".join(words)))
                    continue
                edges = np.zeros(len(words) + 1, np.int64)
                for run in runs:
                    later = np.asarray(run["owners"]) < key
                    at = run["start"] + (np.flatnonzero(later) if len(later) > 1 else np.arange(run["count"]))
                    at = at[at + window <= len(words)]
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + window, -1)
                kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
                out.append((key, len(words), len(words) - len(kept), b" ".join([words[i] for i in kept])))
            yield pd.DataFrame(out, columns=["id", "n_words", "n_removed", "kept"])

    result = texts.join(repeated, "id", "left").mapInPandas(
        cut, "id long, n_words long, n_removed long, kept binary"
    )
    return result.select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("kept").cast("string"))


def documents_without_repeats(spark, root: str) -> DataFrame:
    """The documents table without passages of 50 words that earlier documents hold."""
    found = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
