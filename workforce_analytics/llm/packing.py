"""Packing documents into training sequences of fixed length.

Documents are tokenised and closed with an end token; only those longer than a
sequence are cut. The pieces are then grouped into as few sequences as possible
by a grouping genetic algorithm (Falkenauer, 1996): crossover injects whole
well-filled sequences of one parent into another, drops the pieces that would
appear twice, and best-fits the displaced ones.

Pieces are dealt into shards of some thousands. For each shard several islands
evolve in tasks of their own; their best packings then migrate into a common
population, which evolves further and yields the result. Shards only differ in
their last, part-filled sequence, so dealing costs next to no space.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..storage import materialize
from .tokens import TextEncoder

SHARD = 4000
ISLANDS = 3
GENERATIONS = 6
PIECES = "id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(
    docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Pieces ``(id, piece, start, length, ids_crc32)`` of every document.

    The first piece of a long document takes what the full ones leave over. A
    null text counts as empty and holds the end token alone.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer_file)
        for batch in batches:
            rows = []
            for key, ids in zip(batch["id"], encoder.texts([t or "" for t in batch["text"]])):
                ids = np.append(ids, np.uint32(end_id))
                start, end = 0, (len(ids) - 1) % capacity + 1
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((key, piece, start, end - start, zlib.crc32(ids[start:end].astype("<u4"))))
                    start, end = end, end + capacity
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    texts = docs.dropna(subset=[id_col]).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(cut, PIECES)


def load(sizes: list[int], items: list[int]) -> int:
    """Tokens in a bin."""
    return sum([sizes[i] for i in items])


def best_fit(sizes: list[int], items: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Add items, largest first, each to the fullest bin that still takes it."""
    room = sorted((capacity - load(sizes, b), i) for i, b in enumerate(bins))
    for item in sorted(items, key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, target = room.pop(at)
        else:
            left, target = capacity, len(bins)
            bins.append([])
        bins[target].append(item)
        if left > size:
            insort(room, (left - size, target))
    return bins


def crossover(sizes: list[int], giver: list, taker: list, capacity: int, rng) -> list[list[int]]:
    """A child of ``taker`` with some of the fullest bins of ``giver``."""
    fill = np.array([load(sizes, b) for b in giver]) / capacity
    given = [list(giver[i]) for i in np.flatnonzero(rng.random(len(giver)) < 0.5 * fill ** 8)]
    taken = {item for b in given for item in b}
    kept, displaced = [], []
    for b in taker:
        if taken.isdisjoint(b):
            kept.append(list(b))
        else:
            displaced += [i for i in b if i not in taken]
    # Poorly filled bins are opened again, so the child can improve on both.
    kept.sort(key=lambda b: -load(sizes, b))
    for _ in range(min(len(kept), 1 + len(kept) // 20)):
        displaced += kept.pop()
    return best_fit(sizes, displaced, given + kept, capacity)


def fitness(sizes: list[int], bins: list[list[int]], capacity: int) -> tuple[int, float]:
    """Fewer bins first, then unevenly filled ones, which leave room to improve."""
    return -len(bins), sum([(load(sizes, b) / capacity) ** 2 for b in bins])


def evolve(sizes: list[int], elites: list, capacity: int, generations: int, seed: int) -> list[list[int]]:
    """The best packing after some generations; ``elites`` may be empty."""
    rng = np.random.default_rng(seed)
    least = -(-sum(sizes) // capacity)
    packings = list(elites) or [best_fit(sizes, list(range(len(sizes))), [], capacity)]
    if not elites:
        for _ in range(2):
            bins: list[list[int]] = []
            for part in np.array_split(rng.permutation(len(sizes)), 8):
                bins = best_fit(sizes, part.tolist(), bins, capacity)
            packings.append(bins)
    ranked = [(fitness(sizes, p, capacity), p) for p in packings]
    for _ in range(generations):
        ranked.sort(key=lambda r: r[0], reverse=True)
        if -ranked[0][0][0] == least:
            break
        a, b, c = (p for _, p in (ranked * 3)[:3])
        children = [crossover(sizes, x, y, capacity, rng) for x, y in ((b, a), (a, b), (c, a))]
        ranked = ranked[:2] + [(fitness(sizes, p, capacity), p) for p in children]
    return max(ranked, key=lambda r: r[0])[1]


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces ``(row, length, ...)``; ``row`` is unique."""
    keys = ["row"]
    open_pieces = pieces.filter(F.col("length") < capacity)
    shards = max(1, -(-open_pieces.count() // SHARD))
    dealt = open_pieces.select(*keys, "length", F.pmod(F.xxhash64(*keys), F.lit(shards)).alias("shard"))

    def bins_of(rows: pd.DataFrame, column: str) -> list[list[int]]:
        return [list(g) for g in rows.groupby(column).indices.values()]

    def evolve_island(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(keys, ignore_index=True)
        seed = int(rows["shard"][0]) * ISLANDS + int(rows["island"][0])
        packed = evolve(rows["length"].tolist(), [], capacity, GENERATIONS, seed)
        number = np.empty(len(rows), np.int64)
        number[[i for b in packed for i in b]] = np.repeat(np.arange(len(packed)), [len(b) for b in packed])
        return rows.assign(bin=number)

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        """The islands' elites meet, evolve on, and the best packing is laid out."""
        wide = rows.pivot_table(index=[*keys, "length"], columns="island", values="bin").reset_index()
        elites = [bins_of(wide, island) for island in range(ISLANDS)]
        sizes = wide["length"].tolist()
        packed = evolve(sizes, elites, capacity, GENERATIONS, int(rows["shard"].iloc[0]))
        order = [i for items in packed for i in items]
        out = wide.loc[order, keys].reset_index(drop=True)
        out["bin"] = np.repeat(np.arange(len(packed)), [len(b) for b in packed])
        length = wide["length"][order].reset_index(drop=True)
        out["offset"] = length.groupby(out["bin"]).cumsum() - length
        out["sequence_id"] = int(rows["shard"].iloc[0]) * 2 * SHARD * 4 + out["bin"]
        return out[[*keys, "sequence_id", "offset"]]

    islands = dealt.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
    placed = (
        islands.repartition(2 * ISLANDS * shards, "shard", "island")
        .groupBy("shard", "island")
        .applyInPandas(evolve_island, "row long, length long, shard long, island int, bin long")
        .groupBy("shard")
        .applyInPandas(settle, "row long, sequence_id long, offset long")
    )
    # A full piece is a sequence by itself; negative numbers keep the two kinds apart.
    alone = pieces.filter(F.col("length") >= capacity).select(
        "*", (-F.monotonically_increasing_id() - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return pieces.join(placed, keys).unionByName(alone)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity``.

    Returns one row per piece: the document's id, ``piece`` from 0, ``start``
    (tokens of the document before it), ``length``, ``ids_crc32`` (checksum of
    its ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset`` in
    it. Sequences are filled from 0 without gaps. Rows without an id are left out;
    repeated rows are all packed.
    """
    pieces = token_pieces(docs, id_col, text_col, tokenizer_file, capacity, end_id)
    numbered = materialize(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    return pack_pieces(numbered, capacity).drop("row").withColumnRenamed("id", id_col)


def packed_documents(spark, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents table in sequences of 1024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(
        spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json")
    )
