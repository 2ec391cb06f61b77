"""Groups of near-duplicate documents by b-bit min-hashing.

A document's set holds the hashes of its distinct word shingles. Of each of its
minimum hashes only the low bits are kept, packed into a few machine words (Li
and Koenig, WWW 2010). Bands of full minima bring likely partners together, bit
counts of the packed signatures give a similarity corrected for chance
agreement, and whole shingle sets settle what is linked.

Equal sets are collapsed to their first document before any of this, so a group
of copies costs no more than one document. Within a band or a candidate group,
a search over not yet reached members finds a spanning forest instead of all
pairs. Groups beyond ``BLOCK`` members are dealt into blocks, and each pair of
blocks is searched by a task of its own: no task holds more than two blocks,
and no link is lost.

Null and empty texts have no shingles and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import materialize
from .bit_table import bit_table, maybe_in
from .blocks import in_block_pairs
from .components import connected_components
from .words import WordHasher

BANDS = 32
ROWS = 5
BITS = 4
BLOCK = 4096
# Five standard deviations of the estimate from 160 minima near 0.8 and above.
MARGIN = 0.15


def shingle_sets(
    texts: list[bytes], shingle: int, hasher: WordHasher
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks ``(first text, shingle hashes, offsets)`` of the texts' distinct shingles."""
    for first, words, offsets in hasher.texts([t.lower() for t in texts]):
        windows = hasher.windows(words, shingle)
        sets = []
        for start, end in zip(offsets[:-1], offsets[1:]):
            if end - start >= shingle:
                sets.append(np.unique(windows[start:end - shingle + 1]))
            else:
                sets.append(hasher.windows(words[start:end], end - start)[:int(end > start)])
        sizes = np.array([len(s) for s in sets])
        yield first, np.concatenate(sets), np.append(0, np.cumsum(sizes))


def minima(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``BANDS * ROWS`` minimum hashes of each non-empty set, one row per set."""
    factors = np.random.default_rng(7).integers(0, 1 << 31, BANDS * ROWS, np.uint32) * 2 + 1
    low = (hashes >> np.uint64(20)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(low * f, offsets) for f in factors], axis=1)


def pack(values: np.ndarray) -> np.ndarray:
    """Signatures of the low ``BITS`` bits, as rows of 64-bit words."""
    low = (values[:, :, None] >> np.arange(BITS, dtype=np.uint32)) & 1
    planes = np.packbits(low.transpose(0, 2, 1).astype(np.uint8), axis=2)
    width = -planes.shape[2] % 8
    return np.pad(planes, ((0, 0), (0, 0), (0, width))).reshape(len(values), -1).view(np.uint64)


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to others, corrected for chance agreement."""
    unlike = (others ^ one).reshape(len(others), BITS, -1)
    unlike = np.bitwise_or.reduce(unlike, axis=1)
    agree = 1 - np.bitwise_count(unlike).sum(axis=1) / (BANDS * ROWS)
    chance = 0.5 ** BITS
    return (agree - chance) / (1 - chance)


def spanning_forest(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all members joined by any links.

    ``linked(i, others)`` tells which of ``others`` member i is linked to. It is
    asked only about members not reached yet.
    """
    left, found = np.arange(n), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            hit = linked(node, left)
            found += [(node, other) for other in left[hit]]
            queue += list(left[hit])
            left = left[~hit]
    return found


def _forests(members: DataFrame, node: str, data: str, search: Callable) -> DataFrame:
    """Links ``(a, b)`` found by ``search(list of data)`` within each ``group``."""

    def whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []
        for batch in batches:
            last = batch["group"].iloc[-1]
            cut = int(np.searchsorted(batch["group"].to_numpy(), last))
            if cut or (kept and kept[-1]["group"].iloc[-1] != last):
                yield pd.concat([*kept, batch.iloc[:cut]])
                kept = []
            kept.append(batch.iloc[cut:])
        if kept:
            yield pd.concat(kept)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(b for b in batches if len(b)):
            groups, nodes, values = (rows[c].to_numpy() for c in ("group", node, data))
            edges = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
            a, b = [], []
            for start, end in zip(edges, np.append(edges[1:], len(rows))):
                if end - start > 1:
                    for i, j in search(values[start:end]):
                        a.append(nodes[start + i])
                        b.append(nodes[start + j])
            yield pd.DataFrame({"a": a, "b": b}, dtype="int64")

    return (
        members.select("group", node, data)
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInPandas(run, "a long, b long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` per cent alike.

    Words are compared with A to Z in lower case. Returns ``(id, n_shingles,
    component_id, kept)``: the size of the set, the smallest id reachable over
    links, and whether the document is that one. ``id_col`` must be a unique
    whole number; rows without one are left out. Repeated rows are all returned.
    Texts with fewer words than a shingle have one shingle.
    """
    texts = docs.dropna(subset=[id_col]).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("t"))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            ids = batch["id"].to_numpy()
            for first, hashes, offsets in shingle_sets([t or b"" for t in batch["t"]], shingle, hasher):
                sizes = np.diff(offsets)
                full = np.flatnonzero(sizes)
                out = pd.DataFrame({"id": ids[first:first + len(sizes)], "n_shingles": sizes})
                for name in ("set_key", "bands", "packed"):
                    out[name] = None
                if len(full):
                    starts = offsets[:-1][full]
                    mins = minima(hashes, starts)
                    keys = np.stack([
                        np.add.reduceat(hashes, starts), np.bitwise_xor.reduceat(hashes * hashes, starts),
                    ], axis=1)
                    number = np.arange(BANDS, dtype=np.uint64)
                    bands = np.zeros((len(full), BANDS), np.uint64) + number
                    for row in range(ROWS):
                        bands = (bands ^ mins[:, row::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
                        bands ^= bands >> np.uint64(29)
                    packed = pack(mins)
                    for name, rows in (("set_key", [k.tobytes() for k in keys]),
                                       ("bands", list(bands.view(np.int64))),
                                       ("packed", [p.tobytes() for p in packed])):
                        column = np.full(len(sizes), None, object)
                        column[full] = pd.Series(rows, dtype=object)
                        out[name] = column
                yield out

    sketches = materialize(
        texts.mapInPandas(
            sketch, "id long, n_shingles long, set_key binary, bands array<long>, packed binary"
        ),
        "sketches",
    )
    # One document stands for all with the same set.
    classes = sketches.filter("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("id").alias("first"))
    member = sketches.select("id", "n_shingles", "set_key").join(
        classes, ["set_key", "n_shingles"], "left"
    ).select("id", "n_shingles", F.coalesce("first", "id").alias("first"))
    firsts = sketches.join(classes.select(F.col("first").alias("id")), "id", "left_semi")

    # Bands with more than one member, and what their signatures say.
    banded = firsts.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    in_bands = banded.join(shared, "band").join(firsts.select("id", "packed"), "id")
    floor = percent / 100 - MARGIN

    def likely(signatures: np.ndarray) -> list[tuple[int, int]]:
        packed = np.frombuffer(b"".join(signatures), np.uint64).reshape(len(signatures), -1)
        return spanning_forest(len(packed), lambda i, others: estimate(packed[i], packed[others]) >= floor)

    likely_links = _forests(in_block_pairs(in_bands, "band", "id", BLOCK), "id", "packed", likely)
    candidates = materialize(connected_components(likely_links), "candidates")

    # Whole sets of the candidates decide.
    sizes = candidates.groupBy("component").agg(F.count("*").alias("n"))
    grouped = candidates.join(sizes, "component").withColumnRenamed("node", "id")

    def whole_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            sets = []
            for _, hashes, offsets in shingle_sets([t or b"" for t in batch["t"]], shingle, hasher):
                sets += [hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pd.DataFrame({"id": batch["id"], "component": batch["component"], "n": batch["n"], "shingles": sets})

    def linked(shingles: np.ndarray) -> list[tuple[int, int]]:
        sets = [np.frombuffer(s, np.uint64) for s in shingles]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column = np.unique(np.concatenate(sets), return_inverse=True)
        # Postings: which sets hold each shingle.
        order = np.argsort(column, kind="stable")
        holders, begins = owner[order], np.append(0, np.cumsum(np.bincount(column)))
        parts = np.split(column, np.cumsum(sizes)[:-1])

        def test(i: int, others: np.ndarray) -> np.ndarray:
            starts, counts = begins[parts[i]], begins[parts[i] + 1] - begins[parts[i]]
            at = np.repeat(starts - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
            common = np.bincount(holders[at], minlength=len(sets))[others]
            return 100 * common >= percent * (sizes[i] + sizes[others] - common)

        return spanning_forest(len(sets), test)

    known = bit_table(candidates.select(F.xxhash64("node").alias("hash")), "hash")
    sets = texts.filter(maybe_in(known, F.xxhash64("id"))).join(grouped, "id").mapInPandas(
        whole_sets, "id long, component long, n long, shingles binary"
    )
    links = _forests(in_block_pairs(sets, "component", "id", BLOCK), "id", "shingles", linked)
    groups = connected_components(links)
    found = member.join(groups, member["first"] == groups["node"], "left")
    component = F.coalesce("component", "first")
    return found.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def document_groups(spark, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, 85 per cent."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicates(docs, shingle=3, percent=85)
