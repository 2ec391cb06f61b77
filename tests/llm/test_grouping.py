"""Near duplicates, repeated passages and packing against brute force on small rows."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest

from workforce_analytics.llm import near_duplicates as nd
from workforce_analytics.llm.components import connected_components
from workforce_analytics.llm.fm_index import FMIndex
from workforce_analytics.llm.packing import pack_documents
from workforce_analytics.llm.repeated_passages import remove_repeated_passages
from workforce_analytics.llm.tokens import TextEncoder
from workforce_analytics.llm.words import WordHasher

SCHEMA = "doc_id long, text string, component string, kept string, id int"


def frame(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, 7) for i, t in texts], SCHEMA)


def prose(rng, n):
    return " ".join(rng.choice("abcdefghij") + str(rng.randrange(400)) for _ in range(n))


def edited(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = "edit%d" % rng.randrange(10**6)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [prose(rng, 150) for _ in range(6)]
    rows = base + [edited(rng, b, n) for b in base for n in (1, 2, 4, 8, 30)] + [base[0]] * 3
    rows += ["\t".join(base[1].split()), base[2].upper(), None, "", " \n", "one", "one two", "ONE  two", "é x\xa0y"]
    rows += [prose(rng, 20) + " " + " ".join(base[3].split()[40:100]) + " " + prose(rng, 20) for _ in range(5)]
    rng.shuffle(rows)
    return list(enumerate(rows, start=-3))


def shingles(text, n):
    words = (text or "").encode().lower().split()
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


@pytest.mark.parametrize("size, percent, block", [(3, 85, 4096), (5, 80, 4096), (3, 85, 4)])
def test_near_duplicates_match_all_pairs(spark, texts, monkeypatch, size, percent, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    sets = {i: shingles(t, size) for i, t in texts}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        union = len(sets[a] | sets[b])
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * union:
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    found = nd.near_duplicates(frame(spark, texts), shingle=size, percent=percent).collect()
    assert {tuple(r) for r in found} == {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def test_repeated_passages_match_window_search(spark, texts):
    first, want = {}, {}
    for i, text in sorted(texts):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at:at + 50]), i) < i:
                gone.update(range(at, at + 50))
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone).decode()
        want[i] = (i, len(words), len(gone), kept)
    found = remove_repeated_passages(frame(spark, texts)).collect()
    assert {tuple(r) for r in found} == set(want.values())
    assert sum(r.n_removed > 0 for r in found) > 5


def test_words_with_hashes_alike_in_half_stay_apart(spark):
    words = [f"w{i}" for i in range(300_000)]
    halves = WordHasher().words(" ".join(words).encode()) >> np.uint64(32)
    order = np.argsort(halves)
    at = np.flatnonzero(halves[order[1:]] == halves[order[:-1]])
    pairs = [(words[order[i]], words[order[i + 1]]) for i in at[:4]]
    assert pairs
    texts, rng = [], random.Random(1)
    for pair in pairs:
        # No window of 50 words repeats: the texts differ in the middle of 90 words.
        before, after = prose(rng, 45), prose(rng, 44)
        texts += [f"{before} {word} {after}" for word in pair]
    found = remove_repeated_passages(frame(spark, list(enumerate(texts)))).collect()
    assert [r.n_removed for r in found] == [0] * len(texts)


def test_fm_index_finds_exactly_the_patterns_that_occur():
    rng = np.random.default_rng(1)
    text = rng.integers(1, 4, 300)
    index = FMIndex(np.append(text, 0), 6)
    low, high = index.find(text, np.arange(6, 301), 6)
    windows = [tuple(text[i:i + 6]) for i in range(295)]
    assert [windows.count(w) for w in windows] == (high - low).tolist()


def test_fm_index_walks_along_runs_of_windows():
    rng = np.random.default_rng(2)
    text = np.append(rng.integers(1, 4, 300), 0)
    index = FMIndex(text, 6)
    low, _ = index.find(text, np.arange(6, 301), 6)
    counts = np.array([1, 94, 200])
    assert index.find_runs(text, np.cumsum(counts) + 5, counts).tolist() == index.class_of_row[low].tolist()


def test_packing_is_an_exact_round_trip(spark, texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = pack_documents(frame(spark, texts), file, capacity=256).orderBy("doc_id", "piece").toPandas()
    for i, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = rows[rows.doc_id == i]
        assert pieces.length.sum() == len(ids) and pieces.piece.tolist() == list(range(len(pieces)))
        assert len(pieces) == -(-len(ids) // 256)
        for p in pieces.itertuples():
            assert zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32
    placed = rows.sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id").length.cumsum() - placed.length
    assert (before == placed.offset).all()
    sizes = placed.groupby("sequence_id").length.sum()
    assert sizes.max() <= 256 and len(sizes) <= -(-sizes.sum() // 256) + 2


def test_ids_equal_the_tokenizers_also_for_added_tokens():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, rng = Tokenizer.from_file(file), random.Random(9)
    pieces = ["<|endoftext|>", "<|endoftext", "|>", " ", "\n", "a", "don't", "é\xa0", "12", " <|endoftext|> "]
    texts = ["a <|endoftext|> b", "<|endoftext|>", ""] + ["".join(rng.choices(pieces, k=8)) for _ in range(500)]
    found = [ids.tolist() for ids in TextEncoder(file).texts(texts)]
    assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert found[0] == [64, 220, 50256, 275]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {80: 80, 90: 80}


@pytest.mark.parametrize("run", [
    nd.near_duplicates, remove_repeated_passages,
    lambda d: pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
])
def test_empty_tables_and_rows_without_an_id(spark, run):
    assert run(frame(spark, [])).count() == 0
    assert run(frame(spark, [(None, "some text"), (4, "some text"), (4, "some text")])).count() == 2
