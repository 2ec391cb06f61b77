"""Runs against a comparison of all stretches of small texts."""

import itertools
import random

import numpy as np
import pytest

from workforce_analytics.llm.periodic_runs import (
    PRIME, find_runs, inverse_transform, periodic_runs, run_figures, transform,
)


def all_runs(words, shortest=12):
    """Every maximal stretch of each period, straight from the definition."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        same = [words[i] == words[i + period] for i in range(n - period)]
        at = 0
        for equal, group in itertools.groupby(same):
            size = len(list(group))
            if equal and size + period >= max(shortest, 2 * period):
                found.setdefault((at, size + period), period)
            at += size
    return sorted((start, size, period) for (start, size), period in found.items())


def texts_of_all_kinds():
    rng = random.Random(5)
    for letters in (1, 2, 3, 5, 30):
        for n in (0, 1, 2, 11, 12, 13, 40, 100, 333):
            yield [str(rng.randrange(letters)) for _ in range(n)]
    for _ in range(60):
        words = [str(rng.randrange(50)) for _ in range(rng.randrange(120))]
        for _ in range(rng.randrange(1, 4)):
            part = [str(rng.randrange(4 ** rng.randrange(1, 4))) for _ in range(rng.randrange(1, 40))]
            words += (part * 6)[:int(len(part) * rng.uniform(1, 5))]
            words += [str(rng.randrange(50)) for _ in range(rng.randrange(30))]
        yield words
    first, second = ["a"], ["a", "b"]
    while len(second) < 300:  # Fibonacci words are full of nested runs
        first, second = second, second + first
    yield second


def codes(words):
    number = {w: i + 1 for i, w in enumerate(dict.fromkeys(words))}
    return np.array([number[w] for w in words], np.int64)


@pytest.mark.parametrize("shortest", [2, 6, 12, 20])
def test_all_runs_are_found(shortest):
    for words in texts_of_all_kinds():
        assert find_runs(codes(words), shortest) == all_runs(words, shortest), words


def test_transform_is_undone_exactly():
    rng = np.random.default_rng(1)
    for size in (1, 2, 8, 256):
        values = rng.integers(0, PRIME, (size, 3)).astype(np.uint64)
        back = inverse_transform(transform(values)) * np.uint64(pow(size, -1, PRIME)) % np.uint64(PRIME)
        assert (back == values).all()


def test_documents(spark):
    rng = random.Random(2)
    texts = [" ".join(w) for w in texts_of_all_kinds()]
    texts += [None, "", " \n\t", "é\xa0x " * 12, texts[60], texts[60], " ".join(f"w{i % 7000}" for i in range(30000))]
    texts.append(" ".join(str(rng.randrange(2)) for _ in range(2000)))
    # Other columns may have the names that the operator uses, and ids may be missing or repeated.
    rows = [(None if i == 3 else i // 2, t, "x", 1.0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, found double").repartition(5)
    found = periodic_runs(docs.withColumn("doc_id", docs.doc_id)).collect()
    assert len(found) == len(rows)
    expected = []
    for key, text, *_ in rows:
        words = (text or "").encode().split()
        if len(words) > 10000:
            runs = [(0, 30000, 7000)]
        else:
            runs = all_runs(words)
        dropped = {i for a, size, p in runs for i in range(a + p, a + size)}
        expected.append((str(key), runs, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()))
    actual = [(str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in found]
    assert sorted(actual) == sorted(expected)


def test_figures(spark):
    docs = spark.createDataFrame([(1, "a b " * 6 + "c " + "d " * 12), (2, "a b c"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in run_figures(periodic_runs(docs)).collect()}
    assert rows[1][1:6] == (2, 0, 12, 2, 6000)
    assert rows[2][1:6] == rows[3][1:6] == (0, None, None, None, None)
    assert rows[2].runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert run_figures(periodic_runs(docs.limit(0))).count() == 0
