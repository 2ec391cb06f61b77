"""Whitened embeddings against whole-number sums over all vectors."""

import math
from fractions import Fraction

import numpy as np
import pytest

from workforce_analytics.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, id string, x int, component string"


def rows_of(vectors):
    """Rows with further columns whose names the operator uses itself."""
    return [(i, v, "a", 1, None) for i, v in vectors]


def expected(vectors, components):
    """Grid vectors, n, deviations and the exact covariance, straight from the definition."""
    grid = {i: [math.floor(64 * float(np.float32(c))) + 1000000 for c in v] for i, v in vectors}
    fit = sorted({tuple(x) for x in grid.values()})
    n, size = len(fit), len(fit[0])
    sums = [sum(x[d] for x in fit) for d in range(size)]
    deviations = {i: sum((n * x[d] - sums[d]) ** 2 for d in range(size)) for i, x in grid.items()}
    covariance = np.array([
        [float(Fraction(sum((n * x[a] - sums[a]) * (n * x[b] - sums[b]) for x in fit), n**3)) for b in range(size)]
        for a in range(size)
    ])
    values, eigen = np.linalg.eigh(covariance)
    centred = {i: np.array([float(Fraction(n * x[d] - sums[d], n)) for d in range(size)]) for i, x in grid.items()}
    whitened = {i: (c @ eigen / np.sqrt(np.maximum(values, 1e-300)))[::-1][:components] for i, c in centred.items()}
    return n, deviations, whitened, values[::-1] / values.sum()


@pytest.mark.parametrize("scale", [1.0, 30000.0])  # large entries exceed 64-bit squares
def test_against_definition(spark, scale):
    rng = np.random.default_rng(4)
    mixing = rng.normal(size=(6, 6))
    good = [(i, (rng.normal(size=6) @ mixing * scale).astype(np.float32).tolist()) for i in range(150)]
    good += [(200 + i, good[i % 3][1]) for i in range(40)]  # repeated vectors count once
    odd = [(300, None), (301, []), (302, [1.0, None] + [0.0] * 4), (303, [math.nan] * 6), (304, [math.inf] * 6), (305, [1.0])]
    found = whiten(spark.createDataFrame(rows_of(good + odd), SCHEMA).repartition(5), components=4).collect()
    n, deviations, whitened, explained = expected(good, 4)
    assert sorted((r.vec_id, r.component) for r in found) == [(i, c) for i, _ in good for c in (1, 2, 3, 4)]
    signs = {}
    for r in found:
        assert r.n == n and int(r.deviation) == deviations[r.vec_id] and r.identity_error < 1e-9
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
        want = whitened[r.vec_id][r.component - 1]
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-7)
        if abs(want) > 1e-6:
            signs.setdefault(r.component, set()).add(np.sign(r.whitened * want))
    assert all(len(s) == 1 for s in signs.values())


def test_ids_may_be_missing_or_repeated(spark):
    rows = rows_of([(None, [1.0, 2.0]), (7, [2.0, 1.0]), (7, [2.0, 1.0]), (8, [5.0, 5.0])])
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str(r.vec_id) for r in found) == ["7"] * 4 + ["8"] * 2 + ["None"] * 2


def test_nothing_to_whiten(spark):
    for vectors in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        found = whiten(spark.createDataFrame(rows_of(vectors), SCHEMA))
        assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
        assert found.count() == 0


def test_a_direction_without_variance_has_no_component(spark):
    vectors = [(i, [float(i), float(-i), 3.0]) for i in range(20)]
    found = whiten(spark.createDataFrame(rows_of(vectors), SCHEMA)).collect()
    assert {r.component for r in found} == {1} and found[0].explained == pytest.approx(1)
