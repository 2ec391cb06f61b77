"""Batching laws, reproducibility, resume and quality of distributed training."""

import tracemalloc

import numpy as np
import pytest
from workforce_analytics.functions import network as N

EMP = "employee_id long, salary double, title string, department string, tenure double, attrition int"


def small_employees(spark):
    # Made-up rows for the test: seven training rows (one exact repeat) and one
    # row with a null label that must not train.
    rows = [
        (1, 50000.0, "Engineer", "IT", 1.0, 1),
        (2, 74999.0, "Engineer", "IT", 2.75, 1),
        (3, 75000.0, "Analyst", "Sales", 2.0, 0),
        (4, 60000.0, "Analyst", "Sales", 3.0, 0),
        (4, 60000.0, "Analyst", "Sales", 3.0, 0),
        (5, 120000.0, "Manager", "HR", 8.0, 0),
        (6, 149000.0, "Director", "Finance", 14.5, 0),
        (7, 90000.0, "Engineer", "IT", 5.0, None),
    ]
    return spark.createDataFrame(rows, EMP)


def test_gradient_sums_reuse_their_arrays():
    rng = np.random.default_rng(5)
    n, models = 3 * N.BLOCK_ROWS + 7, 3
    x, y = rng.normal(size=(n, models, 4)), (rng.random(n) < 0.3).astype(float)
    keys, chosen = rng.integers(-(2**63), 2**63 - 1, n), rng.random((models, n)) < 0.7
    params, steps, work = np.stack([N.init_params(4, i) for i in range(models)]), [8, 9, 8], N.Workspace()

    def sums(flat):
        return N.batch_sums(x, y, keys, chosen, flat, steps, 42, 0.2, work)

    first = sums(params)
    tracemalloc.start()
    again = sums(params)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(first, again)
    assert most < 64 * N.BLOCK_ROWS * 8, "less than the activations of one layer"
    for i in range(models):
        own = chosen[i]
        keep = N.Dropout(42, steps[i], 0.2).keep(keys[own], N.Workspace()) / 0.8
        h, masks = x[own, i], [keep[:64].T, keep[64:].T, 1.0]
        layers = N.unflatten(params[i], 4)
        for (w, b), mask in zip(layers[:-1], masks):
            h = np.maximum(h @ w.T + b, 0.0) * mask
        p = N.sigmoid(h @ layers[-1][0].T + layers[-1][1])[:, 0]
        assert first[i, 0] == own.sum()
        assert first[i, 1] == pytest.approx(N.row_loss(p, y[own]).sum(), rel=1e-12)
    for place in (3, 270, 330, 2500, 2944):
        change = np.zeros_like(params)
        change[:, place] = 1e-6
        slope = (sums(params + change)[:, 1] - sums(params - change)[:, 1]) / 2e-6
        assert np.allclose(first[:, 2 + place], slope, rtol=1e-3, atol=1e-2)
