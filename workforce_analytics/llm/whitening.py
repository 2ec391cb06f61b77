"""Whitening of embeddings with a covariance that is exact up to its last step.

Vectors are put on a grid of whole numbers, each distinct one is used once, and all
sums are taken in whole numbers. No products of two dimensions are summed: the
squares of each centred dimension and of each sum of two centred dimensions are, and
as ``var(a + b) = var(a) + var(b) + 2 cov(a, b)``, differences of these variances
give every covariance (polarisation). The order in which tasks finish therefore cannot
change the result, and a large common offset costs no precision.

The covariance has one row per dimension, so its eigenvectors are found on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..storage import materialize

GRID = 64
OFFSET = 1_000_000
# Beyond this magnitude an entry counts as not finite, so that sums fit 38 digits.
LARGEST = 2.0**40
# Eigenvalues below this share of the largest are rounding errors of zero.
_LEAST = 1e-10


def on_grid(vector: Column | str) -> Column:
    """Entries as whole numbers ``floor(64 * entry) + 1000000``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * GRID).cast("long") + F.lit(OFFSET).cast("long"))


def usable(vector: Column | str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False))), F.lit(False))


def _whole(values: np.ndarray) -> np.ndarray:
    """The same whole numbers, as Python's unbounded ones if squares of a batch might not fit 64 bits."""
    return values if not values.size or np.abs(values).max() < 1 << 22 else values.astype(object)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy())


def squares_of_sums(fit: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Matrix of whole numbers: sums of squares of each sum of two centred dimensions.

    The diagonal holds the sums of squares of the single dimensions.
    """
    size = len(centre)
    pairs = np.triu_indices(size)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = 0
        for batch in batches:
            for at in range(0, len(batch), 4096):
                y = _whole(_matrix(batch["x"][at:at + 4096]) - centre)
                rows = [np.append((y[:, i] ** 2).sum(), ((y[:, i:i + 1] + y[:, i + 1:]) ** 2).sum(axis=0)) for i in range(size)]
                totals = totals + np.concatenate(rows).astype(object)
        if np.ndim(totals):
            yield pd.DataFrame({"a": pairs[0], "b": pairs[1], "squares": [Decimal(int(t)) for t in totals]})

    found = fit.select("x").mapInPandas(add, "a int, b int, squares decimal(38,0)")
    out = np.zeros((size, size), object)
    for a, b, total in found.groupBy("a", "b").agg(F.sum("squares")).collect():
        out[a, b] = out[b, a] = int(total)
    return out


@dataclass(frozen=True)
class Whitening:
    """Fitted components; ``n`` distinct vectors have the sums ``sums`` on the grid."""

    n: int
    sums: list[int]
    vectors: np.ndarray  # one unit eigenvector per column
    values: np.ndarray
    explained: np.ndarray

    @property
    def _centre(self) -> np.ndarray:
        return np.array([s // self.n for s in self.sums], np.int64)

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of grid vectors, one row each."""
        rest = np.array([(s % self.n) / self.n for s in self.sums])
        return (x - self._centre - rest) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum over the dimensions of ``(n * x - sum) ** 2``, exactly."""
        y = _whole(x - self._centre)
        rest = [s % self.n for s in self.sums]
        # n * x - sum = n * y - rest
        if max(rest, default=0) * len(rest) >= 1 << 40:
            y, rest = y.astype(object), np.array(rest, object)
        squares, crossed = (y * y).sum(axis=1), y @ np.array(rest)
        own = sum(int(r) ** 2 for r in rest)
        return [self.n**2 * int(a) - 2 * self.n * int(b) + own for a, b in zip(squares, crossed)]


def fit_whitening(fit: DataFrame, components: int) -> Whitening | None:
    """Principal components of the vectors ``x`` (whole numbers, all of one length).

    Directions in which the vectors do not vary are left out. None without vectors.
    """
    totals = (
        fit.select(F.posexplode("x").alias("at", "value"))
        .groupBy("at").agg(F.count("*").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
        .orderBy("at").collect()
    )
    if not totals:
        return None
    n, sums = totals[0].n, [int(t.total) for t in totals]
    centre = np.array([s // n for s in sums], np.int64)
    squares = squares_of_sums(fit, centre)
    rest = [s % n for s in sums]
    size = len(sums)
    # n * n times each variance, still in whole numbers.
    alone = [n * squares[i, i] - rest[i] ** 2 for i in range(size)]
    covariance = np.empty((size, size))
    for i in range(size):
        covariance[i, i] = alone[i] / n**2
        for j in range(i):
            both = n * squares[i, j] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - alone[i] - alone[j]) / (2 * n**2)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > _LEAST * max(values.max(), 0)][:components]
    values, vectors = values[order], vectors[:, order]
    # An eigenvector has no sign of its own: its largest entry is made positive.
    top = np.abs(vectors).argmax(axis=0)
    vectors = vectors * np.sign(vectors[top, np.arange(len(order))])
    return Whitening(n, sums, vectors, values, values / np.trace(covariance))


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest absolute difference between the covariance of the whitened vectors and the identity."""
    size = len(model.values)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, total, products = 0, np.zeros(size), np.zeros((size, size))
        for batch in batches:
            if len(batch):
                w = model.project(_matrix(batch["x"]))
                count, total, products = count + len(w), total + w.sum(axis=0), products + w.T @ w
        yield pd.DataFrame({"at": np.arange(size), "total": total, "products": list(products)})

    parts = fit.select("x").mapInPandas(add, "at int, total double, products array<double>")
    sums = (
        parts.select("at", "total", F.posexplode("products").alias("other", "product"))
        .groupBy("at", "other").agg(F.sum("total").alias("total"), F.sum("product").alias("product"))
    )
    # Projections are centred up to rounding; what is left of their means is taken off.
    means, products = np.zeros(size), np.zeros((size, size))
    for at, other, total, product in sums.collect():
        means[at], products[at, other] = total / model.n, product / model.n
    return float(np.abs(products - np.outer(means, means) - np.eye(size)).max())


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """Whitened coordinates of every usable vector along the leading principal components.

    A vector that is null, or that holds a null, non-finite or huge entry (2**40 or
    more), is left out, and so are empty vectors. Most vectors have the same length;
    those of another length are left out as well. The components are fitted to each
    distinct vector once, however often it occurs. Returns a row for each vector and
    component: the id as it is (it may be null or repeated), ``component`` from 1, ``n``
    (distinct vectors), ``deviation`` (sum over the dimensions of
    ``(n * x - sum) ** 2``, exact; null beyond 38 digits), ``whitened``, ``explained`` (the component's share
    of the variance) and ``identity_error``. Directions without variance have no
    component, so vectors that are all equal give no rows.
    """
    vectors = df.filter(usable(vector_col)).select(F.col(id_col).alias("id"), on_grid(vector_col).alias("x"))
    lengths = vectors.groupBy(F.size("x").alias("size")).count().filter("size > 0")
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    vectors = vectors.filter(F.size("x") == size)
    fit = materialize(vectors.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(fit, components) if size else None
    found = model is not None and len(model.values) > 0
    error = identity_error(fit, model) if found else None

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def place(x: pd.Series) -> pd.DataFrame:
        grid = _matrix(x)
        deviations = [Decimal(d) if d < 10**38 else None for d in model.deviations(grid)]
        return pd.DataFrame({"deviation": deviations, "whitened": list(model.project(grid))})

    placed = vectors.withColumn("at", place("x")) if found else vectors.limit(0).withColumn(
        "at", F.lit(None).cast("struct<deviation: decimal(38,0), whitened: array<double>>")
    )
    explained = F.array(*map(F.lit, model.explained.tolist())) if found else F.array(F.lit(0.0))
    return placed.select(
        "id", F.col("at.deviation").alias("deviation"), F.posexplode("at.whitened").alias("component", "whitened")
    ).select(
        F.col("id").alias(id_col), (F.col("component") + 1).alias("component"),
        F.lit(model.n if found else None).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("component")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark, root: str) -> DataFrame:
    """The embeddings table along its sixteen leading components; a deviation beyond a long is null."""
    found = whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
