"""Document quality from subword embeddings.

Words and character n-grams are hashed to learned vectors, averaged over the
document and turned into class probabilities by a softmax layer (Joulin et al.,
EACL 2017). Training is stochastic gradient descent in numpy on a bounded
sample. The output is linear in the average, so for scoring each vector is
folded into a single number and a document costs one table look-up per n-gram.

A null or empty text has no features and gets the score of the bias alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sampling import labelled_sample
from .words import WordHasher

BUCKETS = 1 << 13
GRAMS = (2, 3, 4)
WIDTH = 8
REPEATED = 0
# An average counts so many further features of no weight, so that a few words alone
# don't decide.
PRIOR = 40
SAMPLE_PER_LABEL = 1500


def features(texts: list[bytes], hasher: WordHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first text, buckets, text number in the block)`` of all words and n-grams.

    A word that repeats the one before it says so instead of what it is made of.
    """
    for first, data, begins in hasher.blocks(texts):
        starts, ends = hasher.spans(data)
        runs = [(starts, ends)]
        for n in GRAMS:
            counts = np.maximum(ends - starts - n + 1, 0)
            at = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            runs.append((at, at + n))
        at, to = (np.concatenate(x) for x in zip(*runs))
        buckets = (hasher.runs(data, at, to) % np.uint64(BUCKETS)).astype(np.int64)
        words = hasher.runs(data, starts, ends)
        again = np.append(False, words[1:] == words[:-1]) if len(words) else np.zeros(0, bool)
        buckets[again[np.searchsorted(starts, at, side="right") - 1]] = REPEATED
        yield first, buckets, np.searchsorted(begins, at, side="right") - 1


@dataclass
class QualityModel:
    """``weights[b]`` is what bucket b adds to the log-odds of the positive class."""

    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Probability of the positive class, 0 to 1, never null."""
        weights, bias = self.weights, self.bias

        @F.pandas_udf("double")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            hasher = WordHasher()
            for batch in batches:
                raw = [t or b"" for t in batch]
                total, count = np.zeros(len(raw)), np.zeros(len(raw))
                for first, buckets, owner in features(raw, hasher):
                    sums = np.bincount(owner, weights[buckets])
                    total[first:first + len(sums)] += sums
                    count[first:first + len(sums)] += np.bincount(owner)
                yield pd.Series(1 / (1 + np.exp(-(total / (count + PRIOR) + bias))))

        column = F.col(text) if isinstance(text, str) else text
        return run(column.cast("binary"))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 30, rate: float = 0.5, seed: int = 0) -> QualityModel:
    """Fit embeddings and softmax layer; with one class or none, the prior alone."""
    labels = np.asarray(labels, int)
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(BUCKETS), 3.0 * (2 * labels.mean() - 1) if len(labels) else 0.0)
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    for first, buckets, owner in features(texts, WordHasher()):
        cells = np.bincount(owner * BUCKETS + buckets)
        counts.reshape(-1)[first * BUCKETS:first * BUCKETS + len(cells)] += cells
    counts /= counts.sum(axis=1, keepdims=True) + PRIOR
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    balance = (len(labels) / (2 * np.bincount(labels, minlength=2)))[labels]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 16)):
            x = counts[rows]
            hidden = x @ vectors
            out = hidden @ layer + bias
            p = np.exp(out - out.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), labels[rows]] -= 1
            p *= balance[rows, None] / len(rows)
            back = p @ layer.T
            layer -= step * hidden.T @ p
            bias -= step * p.sum(axis=0)
            # Averages are small; vectors take a longer step, as each sees few texts.
            vectors -= 50 * step * (x.T @ back)
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(float), float(bias[1] - bias[0]))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    per_label: int = SAMPLE_PER_LABEL,
) -> QualityModel:
    """Train on at most ``per_label`` documents of each of the labels 0 and 1."""
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, per_label)
    return train([t.encode() for t in sample["text"]], sample["label"].to_numpy())


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the checksum of the id, written as text, falls into one of some folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def scored_documents(spark, root: str) -> DataFrame:
    """Quality of every document, learned outside the held-out fifth."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = fit_quality(docs, labels.filter(~in_fold("doc_id", 5, 0)))
    return docs.select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), model.score("text").alias("score")
    ).withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))
