"""Toxicity of documents from a convolutional text classifier.

Each word is the sum of hashed vectors for itself and its first letters.
Filters of several widths slide over the words, the greatest response of each
filter over the whole document is kept, and a logistic layer weighs these
(Kim, EMNLP 2014). All labelled documents are learned from: tasks train on a part
of them each, and the mean of their weights is where they go on from.

Languages differ in how strongly they set the filters off. A text's language is
guessed from its own words, and its score is shifted so that the threshold that
separates the classes best in that language lies at the common one.

A null or empty text has no words: all responses are zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bit_table import bit_table, maybe_in
from .quality import in_fold
from .words import LETTERS, WordHasher, mix

BUCKETS = 1 << 22
WIDTH = 8
FILTERS = 8
SPANS = (1, 2, 3)
PREFIXES = (4, 5, 6, 7)
# Documents that one task trains on, and how often the weights of all tasks are averaged.
PART_DOCUMENTS = 4000
ROUNDS = 4
THRESHOLD = 0.7
# Buckets met in fewer documents, or a smaller share of them, have no vector.
MIN_DOCUMENTS = 5
MIN_SHARE = 1e-4
# Log-odds are counted up to this size, in so many steps for each unit.
MOST_ODDS = 30
ODDS_STEPS = 100
# Arrays are added up in pieces of so many numbers.
PIECE = 4096
PIECES = "name string, size long, piece long, kind string, values binary"
SHOWN = 0.5
# Before, between and after texts stand words without any weight, so that no
# filter sees two texts at once.
PADDING = max(SPANS) - 1


def word_buckets(texts: list[bytes], hasher: WordHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks ``(first text, buckets, starts)``: a row of buckets per word, with
    padding rows (bucket 0) after each text, which begins at ``starts``."""
    for first, data, begins in hasher.blocks([t.translate(LETTERS) for t in texts]):
        starts, ends = hasher.spans(data)
        # A whole word counts apart from words that only begin with it.
        stops = [ends, *[np.minimum(ends, starts + n) for n in PREFIXES]]
        runs = hasher.runs(data, np.tile(starts, len(stops)), np.concatenate(stops)).reshape(len(stops), -1)
        runs[0] = mix(runs[0])
        # The remainder by way of the quotient, which NumPy finds several times faster.
        runs -= runs // np.uint64(BUCKETS - 1) * np.uint64(BUCKETS - 1)
        number = np.searchsorted(begins, starts, side="right") - 1
        size = len(starts) + PADDING * (len(begins) - 1)
        out = np.zeros((size, len(runs)), np.int64)
        at = np.arange(len(starts)) + PADDING * number
        out[at] = 1 + runs.T.astype(np.int64)
        offsets = np.searchsorted(starts, begins[:-1])
        yield first, out, offsets + PADDING * np.arange(len(offsets))


def slide(parts: list[np.ndarray]) -> np.ndarray:
    """Add up the responses of a filter's positions to consecutive words."""
    out = parts[0].copy()
    for shift, part in enumerate(parts[1:], 1):
        out[:-shift] += part[shift:]
    return out


def vector_numbers(buckets: np.ndarray) -> np.ndarray:
    """Vector number of every hash bucket, 0 for those without one. Tasks make this long
    table themselves, so that only the buckets that have a vector are sent to them."""
    rows = np.zeros(BUCKETS, np.int32)
    rows[buckets] = np.arange(1, len(buckets) + 1)
    return rows


@dataclass
class ToxicityModel:
    """The hash buckets that have a vector, the vectors, the filters by span, language votes
    by vector, the last layer, and a shift per language."""

    buckets: np.ndarray
    vectors: np.ndarray
    filters: list[np.ndarray]
    votes: np.ndarray
    layer: np.ndarray
    bias: float
    shifts: np.ndarray

    @cached_property
    def rows(self) -> np.ndarray:
        return vector_numbers(self.buckets)

    @cached_property
    def table(self) -> np.ndarray:
        """Vectors and votes side by side, so that both are looked up at once."""
        return np.concatenate([self.vectors, self.votes.T], axis=1).astype(np.float32)

    def log_odds(self, texts: list[bytes], hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
        """Raw log-odds and the guessed language's number for each text."""
        odds, guess = np.full(len(texts), self.bias), np.zeros(len(texts), int)
        for first, buckets, starts in word_buckets(texts, hasher):
            seen = sum(self.table.take(self.rows.take(column), axis=0) for column in buckets.T)
            words = np.ascontiguousarray(seen[:, :WIDTH])
            pooled = [
                np.maximum(np.maximum.reduceat(slide([words @ part for part in f.astype(np.float32)]), starts), 0)
                for f in self.filters
            ]
            rows = slice(first, first + len(starts))
            odds[rows] += np.concatenate(pooled, axis=1) @ self.layer
            if len(self.shifts):
                guess[rows] = np.add.reduceat(seen[:, WIDTH:], starts).argmax(axis=1)
        return odds, guess

    def score(self, text: Column | str) -> Column:
        """Probability-like score, 0 to 1 and never null; ``THRESHOLD`` parts the classes."""
        model = self

        @F.pandas_udf("double")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            hasher = WordHasher()
            for batch in batches:
                odds, guess = model.log_odds([t or b"" for t in batch], hasher)
                if len(model.shifts):
                    odds += model.shifts[guess]
                yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

        column = F.col(text) if isinstance(text, str) else text
        return run(column.cast("binary"))


@contextmanager
def sent_to_tasks(docs: DataFrame, value) -> Iterator:
    """A broadcast whose copies are removed from all disks at the end, not when memory is next cleaned up."""
    sent = docs.sparkSession.sparkContext.broadcast(value)
    try:
        yield sent
    finally:
        sent.destroy()


def added_up(tables: DataFrame) -> dict[str, np.ndarray]:
    """Sums of the arrays of equal name that the tasks return, added on the executors piece by piece."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        kind = rows["kind"].iloc[0]
        total = np.zeros(len(rows["values"].iloc[0]) // np.dtype(kind).itemsize)
        for values in rows["values"]:
            total += np.frombuffer(values, kind)
        return rows.iloc[:1].assign(values=[total.astype(kind).tobytes()])

    found = tables.groupBy("name", "size", "piece", "kind").applyInPandas(add, PIECES).toPandas()
    out = {name: np.zeros(size) for name, size in set(zip(found["name"], found["size"]))}
    for name, piece, kind, values in zip(found["name"], found["piece"], found["kind"], found["values"]):
        part = np.frombuffer(values, kind)
        out[name][piece * PIECE:piece * PIECE + len(part)] = part
    return out


def in_pieces(arrays: dict[str, np.ndarray]) -> pd.DataFrame:
    """Rows for ``added_up``; pieces without any value but zero are left out, except the first."""
    rows = [
        (name, array.size, at // PIECE, array.ravel()[at:at + PIECE].astype("f4" if array.dtype == np.float32 else "f8"))
        for name, array in arrays.items() for at in range(0, array.size, PIECE)
    ]
    return pd.DataFrame(
        [(name, size, piece, part.dtype.str, part.tobytes()) for name, size, piece, part in rows if piece == 0 or part.any()],
        columns=["name", "size", "piece", "kind", "values"],
    )


def over_documents(docs: DataFrame, count) -> dict[str, np.ndarray]:
    """Sums of the arrays that ``count`` makes of the rows of each Arrow batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            if len(batch):
                for name, array in count(batch).items():
                    totals[name] = totals[name] + array if name in totals else array
        if totals:
            yield in_pieces(totals)

    return added_up(docs.mapInPandas(run, PIECES))


def documents_by_bucket(batch: pd.DataFrame) -> dict[str, np.ndarray]:
    """In how many of the texts each hash bucket is met."""
    met = np.zeros(BUCKETS, np.int32)
    for _, buckets, starts in word_buckets(list(batch["text"]), WordHasher()):
        for own in np.split(buckets, starts[1:]):
            # A bucket that is named several times in one index is counted once.
            met[own.ravel()] += 1
    return {"met": met}


def first_weights(size: int, seed: int = 0) -> list[np.ndarray]:
    """Word vectors, filters by span, last layer and bias before training."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.05, (size, WIDTH)).astype(np.float32)
    vectors[0] = 0
    filters = [rng.normal(0, 0.5, (s, WIDTH, FILTERS)).astype(np.float32) for s in SPANS]
    layer = rng.normal(0, 0.5, FILTERS * len(SPANS)).astype(np.float32)
    return [vectors, *filters, layer, np.zeros(1, np.float32)]


def train(
    texts: list[bytes], labels: np.ndarray, rows: np.ndarray, weights: list[np.ndarray], sums: list[np.ndarray],
    epochs: int, rate: float = 0.02, seed: int = 0,
) -> None:
    """Go on training the weights in place, by Adagrad on small batches; ``sums`` is its state."""
    rng = np.random.default_rng(seed)
    hasher = WordHasher()
    vectors, *filters, layer, bias = weights
    # Slopes of the word vectors, and which of them a batch has touched; both are cleared after each batch.
    changes, touched = np.zeros(vectors.shape), np.zeros(len(vectors), bool)
    order = rng.permutation(len(texts))
    batches = []
    for chosen in np.array_split(order, max(1, len(order) // 32)):
        blocks = list(word_buckets([texts[i] for i in chosen], hasher))
        at = np.cumsum([0] + [len(b) for _, b, _ in blocks])
        batches.append((rows[np.concatenate([b for _, b, _ in blocks])],
                        np.concatenate([s + a for (_, _, s), a in zip(blocks, at)]), labels[chosen]))
    for _ in range(epochs):
        for number in rng.permutation(len(batches)):
            buckets, starts, wanted = batches[number]
            # Hiding words at random makes the filters learn every telling word, not
            # only the first that explains a text.
            shown = rng.random(len(buckets)) < SHOWN
            buckets = buckets * shown[:, None]
            words = np.zeros((len(buckets), WIDTH), np.float32)
            words[shown] = sum(vectors.take(column, axis=0) for column in buckets[shown].T)
            peaks, pooled = [], []
            lengths = np.diff(np.append(starts, len(words)))
            for f in filters:
                out = slide([words @ f[i] for i in range(len(f))])
                top = np.maximum.reduceat(out, starts)
                row, column = np.nonzero(out == np.repeat(top, lengths, axis=0))
                text = np.searchsorted(starts, row, side="right") - 1
                where = np.zeros(top.shape, int)
                where[text, column] = row
                peaks.append(where)
                pooled.append(np.maximum(top, 0))
            hidden = np.concatenate(pooled, axis=1)
            wrong = (1 / (1 + np.exp(-np.clip(hidden @ layer + bias, -30, 30))) - wanted) / len(wanted)
            back = wrong[:, None] * layer * (hidden > 0)
            slopes = [changes, *[np.zeros_like(w) for w in weights[1:]]]
            slopes[-1][0], slopes[-2][:] = wrong.sum(), hidden.T @ wrong
            for number, (f, where) in enumerate(zip(filters, peaks)):
                part = back[:, number * FILTERS:(number + 1) * FILTERS]
                for i in range(len(f)):
                    at = np.minimum(where + i, len(words) - 1)
                    slopes[1 + number][i] = np.einsum("tkw,tk->wk", words[at], part)
                    text, column = np.nonzero(part)
                    at = at[text, column]
                    told = shown[at]
                    step = (part[text, column, None] * f[i].T[column])[told].ravel()
                    named = buckets[at[told]].T
                    touched[named] = True
                    places = named[:, :, None] * WIDTH + np.arange(WIDTH)
                    np.add.at(changes.reshape(-1), places.ravel(), np.tile(step, len(named)))
            # Most words are not in the batch; their vectors stay as they are.
            touched[0] = False
            met = np.flatnonzero(touched)
            own = changes[met]
            sums[0][met] += own ** 2
            vectors[met] -= rate * own / np.sqrt(sums[0][met])
            changes[met], changes[0], touched[met] = 0, 0, False
            for w, total, slope in zip(weights[1:], sums[1:], slopes[1:]):
                total += slope * slope
                w -= rate * slope / np.sqrt(total)


def train_in_parts(docs: DataFrame, buckets: np.ndarray, passes: int) -> list[np.ndarray]:
    """Train on all ``docs``: every part goes on from the common weights, then their mean is taken."""
    weights = first_weights(len(buckets) + 1)
    sums = [np.full(w.shape, 1e-4, np.float32) for w in weights]
    for turn in range(ROUNDS):
        state = [*weights, *sums]
        # Nothing goes on from the last state of Adagrad.
        wanted = len(state) if turn < ROUNDS - 1 else len(weights)
        with sent_to_tasks(docs, (buckets, state)) as sent:

            def run(batches: Iterator[pd.DataFrame], sent=sent, turn=turn, wanted=wanted) -> Iterator[pd.DataFrame]:
                own = [b for b in batches if len(b)]
                if own:
                    part = pd.concat(own)
                    buckets, state = sent.value
                    new = [w.copy() for w in state]
                    half, rows = len(new) // 2, vector_numbers(buckets)
                    train(list(part["text"]), part["label"].to_numpy(int), rows, new[:half], new[half:], passes, seed=turn)
                    # Most vectors have not changed, so that changes take little room.
                    changes = {str(i): w - old for i, (w, old) in enumerate(zip(new[:wanted], state))}
                    yield in_pieces(changes | {"parts": np.ones(1)})

            found = added_up(docs.mapInPandas(run, PIECES))
        state = [
            (w + (found[str(i)] / found["parts"]).reshape(w.shape)).astype(np.float32) for i, w in enumerate(state[:wanted])
        ]
        weights, sums = state[:len(weights)], state[len(weights):]
    return weights


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    language_col: str = "lang",
) -> ToxicityModel:
    """Train on all documents with a text and one of the labels 0 and 1.

    About every fifth of them is kept from training and sets the thresholds by language.
    """
    texts = docs.select(
        id_col, F.col(text_col).cast("binary").alias("text"), F.coalesce(language_col, F.lit("")).alias("language")
    ).dropna(subset=[id_col, "text"])
    labels = labels.select(id_col, F.col(label_col).cast("int").alias("label")).dropna()
    sizes = {r["label"]: r["count"] for r in texts.select(id_col).join(labels, id_col).groupBy("label").count().collect()}
    total = sum(sizes.values())
    if len(sizes) < 2:
        prior = 3.0 * (2 * next(iter(sizes)) - 1) if sizes else 0.0
        layer = np.zeros(FILTERS * len(SPANS))
        vectors, *filters, _, _ = first_weights(1)
        return ToxicityModel(np.zeros(0, int), vectors, filters, np.zeros((0, 1)), layer, prior, np.zeros(0))
    parts = -(-total // PART_DOCUMENTS)
    # Texts are moved once, to the part they are learned in, and most of those without a label not at all.
    labelled = bit_table(labels.select(F.xxhash64(id_col).alias("hash")), "hash")
    known = texts.filter(maybe_in(labelled, F.xxhash64(id_col))).repartition(parts, id_col).join(
        labels.repartition(parts, id_col).hint("shuffle_hash"), id_col
    ).withColumn("aside", F.pmod(F.xxhash64(id_col, F.lit("aside")), F.lit(5)) == 4)
    known = known.sortWithinPartitions(id_col, "text", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # However many partitions the join has, there are no more sets of weights than parts.
        return _fit(known.coalesce(parts), total)
    finally:
        known.unpersist()


def _fit(known: DataFrame, total: int) -> ToxicityModel:
    learned = known.filter("not aside").select("text", "label")
    met = over_documents(learned, documents_by_bucket).get("met", np.zeros(BUCKETS))
    frequent = met >= max(MIN_DOCUMENTS, total * MIN_SHARE)
    frequent[0] = False
    buckets = np.flatnonzero(frequent)
    # Few documents are gone through more often.
    vectors, *filters, layer, bias = train_in_parts(learned, buckets, max(2, min(5, 20_000 // total)))
    languages = sorted(r[0] for r in known.select("language").distinct().collect())
    size = len(vectors)

    def count_votes(batch: pd.DataFrame) -> dict[str, np.ndarray]:
        spoken = np.searchsorted(languages, batch["language"].to_numpy(str))
        votes, rows = np.zeros(len(languages) * size), vector_numbers(buckets)
        for first, words, starts in word_buckets(list(batch["text"]), WordHasher()):
            owner = np.repeat(spoken[first:first + len(starts)], np.diff(np.append(starts, len(words))))
            for column in rows[words].T:
                votes += np.bincount(owner * size + column, minlength=votes.size)
        return {"votes": votes}

    votes = 0.5 + over_documents(known.select("text", "language"), count_votes)["votes"].reshape(len(languages), size)
    votes = np.log(votes / votes.sum(axis=1, keepdims=True))
    votes[:, 0] = 0
    model = ToxicityModel(buckets, vectors, filters, votes.astype(np.float32), layer, float(bias[0]), np.zeros(len(languages)))
    shape = (len(languages), 2, 2 * MOST_ODDS * ODDS_STEPS + 1)

    with sent_to_tasks(known, model) as sent:

        def count_odds(batch: pd.DataFrame) -> dict[str, np.ndarray]:
            odds, guess = sent.value.log_odds(list(batch["text"]), WordHasher())
            cell = np.rint((np.clip(odds, -MOST_ODDS, MOST_ODDS) + MOST_ODDS) * ODDS_STEPS).astype(int)
            at = np.ravel_multi_index((guess, batch["label"].to_numpy(int), cell), shape)
            return {"odds": np.bincount(at, minlength=int(np.prod(shape)))}

        odds = over_documents(known.filter("aside").select("text", "label"), count_odds).get("odds", np.zeros(shape))
    common = np.log(THRESHOLD / (1 - THRESHOLD))
    model.shifts = np.array([common - best_cut(*counts, common) for counts in odds.reshape(shape)])
    return model


def best_cut(clean: np.ndarray, toxic: np.ndarray, usual: float) -> float:
    """The log-odds that part the labels with fewest errors, the nearest to ``usual`` of equals.

    ``clean`` and ``toxic`` count the documents of each label by log-odds, in steps.
    """
    if not clean.any() or not toxic.any():
        return usual
    cells = np.flatnonzero(clean + toxic)
    values = cells / ODDS_STEPS - MOST_ODDS
    # Errors of a cut below each value, and of one above all.
    errors = np.append(clean[cells][::-1].cumsum()[::-1], 0) + np.append(0, toxic[cells].cumsum())
    cuts = np.append((values[1:] + values[:-1]) / 2, usual)
    errors = np.append(errors[1:-1], errors[np.searchsorted(values, usual)])
    best = cuts[errors == errors.min()]
    return float(best[np.abs(best - usual).argmin()])


def scored_documents(spark, root: str) -> DataFrame:
    """Toxicity of every document, learned outside the held-out third."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = fit_toxicity(docs, labels.filter(~in_fold("doc_id", 3, 1)))
    return docs.select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), model.score("text").alias("score")
    ).withColumn("predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))
