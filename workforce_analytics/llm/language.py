"""Language of documents from a linear-chain conditional random field over words.

Each word is described by hashed features: the word itself (lexicon), its first
and last letters (affixes) and letter n-grams from its middle. Feature weights
and transitions between languages are learned, so a word that several languages
share takes the language of its neighbours and switches inside a text are
followed. The forward-backward algorithm gives each word's language
probabilities; a document's language is the one with the largest share of them.

Chains end after ``CHAIN`` words, which bounds memory for texts of any length.
A null text, or one without a letter, is ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quality import in_fold
from .sampling import labelled_sample
from .words import LETTERS, WordHasher

BUCKETS = 1 << 16
CHAIN = 64
SAMPLE_PER_LANGUAGE = 300
UNDETERMINED = "und"


def word_features(
    texts: list[bytes], hasher: WordHasher
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks ``(first text, buckets, offsets, places)`` with a row of buckets per word.

    ``places`` has the first byte of each word in its text and the byte after its last.
    """
    for first, data, begins in hasher.blocks([t.translate(LETTERS) for t in texts]):
        starts, ends = hasher.spans(data)
        runs = [(starts, ends)]
        runs += [(starts, np.minimum(starts + n, ends)) for n in (2, 3)]
        runs += [(np.maximum(ends - n, starts), ends) for n in (2, 3)]
        runs += [(np.minimum(starts + n, ends), np.minimum(starts + n + 3, ends)) for n in (1, 2)]
        columns = [
            (hasher.runs(data, a, b) * np.uint64(2 * kind + 1) >> np.uint64(48)).astype(np.int64)
            for kind, (a, b) in enumerate(runs)
        ]
        offsets = np.searchsorted(starts, begins)
        places = np.stack([starts, ends], axis=1) - np.repeat(begins[:-1], np.diff(offsets))[:, None]
        yield first, np.stack(columns, axis=1), offsets, places


def chains(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into chains; returns word numbers by (step, chain) and which exist."""
    counts = np.diff(offsets)
    parts = -(-counts // CHAIN)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(offsets[:-1], parts) + CHAIN * number
    lengths = np.minimum(np.repeat(offsets[1:], parts) - starts, CHAIN)
    steps = np.arange(lengths.max(initial=0))[:, None]
    exists = steps < lengths
    return np.where(exists, starts + steps, 0), exists


def marginals(emission: np.ndarray, transition: np.ndarray, words: np.ndarray, exists: np.ndarray):
    """Probabilities of each word's language, and expected numbers of each transition."""
    count = len(transition)
    step = np.exp(transition - transition.max())
    local = np.exp(emission - emission.max(axis=1, keepdims=True))
    forward = np.empty((*words.shape, count))
    backward = np.ones((*words.shape, count))
    for t in range(len(words)):
        state = local[words[t]] * (forward[t - 1] @ step if t else 1.0)
        state = np.where(exists[t][:, None], state, 1.0)
        forward[t] = state / state.sum(axis=1, keepdims=True)
    switched = np.zeros((count, count))
    for t in range(len(words) - 1, 0, -1):
        ahead = local[words[t]] * backward[t]
        state = ahead @ step.T
        total = (forward[t - 1] * state).sum(axis=1, keepdims=True)
        live = exists[t][:, None]
        switched += ((forward[t - 1] / total * live).T @ ahead) * step
        state /= state.sum(axis=1, keepdims=True)
        backward[t - 1] = np.where(live, state, 1.0)
    both = forward * backward
    both /= both.sum(axis=2, keepdims=True)
    out = np.empty(emission.shape)
    out[words[exists]] = both[exists]
    return out, switched


@dataclass
class LanguageModel:
    """Feature weights ``(bucket, language)`` and transition weights ``(from, to)``."""

    languages: list[str]
    weights: np.ndarray
    transition: np.ndarray

    def emission(self, buckets: np.ndarray) -> np.ndarray:
        out = self.weights[buckets[:, 0]]
        for column in buckets.T[1:]:
            out += self.weights[column]
        return out

    def shares(self, texts: list[bytes], hasher: WordHasher) -> np.ndarray:
        """Mean language probabilities of each text's words; zeros without words."""
        out = np.zeros((len(texts), len(self.languages)))
        for first, buckets, offsets, _ in word_features(texts, hasher):
            if len(buckets):
                found, _ = marginals(self.emission(buckets), self.transition, *chains(offsets))
                totals = np.concatenate([np.zeros((1, found.shape[1])), np.cumsum(found, axis=0)])
                sums = totals[offsets[1:]] - totals[offsets[:-1]]
                out[first:first + len(sums)] = sums / np.maximum(np.diff(offsets), 1)[:, None]
        return out

    def predict(self, text: Column | str) -> Column:
        """Struct ``(lang, score)`` of a text column."""
        model = self

        @F.pandas_udf("lang string, score double")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            hasher = WordHasher()
            for batch in batches:
                shares = model.shares([t or b"" for t in batch], hasher)
                yield pd.DataFrame({
                    "lang": np.array(model.languages, object)[shares.argmax(axis=1)],
                    "score": np.clip(shares.max(axis=1), 0, 1),
                })

        column = F.col(text) if isinstance(text, str) else text
        unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
        if not self.languages:
            return unknown
        return F.when(column.rlike(r"\p{L}"), run(column.cast("binary"))).otherwise(unknown)


    def spans(self, text: Column | str) -> Column:
        """Array of ``(start, end, lang)``: the stretches of a text in one language, in order.

        Each word has its likeliest language, and neighbouring words of the same one form a
        stretch. ``start`` is its first character and ``end`` the one after its last. The
        array is empty for a null text and for one without words.
        """
        model = self

        def stretches(text: str, hasher: WordHasher) -> list[dict]:
            raw, out = text.encode(), []
            for _, buckets, offsets, places in word_features([raw], hasher):
                if not len(buckets):
                    continue
                found, _ = marginals(model.emission(buckets), model.transition, *chains(offsets))
                lang = found.argmax(axis=1)
                first = np.flatnonzero(np.append(True, lang[1:] != lang[:-1]))
                last = np.append(first[1:], len(lang)) - 1
                # Bytes that don't continue a character count characters.
                chars = np.append(0, np.cumsum(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80))
                for start, end, k in zip(chars[places[first, 0]], chars[places[last, 1]], lang[first]):
                    out.append({"start": int(start), "end": int(end), "lang": model.languages[k]})
            return out

        @F.pandas_udf("array<struct<start: int, end: int, lang: string>>")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            hasher = WordHasher()
            for batch in batches:
                yield pd.Series([stretches(t, hasher) if t and model.languages else [] for t in batch])

        return run(text)


def train(texts: list[bytes], labels: list[str], epochs: int = 12, rate: float = 0.5, seed: int = 0) -> LanguageModel:
    """Maximise the likelihood of the texts' languages, by Adagrad on blocks of texts."""
    languages = sorted(set(labels))
    model = LanguageModel(
        languages, np.zeros((BUCKETS, len(languages))), np.zeros((len(languages), len(languages)))
    )
    order = np.random.default_rng(seed).permutation(len(texts))
    wanted = np.array([languages.index(labels[i]) for i in order])
    blocks = list(word_features([texts[i] for i in order], WordHasher())) if languages else []
    squares = [np.full(model.weights.shape, 1e-2), np.full(model.transition.shape, 1.0)]
    for _ in range(epochs):
        for first, buckets, offsets, _ in blocks:
            if not len(buckets):
                continue
            words, exists = chains(offsets)
            found, switched = marginals(model.emission(buckets), model.transition, words, exists)
            truth = np.repeat(wanted[first:first + len(offsets) - 1], np.diff(offsets))
            found[np.arange(len(found)), truth] -= 1
            slope = np.stack([
                sum(np.bincount(c, found[:, k], BUCKETS) for c in buckets.T) for k in range(len(languages))
            ], axis=1) / len(buckets)
            moves = np.bincount(truth[words[1:][exists[1:]]], minlength=len(languages))
            change = (switched - np.diag(moves)) / len(buckets)
            for weights, total, part in ((model.weights, squares[0], slope), (model.transition, squares[1], change)):
                total += part * part
                weights -= rate * part / np.sqrt(total)
    return model


def fit_language(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Train on at most ``per_language`` documents of each language in ``label_col``."""
    sample = labelled_sample(
        docs.select(id_col, text_col), docs.filter(F.col(text_col).isNotNull()), id_col, text_col, label_col, per_language
    )
    return train([t.encode() for t in sample["text"]], list(sample["label"]))


def predicted_documents(spark, root: str) -> DataFrame:
    """Language of every document, learned outside the held-out third."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_language(docs.filter(~in_fold("doc_id", 3, 1)))
    return docs.select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), model.predict("text").alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
