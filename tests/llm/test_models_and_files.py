"""Fingerprints, classifiers, archives, decontamination and token totals on small rows."""

import gzip
import os
import random

import numpy as np
from pyspark.sql import functions as F

from workforce_analytics.llm import toxicity
from workforce_analytics.llm.contamination import find_benchmark_items
from workforce_analytics.llm.fingerprint import fingerprint, likeness
from workforce_analytics.llm.language import fit_language
from workforce_analytics.llm.quality import fit_quality
from workforce_analytics.llm.token_counts import commit_batch, token_totals
from workforce_analytics.llm.toxicity import fit_toxicity
from workforce_analytics.llm.warc import read_archives, write_archives

ENGLISH = "the people walk over bridge and river while many others wait near old market houses".split()
GERMAN = "die leute gehen über brücke und fluss während viele andere nahe alten markthäusern warten".split()


def sentences(words, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=30)) for _ in range(n)]


def test_fingerprints_follow_shared_text(spark):
    rng = random.Random(1)
    a, b = (" ".join(str(rng.randrange(900)) for _ in range(400)) for _ in range(2))
    rows = spark.createDataFrame(
        [(a, a), (a, a[:1200] + b[1200:]), (a, b), (None, ""), ("", a)], "x string, y string"
    )
    found = [r[0] for r in rows.select(likeness(fingerprint("x"), fingerprint("y"))).collect()]
    assert found[0] == 1 and 0.4 < found[1] < 0.95 and found[2] < 0.15 and found[3:] == [1, 0]


def test_quality_tells_repetition_from_prose(spark):
    good = sentences(ENGLISH, 60, 1)
    bad = [" ".join([w] * 30) for w in ENGLISH * 4]
    docs = spark.createDataFrame(list(enumerate([*good, *bad, None, ""])), "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 60, 1).when(F.col("doc_id") < 110, 0).alias("quality"))
    scores = [r[0] for r in docs.select(fit_quality(docs, labels).score("text")).collect()]
    assert min(scores[:60]) > 0.5 > max(scores[60:-2]) and all(0 <= s <= 1 for s in scores)
    nothing = fit_quality(docs, labels.filter("false"))
    assert docs.select(nothing.score("text")).distinct().count() == 1


def test_toxicity_finds_insults_in_unseen_texts(spark):
    # Made-up insults, so that the test needs no real ones.
    texts = [t + (" you zorgbrain " if i % 2 else " you ") + t for i, t in enumerate(sentences(ENGLISH, 200, 2))]
    docs = spark.createDataFrame(
        [(i, t, "en") for i, t in enumerate([*texts, None, ""])], "doc_id long, text string, lang string"
    )
    labels = docs.filter("doc_id < 120").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    scores = [r[0] for r in docs.select(fit_toxicity(docs, labels).score("text")).collect()]
    assert min(scores[121:200:2]) >= 0.7 > max(scores[120:200:2])
    assert all(0 <= s <= 1 for s in scores)


def test_toxicity_learns_from_every_labelled_document(spark, monkeypatch):
    # Made-up insults, one of them rare, so that the test needs no real ones.
    texts = [
        t + (" vilegrub " if i % 50 == 1 else " zorgbrain " if i % 2 else " you ") + t
        for i, t in enumerate(sentences(ENGLISH, 900, 5))
    ]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    monkeypatch.setattr(toxicity, "PART_DOCUMENTS", 300)
    trained = []
    monkeypatch.setattr(toxicity, "train_in_parts", lambda docs, *a, run=toxicity.train_in_parts: (
        trained.append(docs.count()), run(docs, *a))[1])
    scores = [r[0] for r in docs.select(fit_toxicity(docs, labels).score("text")).collect()]
    assert 650 < trained[0] < 800, "all but about a fifth"
    assert np.mean(np.array(scores[1::2]) >= 0.7) > 0.97 and np.mean(np.array(scores[::2]) < 0.7) > 0.97


def test_toxicity_moves_texts_once(spark, monkeypatch, capsys):
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(sentences(ENGLISH, 20, 6))], "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    monkeypatch.setattr(toxicity, "_fit", lambda known, total: known.explain())
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fit_toxicity(docs, labels)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert capsys.readouterr().out.count("Exchange") == 2, "texts and labels, each once"


def test_language_follows_switches_and_marks_texts_without_letters(spark):
    rows = [(t, "en") for t in sentences(ENGLISH, 30, 3)] + [(t, "de") for t in sentences(GERMAN, 30, 4)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    model = fit_language(docs)
    mixed = " ".join(ENGLISH[:5] + GERMAN * 3)
    tests = spark.createDataFrame([(t,) for t in (" ".join(ENGLISH), mixed, None, "", "12 ?!")], "text string")
    found = [r[0] for r in tests.select(model.predict("text")).collect()]
    assert [r.lang for r in found] == ["en", "de", "und", "und", "und"]
    assert 0.6 < found[1].score < 0.98 and found[2].score == 0
    switched = f"é {' '.join(ENGLISH[:8])}, {' '.join(GERMAN[:8])}!"
    spans = spark.createDataFrame([(switched,), (None,), ("",), ("12 ?!",)], "text string").select(model.spans("text")).collect()
    assert [r[0] for r in spans[1:]] == [[], [], []]
    said = {}
    for s in spans[0][0]:
        said[s.lang] = said.get(s.lang, "") + " " + switched[s.start:s.end]
    assert sum(w in said["en"].split() for w in ENGLISH[:8]) >= 7
    assert sum(w.strip(",") in said["de"].replace(",", "").split() for w in GERMAN[:8]) >= 7


def test_archives_survive_any_cut_into_ranges(spark, tmp_path):
    page = b"<p>" + os.urandom(3000) + b"\x1f\x8b\x08 no member</p>"
    rows = [(1, "u1", page), (2, "u\r\n2", page), (3, None, b"short"), (4, "u4", b"short"), (5, "u5", None),
            (6, "u6", bytes(17 << 20))]
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(rows, "id long, uri string, payload binary"), path)
    files = [os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-")]
    assert sum(gzip.open(f).read().count(b"WARC/1.0\r\n") for f in files) == 6
    for size in (700, 1 << 20):
        records = read_archives(spark, path, range_bytes=size)
        # Every range is read by a task of its own.
        assert records.rdd.getNumPartitions() == sum(-(-os.path.getsize(f) // size) for f in files)
        found = {r.record_id: r for r in records.collect()}
        assert len(found) == 6
        assert bytes(found["urn:page:1"].payload) == page
        revisit = found["urn:page:2"]
        assert (revisit.record_type, revisit.refers_to, revisit.payload_bytes) == ("revisit", "urn:page:1", len(page))
        assert revisit.payload_digest == found["urn:page:1"].payload_digest
        assert found["urn:page:4"].record_type == "response" and found["urn:page:6"].payload_bytes == 17 << 20


def test_benchmark_items_with_other_values_are_found(spark):
    item = "A train leaves the town at 40 km per hour and Maria waits 40 minutes before she follows it by car"
    texts = [
        "before that. " + item + " and after",
        item.replace("40", "75").replace("Maria", "Peter"),
        item.replace("40", "75", 1),  # the same value became two
        "A train leaves the town", None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (8, "too short"), (7, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.verbatim) for r in find_benchmark_items(docs, items).collect()}
    assert {(0, 9, True), (1, 9, False)} <= found and all(d < 3 for d, _, _ in found)
    assert find_benchmark_items(docs, items.filter("false")).count() == 0


def items_found(spark, item, texts):
    """``{text number: verbatim}`` of the texts that hold the item."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    return {r.doc_id: r.verbatim for r in find_benchmark_items(docs, items).collect()}


def test_benchmark_items_full_of_numbers_or_capitals_are_found(spark):
    sums = "Compute 12 + 7 - 3 + 25 - 9 + 14 and then divide by 5"
    other = "Compute 31 + 8 - 2 + 46 - 6 + 10 and then divide by 4"
    assert items_found(spark, sums, [f"Now. {sums}.", other, "1 2 3 4 and then divide by 5"]) == {0: True, 1: False}
    title = "Which Of The Following Best Describes Plate Tectonics Today"
    assert items_found(spark, title, [f"x {title} y", title.lower()]) == {0: True, 1: True}
    series = "2 4 8 16 32 64 128 256 512"
    assert items_found(spark, series, [f"see {series} there", "3 5 9 17 33 65 129 257 513"]) == {0: True}


def test_benchmark_items_are_found_after_a_colon_or_inside_a_sentence(spark):
    texts = [
        "Question: What is the capital of France?", "tell me, what is the capital of France",
        "Q: What is the capital of Spain?", "In fact Paris is the capital of France.",
    ]
    assert items_found(spark, "What is the capital of France?", texts) == {0: True, 1: True, 2: False}
    texts = ["Peter has 4 apples and 6 pears.", "Task: Peter has 4 apples and 6 pears."]
    assert items_found(spark, "Maria has 3 apples and 5 pears.", texts) == {0: False, 1: False}


def test_benchmark_items_are_found_when_different_numbers_become_equal(spark):
    item = "Maria has 3 apples and 5 pears in one basket"
    assert items_found(spark, item, [item.replace("3", "4").replace("5", "4")]) == {0: False}
    # The second 40 conflicts with the first, but half of the text is as it was.
    item = "At 40 degrees the water in this pot is warm and after 40 minutes it has all become cold once more"
    assert items_found(spark, item, [item.replace("40", "75", 1)]) == {0: True}


def test_benchmark_items_are_found_by_a_long_run_or_as_a_few_words(spark):
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(200)]
    texts = [" ".join(words[at:at + n]) for at, n in ((50, 90), (187, 13), (20, 12))]
    assert items_found(spark, " ".join(words), texts) == {0: True, 1: True}
    assert items_found(spark, "Who wrote Faust?", ["Q: who wrote Faust? A:", "Who wrote Hamlet?", "wrote Faust"]) == {0: True}


def test_token_totals_count_each_batch_once(spark, tmp_path):
    store = str(tmp_path / "totals")
    assert token_totals(spark, store).count() == 0
    schema = "op string, source string, lang string, tokenizer_version string, tokens long, old_tokens long"
    first = spark.createDataFrame(
        [("insert", "a", "en", "v1", 10, None), ("insert", "a", None, "v1", 5, None), ("insert", "b", "en", "v1", None, None)],
        schema,
    )
    commit_batch(first, store, "1")
    commit_batch(first, store, "1")
    commit_batch(
        spark.createDataFrame([("revise", "a", "en", "v1", 12, 10), ("delete", "a", None, "v1", 5, None)], schema),
        store, "2",
    )
    assert {tuple(r) for r in token_totals(spark, store).collect()} == {
        ("a", "en", "v1", 1, 12), ("b", "en", "v1", 1, 0),
    }
