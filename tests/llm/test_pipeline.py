"""The corpus pipeline on documents whose ids are repeated or missing."""

import random

import corpus_pipeline


def test_each_row_counts_once_whatever_its_id(spark, tmp_path):
    rng = random.Random(5)
    a, b, c, d = (" ".join(rng.choice("abcdefgh") + str(rng.randrange(900)) for _ in range(60)) for _ in range(4))
    rows = [(4, a)] * 6 + [(7, b), (7, c), (None, d), (None, a), (2, a)]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert sorted(str(r.doc_id) for r in packed.collect()) == ["2", "7", "7", "None"]
