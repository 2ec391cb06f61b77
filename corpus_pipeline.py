"""From raw documents to packed training sequences.

Each stage reads what the stage before it wrote and returns the documents it
keeps, with the columns of the documents table and a key of its own for each row;
the last one returns the packed pieces without that key. Stages group and join on
the key alone: further columns pass through, and a ``doc_id`` may be repeated or
missing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_analytics.llm.contamination import find_benchmark_items
from workforce_analytics.llm.near_duplicates import near_duplicates
from workforce_analytics.llm.packing import pack_documents
from workforce_analytics.llm.quality import fit_quality
from workforce_analytics.llm.repeated_passages import remove_repeated_passages
from workforce_analytics.storage import materialize

LEAST_QUALITY = 0.3
ROW = "_row_key"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Number the rows in the order of their ids, those without one last.

    The numbers hold once the result is written. Rows with the same id are told
    apart by their place in the input, so that they are sorted by many tasks.
    """
    ordered = docs.withColumn(ROW, F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), ROW)
    return ordered.withColumn(ROW, F.monotonically_increasing_id())


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below ``LEAST_QUALITY``, and give the others their keys."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_row_keys(docs).filter(model.score("text") >= LEAST_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return docs.join(near_duplicates(docs, ROW).filter("kept").select(ROW), ROW, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document holds, and count characters anew.

    A document of which nothing is left goes.
    """
    cut = remove_repeated_passages(docs, ROW, keep_spacing=True).filter("n_removed = 0 or n_removed < n_words").select(
        ROW, F.col("kept").alias("text")
    )
    joined = docs.drop("text", "n_chars").join(cut, ROW)
    return joined.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, as it is or with other values."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), ROW)
    return docs.join(leaks.select(ROW).distinct(), ROW, "left_anti").select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 1024."""
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), ROW)
    named = packed.join(docs.select(ROW, "doc_id"), ROW)
    return named.select("doc_id", *[c for c in packed.columns if c != ROW])


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
