"""Token totals by source, language and tokenizer version, kept by differences.

Every change to the corpus arrives as a batch of signed rows: an insert adds a
document's tokens, a delete takes them away, and a revision does both. A batch
is summed and stored as one small file. Totals are sums over batches, so no
document is counted again. A batch that arrives twice, or whose job was
repeated after a failure, counts once: of several files for a batch only one is
read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import exists
from .tokens import TextEncoder

GROUP = ["source", "lang", "tokenizer_version"]
STORED = "source string, lang string, tokenizer_version string, documents long, tokens long, batch string, attempt string"


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Number of tokens of a text column; null and empty texts have none."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = TextEncoder(tokenizer_file)
        for batch in batches:
            texts = [t or "" for t in batch]
            yield pd.Series(np.fromiter(map(len, encoder.texts(texts)), np.int64, len(texts)))

    return count(text)


def signed_changes(changes: DataFrame) -> DataFrame:
    """Signed rows of ``changes(op, source, lang, tokenizer_version, tokens, old_tokens)``.

    ``op`` is insert, delete or revise. ``tokens`` is the count that is added or
    taken away, and the new count of a revision; ``old_tokens`` is its old one. A
    null count is zero; any other ``op`` fails the batch.
    """
    tokens, old = (F.coalesce(c, F.lit(0)).cast("long") for c in ("tokens", "old_tokens"))
    unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("op", F.lit("null")))).cast("long")
    return changes.select(
        *GROUP,
        F.when(F.col("op") == "insert", 1).when(F.col("op") == "delete", -1)
        .when(F.col("op") == "revise", 0).otherwise(unknown).cast("long").alias("documents"),
        F.when(F.col("op") == "insert", tokens).when(F.col("op") == "delete", -tokens)
        .otherwise(tokens - old).alias("tokens"),
    )


def commit_batch(changes: DataFrame, store: str, batch: str) -> None:
    """Add a batch of changes to the folder ``store``. Repeating it has no effect."""
    sums = signed_changes(changes).groupBy(*GROUP).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    # One file appears at once or not at all; the sums come from many tasks.
    sums.withColumns({"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex)}).repartition(1).write.mode(
        "append"
    ).parquet(store)


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens of each group over all batches; emptied groups are left out.

    A store without a batch has no totals.
    """
    stored = spark.read.schema(STORED).parquet(store) if exists(spark, store) else spark.createDataFrame([], STORED)
    counted = stored.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (
        stored.join(counted, ["batch", "attempt"])
        .groupBy(*GROUP)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .filter("documents <> 0 or tokens <> 0")
    )
