"""Bounded samples of labelled documents, for fitting models on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, per_label: int,
    extra: tuple[str, ...] = (),
) -> pd.DataFrame:
    """Texts and labels of at most ``per_label`` documents of each label value.

    The documents are those with the smallest hashes of their id, so the sample
    does not depend on the order or the partitions of the tables. ``labels``
    holds few distinct values; rows without a label or a text are left out.
    ``extra`` names further columns of ``docs`` to return.
    """
    known = labels.select(id_col, label_col).dropna()
    values = sorted(r[0] for r in known.select(label_col).distinct().collect())
    picks = [
        known.filter(F.col(label_col) == value).orderBy(F.xxhash64(id_col), id_col).limit(per_label)
        for value in values
    ]
    if not picks:
        return pd.DataFrame({"text": [], "label": []} | {c: [] for c in extra})
    chosen = picks[0]
    for pick in picks[1:]:
        chosen = chosen.union(pick)
    # At most per_label rows of each value, so the small side may be broadcast.
    rows = (
        docs.select(id_col, F.col(text_col).alias("text"), *extra)
        .join(F.broadcast(chosen), id_col)
    )
    rows = rows.dropna(subset=["text"]).select(id_col, "text", F.col(label_col).alias("label"), *extra)
    return rows.toPandas().sort_values(id_col, ignore_index=True).drop(columns=id_col)
