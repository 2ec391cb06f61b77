"""Codes for text values of which there may be too many for one machine.

Values are numbered by range partitions and their offsets and stay in a table. Encoding
looks up frequent values, of which there can only be a bounded number, in a broadcast
table; rows with other values are joined by value. No value of such a join has more than
a small share of the rows, so no task does either.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import rank_within

# A value with at least one in so many rows is frequent; there are no more such values than this.
FREQUENT = 10_000


def count_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, rows) of each distinct non-null value of the text columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return (
        rows.select(F.explode(pairs).alias("pair")).select("pair.*").filter(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    )


def number_values(counted: DataFrame, groups: list[str]) -> DataFrame:
    """Add ``code``: 0, 1, ... in code-point order of ``value`` within each group."""
    ranked = rank_within(counted, [F.col("value")], groups)
    return ranked.select(*counted.columns, (F.col("rank") - 1).cast("int").alias("code"))


@dataclass
class Dictionary:
    """The values of one column with their codes, frequent ones apart from the others."""

    frequent: DataFrame
    others: DataFrame | None

    def encode(self, df: DataFrame, column: str, into: str) -> DataFrame:
        """``df`` with the code of each row's value in the column ``into``, null if it has none."""
        value = F.col(column) == F.col("_value")
        looked_up = df.join(F.broadcast(self.frequent), value, "left")
        if self.others is None:
            return looked_up.select(*df.columns, F.col("_code").alias(into))
        settled = F.col("_value").isNotNull() | F.col(column).isNull()
        joined = looked_up.filter(~settled).select(*df.columns).join(self.others, value, "left")
        return looked_up.filter(settled).unionByName(joined).select(*df.columns, F.col("_code").alias(into))


def dictionaries(coded: DataFrame, columns: list[str]) -> dict[str, Dictionary]:
    """A dictionary for each column from ``coded(column_name, value, rows, code)``."""
    totals = coded.groupBy("column_name").agg(F.sum("rows").alias("total"), F.count(F.lit(1)).alias("values"))
    size = {r["column_name"]: r["total"] for r in totals.collect()}
    found = {}
    for column in columns:
        own = coded.filter(F.col("column_name") == column).select(
            F.col("value").alias("_value"), F.col("code").alias("_code"),
            (F.col("rows") * FREQUENT >= size.get(column, 0)).alias("_frequent"),
        )
        others = own.filter("not _frequent").drop("_frequent")
        found[column] = Dictionary(own.filter("_frequent").drop("_frequent"), None if others.isEmpty() else others)
    return found
