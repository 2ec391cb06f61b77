"""Sets of 64-bit hashes as bit tables of fixed size.

A table is small enough for every task to hold, however many values it was made
from. It may report values that were never added, and more so the fuller it is,
but it never misses one: it serves to keep rows out of a shuffle before an exact
join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 26


def bit_table(values: DataFrame, column: str) -> np.ndarray:
    """Table with the bit of each value set; its size is fixed by ``TABLE_BITS``."""
    slot = F.shiftrightunsigned(column, 64 - TABLE_BITS)
    rows = values.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - TABLE_BITS}) & 63 as int))")).alias("bits")
    ).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def in_table(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    slot = values.view(np.uint64) >> np.uint64(64 - TABLE_BITS)
    return (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def maybe_in(table: np.ndarray, column: str | Column) -> Column:
    """Whether the table may hold the hash in a column without nulls."""

    @F.pandas_udf("boolean")
    def check(values: pd.Series) -> pd.Series:
        return pd.Series(in_table(table, values.to_numpy(np.int64)))

    return check(column)
