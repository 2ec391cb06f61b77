"""Exact ranks and equal-count tiles without a single-partition window.

``ntile`` over an unpartitioned window sends every row through one task. Here
the rows are range-partitioned by the full sort key (Spark samples the key, so
one very common salary is still split by the tie-breaking columns), sorted
within partitions, and tagged with their partition and position. The tagged
rows are checkpointed to the shared folder so that counting and ranking read
the same rows, even if an executor is lost in between. Per-partition counts
(one small row per partition and group) give each partition's offset; the
global rank is that offset plus the position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import ensure_checkpoint_dir

_POSITION_BITS = 33
# Offsets are broadcast when the per-partition table is at most this many rows.
BROADCAST_OFFSET_ROWS = 1_000_000


def rank_within(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    rank_col: str = "rank",
    size_col: str = "group_size",
) -> DataFrame:
    """Add the exact 1-based rank of each row in ``order`` within ``groups``.

    ``order`` must make rows distinct (or tie only rows that are equal in every
    column), since equal keys take consecutive ranks in an unspecified order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    group_keys = [F.col(g).asc_nulls_first() for g in groups]
    tagged = (
        df.orderBy(*group_keys, *order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    tagged = tagged.withColumn("_part", F.shiftright("_pos", _POSITION_BITS)).withColumn(
        "_local", F.col("_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    renamed = {g: f"_g{i}" for i, g in enumerate(groups)}
    stats = tagged.groupBy("_part", *groups).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    by_group = Window.partitionBy(*[F.col(g) for g in groups])
    stats = stats.select(
        F.col("_part").alias("_s_part"),
        *[F.col(g).alias(renamed[g]) for g in groups],
        "_first",
        F.coalesce(
            F.sum("_n").over(
                by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
        F.sum("_n").over(by_group).alias(size_col),
    )
    if stats.count() <= BROADCAST_OFFSET_ROWS:
        stats = F.broadcast(stats)
    cond = [F.col("_part") == F.col("_s_part")] + [
        F.col(g).eqNullSafe(F.col(renamed[g])) for g in groups
    ]
    joined = tagged.join(stats, cond, "inner")
    return joined.select(
        *df.columns,
        (F.col("_before") + F.col("_local") - F.col("_first") + 1).alias(rank_col),
        F.col(size_col),
    )


def in_row_ranges(df: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``_span``: rows of a group whose ``order`` lies close together share one.

    Spans follow each other in ``order`` and hold about equally many rows, wherever
    these crowd together, so a large group is spread over many tasks. Rows of a group
    with the same ``order`` are never parted.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(group, order).withColumn("_span", F.spark_partition_id()).checkpoint(eager=True)


def running_totals(df: DataFrame, groups: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_total``, sums over earlier and over all rows of the group.

    Like ``rank_within``, this splits a large group over many tasks: sums run within
    range partitions and start from the sums of the partitions before. A group's
    values of ``order`` must be distinct.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in (*groups, order)]
    tagged = df.orderBy(*keys).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.partitionBy("_part", *groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*groups)
    parts = tagged.groupBy("_part", *groups).agg(*[F.sum(c).alias(c) for c in columns])
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col("_part").alias("_offset_part"), *[F.col(g).alias(f"_offset_{g}") for g in groups],
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_offset_{c}") for c in columns],
        *[F.sum(c).over(group).alias(f"{c}_total") for c in columns],
    )
    same = [F.col("_part") == F.col("_offset_part")] + [F.col(g).eqNullSafe(F.col(f"_offset_{g}")) for g in groups]
    inside = tagged.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in columns})
    return inside.join(offsets, same).select(
        *df.columns,
        *[(F.col(f"{c}_before") + F.col(f"_offset_{c}")).alias(f"{c}_before") for c in columns],
        *[f"{c}_total" for c in columns],
    )


def tile_of_rank(rank: Column, size: Column, tiles: int) -> Column:
    """``ntile(tiles)`` from a 1-based rank and the row count.

    With q = size div tiles and e = size mod tiles, the first e tiles hold q+1
    rows and the rest q, numbered from 1.
    """
    q = F.floor(size / F.lit(tiles)).cast("long")
    e = size - q * F.lit(tiles)
    big = e * (q + 1)
    first = F.floor((rank - 1) / (q + 1)) + 1
    rest = e + F.floor((rank - 1 - big) / F.when(q > 0, q)) + 1
    return F.when(rank <= big, first).otherwise(rest).cast("int")
