"""Comparing all members of large groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_block_pairs(members: DataFrame, key: str, node: str, block: int) -> DataFrame:
    """Deal members of groups with ``n`` rows into pairs of blocks, named by ``group``.

    Any two members of a group with the same ``key`` meet in at least one pair. A
    group of up to two blocks stays whole; larger ones are dealt by a hash of
    ``node``, and each member is repeated for every other block.
    """
    blocks = F.ceil(F.col("n") / block).cast("int")
    dealt = members.withColumn("_blocks", blocks).withColumn(
        "_own", F.pmod(F.xxhash64(node), F.col("_blocks")).cast("int")
    )
    partner = F.when(F.col("_blocks") > 2, F.expr(
        "filter(sequence(0, _blocks - 1), b -> b <> _own)"
    )).otherwise(F.array(F.lit(0)))
    return dealt.withColumn("_other", F.explode(partner)).withColumn(
        "group",
        F.when(F.col("_blocks") <= 2, F.xxhash64(key)).otherwise(
            F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))
        ),
    ).drop("_blocks", "_own", "_other")
