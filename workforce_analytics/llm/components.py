"""Connected components of a link table, by repeated joins.

Each round points every node at the smallest node among its neighbours and
itself and then replaces links by links to that node (the alternating large-star
and small-star steps of Kiveris et al., SoCC 2014). The number of rounds grows
with the logarithm of the longest chain; links never reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours (greater ones, or smaller ones and itself) to its smallest."""
    if large:
        links = links.union(links.select("b", "a"))
    else:
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    smallest = smallest.withColumn("m", F.least("a", "m"))
    near = links.join(smallest, "a")
    if large:
        near = near.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        near = near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            smallest.select("a", F.col("m").alias("b"))
        )
    return near.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is
    its smallest node. Loops, repeated links and either direction are allowed.
    An empty table gives an empty result."""
    links = materialize(links.filter("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        links = materialize(_star(_star(links, large=True), large=False), "links")
        # The links stand still once every node is linked to its smallest alone.
        state = tuple(
            links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        )
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
