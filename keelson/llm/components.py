"""Connected components of a link table, by repeatedly hanging nodes on their lowest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is its lowest node.

    Each pass moves larger neighbours, then smaller ones, to the lowest node seen,
    so a path shortens geometrically.  It ends when the links no longer change.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state
        ways = links.union(links.select("b", "a"))
        low = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        upper = ways.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = upper.groupBy("a").agg(F.min("b").alias("low"))
        links = stored(
            upper.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low).distinct(), "links"
        )
