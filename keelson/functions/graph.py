"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its lowest node.

    Every node first passes the lowest node it touches on to its higher
    neighbours, then hangs itself and its lower neighbours on that node.  Long
    chains shrink by a factor each time, so few passes are needed.  No pass holds
    a component in one task.
    """
    checkpoint_root(links.sparkSession)
    tree = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    seen = None
    while True:
        mark = tree.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if mark == seen:
            break
        seen = mark
        both = tree.select(F.col("high").alias("u"), F.col("low").alias("v")).union(tree.select("low", "high"))
        touched = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        up = both.where("v > u").join(touched, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(lowest, "u").where("v > m").select("v", "m")
        tree = down.union(lowest).distinct().toDF("high", "low").checkpoint()
    return tree.select(F.col("high").alias("node"), F.col("low").alias("component")).union(tree.select("low", "low").distinct())
