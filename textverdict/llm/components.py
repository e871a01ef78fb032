"""Connected components of a link table, computed on the cluster.

Alternating star contraction: every round points each node's larger neighbours
at its smallest neighbour, then each node's smaller neighbours at the smallest of
them. Links shrink towards one star per component in about a logarithmic number
of rounds. Hubs are handled by a partial minimum and a join back, never by
gathering a node's neighbours. Both sides of these joins grow with the links, and
tables of a few numbers look small on disk, so they are merged and never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textverdict.llm.storage import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node that links reach.

    Links are undirected; repeated ones, loops and those with a null end change
    nothing. Only nodes linked to another node are returned. The ends may be of
    any type with an order.
    """
    current = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links")
    while True:
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")).hint("merge")
        large = (both.where("other > node").join(least, "node")
                 .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct())
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = (large.join(least.hint("merge"), "node").where("other != least")
                 .select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .unionByName(least.withColumnRenamed("least", "other")).distinct())
        following = stored(small, "links")
        changed = (following.withColumn("side", F.lit(1)).unionByName(current.withColumn("side", F.lit(-1)))
                   .groupBy("node", "other").agg(F.sum("side").alias("side")).where("side != 0"))
        if changed.isEmpty():
            break
        current = following
    stars = current.select("node", F.col("other").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
