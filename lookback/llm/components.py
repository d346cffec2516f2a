"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.session import cut_lineage


def settled(edges: DataFrame) -> bool:
    """Whether every ``node`` has one ``low`` and no ``low`` hangs on another node."""
    ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("low", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 OR up + down > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected with, ``component``, for every linked node but the smallest ones.

    ``links`` has two long columns ``a`` and ``b``.  Each round hangs larger neighbours, then smaller ones,
    on a node's smallest neighbour, until every node hangs on the smallest of its component; the rounds grow
    with the logarithm of the longest chain.  Links stay distributed, and a node with many is only
    aggregated and joined.  The joins sort and merge, since a broadcast would pass links through Spark's driver.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct())
    while not settled(edges):
        both = edges.union(edges.select("low", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("to"))
        large = both.join(lowest.hint("merge"), "node").where("low > node").select(F.col("low").alias("node"), F.col("to").alias("low"))
        large = large.distinct()
        lowest = large.groupBy("node").agg(F.min("low").alias("to"))
        small = large.join(lowest.hint("merge"), "node").where("low <> to").select(F.col("low").alias("node"), F.col("to").alias("low"))
        edges = cut_lineage(small.union(lowest.select("node", F.col("to").alias("low"))).distinct())
    return edges.select("node", F.col("low").alias("component"))
