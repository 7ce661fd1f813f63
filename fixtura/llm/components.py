"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixtura.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node that the links ``a``, ``b`` reach from it.

    Alternates two steps until neither changes a link: every larger neighbour
    of a node is linked to the node's smallest neighbour, then every smaller
    one (Kiveris and others, "Connected Components in MapReduce and Beyond").
    Each step leaves at most as many links as before, and the number of steps
    grows with the logarithm of the number of nodes.  Nodes without a link
    other than to themselves don't appear.
    """
    links = stored(_pointing_down(links))
    before = None
    while True:
        links = stored(_small_star(_large_star(links)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(nodes.select(F.col("component"), F.col("component")).distinct())


def _pointing_down(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    links = _pointing_down(links)
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _pointing_down(moved.union(least))
