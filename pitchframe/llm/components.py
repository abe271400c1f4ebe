"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected with, for all nodes in ``links`` (``a``, ``b``).

    Large-star and small-star steps in turn: each node passes its neighbours on to
    the least node it knows, until every component is a star around its least node.
    Each step only takes minima, saves them and joins them back.  The joins read
    plain exchanges, so Spark can split a node with very many neighbours over tasks.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        before = links
        # Large star: the greater neighbours of a node move to the least node it knows.
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = saved(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Small star: a node and its lesser neighbours move to the least of them.
        least = saved(links.groupBy("a").agg(F.min("b").alias("m")))
        moved = links.join(least, "a")
        links = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(moved.select("a", F.col("m").alias("b")))
        links = saved(links.where("a != b").distinct())
        if links.exceptAll(before).isEmpty() and before.exceptAll(links).isEmpty():
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
