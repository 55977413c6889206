"""Connected components of a large graph by joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.llm.storage import stored


def _unfinished(edges: DataFrame) -> DataFrame:
    """Nodes tied to several smaller ones, or tied to one while others are tied to them."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1")


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component as ``component``, for links ``a``, ``b``.

    Each pass first ties every node's larger neighbours to its smallest one, then its smaller
    neighbours; this turns any component into a star in a number of passes that grows with the
    logarithm of its size. Every pass is stored, so a lost executor costs one pass at most.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _unfinished(edges).isEmpty():
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(least.filter("m < a").select("a", F.col("m").alias("b"))).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        tied = large.join(small, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(tied.union(small.select("a", F.col("m").alias("b"))).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
