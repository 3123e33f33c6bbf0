"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``(node, root)``.

    ``links`` has two columns of one type, ``a`` and ``b``; self-links, nulls
    and repeats do no harm. Alternates two joins until nothing changes: every
    node hands its larger neighbours, then its smaller ones, to the smallest
    node it knows. The number of steps grows with the logarithm of the longest
    chain. Each step is written to the shared folder, so a lost executor
    repeats one step only, and no step gathers a node's neighbours in memory.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        small = (small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
                 .union(lowest.select("u", F.col("m").alias("v"))).distinct())
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
