"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaweave.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Name the component of every node in ``links`` (columns ``a`` and ``b``) by its smallest node.

    Returns ``node`` and ``component``. In each round every node hangs its larger neighbours, and then
    its smaller ones, on the smallest node around it, until the links form stars. The number of
    rounds grows with the logarithm of the longest path. Each round is written to the work
    folder. A node with very many links is one row per link, joined and summed but never gathered.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        hung = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        near = hung.join(least, "a")
        edges = stored(near.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        # Links only ever move to smaller nodes, so an equal number and sum means that none moved.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
