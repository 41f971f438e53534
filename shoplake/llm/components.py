"""Connected components of a graph given as links between integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import durable


def connected(links: DataFrame) -> DataFrame:
    """Every ``node`` on a link with its ``root``, the smallest node it is connected to.

    ``links`` has columns ``a`` and ``b``.  Alternates two steps until nothing
    changes: hang larger neighbours of a node on its smallest neighbour, then
    smaller ones.  Each keeps components whole and makes paths shorter, so few
    rounds are needed even for long chains, and a node with very many links
    only takes part as rows of a join and of a partial aggregation.
    """
    edges = durable(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m"))
        edges = both.where("b > a").join(smallest, "a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        edges = durable(edges, "large-star")
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(smallest, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
                      ).alias("edge")).select("edge.*").where("a <> b").distinct()
        edges = durable(edges, "small-star")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
