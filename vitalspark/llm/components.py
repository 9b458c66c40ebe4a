"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Labels every linked node with the smallest node it can reach.

    ``links`` has ``a`` and ``b``; the result has ``node`` and ``component``.
    Links are rewired to smaller neighbours in turns (large-star and small-star
    steps) until every node points at its component's smallest one, which takes
    a number of steps that grows with the logarithm of a component's size.
    """

    def towards_smaller(pairs: DataFrame) -> DataFrame:
        """All (a, b) with a > b, without repeats."""
        return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges = materialize(towards_smaller(links), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        # Large star: larger neighbours move on to the smallest neighbour.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("far"))
        large = larger.join(least, "a").select(F.col("far").alias("a"), F.col("least").alias("b"))
        edges = materialize(towards_smaller(large), "links")
        # Small star: a node and its smaller neighbours move to the smallest.
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        small = edges.join(least, "a")
        edges = materialize(
            towards_smaller(
                small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
                    least.select("a", F.col("least").alias("b"))
                )
            ),
            "links",
        )
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
