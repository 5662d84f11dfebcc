"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _smallest(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the smallest v of its u. The minimum is combined before the shuffle."""
    least = links.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    # The node is joined as a struct, so both sides are dealt out for the join and Spark can split a node with many links.
    return links.withColumn("k", F.struct("u")).join(least.select(F.struct("u").alias("k"), "m"), "k").drop("k")


def _spread(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest one around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    near = _smallest(both).withColumn("m", F.least("m", "u"))
    return near.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _gather(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    near = _smallest(links)
    return near.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u != v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Root of every node that has a link: columns id, root (the smallest id reachable).

    `links` has two integer columns, a and b. Links from a node to itself and links with a null end
    are ignored, repeated ones count once. Two alternating rewrites of the links flatten every
    component to a star around its smallest node, in about as many passes as the logarithm of its size.
    """
    now = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
           .where("a is not null and b is not null and a != b").distinct().checkpoint())
    state = None
    while True:
        now = _gather(_spread(now)).checkpoint()
        after = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == state:
            return now.select(F.col("u").alias("id"), F.col("v").alias("root"))
        state = after
