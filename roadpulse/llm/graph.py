"""Connected components of a graph of any size, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import keep


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Ties each node's larger (or its smaller and own) neighbours to the smallest one of all."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if large else both.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = near.join(least, "a").where("b > a" if large else "true").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not large:
        tied = tied.unionByName(least.select("a", F.col("m").alias("b")))
    return tied.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node with an edge; ``edges`` has numbers ``a`` and ``b``.

    Each round keeps the edges in a table, so that a lost executor costs no
    earlier round. It ends when every node is tied to its component's smallest.
    """
    own = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    last = None
    while True:
        own = keep(_star(_star(own, large=True), large=False), "components")
        state = own.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    roots = own.select("b").distinct()
    return own.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component")))
