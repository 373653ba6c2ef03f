"""Connected components of large graphs, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node``, ``component`` (its smallest node).

    ``links`` holds pairs of nodes in columns ``a`` and ``b``. Each pass hangs every node's larger
    neighbours under its smallest one, then does the same for its smaller neighbours, which ends
    in one star per component after a number of passes that grows with the logarithm of its
    size. A node with very many links only meets its own minimum in a join, never a list of them.
    The minimum is stored first, so that Spark can split the rows of such a node.
    """
    def linked(a: str, b: str) -> DataFrame:
        return edges.select(F.col(a).alias("node"), F.col(b).alias("near"))

    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = linked("a", "b").unionByName(linked("b", "a"))
        least = stored(both.groupBy("node").agg(F.least("node", F.min("near")).alias("low")), "least-nodes")
        edges = both.join(least, "node").where("near > node").select(F.col("near").alias("a"), F.col("low").alias("b"))
        edges = stored(edges.where("a != b").distinct(), "large-stars")

        down = linked("a", "b")
        least = stored(down.groupBy("node").agg(F.min("near").alias("low")), "least-nodes")
        edges = down.join(least, "node").where("near != low").select(F.col("near").alias("a"), F.col("low").alias("b")) \
            .unionByName(least.select(F.col("node").alias("a"), F.col("low").alias("b")))
        edges = stored(edges.distinct(), "small-stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
