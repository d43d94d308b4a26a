"""Connected components of a graph that no single task can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from officeflow.llm import tables


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for links of columns ``a`` and ``b``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest one, then its smaller neighbours and itself.
    Each step keeps the components and needs only a minimum for each node, and
    their number grows with the logarithm of the longest path.  Nodes without a
    link to another node are not in the result.
    """

    def star(edges: DataFrame) -> DataFrame:
        """For links (node, other): link each other node, and the node, to the smallest of them."""
        least = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        joined = edges.join(least, "node")
        return (joined.select(F.col("other").alias("node"), F.col("least").alias("other"))
                .union(least.select("node", F.col("least").alias("other")))
                .where("node <> other"))

    edges = tables.stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = (both.where("other > node").join(least, "node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")))
        edges = tables.stored(star(large).distinct(), "links")
        before, state = state, edges.agg(
            F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("other").alias("component"))
