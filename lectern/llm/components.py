"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (edges.join(least, "high").where("low > least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` holds two columns of one orderable type, in any direction;
    loops, repeated edges and edges with a NULL end are ignored.  Returns
    ``node, root``, a root being listed with itself; no edges give no rows.
    Alternating star contraction needs about log(nodes) passes, each a few
    shuffles of the remaining edges, and never gathers a component in one task.
    """
    first, second = (F.col(f"`{name}`") for name in edges.columns)
    stars = stored(edges.select(F.greatest(first, second).alias("high"),
                                F.least(first, second).alias("low"))
                   .where(first.isNotNull() & second.isNotNull() & (first != second)).distinct(),
                   "components")
    seen = None
    while True:
        mark = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")),
                         F.bit_xor(F.xxhash64("low", "high"))).first()
        if mark == seen:
            break
        seen = mark
        stars = stored(_small_star(_large_star(stars)), "components")
    return (stars.select(F.col("high").alias("node"), F.col("low").alias("root"))
            .union(stars.select("low", "low").distinct()))
