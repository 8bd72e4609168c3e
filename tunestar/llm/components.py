"""Connected components of links stored as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (columns a and b); root is the component's smallest node.

    Each round ties the neighbours of a node to the smallest of them, first
    those above the node, then those below it, until every component is a
    star.  The number of rounds grows with the logarithm of its size.
    """
    edges = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(
                edges.select("v", "v").distinct()
            )
        before = state
        both = edges.unionAll(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        above = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = above.groupBy("u").agg(F.min("v").alias("m"))
        below = above.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(below.unionAll(lowest.select("u", F.col("m").alias("v"))).distinct())
