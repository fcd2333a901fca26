"""Connected components of a link table, by shuffles alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node it can reach.

    Each round points every node's larger neighbours at its smallest neighbour, then does the same
    for the smaller ones, until all point at their root. The number of rounds grows with the
    logarithm of the longest chain. A node with very many neighbours is one row after the partial
    aggregation, and its side of the join can be split. Links of a node to itself and repeated or
    null links change nothing; no link gives no row.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct())
    seen = None
    while True:
        edges = stored(edges, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        far = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        far = far.distinct()
        least = far.groupBy("u").agg(F.min("v").alias("m"))
        edges = (far.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least).distinct())
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .union(edges.select("v", "v").distinct()))
