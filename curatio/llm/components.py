"""Connected components of links between documents, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.llm.shared import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links`` (columns a and b).

    Alternates two steps that only ever point nodes to smaller ones: each node sends its larger
    neighbours to its smallest neighbour, then its smaller ones. Components end as stars around
    their smallest node, after a number of rounds that grows with the logarithm of their size.
    """
    edges = written(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).where("node != low").distinct(), "links"
    )
    state = None
    while True:
        both = edges.select("node", F.col("low").alias("other")).union(edges.select(F.col("low"), F.col("node")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        upward = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("low")).distinct()
        least = upward.groupBy("node").agg(F.min("low").alias("least"))
        downward = upward.join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        edges = written(downward.union(least).where("node != low").distinct(), "links")
        before, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("low").alias("component"))
