"""Connected components of a graph given as links, as Spark joins.

The method alternates two steps (Kiveris et al., "Connected Components in
MapReduce and Beyond"): each node links its larger neighbours, then its smaller
ones, to the smallest node among them and itself. Links turn into stars around
each component's smallest node after a number of rounds that grows with the
logarithm of the graph. No neighbour list is ever collected: the smallest
neighbour is an aggregate that is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.session import ScratchTables, snapshot


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Nodes are numbers. Links to oneself and repeated links change nothing.
    """
    tables = ScratchTables(links.sparkSession, "components")
    now = tables.store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        now = tables.store(large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(least).distinct())
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    found = snapshot(now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct()))
    tables.remove()
    return found
