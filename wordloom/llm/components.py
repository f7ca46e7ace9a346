"""Connected components of a graph given as links, by randomised contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (some node of its component, the same for
    all of them) for every node of ``links`` (two columns of longs).

    Each round orders the nodes at random and merges every node into the
    first of its neighbours and itself; links between merged nodes remain. The
    number of nodes falls by a constant share a round whatever the shape of
    the graph, so long chains and hubs need few rounds. Merges are then
    followed from the last round to the first. All steps are joins and grouped
    minima; nothing is gathered on the driver.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    merges, rounds = [], 0
    links = materialize(links)
    while not links.isEmpty():
        rounds += 1
        order = lambda node: F.struct(F.xxhash64(F.lit(rounds), node).alias("rank"), F.col(node).alias("node"))
        both = links.union(links.select("b", "a"))
        merged = materialize(both.groupBy(F.col("a").alias("node")).agg(
            F.least(F.min(order("b")), F.min(order("a"))).getField("node").alias("into")))
        merges.append(merged)
        left = merged.select(F.col("node").alias("a"), F.col("into").alias("x"))
        right = merged.select(F.col("node").alias("b"), F.col("into").alias("y"))
        links = materialize(links.join(left, "a").join(right, "b").where("x != y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merges.pop().withColumnRenamed("into", "component")
    while merges:
        last = found.select(F.col("node").alias("into"), "component")
        found = merges.pop().join(last, "into", "left").select("node", F.coalesce("component", "into").alias("component"))
    return found
