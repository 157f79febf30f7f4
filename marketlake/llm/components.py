"""Connected components of a graph held as an edge table, by DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of an edge: ``root`` is the smallest node it reaches.

    ``edges`` has two columns of one orderable type. Self-links and edges with
    a null end are ignored; nodes without an edge are absent, so an empty edge
    table gives an empty result.

    Alternates two steps until the edges stop changing: every node hands its
    larger neighbours to the smallest node it knows, then its smaller ones.
    The graph shrinks to one star per component in a number of passes that
    grows with the logarithm of its longest path. Minima are combined before
    the shuffle and a hub's edges meet one row per node in a join, which
    adaptive execution can split. Only a count and a checksum reach the driver.
    """
    links = stored(edges.toDF("u", "v").filter("u != v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        seen = state
        links = stored(_towards_smallest(_towards_smallest(links, larger=True), larger=False), "links")


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Relink the larger (or smaller) neighbours of every node to its smallest neighbour."""
    if larger:
        # Each row is (node, neighbour); a node's own id may be the smallest it knows.
        around = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = around.groupBy("u").agg(F.min("v").alias("v")).select(
            F.col("u").alias("centre"), F.least("u", "v").alias("least"))
        moved = around.filter("v > u")
    else:
        least = links.groupBy("u").agg(F.min("v").alias("least")).withColumnRenamed("u", "centre")
        moved = links
    relinked = moved.join(least, moved["u"] == least["centre"]).select(
        F.col("v").alias("u"), F.col("least").alias("v"))
    if not larger:
        relinked = relinked.unionByName(least.select(F.col("centre").alias("u"), F.col("least").alias("v")))
    return relinked.filter("u != v").distinct()
