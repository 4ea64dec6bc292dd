"""Connected components of a link table, by joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import written


def _linked_to_smallest(links: DataFrame, keep_smaller: bool) -> DataFrame:
    """Links every node's neighbours to the smallest of them and the node itself.

    ``links`` has ``a > b``.  With ``keep_smaller`` a node's neighbours are those
    below it, otherwise all neighbours count and those above it are relinked.
    """
    sides = links if keep_smaller else links.union(links.select("b", "a"))
    smallest = sides.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    smallest = smallest.withColumn("low", F.least("node", "low"))
    joined = sides.join(smallest, F.col("a") == F.col("node"))
    if keep_smaller:
        moved = joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.union(smallest.select("node", "low"))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is its smallest node.

    Alternates two steps that shorten every path to the smallest node, until
    nothing changes; the number of passes grows with the logarithm of the longest
    path.  Links from a node to itself and repeated links don't matter.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, links = None, written(links, "links")
    while True:
        row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if (row.n, row["sum"]) == state:
            break
        state = (row.n, row["sum"])
        links = written(_linked_to_smallest(_linked_to_smallest(links, False), True), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
