"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Name each node of ``edges`` (``a``, ``b``: numbers or strings) by its component's smallest node.

    Returns ``node, component``; nodes without an edge to another are not listed, nulls are
    ignored.  Works by alternating star contractions: every node first hands
    its larger neighbours to its smallest one, then its smaller neighbours.
    The number of passes grows with the logarithm of the longest chain, no node's neighbours are
    ever gathered in one place, and each pass is written to the checkpoint
    folder, so a lost executor costs one pass at most.
    """
    links = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", "m")).where("a <> b").distinct()
        links = materialize(small)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
