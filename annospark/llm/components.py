"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annospark.llm.common import saved


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (columns ``a``, ``b``): the smallest node that it reaches.

    Every round points each node to the smallest node next to it and hands its
    larger neighbours on to that one, so paths shorten quickly; the rounds end
    when a round changes nothing.  Minima are combined before the shuffle and
    no list of neighbours is ever gathered, so a node with very many links is
    no special case.  Each round is saved in the shared work folder.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "components")
    checksum = _checksum(edges)
    while True:
        # Every node with its smallest neighbour (or itself).
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        # Larger neighbours of a node go to its smallest neighbour.
        large = (both.where("b > a").join(smallest, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.where("a <> m")).distinct())
        # The smaller neighbours of a node, and the node, all go to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).distinct())
        after = saved(small, "components")
        before, edges = checksum, after
        if before == (checksum := _checksum(edges)):
            break
    # Now every link goes from a node straight to its root.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
