"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.tables import stored


def _largest_to_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them, or to the node if it is smaller.

    With ``only_smaller`` a node's smaller neighbours are linked, else its larger ones. Alternating the
    two turns every component into a star around its smallest node.
    """
    if only_smaller:
        sides = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    else:
        sides = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    smallest = sides.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("smallest"))
    joined = sides.join(smallest, "node")
    if only_smaller:
        moved = joined.select(F.col("other").alias("a"), F.col("smallest").alias("b")).union(smallest.select("node", "smallest"))
    else:
        moved = joined.filter("other > node").select(F.col("other").alias("a"), F.col("smallest").alias("b"))
    return moved.filter("a != b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a``, ``b``, whole numbers): ``node`` and ``root``, the smallest reachable node.

    Links hold in both directions; repeated links and links of a node to itself do no harm. Every round
    is stored, so a lost executor costs one round at most; a component of n nodes takes about log n rounds.
    """
    links = stored(links.select("a", "b").filter("a != b").distinct(), "links")
    before = None
    while True:
        links = stored(_largest_to_smallest(_largest_to_smallest(links, False), True), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
