"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import staged


def _to_smallest(links: DataFrame) -> DataFrame:
    """For each node ``a`` the smallest of itself and the nodes it links to, beside each of those."""
    return links.join(links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")), "a")


def _round(links: DataFrame) -> DataFrame:
    """Move links towards the smallest node: first those to larger nodes, then those to smaller ones."""
    both = links.union(links.select("b", "a"))
    large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    small = _to_smallest(large)
    return small.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node in a link.

    ``links`` has columns ``a`` and ``b``; their direction, repeated links and
    links of a node to itself don't matter, and a node without other links
    gets no row. The links contract to one star per component in a number of
    rounds that grows with the logarithm of its size. Every round is written
    to the shared folder, and only a count and a checksum reach the driver.
    """
    links = staged(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state, before = None, ()
    while state != before:
        before = state
        links = staged(_round(links), "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return links.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("component")).distinct()
