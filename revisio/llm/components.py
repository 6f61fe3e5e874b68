"""Connected components of a table of links, found without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisio.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that ``links(a, b)`` name; a component is its smallest node.

    Links in either direction, repeated ones and links of a node with itself are fine;
    links with a null end are left out. Each step points all larger neighbours of a node,
    and then all its smaller ones, at the smallest node it knows, until the links form
    stars. A node with very many links costs a join, never a list in one row.
    """
    links = links.filter("a IS NOT NULL AND b IS NOT NULL")
    nodes = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(nodes.filter("a > b").distinct(), "links")
    state = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.unionByName(least.select("a", F.col("m").alias("b"))).filter("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first())
