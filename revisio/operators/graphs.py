"""What can be reached over the links of a table, from every node at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import stored


def reachable(links: DataFrame, starts: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """``within..., start, node, depth`` for every node that ``links(parent, child)`` lead to from a start.

    ``starts`` has ``start``; each one reaches itself at depth 0. Both tables carry the columns
    ``within``, and links are followed only inside equal ones. A node appears once for each
    start, at its least depth: every step extends the pairs found last and drops those already
    known, so cycles and self-links end by themselves and the work grows with the result.
    """
    links = links.select(*within, "parent", "child").filter("parent <> child").distinct()
    known = starts.select(*within, "start", F.col("start").alias("node"), F.lit(0).alias("depth")).distinct()
    newest = known = stored(known, "reached")
    while not newest.isEmpty():
        further = newest.withColumnRenamed("node", "parent").join(links, [*within, "parent"])
        further = further.select(*within, "start", F.col("child").alias("node"), (F.col("depth") + 1).alias("depth")).distinct()
        newest = stored(further.join(known, [*within, "start", "node"], "left_anti"), "reached")
        known = known.unionByName(newest)
    return known
