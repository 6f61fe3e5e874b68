"""Catalog operators: current metadata, categories, releases and sources.

All joins are equi joins on ids; Catalyst picks broadcast or sort-merge from the
size statistics of each side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import OPEN_END
from ..session import lift_recursion_limits

SHORT_CODES = ("frequency_short", "units_short", "seasonal_adjustment_short")


def _open() -> F.Column:
    return F.lit(OPEN_END).cast("date")


def current_rows(versioned: DataFrame, key: str) -> DataFrame:
    """The current version of each key (interval open at 9999-12-31), copies collapsed."""
    return versioned.filter(F.col("realtime_end") == _open()).dropDuplicates([key])


def current_series(catalog: DataFrame) -> DataFrame:
    """One clean current row per series: title trimmed, short codes lower-cased."""
    cur = current_rows(catalog, "series_id").withColumn("title", F.trim("title"))
    for c in SHORT_CODES:
        cur = cur.withColumn(c, F.lower(c))
    return cur


def with_attributes(series: DataFrame, frequency: str | None = None, units: str | None = None,
                    seasonal_adjustment: str | None = None) -> DataFrame:
    """The series with these attributes, each given in full or as its short code (in any case)."""
    for name, value in (("frequency", frequency), ("units", units), ("seasonal_adjustment", seasonal_adjustment)):
        if value is not None:
            series = series.filter((F.col(name) == value) | (F.lower(f"{name}_short") == value.lower()))
    return series


def versions_as_of(versioned: DataFrame, key: str, day: str | _dt.date) -> DataFrame:
    d = F.lit(str(day)).cast("date")
    return versioned.filter((F.col("realtime_start") <= d) & (F.col("realtime_end") >= d)).dropDuplicates([key])


def versions_in_period(versioned: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Versions overlapping [start, end], clipped to it; one row per (key, clipped start)."""
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    kept = versioned.filter((F.col("realtime_start") <= e) & (F.col("realtime_end") >= s))
    kept = kept.withColumn("realtime_start", F.greatest("realtime_start", s)).withColumn(
        "realtime_end", F.least("realtime_end", e)
    )
    return kept.dropDuplicates([key, "realtime_start"])


# --- categories ---------------------------------------------------------------


def category_children(tree: DataFrame) -> DataFrame:
    """Direct children: parent exists and is not the category itself."""
    parents = tree.select(F.col("category_id").alias("parent_id")).distinct()
    kids = tree.filter(F.col("parent_id").isNotNull() & (F.col("parent_id") != F.col("category_id")))
    return kids.join(parents, "parent_id", "left_semi").select("parent_id", "category_id", "name")


def category_related(tree: DataFrame) -> DataFrame:
    links = tree.select("category_id", F.explode("related_ids").alias("related_id")).filter(
        F.col("related_id").isNotNull() & (F.col("related_id") != F.col("category_id"))
    ).distinct()
    names = tree.select(F.col("category_id").alias("related_id"), F.col("name").alias("related_name"))
    return links.join(names, "related_id").select("category_id", "related_id", "related_name")


SUBTREE_SQL = """
WITH RECURSIVE reached(category_id, depth, path) AS (
  SELECT category_id, 0, array(category_id) FROM {tree} WHERE category_id = {root}
  UNION ALL
  SELECT t.category_id, r.depth + 1, concat(r.path, array(t.category_id))
  FROM {tree} t JOIN reached r ON t.parent_id = r.category_id
  WHERE t.parent_id <> t.category_id AND NOT array_contains(r.path, t.category_id)
)
SELECT category_id, depth, path FROM reached
"""


def category_subtree(tree: DataFrame, root: int = 0) -> DataFrame:
    """Categories reachable from ``root`` with depth and path, as a recursive CTE.

    Each step joins the last level to the child edges. A self-parent is skipped and
    a category already on the path is not entered again, so cycles cannot loop;
    cycles detached from the root are never reached. Category ids are unique, so
    every reached category has one row.
    """
    edges = tree.select("category_id", "parent_id")
    lift_recursion_limits(tree.sparkSession)
    return tree.sparkSession.sql(SUBTREE_SQL, tree=edges, root=int(root))


# --- releases and sources -------------------------------------------------------


def release_source_entries(release_current: DataFrame) -> DataFrame:
    """(release_id, source_id, name, link) from the embedded sources lists."""
    return release_current.select("release_id", F.explode("sources").alias("s")).select(
        "release_id", F.col("s.source_id").alias("source_id"), F.col("s.name").alias("name"), F.col("s.link").alias("link")
    )


def source_ids_by_name(release_catalog: DataFrame) -> DataFrame:
    """Name to id over every source entry that carries an id (a source id has one name)."""
    entries = release_catalog.select(F.explode("sources").alias("s")).select("s.source_id", "s.name")
    return entries.filter(F.col("source_id").isNotNull()).groupBy("name").agg(F.min("source_id").alias("named_id"))


def top_per_group(df: DataFrame, group: str, k: int, order: list) -> DataFrame:
    """Rank rows within ``group`` and keep ranks 1..k (Spark plans a WindowGroupLimit)."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
