"""Bulk downloads: the current data of every release, cut into pages that can be read on their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import vintages as vt
from ..session import new_work_path
from ..sources import listings, store
from ..tables import Tables

OPEN = "DATE '9999-12-31'"


def release_positions(spark: SparkSession, base: str) -> DataFrame:
    """Current observations of every release with their ``position``, from 1, by series and then date.

    A series begins after all rows of the series before it, so only counts of series are summed up
    across a release, and rows are numbered within one series, which the calendar bounds.
    """
    t = Tables(spark, base)
    listed = cat.current_series(t.series_catalog).filter("release_id IS NOT NULL").select("series_id", "release_id")
    rows = vt.current(t.obs_revisions, cluster=("series_id",)).select("series_id", "date", "value")
    before = Window.partitionBy("release_id").orderBy("series_id").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("series_id").agg(F.count("*").alias("n")).join(listed, "series_id")
    starts = sizes.select("release_id", "series_id", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    place = F.row_number().over(Window.partitionBy("series_id").orderBy("date"))
    return rows.withColumn("place", place).join(starts, "series_id").select(
        "release_id", (F.col("begin") + F.col("place")).alias("position"), "series_id", "date", "value"
    )


def release_download_pages(spark: SparkSession, base: str, limit: int = 1000, out: str | None = None) -> DataFrame:
    """Write the pages of all releases and list them, each with the cursor of its first row.

    Rows are stored in the order of release and position, so :func:`read_release_page` finds any
    page by the statistics of the files.
    """
    out = out or new_work_path(spark, "release-pages")
    store.write_clustered(store.stored(release_positions(spark, base), "release-positions"), out, "release_id", ("position",))
    rows = store.read_table(spark, out)
    sizes = rows.groupBy("release_id").agg(F.max("position").alias("total"))
    page = F.floor((F.col("position") - 1) / limit) + 1
    first = rows.filter((F.col("position") - 1) % limit == 0).join(sizes, "release_id")
    left = F.col("total") - F.col("position") + 1
    return first.select(
        "release_id", page.alias("page"), F.least(left, F.lit(limit).cast("long")).alias("n_rows"),
        F.concat_ws(",", "series_id", F.col("date").cast("string")).alias("cursor"), (left > limit).alias("has_more"),
    )


def read_release_page(spark: SparkSession, path: str, release_id: int, page: int, limit: int = 1000) -> DataFrame:
    """The rows of one stored page, in order; pages before it aren't read."""
    wanted = F.col("position").between((page - 1) * limit + 1, page * limit) & (F.col("release_id") == release_id)
    return store.read_table(spark, path).filter(wanted).orderBy("position")


RELEASE_DOWNLOAD_PAGES_SQL = f"""
WITH s AS (SELECT DISTINCT series_id, release_id FROM series_catalog WHERE realtime_end = {OPEN} AND release_id IS NOT NULL),
o AS (SELECT DISTINCT series_id, date, value FROM obs_revisions WHERE realtime_end = {OPEN}),
r AS (SELECT s.release_id, o.series_id, o.date, row_number() OVER (PARTITION BY s.release_id ORDER BY o.series_id, o.date) - 1 AS n,
             COUNT(*) OVER (PARTITION BY s.release_id) AS total FROM o JOIN s USING (series_id))
SELECT release_id, n // 1000 + 1 AS page, COUNT(*) AS n_rows, arg_min(series_id || ',' || CAST(date AS VARCHAR), n) AS cursor,
       n // 1000 < (ANY_VALUE(total) - 1) // 1000 AS has_more
FROM r GROUP BY release_id, n // 1000
"""


def revision_log_page(spark: SparkSession, base: str, page: int = 20, size: int = 100, out: str | None = None) -> DataFrame:
    """One page of all published values, newest first: the log of what was published when.

    The log is as long as the revision table, and a page far down costs no more than the first.
    """
    t = Tables(spark, base)
    out = out or new_work_path(spark, "revision-log")
    rows = vt.distinct_rows(t.obs_revisions).select("realtime_start", "series_id", "date", "value")
    listings.store_listing(store.stored(rows, "revision-rows"), out, F.col("realtime_start").desc(), "series_id", "date")
    return listings.read_page(spark, out, (page - 1) * size, size)


REVISION_LOG_PAGE_SQL = """
SELECT realtime_start, series_id, date, value, position FROM (
  SELECT *, row_number() OVER (ORDER BY realtime_start DESC, series_id, date) AS position
  FROM (SELECT DISTINCT realtime_start, series_id, date, value FROM obs_revisions))
WHERE position BETWEEN 1901 AND 2000 ORDER BY position
"""
