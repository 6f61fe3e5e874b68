"""Dashboards: where the series of a category and single indicators stand against their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import periods
from ..operators import catalog as cat
from ..operators import resample as rs
from ..operators import transforms as tr
from ..operators import vintages as vt
from ..operators.graphs import reachable
from ..tables import Tables

OPEN = "DATE '9999-12-31'"


def category_breadth(spark: SparkSession, base: str) -> DataFrame:
    """For every category with all below it: how many series stand higher or lower than a year before.

    Each series counts once for a category, however many paths lead to it. Series are
    compared before they meet their categories, and counts combine before the last shuffle.
    """
    t = Tables(spark, base)
    links = t.category_tree.select(F.col("parent_id").alias("parent"), F.col("category_id").alias("child"))
    below = reachable(links, t.category_tree.select(F.col("category_id").alias("start")))
    listed = t.series_categories.select(F.col("category_id").alias("node"), "series_id").distinct()
    members = below.join(listed, "node").select(F.col("start").alias("category_id"), "series_id").distinct()
    coarser = rs.coarser_than(cat.current_series(t.series_catalog), "q")
    values = vt.current(t.obs_revisions, cluster=("series_id",)).join(coarser, "series_id", "left_anti")
    quarters = tr.shifted_by_months(rs.resample(values, "q", "eop"), 12).filter("value IS NOT NULL AND base IS NOT NULL")
    compared = quarters.select("series_id", "period", F.signum(F.col("value") - F.col("base")).alias("way"))
    counts = members.join(compared, "series_id").groupBy("category_id", "period").agg(
        F.count("*").alias("n_series"), F.count_if(F.col("way") > 0).alias("n_up"), F.count_if(F.col("way") < 0).alias("n_down")
    )
    return counts.withColumn("share_up", F.col("n_up") / F.col("n_series"))


CATEGORY_BREADTH_SQL = f"""
WITH RECURSIVE below(top, category_id) AS (
  SELECT category_id, category_id FROM category_tree
  UNION
  SELECT b.top, c.category_id FROM below b JOIN category_tree c ON c.parent_id = b.category_id),
m AS (SELECT DISTINCT b.top, s.series_id FROM below b JOIN series_categories s USING (category_id)),
f AS (SELECT DISTINCT series_id FROM series_catalog WHERE realtime_end = {OPEN} AND lower(frequency_short) IN ('d', 'w', 'bw', 'm', 'q')),
q AS (
  SELECT series_id, CAST(date_trunc('quarter', date) AS DATE) AS period, arg_max(value, date) AS x
  FROM (SELECT DISTINCT series_id, date, value FROM obs_revisions WHERE realtime_end = {OPEN} AND value IS NOT NULL)
  JOIN f USING (series_id) GROUP BY ALL),
c AS (SELECT a.series_id, a.period, a.x, b.x AS y FROM q a JOIN q b
      ON a.series_id = b.series_id AND b.period = CAST(a.period - INTERVAL 12 MONTH AS DATE))
SELECT m.top AS category_id, period, COUNT(*) AS n_series, COUNT(*) FILTER (WHERE x > y) AS n_up,
       COUNT(*) FILTER (WHERE x < y) AS n_down, COUNT(*) FILTER (WHERE x > y) / COUNT(*) AS share_up
FROM m JOIN c USING (series_id) GROUP BY ALL
"""


def indicator_dashboard(spark: SparkSession, base: str, today: str = "2026-12-31") -> DataFrame:
    """One row per series: latest value, its changes, its place in the series' history, the next release.

    The latest date of each series is found first. All else are counts and greatest values over
    the history against that one row, which combine before the shuffle: nothing is ranked.
    """
    t = Tables(spark, base)
    series = cat.current_series(t.series_catalog).select("series_id", "title", "frequency_short", "release_id")
    values = vt.current(t.obs_revisions.filter("value IS NOT NULL")).select("series_id", "date", "value", "realtime_start")
    latest = values.groupBy("series_id").agg(
        F.max("date").alias("latest"), F.max_by("value", "date").alias("last"), F.max_by("realtime_start", "date").alias("published")
    )
    newest = series.join(latest, "series_id", "left")
    date = F.col("date")
    by_day = F.datediff("latest", date) == tr.YEAR_OFFSET["d"]
    by_month = periods.month_index(F.col("latest")) - periods.month_index(date) == tr.YEAR_OFFSET["m"]
    year_ago = F.when(F.col("frequency_short").isin(*tr.DAY_INDEXED), by_day).otherwise(by_month)
    history = values.drop("realtime_start").join(newest.select("series_id", "frequency_short", "latest", "last"), "series_id")
    facts = history.groupBy("series_id").agg(
        F.max_by("value", F.when(date < F.col("latest"), date)).alias("before"),
        F.max(F.when(year_ago, F.col("value"))).alias("year_before"),
        (F.count_if(F.col("value") <= F.col("last")) / F.count("*")).alias("history_share"),
    )
    coming = t.release_calendar.filter(F.col("date") > F.lit(today).cast("date"))
    coming = coming.groupBy("release_id").agg(F.min("date").alias("next_release"))
    value = F.col("last")
    return newest.join(facts, "series_id", "left").join(coming, "release_id", "left").select(
        "series_id", "title", F.col("latest").alias("date"), value.alias("value"), "published", (value - F.col("before")).alias("change"),
        (value - F.col("year_before")).alias("year_change"), "history_share", "next_release",
    )


INDICATOR_DASHBOARD_SQL = f"""
WITH s AS (SELECT DISTINCT series_id, trim(title) AS title, lower(frequency_short) AS f, release_id
           FROM series_catalog WHERE realtime_end = {OPEN}),
v AS (SELECT DISTINCT series_id, date, value, realtime_start FROM obs_revisions WHERE realtime_end = {OPEN} AND value IS NOT NULL),
r AS (SELECT *, lag(value) OVER w AS before, row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS n
      FROM v WINDOW w AS (PARTITION BY series_id ORDER BY date)),
l AS (SELECT * FROM r WHERE n = 1)
SELECT s.series_id, s.title, l.date, l.value, l.realtime_start AS published, l.value - l.before AS change,
  l.value - (SELECT max(v.value) FROM v WHERE v.series_id = s.series_id AND CASE WHEN s.f IN ('d', 'w', 'bw') THEN l.date - v.date = 364
             ELSE datediff('month', v.date, l.date) = 12 END) AS year_change,
  (SELECT count(*) FILTER (WHERE v.value <= l.value) / count(*) FROM v WHERE v.series_id = s.series_id AND l.date IS NOT NULL) AS history_share,
  (SELECT min(c.date) FROM release_calendar c WHERE c.release_id = s.release_id AND c.date > DATE '2026-12-31') AS next_release
FROM s LEFT JOIN l USING (series_id)
"""
