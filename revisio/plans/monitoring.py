"""What a data team watches: holes in series, overdue series, what each release day brought, and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import periods
from ..operators import catalog as cat
from ..operators import vintages as vt
from ..tables import Tables

OPEN = "DATE '9999-12-31'"
# Months of a period, and days of one, by stored frequency.
MONTHS = {"m": 1, "q": 3, "sa": 6, "a": 12}
DAYS = {"w": 7, "bw": 14}


def _workdays(day: Column) -> Column:
    """Days from Monday to Friday up to ``day``, counted from a fixed Monday."""
    since = F.unix_date(day) + 3
    return F.floor(since / 7) * 5 + F.least(F.pmod(since, F.lit(7)) + 1, F.lit(5))


def _periods_between(first: Column, second: Column, frequency: Column) -> Column:
    """Whole periods that lie between those of two dates."""
    missing = F.when(frequency == "d", _workdays(F.date_sub(second, 1)) - _workdays(first))
    for code, months in MONTHS.items():
        of_first, of_second = (F.floor(periods.month_index(day) / months) for day in (first, second))
        missing = missing.when(frequency == code, of_second - of_first - 1)
    for code, days in DAYS.items():
        missing = missing.when(frequency == code, F.floor(F.datediff(second, first) / days) - 1)
    return missing.cast("long")


def missing_periods(spark: SparkSession, base: str) -> DataFrame:
    """Runs of periods without a value inside each series, and how many of them once had one.

    Revisions shrink to one row for each date before any series is put in order.
    """
    t = Tables(spark, base)
    series = cat.current_series(t.series_catalog).select("series_id", "frequency_short")
    dates = t.obs_revisions.filter("value IS NOT NULL").groupBy("series_id", "date").agg(
        F.max(F.col("realtime_end") == vt.open_end()).alias("stands")
    )
    order = Window.partitionBy("series_id").orderBy("date")
    placed = dates.withColumn("gone", F.count_if(~F.col("stands")).over(order)).filter("stands")
    pairs = placed.select(
        "series_id", F.lag("date").over(order).alias("date_before"), F.col("date").alias("date_after"),
        (F.col("gone") - F.lag("gone").over(order)).alias("n_withdrawn"),
    )
    missing = _periods_between(F.col("date_before"), F.col("date_after"), F.col("frequency_short"))
    return pairs.join(series, "series_id").withColumn("n_missing", missing).filter("n_missing > 0").select(
        "series_id", "date_before", "date_after", "n_missing", "n_withdrawn"
    )


MISSING_PERIODS_SQL = f"""
WITH s AS (SELECT DISTINCT series_id, lower(frequency_short) AS f FROM series_catalog WHERE realtime_end = {OPEN}),
n AS (SELECT DISTINCT series_id, date FROM obs_revisions WHERE realtime_end = {OPEN} AND value IS NOT NULL),
p AS (SELECT series_id, lag(date) OVER (PARTITION BY series_id ORDER BY date) AS a, date AS b FROM n),
c AS (SELECT p.*, CASE s.f WHEN 'm' THEN datediff('month', a, b) - 1 WHEN 'q' THEN datediff('quarter', a, b) - 1
        WHEN 'a' THEN datediff('year', a, b) - 1
        WHEN 'sa' THEN 2 * (year(b) - year(a)) + (month(b) > 6)::INT - (month(a) > 6)::INT - 1
        WHEN 'w' THEN (b - a) // 7 - 1 WHEN 'bw' THEN (b - a) // 14 - 1
        WHEN 'd' THEN len([i FOR i IN range(1, b - a) IF isodow(a + CAST(i AS INTEGER)) < 6]) END AS n_missing
      FROM p JOIN s USING (series_id) WHERE a IS NOT NULL)
SELECT series_id, a AS date_before, b AS date_after, n_missing,
       (SELECT COUNT(DISTINCT o.date) FROM obs_revisions o WHERE o.series_id = c.series_id AND o.date > c.a AND o.date < c.b AND o.value IS NOT NULL) AS n_withdrawn
FROM c WHERE n_missing > 0
"""


def overdue_series(spark: SparkSession, base: str, today: str = "2026-12-31") -> DataFrame:
    """When each series should next be published, going by its usual delay; the most overdue first.

    Dates that came with a series' first release are back history and tell no delay.
    """
    t = Tables(spark, base)
    series = cat.current_series(t.series_catalog).select("series_id", "frequency_short")
    released = t.obs_revisions.groupBy("series_id", "date").agg(F.min("realtime_start").alias("released"))
    began = released.groupBy("series_id").agg(F.min("released").alias("began"), F.max("date").alias("last_date"))
    delay = F.when(F.col("released") > F.col("began"), F.datediff("released", "date"))
    usual = released.join(began, "series_id").select("series_id", "last_date", delay.alias("delay")).groupBy("series_id", "last_date").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").cast("int").alias("usual_delay")
    )
    last, frequency = F.col("last_date"), F.col("frequency_short")
    weekday = F.weekday(last)
    following = F.when(frequency == "d", F.date_add(last, F.when(weekday >= 4, 7 - weekday).otherwise(1)))
    for code, months in MONTHS.items():
        following = following.when(frequency == code, F.add_months(last, months))
    for code, days in DAYS.items():
        following = following.when(frequency == code, F.date_add(last, days))
    due = F.date_add(following, F.col("usual_delay"))
    rows = usual.join(series, "series_id").select("series_id", "last_date", "usual_delay", due.alias("due"))
    return rows.withColumn("days_overdue", F.datediff(F.lit(today).cast("date"), "due")).orderBy(
        F.desc_nulls_last("days_overdue"), "series_id"
    )


OVERDUE_SERIES_SQL = f"""
WITH s AS (SELECT DISTINCT series_id, lower(frequency_short) AS f FROM series_catalog WHERE realtime_end = {OPEN}),
r AS (SELECT series_id, date, MIN(realtime_start) AS released FROM obs_revisions GROUP BY ALL),
d AS (SELECT *, MIN(released) OVER (PARTITION BY series_id) AS began FROM r),
u AS (SELECT series_id, MAX(date) AS last_date, quantile_disc(released - date, 0.5) FILTER (WHERE released > began) AS usual_delay
      FROM d GROUP BY ALL),
n AS (SELECT u.*, CAST(CASE s.f WHEN 'm' THEN last_date + INTERVAL 1 MONTH WHEN 'q' THEN last_date + INTERVAL 3 MONTH
        WHEN 'sa' THEN last_date + INTERVAL 6 MONTH WHEN 'a' THEN last_date + INTERVAL 12 MONTH
        WHEN 'w' THEN last_date + INTERVAL 7 DAY WHEN 'bw' THEN last_date + INTERVAL 14 DAY
        WHEN 'd' THEN last_date + to_days(CASE isodow(last_date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END) END AS DATE) AS following
      FROM u JOIN s USING (series_id))
SELECT series_id, last_date, usual_delay, following + CAST(usual_delay AS INTEGER) AS due,
       DATE '2026-12-31' - (following + CAST(usual_delay AS INTEGER)) AS days_overdue
FROM n ORDER BY days_overdue DESC NULLS LAST, series_id
"""


def release_digest(spark: SparkSession, base: str) -> DataFrame:
    """What every release day brought: new and revised values, how far back, and the most revised series."""
    t = Tables(spark, base)
    listed = cat.current_series(t.series_catalog).filter("release_id IS NOT NULL").select("series_id", "release_id")
    rows = vt.with_previous_interval(vt.distinct_rows(t.obs_revisions))
    new = F.col("prev_end").isNull()
    revised = ~new & ~F.col("prev_value").eqNullSafe(F.col("value"))
    by_series = rows.groupBy("series_id", F.col("realtime_start").alias("day")).agg(
        F.count_if(new).alias("n_new"), F.count_if(revised).alias("n_revised"), F.min(F.when(revised, F.col("date"))).alias("revised_from")
    )
    most = F.min(F.when(F.col("n_revised") > 0, F.struct((-F.col("n_revised")).alias("n"), "series_id")))
    return by_series.filter("n_new + n_revised > 0").join(listed, "series_id").groupBy("release_id", "day").agg(
        F.count("*").alias("n_series"), F.sum("n_new").alias("n_new"), F.sum("n_revised").alias("n_revised"),
        F.min("revised_from").alias("revised_from"), most["series_id"].alias("most_revised"),
    )


RELEASE_DIGEST_SQL = f"""
WITH s AS (SELECT DISTINCT series_id, release_id FROM series_catalog WHERE realtime_end = {OPEN} AND release_id IS NOT NULL),
o AS (SELECT DISTINCT series_id, date, realtime_start, value FROM obs_revisions),
k AS (SELECT s.release_id, o.*, row_number() OVER w AS n, lag(value) OVER w AS before FROM o JOIN s USING (series_id)
      WINDOW w AS (PARTITION BY o.series_id, o.date ORDER BY o.realtime_start)),
e AS (SELECT *, n > 1 AS revised FROM k WHERE n = 1 OR before IS DISTINCT FROM value),
c AS (SELECT release_id, realtime_start AS day, series_id, COUNT(*) FILTER (WHERE revised) AS m FROM e GROUP BY ALL),
b AS (SELECT release_id, day, series_id AS most_revised FROM c WHERE m > 0
      QUALIFY row_number() OVER (PARTITION BY release_id, day ORDER BY m DESC, series_id) = 1)
SELECT e.release_id, e.realtime_start AS day, COUNT(DISTINCT series_id) AS n_series, COUNT(*) FILTER (WHERE NOT revised) AS n_new,
       COUNT(*) FILTER (WHERE revised) AS n_revised, MIN(date) FILTER (WHERE revised) AS revised_from, ANY_VALUE(b.most_revised) AS most_revised
FROM e LEFT JOIN b ON b.release_id = e.release_id AND b.day = e.realtime_start GROUP BY ALL
"""


def _listed(links: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct values of ``column`` for each series, in order."""
    return links.groupBy("series_id").agg(F.array_sort(F.collect_set(column)).alias(name))


def series_profiles(spark: SparkSession, base: str) -> DataFrame:
    """One record per series with all that is linked to it."""
    t = Tables(spark, base)
    series = cat.current_series(t.series_catalog).select("series_id", "title", "release_id")
    names = F.array_sort(F.array_distinct(F.filter(F.transform("sources", lambda s: s["name"]), lambda n: n.isNotNull())))
    releases = cat.current_rows(t.release_catalog, "release_id").select("release_id", F.col("name").alias("release_name"), names.alias("sources"))
    categories = _listed(t.series_categories.join(t.category_tree, "category_id", "left_semi"), "category_id", "category_ids")
    known_tags = t.tag_catalog.select(F.col("name").alias("tag_name"))
    tags = _listed(t.series_tags.join(known_tags, "tag_name", "left_semi"), "tag_name", "tags")
    vintages = vt.vintage_dates(t.obs_revisions).groupBy("series_id").agg(F.count("*").alias("n_vintages"))
    values = t.obs_revisions.filter((F.col("realtime_end") == vt.open_end()) & F.col("value").isNotNull()).groupBy("series_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.max_by("value", "date").alias("value")
    )
    profile = series.join(releases, "release_id", "left")
    for part in (categories, tags, vintages, values):
        profile = profile.join(part, "series_id", "left")
    none = {"sources": "string", "category_ids": "long", "tags": "string"}
    lists = {name: F.coalesce(name, F.array().cast(f"array<{kind}>")) for name, kind in none.items()}
    return profile.withColumns({**lists, "n_vintages": F.coalesce("n_vintages", F.lit(0))}).select(
        "series_id", "title", "release_name", "sources", "category_ids", "tags", "n_vintages", "first_date", "last_date", "value"
    )


SERIES_PROFILES_SQL = f"""
WITH s AS (SELECT DISTINCT series_id, trim(title) AS title, release_id FROM series_catalog WHERE realtime_end = {OPEN}),
r AS (SELECT release_id, name, list_sort(list_distinct([x.name FOR x IN sources IF x.name IS NOT NULL])) AS sources
      FROM release_catalog WHERE realtime_end = {OPEN}),
c AS (SELECT series_id, list_sort(list(DISTINCT category_id)) AS ids FROM series_categories
      WHERE category_id IN (SELECT category_id FROM category_tree) GROUP BY ALL),
g AS (SELECT series_id, list_sort(list(DISTINCT tag_name)) AS tags FROM series_tags WHERE tag_name IN (SELECT name FROM tag_catalog) GROUP BY ALL),
n AS (SELECT series_id, COUNT(DISTINCT realtime_start) AS n FROM obs_revisions GROUP BY ALL),
v AS (SELECT series_id, MIN(date) AS first_date, MAX(date) AS last_date, arg_max(value, date) AS value
      FROM obs_revisions WHERE realtime_end = {OPEN} AND value IS NOT NULL GROUP BY ALL)
SELECT s.series_id, s.title, r.name AS release_name, COALESCE(r.sources, []) AS sources, COALESCE(c.ids, []) AS category_ids,
       COALESCE(g.tags, []) AS tags, COALESCE(n.n, 0) AS n_vintages, v.first_date, v.last_date, v.value
FROM s LEFT JOIN r USING (release_id) LEFT JOIN c USING (series_id) LEFT JOIN g USING (series_id) LEFT JOIN n USING (series_id)
LEFT JOIN v USING (series_id)
"""
