"""Multi-series analysis queries: alignment, correlation, spreads, revisions, as-of joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analysis as an
from ..operators import catalog as cat
from ..operators import forecasts as fc
from ..operators import vintages as vt
from ..tables import Tables

OPEN = "DATE '9999-12-31'"

_TOP_SQL = f"""
top AS (SELECT series_id, row_number() OVER (ORDER BY popularity DESC NULLS LAST, series_id) AS rank
        FROM (SELECT DISTINCT series_id, popularity FROM series_catalog WHERE realtime_end = {OPEN})
        QUALIFY rank <= {{k}}),
cur AS (SELECT DISTINCT series_id, date, value FROM obs_revisions WHERE realtime_end = {OPEN})"""


def align_series_wide(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The k most popular series side by side on date (s1..sk), any date one of them has."""
    t = Tables(spark, base)
    chosen = an.most_popular(cat.current_series(t.series_catalog), k)
    return an.align_wide(vt.current(t.obs_revisions), chosen, k)


ALIGN_SERIES_WIDE_SQL = f"""
WITH {_TOP_SQL.format(k=3)}
SELECT date, MAX(CASE WHEN rank = 1 THEN value END) AS s1, MAX(CASE WHEN rank = 2 THEN value END) AS s2,
       MAX(CASE WHEN rank = 3 THEN value END) AS s3
FROM cur JOIN top USING (series_id) GROUP BY date
"""


def series_correlation_matrix(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    t = Tables(spark, base)
    chosen = an.most_popular(cat.current_series(t.series_catalog), k)
    return an.pair_correlations(vt.current(t.obs_revisions), chosen, k)


SERIES_CORRELATION_MATRIX_SQL = f"""
WITH {_TOP_SQL.format(k=10)},
pairs AS (SELECT a.series_id AS series_a, b.series_id AS series_b FROM top a JOIN top b ON a.series_id < b.series_id),
v AS (SELECT * FROM cur WHERE value IS NOT NULL),
j AS (SELECT p.series_a, p.series_b, a.value AS xa, b.value AS xb
      FROM pairs p JOIN v a ON a.series_id = p.series_a JOIN v b ON b.series_id = p.series_b AND b.date = a.date),
g AS (SELECT series_a, series_b, COUNT(*) AS n, covar_samp(xa, xb) AS c, stddev_samp(xa) AS sa, stddev_samp(xb) AS sb
      FROM j GROUP BY ALL)
SELECT p.series_a, p.series_b, COALESCE(g.n, 0) AS n_common,
       CASE WHEN g.n >= 3 AND g.sa > 0 AND g.sb > 0 THEN g.c / (g.sa * g.sb) END AS corr
FROM pairs p LEFT JOIN g USING (series_a, series_b)
"""


def series_spread(spark: SparkSession, base: str, frequency: str = "d", units: str = "Percent") -> DataFrame:
    """value_a - value_b for every pair of daily percent series on their common dates."""
    t = Tables(spark, base)
    eligible = cat.current_series(t.series_catalog).filter(
        (F.col("frequency_short") == frequency.lower()) & (F.col("units") == units)
    )
    return an.spreads(vt.current(t.obs_revisions), eligible)


SERIES_SPREAD_SQL = f"""
WITH e AS (SELECT DISTINCT series_id FROM series_catalog
           WHERE realtime_end = {OPEN} AND lower(frequency_short) = 'd' AND units = 'Percent'),
v AS (SELECT DISTINCT o.series_id, o.date, o.value FROM obs_revisions o JOIN e USING (series_id)
      WHERE o.realtime_end = {OPEN} AND o.value IS NOT NULL)
SELECT a.series_id AS series_a, b.series_id AS series_b, a.date, a.value - b.value AS spread
FROM v a JOIN v b ON a.date = b.date AND a.series_id < b.series_id
"""


def revision_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return an.revision_summary(t.obs_revisions)


REVISION_SUMMARY_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM obs_revisions),
f AS (SELECT series_id, date, value AS first FROM o
      QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY realtime_start) = 1),
l AS (SELECT series_id, date, value AS latest FROM o WHERE realtime_end = {OPEN}),
d AS (SELECT f.series_id, f.first, l.latest FROM f LEFT JOIN l USING (series_id, date))
SELECT series_id,
       COUNT(*) FILTER (WHERE first IS NOT NULL AND latest IS NOT NULL) AS n_dates,
       COUNT(*) FILTER (WHERE first IS NOT NULL AND latest IS NOT NULL AND latest <> first) AS n_revised,
       AVG(abs(latest - first)) AS mean_abs_revision, MAX(abs(latest - first)) AS max_abs_revision
FROM d GROUP BY series_id
"""


def release_probes(t: Tables, year: int = 2020) -> DataFrame:
    """(series_id, as_of): each calendar date in ``year`` of the series' current release."""
    members = cat.current_series(t.series_catalog).filter(F.col("release_id").isNotNull()).select("series_id", "release_id")
    cal = t.release_calendar.filter(F.year("date") == year).select("release_id", F.col("date").alias("as_of"))
    return members.join(cal, "release_id").select("series_id", "as_of").distinct()


def point_in_time_join(spark: SparkSession, base: str, year: int = 2020) -> DataFrame:
    """For each series and release day of ``year``: the newest observation as then published."""
    t = Tables(spark, base)
    return an.point_in_time(t.obs_revisions, release_probes(t, year))


POINT_IN_TIME_JOIN_SQL = f"""
WITH s AS (SELECT DISTINCT series_id, release_id FROM series_catalog WHERE realtime_end = {OPEN} AND release_id IS NOT NULL),
p AS (SELECT DISTINCT s.series_id, c.date AS as_of FROM s JOIN release_calendar c USING (release_id)
      WHERE year(c.date) = 2020),
o AS (SELECT DISTINCT * FROM obs_revisions),
m AS (SELECT p.series_id, p.as_of, o.date, o.value, o.realtime_start FROM p JOIN o
        ON o.series_id = p.series_id AND o.realtime_start <= p.as_of AND o.realtime_end >= p.as_of
      QUALIFY row_number() OVER (PARTITION BY p.series_id, p.as_of ORDER BY o.date DESC) = 1)
SELECT p.series_id, p.as_of, m.date, m.value, m.realtime_start FROM p LEFT JOIN m USING (series_id, as_of)
"""


def surprise_index(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return an.surprise_index(t.obs_revisions)


SURPRISE_INDEX_SQL = """
WITH o AS (SELECT DISTINCT * FROM obs_revisions),
f AS (SELECT series_id, date, value, realtime_start AS day FROM o
      QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY realtime_start) = 1),
s AS (SELECT *, value - lag(value) OVER (PARTITION BY series_id ORDER BY date) AS surprise FROM f),
z AS (SELECT *, stddev_samp(surprise) OVER w AS sd, COUNT(surprise) OVER w AS k,
             MAX(abs(value)) OVER (PARTITION BY series_id ORDER BY date) AS scale FROM s
      WINDOW w AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
zz AS (SELECT series_id, day, CASE WHEN k >= 2 AND sd > scale * 1e-12 THEN surprise / sd END AS z FROM z)
SELECT day AS release_day, COUNT(DISTINCT series_id) AS n_series, AVG(z) AS surprise_index
FROM zz WHERE z IS NOT NULL GROUP BY day
"""


def forecast_backtest(spark: SparkSession, base: str, first: int = 2000, last: int = 2025) -> DataFrame:
    """A line from each value to the next, refitted every year-end, against the next first release."""
    t = Tables(spark, base)
    return fc.forecast_backtest(t.obs_revisions, [dt.date(year, 12, 31) for year in range(first, last + 1)])


FORECAST_BACKTEST_SQL = """
WITH t AS (SELECT make_date(CAST(y AS INTEGER), 12, 31) AS vintage FROM range(2000, 2026) r(y)),
o AS (SELECT DISTINCT series_id, date, realtime_start, realtime_end, value FROM obs_revisions),
k AS (SELECT o.series_id, t.vintage, o.date, o.value AS x, lag(o.value) OVER (PARTITION BY o.series_id, t.vintage ORDER BY o.date) AS p
      FROM o JOIN t ON t.vintage BETWEEN o.realtime_start AND o.realtime_end WHERE o.value IS NOT NULL),
s AS (SELECT series_id, vintage, COUNT(p) AS n_pairs, arg_max(x, date) AS last_value, MAX(date) AS last_date,
             AVG(x) FILTER (WHERE p IS NOT NULL) AS mx, AVG(p) AS mp, MIN(p) = MAX(p) AS flat FROM k GROUP BY ALL),
b AS (SELECT k.series_id, k.vintage, SUM((k.x - s.mx) * (k.p - s.mp)) / NULLIF(SUM((k.p - s.mp) ^ 2), 0) AS slope
      FROM k JOIN s USING (series_id, vintage) WHERE k.p IS NOT NULL GROUP BY ALL),
f AS (SELECT series_id, date, MIN(realtime_start) AS released, arg_min(value, realtime_start) FILTER (WHERE value IS NOT NULL) AS v,
             MIN(realtime_start) FILTER (WHERE value IS NOT NULL) AS valued FROM o GROUP BY ALL),
a AS (SELECT s.series_id, s.vintage, MIN(f.date) AS target_date FROM s JOIN f ON f.series_id = s.series_id
      AND f.date > s.last_date AND f.released > s.vintage GROUP BY ALL)
SELECT s.series_id, s.vintage, s.n_pairs, s.last_value,
       CASE WHEN s.n_pairs >= 3 AND NOT s.flat THEN s.mx + b.slope * (s.last_value - s.mp) END AS forecast,
       a.target_date, CASE WHEN f.released = f.valued THEN f.v END AS actual
FROM s LEFT JOIN b USING (series_id, vintage) LEFT JOIN a USING (series_id, vintage)
LEFT JOIN f ON f.series_id = s.series_id AND f.date = a.target_date
"""
