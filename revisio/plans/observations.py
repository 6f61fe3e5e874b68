"""Observation queries: vintages, frequency conversion, unit transforms and growth.

Each function takes a session and the folder holding the tables, plus the query's
parameters with their usual defaults, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import periods
from ..functions.units import pct_change
from ..operators import catalog as cat
from ..operators import resample as rs
from ..operators import transforms as tr
from ..operators import vintages as vt
from ..session import task_count
from ..tables import Tables

OPEN = "DATE '9999-12-31'"


def _catalog_freq(t: Tables) -> DataFrame:
    return cat.current_series(t.series_catalog).select("series_id", "frequency_short")


# --- entry query ------------------------------------------------------------------


def monthly_yoy_growth_as_of(spark: SparkSession, base: str, as_of: str = "2020-06-30",
                             native: tuple[str, ...] = ("d", "w", "m")) -> DataFrame:
    """Year-on-year growth of monthly totals of each series, as known on ``as_of``.

    Plan: pushed-down real-time filter on the scan, semi join to the series whose
    native frequency is monthly or finer, partial/final sum per month, then one
    range-frame window per series for the month a year earlier.
    """
    t = Tables(spark, base)
    keep = cat.current_series(t.series_catalog).filter(F.col("frequency_short").isin(*native)).select("series_id")
    known = vt.as_of(t.obs_revisions, as_of, cluster=("series_id",)).join(keep, "series_id", "left_semi")
    monthly = known.groupBy("series_id", F.trunc("date", "month").alias("period")).agg(rs.cancelling_sum(F.col("value")).alias("total"))
    with_base = tr.shifted_by_months(monthly, 12, value_col="total")
    return with_base.select("series_id", "period", "total", pct_change(F.col("total"), F.col("base")).alias("growth"))


MONTHLY_YOY_GROWTH_AS_OF_SQL = f"""
WITH v AS (
  SELECT DISTINCT series_id, date, realtime_start, value FROM obs_revisions
  WHERE realtime_start <= DATE '2020-06-30' AND realtime_end >= DATE '2020-06-30'),
s AS (
  SELECT DISTINCT series_id FROM series_catalog
  WHERE realtime_end = {OPEN} AND lower(frequency_short) IN ('d', 'w', 'm')),
m AS (
  SELECT v.series_id, CAST(date_trunc('month', v.date) AS DATE) AS period, CAST(SUM(CAST(v.value AS DECIMAL(28, 10))) AS DOUBLE) AS total
  FROM v JOIN s USING (series_id) GROUP BY ALL)
SELECT a.series_id, a.period, a.total,
       CASE WHEN b.total IS NULL OR b.total = 0 THEN NULL ELSE 100 * (a.total / b.total - 1) END AS growth
FROM m a LEFT JOIN m b ON a.series_id = b.series_id AND b.period = CAST(a.period - INTERVAL 12 MONTH AS DATE)
"""


# --- the full observation query ------------------------------------------------------


def series_observations(spark: SparkSession, base: str, as_of: str | None = "2020-06-30", code: str = "q",
                        method: str = "avg", units: str = "pc1", start: str | None = "2010-01-01",
                        end: str | None = "2019-12-31") -> DataFrame:
    """As known on a day, converted to ``code`` by ``method``, transformed by ``units``,
    within [start, end], ordered by series then period.

    The date range is applied after the transform so that the look-back (a year
    for pc1) is not cut; a widened range (whole buckets plus a year and a period)
    is pushed into the scan first. Daily growth looks back to the previous stored
    date, however old it is, so nothing is cut there.
    """
    t = Tables(spark, base)
    obs = t.obs_revisions
    target_native = periods.native_of(code)
    if start is not None and target_native != "d":
        widened = F.add_months(F.lit(start).cast("date"), -24)
        obs = obs.filter(F.col("date") >= widened)
    if end is not None:
        obs = obs.filter(F.col("date") <= F.add_months(F.lit(end).cast("date"), 12))
    by = ("series_id",)
    known = vt.as_of(obs, as_of, cluster=by) if as_of is not None else vt.current(obs, cluster=by)
    coarser = rs.coarser_than(cat.current_series(t.series_catalog), code)
    known = known.join(coarser, "series_id", "left_anti")
    conv = rs.resample(known, code, method).withColumnRenamed("period", "date")
    conv = conv.withColumn("frequency_short", F.lit(target_native if target_native != "d" else "d"))
    out = tr.apply_units(conv, units).withColumnRenamed("date", "period")
    if start is not None:
        out = out.filter(F.col("period") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.filter(F.col("period") <= F.lit(end).cast("date"))
    return out.select("series_id", "period", "value").orderBy("series_id", "period")


SERIES_OBSERVATIONS_SQL = f"""
WITH v AS (
  SELECT DISTINCT series_id, date, realtime_start, value FROM obs_revisions
  WHERE realtime_start <= DATE '2020-06-30' AND realtime_end >= DATE '2020-06-30'),
s AS (
  SELECT DISTINCT series_id FROM series_catalog
  WHERE realtime_end = {OPEN} AND lower(frequency_short) IN ('d', 'w', 'bw', 'm', 'q')),
q AS (
  SELECT v.series_id, CAST(date_trunc('quarter', v.date) AS DATE) AS period, AVG(v.value) AS x
  FROM v JOIN s USING (series_id) GROUP BY ALL)
SELECT a.series_id, a.period,
       CASE WHEN b.x IS NULL OR b.x = 0 THEN NULL ELSE 100 * (a.x / b.x - 1) END AS value
FROM q a LEFT JOIN q b ON a.series_id = b.series_id AND b.period = CAST(a.period - INTERVAL 12 MONTH AS DATE)
WHERE a.period BETWEEN DATE '2010-01-01' AND DATE '2019-12-31'
ORDER BY a.series_id, a.period
"""


# --- frequency conversion and unit transforms ------------------------------------------


def frequency_conversion(spark: SparkSession, base: str, code: str = "q", method: str = "avg") -> DataFrame:
    """Current values of every series aggregated to ``code`` by ``method``."""
    t = Tables(spark, base)
    coarser = rs.coarser_than(cat.current_series(t.series_catalog), code)
    values = vt.current(t.obs_revisions, cluster=("series_id",)).join(coarser, "series_id", "left_anti")
    return rs.resample(values, code, method).select("series_id", "period", "value", "n_obs")


def _bucket_sql(code: str) -> str:
    c = periods.normalise_code(code)
    if c == "d":
        return "date"
    if c in periods.WEEK_ENDS:
        dow = {"SUN": 0, "MON": 1, "TUE": 2, "WED": 3, "THU": 4, "FRI": 5, "SAT": 6}[periods.WEEK_ENDS[c]]
        return f"CAST(date + CAST(((({dow} - dayofweek(date)) % 7) + 7) % 7 AS INTEGER) AS DATE)"
    if c in periods.FORTNIGHT_ANCHORS:
        a = periods.FORTNIGHT_ANCHORS[c]
        return f"CAST(date + CAST((((DATE '{a}' - date) % 14) + 14) % 14 AS INTEGER) AS DATE)"
    if c == "sa":
        return "make_date(year(date), CASE WHEN month(date) <= 6 THEN 1 ELSE 7 END, 1)"
    unit = {"m": "month", "q": "quarter", "a": "year"}[c]
    return f"CAST(date_trunc('{unit}', date) AS DATE)"


def frequency_conversion_sql(code: str = "q", method: str = "avg") -> str:
    """Reference SQL for frequency_conversion at one code and method."""
    rank = periods.NATIVE_ORDER[periods.native_of(code)]
    allowed = ", ".join(f"'{c}'" for c, r in periods.NATIVE_ORDER.items() if r <= rank)
    agg = {"avg": "AVG(value)", "sum": "CAST(SUM(CAST(value AS DECIMAL(28, 10))) AS DOUBLE)", "eop": "arg_max(value, date) FILTER (WHERE value IS NOT NULL)"}[method]
    return f"""
WITH v AS (SELECT DISTINCT series_id, date, value FROM obs_revisions WHERE realtime_end = {OPEN}),
s AS (SELECT DISTINCT series_id FROM series_catalog
      WHERE realtime_end = {OPEN} AND lower(frequency_short) IN ({allowed}))
SELECT series_id, {_bucket_sql(code)} AS period, {agg} AS value, COUNT(value) AS n_obs
FROM v JOIN s USING (series_id) GROUP BY ALL
"""


FREQUENCY_CONVERSION_SQL = frequency_conversion_sql("q", "avg")

# Requested conversion per native frequency: target code and method.
MIXED_REQUESTS = {"d": ("m", "avg"), "w": ("m", "avg"), "bw": ("m", "avg"), "m": ("q", "eop"), "q": ("a", "sum"), "sa": ("a", "sum")}


def conversion_requests(catalog: DataFrame, plan: dict[str, tuple[str, str]] = MIXED_REQUESTS) -> DataFrame:
    """One request per current series: (series_id, target, method) chosen by native frequency."""
    cur = cat.current_series(catalog)
    target = None
    method = None
    for native, (code, how) in plan.items():
        cond = F.col("frequency_short") == native
        target = F.when(cond, F.lit(code)) if target is None else target.when(cond, F.lit(code))
        method = F.when(cond, F.lit(how)) if method is None else method.when(cond, F.lit(how))
    return cur.select("series_id", target.alias("target"), method.alias("method")).filter(F.col("target").isNotNull())


def mixed_frequency_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Each series converted to its own requested frequency and method in one job."""
    t = Tables(spark, base)
    reqs = conversion_requests(t.series_catalog)
    out = rs.resample_by_request(vt.current(t.obs_revisions, cluster=("series_id",)), reqs)
    return out.select("series_id", "target", "period", "value", "n_obs")


MIXED_FREQUENCY_CONVERSION_SQL = f"""
WITH v AS (SELECT DISTINCT series_id, date, value FROM obs_revisions WHERE realtime_end = {OPEN}),
s AS (SELECT DISTINCT series_id, lower(frequency_short) AS f FROM series_catalog WHERE realtime_end = {OPEN}),
r AS (SELECT series_id, CASE WHEN f IN ('d', 'w', 'bw') THEN 'm' WHEN f = 'm' THEN 'q' WHEN f IN ('q', 'sa') THEN 'a' END AS target,
             CASE WHEN f IN ('d', 'w', 'bw') THEN 'avg' WHEN f = 'm' THEN 'eop' WHEN f IN ('q', 'sa') THEN 'sum' END AS method
      FROM s),
j AS (SELECT v.*, r.target, r.method,
             CASE r.target WHEN 'm' THEN CAST(date_trunc('month', date) AS DATE)
                           WHEN 'q' THEN CAST(date_trunc('quarter', date) AS DATE)
                           ELSE CAST(date_trunc('year', date) AS DATE) END AS period
      FROM v JOIN r USING (series_id) WHERE r.target IS NOT NULL)
SELECT series_id, target, period,
       CASE any_value(method) WHEN 'avg' THEN AVG(value) WHEN 'sum' THEN CAST(SUM(CAST(value AS DECIMAL(28, 10))) AS DOUBLE)
            ELSE arg_max(value, date) FILTER (WHERE value IS NOT NULL) END AS value,
       COUNT(value) AS n_obs
FROM j GROUP BY series_id, target, period
"""


def unit_transforms(spark: SparkSession, base: str, units: str = "lin", daily_periods: int = 260) -> DataFrame:
    """Current values of every series under one of the nine unit transforms."""
    t = Tables(spark, base)
    values = vt.current(t.obs_revisions, cluster=("series_id",)).select("series_id", "date", "value")
    values = values.join(_catalog_freq(t), "series_id", "left")
    return tr.apply_units(values, units, daily_periods=daily_periods).select("series_id", "date", "value")


def unit_transforms_sql(units: str = "lin") -> str:
    """Reference SQL for unit_transforms at one code (self joins on shifted dates)."""
    x, p, y = "c.value", "p.value", "y.value"
    n = "CAST(c.n AS DOUBLE)"
    expr = {
        "lin": x,
        "chg": f"{x} - {p}",
        "ch1": f"{x} - {y}",
        "pch": f"CASE WHEN {p} <> 0 THEN 100 * ({x} / {p} - 1) END",
        "pc1": f"CASE WHEN {y} <> 0 THEN 100 * ({x} / {y} - 1) END",
        "pca": f"CASE WHEN {p} <> 0 AND {x} / {p} >= 0 THEN 100 * (pow({x} / {p}, {n}) - 1) END",
        "cch": f"CASE WHEN {x} > 0 AND {p} > 0 THEN 100 * (ln({x}) - ln({p})) END",
        "cca": f"CASE WHEN {x} > 0 AND {p} > 0 THEN {n} * 100 * (ln({x}) - ln({p})) END",
        "log": f"CASE WHEN {x} > 0 THEN ln({x}) END",
    }[units]
    return f"""
WITH s AS (SELECT DISTINCT series_id, lower(frequency_short) AS f FROM series_catalog WHERE realtime_end = {OPEN}),
v AS (SELECT DISTINCT o.series_id, o.date, o.value, s.f FROM obs_revisions o JOIN s USING (series_id)
      WHERE o.realtime_end = {OPEN}),
c AS (SELECT v.*,
        CASE f WHEN 'd' THEN lag(date) OVER (PARTITION BY series_id ORDER BY date)
               WHEN 'w' THEN CAST(date - 7 AS DATE) WHEN 'bw' THEN CAST(date - 14 AS DATE)
               WHEN 'm' THEN CAST(date - INTERVAL 1 MONTH AS DATE) WHEN 'q' THEN CAST(date - INTERVAL 3 MONTH AS DATE)
               WHEN 'sa' THEN CAST(date - INTERVAL 6 MONTH AS DATE) WHEN 'a' THEN CAST(date - INTERVAL 12 MONTH AS DATE) END AS pd,
        CASE WHEN f IN ('d', 'w', 'bw') THEN CAST(date - 364 AS DATE) ELSE CAST(date - INTERVAL 12 MONTH AS DATE) END AS yd,
        CASE f WHEN 'd' THEN 260 WHEN 'w' THEN 52 WHEN 'bw' THEN 26 WHEN 'm' THEN 12 WHEN 'q' THEN 4 WHEN 'sa' THEN 2 WHEN 'a' THEN 1 END AS n
      FROM v)
SELECT c.series_id, c.date, {expr} AS value
FROM c LEFT JOIN v p ON p.series_id = c.series_id AND p.date = c.pd
       LEFT JOIN v y ON y.series_id = c.series_id AND y.date = c.yd
"""


UNIT_TRANSFORMS_SQL = unit_transforms_sql("lin")


# --- real-time selections ----------------------------------------------------------------


def latest_release_values(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return vt.current(t.obs_revisions).select("series_id", "date", "value", "realtime_start")


LATEST_RELEASE_VALUES_SQL = f"""
SELECT DISTINCT series_id, date, value, realtime_start FROM obs_revisions WHERE realtime_end = {OPEN}
"""


def first_release_values(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return vt.first_release(t.obs_revisions).select("series_id", "date", "value", "first_published")


FIRST_RELEASE_VALUES_SQL = """
SELECT DISTINCT series_id, date, value, realtime_start AS first_published FROM obs_revisions
QUALIFY realtime_start = MIN(realtime_start) OVER (PARTITION BY series_id, date)
"""


def observations_as_of(spark: SparkSession, base: str, as_of: str = "2020-06-30") -> DataFrame:
    t = Tables(spark, base)
    return vt.as_of(t.obs_revisions, as_of).select("series_id", "date", "value", "realtime_start", "realtime_end")


OBSERVATIONS_AS_OF_SQL = """
SELECT DISTINCT series_id, date, value, realtime_start, realtime_end FROM obs_revisions
WHERE realtime_start <= DATE '2020-06-30' AND realtime_end >= DATE '2020-06-30'
"""


def observations_real_time_period(spark: SparkSession, base: str, rt_start: str = "2015-01-01",
                                  rt_end: str = "2019-12-31") -> DataFrame:
    t = Tables(spark, base)
    return vt.real_time_period(t.obs_revisions, rt_start, rt_end).select(
        "series_id", "date", "realtime_start", "realtime_end", "value"
    )


OBSERVATIONS_REAL_TIME_PERIOD_SQL = """
SELECT DISTINCT series_id, date, greatest(realtime_start, DATE '2015-01-01') AS realtime_start,
       least(realtime_end, DATE '2019-12-31') AS realtime_end, value
FROM obs_revisions WHERE realtime_start <= DATE '2019-12-31' AND realtime_end >= DATE '2015-01-01'
"""

DEFAULT_VINTAGE_LIST = "2012-01-31,2016-06-30,,2020-03-31,2024-12-31"


def observations_at_vintage_list(spark: SparkSession, base: str, vintages: str = DEFAULT_VINTAGE_LIST) -> DataFrame:
    t = Tables(spark, base)
    snaps = vt.at_vintages(t.obs_revisions, vt.parse_vintage_list(vintages))
    return snaps.select("series_id", "vintage", "date", "value")


OBSERVATIONS_AT_VINTAGE_LIST_SQL = """
WITH l(vintage) AS (VALUES (DATE '2012-01-31'), (DATE '2016-06-30'), (DATE '2020-03-31'), (DATE '2024-12-31'))
SELECT DISTINCT o.series_id, l.vintage, o.date, o.value
FROM obs_revisions o JOIN l ON o.realtime_start <= l.vintage AND o.realtime_end >= l.vintage
"""


def observations_all_vintages(spark: SparkSession, base: str, rt_start: str = "2024-01-01",
                              rt_end: str = "2024-03-31") -> DataFrame:
    t = Tables(spark, base)
    return vt.all_vintages(t.obs_revisions, rt_start, rt_end).select("series_id", "vintage", "date", "value")


OBSERVATIONS_ALL_VINTAGES_SQL = """
WITH o AS (SELECT DISTINCT * FROM obs_revisions),
v AS (SELECT DISTINCT series_id, realtime_start AS vintage FROM o
      WHERE realtime_start BETWEEN DATE '2024-01-01' AND DATE '2024-03-31')
SELECT o.series_id, v.vintage, o.date, o.value
FROM o JOIN v ON o.series_id = v.series_id AND o.realtime_start <= v.vintage AND o.realtime_end >= v.vintage
"""


def observations_new_and_revised(spark: SparkSession, base: str, rt_start: str = "2024-01-01",
                                 rt_end: str = "2024-03-31") -> DataFrame:
    t = Tables(spark, base)
    return vt.new_and_revised(t.obs_revisions, rt_start, rt_end)


OBSERVATIONS_NEW_AND_REVISED_SQL = """
WITH o AS (SELECT DISTINCT * FROM obs_revisions),
v AS (SELECT DISTINCT series_id, realtime_start AS vintage FROM o
      WHERE realtime_start BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'),
a AS (SELECT o.series_id, v.vintage, o.date, o.value
      FROM o JOIN v ON o.series_id = v.series_id AND o.realtime_start <= v.vintage AND o.realtime_end >= v.vintage)
SELECT a.* FROM a
LEFT JOIN o b ON b.series_id = a.series_id AND b.date = a.date
             AND b.realtime_start <= a.vintage - 1 AND b.realtime_end >= a.vintage - 1
WHERE b.series_id IS NULL OR b.value IS DISTINCT FROM a.value
"""


def series_vintage_dates(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return vt.vintage_dates(t.obs_revisions)


SERIES_VINTAGE_DATES_SQL = "SELECT DISTINCT series_id, realtime_start AS vintage_date FROM obs_revisions"


def release_observations(spark: SparkSession, base: str) -> DataFrame:
    """Current observations of every series of every release (membership by current catalog row)."""
    t = Tables(spark, base)
    members = cat.current_series(t.series_catalog).filter(F.col("release_id").isNotNull()).select("series_id", "release_id")
    return vt.current(t.obs_revisions).join(members, "series_id").select("release_id", "series_id", "date", "value")


RELEASE_OBSERVATIONS_SQL = f"""
WITH s AS (SELECT DISTINCT series_id, release_id FROM series_catalog WHERE realtime_end = {OPEN} AND release_id IS NOT NULL)
SELECT DISTINCT s.release_id, o.series_id, o.date, o.value
FROM obs_revisions o JOIN s USING (series_id) WHERE o.realtime_end = {OPEN}
"""


def release_observations_at_vintage(spark: SparkSession, base: str, vintage: str = "2020-06-30") -> DataFrame:
    """Observations of every release as known on ``vintage``, with the releases' members of that day.

    Later catalog rows and revisions never change the answer, so a backtest may rely on it.
    """
    t = Tables(spark, base)
    members = cat.versions_as_of(t.series_catalog, "series_id", vintage).filter(F.col("release_id").isNotNull())
    known = vt.as_of(t.obs_revisions, vintage)
    return known.join(members.select("series_id", "release_id"), "series_id").select("release_id", "series_id", "date", "value")


RELEASE_OBSERVATIONS_AT_VINTAGE_SQL = """
WITH s AS (SELECT DISTINCT series_id, release_id FROM series_catalog
           WHERE DATE '2020-06-30' BETWEEN realtime_start AND realtime_end AND release_id IS NOT NULL)
SELECT DISTINCT s.release_id, o.series_id, o.date, o.value
FROM obs_revisions o JOIN s USING (series_id) WHERE DATE '2020-06-30' BETWEEN o.realtime_start AND o.realtime_end
"""


def series_revision_triangle(spark: SparkSession, base: str) -> DataFrame:
    """Every value with the numbers of the vintages at which it stood, counted from its date's first release."""
    return vt.revision_triangle(Tables(spark, base).obs_revisions)


SERIES_REVISION_TRIANGLE_SQL = """
WITH o AS (SELECT DISTINCT series_id, date, realtime_start, realtime_end, value FROM obs_revisions),
v AS (SELECT series_id, day, row_number() OVER (PARTITION BY series_id ORDER BY day) AS n
      FROM (SELECT DISTINCT series_id, realtime_start AS day FROM o)),
e AS (SELECT o.*, v.n AS last_n FROM o ASOF JOIN v ON o.series_id = v.series_id AND o.realtime_end >= v.day),
b AS (SELECT e.*, v.n AS first_n FROM e JOIN v ON e.series_id = v.series_id AND e.realtime_start = v.day)
SELECT series_id, date, first_n - MIN(first_n) OVER d AS first_number, last_n - MIN(first_n) OVER d AS last_number,
       realtime_start AS vintage_date, value
FROM b WINDOW d AS (PARTITION BY series_id, date)
"""


# --- growth inside vintages ------------------------------------------------------------------


def growth_by_vintage(spark: SparkSession, base: str,
                      vintages: tuple[str, ...] = ("2016-06-30", "2020-03-31", "2024-12-31")) -> DataFrame:
    """Percent change against the previous stored date inside each listed snapshot."""
    t = Tables(spark, base)
    snaps = vt.at_vintages(t.obs_revisions, vintages)
    w = Window.partitionBy("series_id", "vintage").orderBy("date")
    return snaps.select(
        "series_id", "vintage", "date", "value", pct_change(F.col("value"), F.lag("value").over(w)).alias("pch")
    )


GROWTH_BY_VINTAGE_SQL = """
WITH l(vintage) AS (VALUES (DATE '2016-06-30'), (DATE '2020-03-31'), (DATE '2024-12-31')),
s AS (SELECT DISTINCT o.series_id, l.vintage, o.date, o.value
      FROM obs_revisions o JOIN l ON o.realtime_start <= l.vintage AND o.realtime_end >= l.vintage),
p AS (SELECT *, lag(value) OVER (PARTITION BY series_id, vintage ORDER BY date) AS pv FROM s)
SELECT series_id, vintage, date, value, CASE WHEN pv <> 0 THEN 100 * (value / pv - 1) END AS pch FROM p
"""


def first_release_growth(spark: SparkSession, base: str) -> DataFrame:
    """Percent change of each first release against the previous date as known then."""
    from ..operators.analysis import first_release_growth as frg

    t = Tables(spark, base)
    return frg(t.obs_revisions, task_count(spark, t.obs_revisions.count()))


FIRST_RELEASE_GROWTH_SQL = """
WITH o AS (SELECT DISTINCT * FROM obs_revisions),
f AS (SELECT series_id, date, MIN(realtime_start) AS v FROM o GROUP BY ALL),
fv AS (SELECT f.series_id, f.date, f.v, o.value FROM f JOIN o ON o.series_id = f.series_id AND o.date = f.date AND o.realtime_start = f.v),
pd AS (SELECT fv.series_id, fv.date, MAX(o.date) AS bd FROM fv JOIN o ON o.series_id = fv.series_id AND o.date < fv.date
       AND o.realtime_start <= fv.v AND o.realtime_end >= fv.v GROUP BY ALL),
b AS (SELECT pd.series_id, pd.date, o.value AS bv FROM pd JOIN fv ON fv.series_id = pd.series_id AND fv.date = pd.date
      JOIN o ON o.series_id = pd.series_id AND o.date = pd.bd AND o.realtime_start <= fv.v AND o.realtime_end >= fv.v)
SELECT fv.series_id, fv.date, fv.v AS first_published, fv.value,
       CASE WHEN b.bv <> 0 THEN 100 * (fv.value / b.bv - 1) END AS pch
FROM fv LEFT JOIN b USING (series_id, date)
"""
