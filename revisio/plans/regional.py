"""Regional queries: shapes, group ranges and cross-sections on map shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import periods
from ..functions.units import pct_change
from ..operators import catalog as cat
from ..operators import regional as rg
from ..operators import resample as rs
from ..operators import transforms as tr
from ..operators import vintages as vt
from ..tables import Tables

OPEN = "DATE '9999-12-31'"


def region_shape_set(spark: SparkSession, base: str, region_type: str = "state") -> DataFrame:
    t = Tables(spark, base)
    return t.region_shapes.filter(F.col("region_type") == region_type).select(
        "feature_id", "name", "code", "geometry_type", "geometry"
    )


REGION_SHAPE_SET_SQL = "SELECT feature_id, name, code, geometry_type, geometry FROM region_shapes WHERE region_type = 'state'"


def series_group_range(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    members = rg.group_members(cat.current_series(t.series_catalog))
    ranges = rg.group_date_range(members, vt.current(t.obs_revisions))
    return members.join(ranges, "series_group", "left").select("series_id", "series_group", "region_type", "min_date", "max_date")


SERIES_GROUP_RANGE_SQL = f"""
WITH m AS (SELECT DISTINCT series_id, series_group, region_type FROM series_catalog
           WHERE realtime_end = {OPEN} AND series_group IS NOT NULL),
r AS (SELECT m.series_group, MIN(o.date) AS min_date, MAX(o.date) AS max_date
      FROM obs_revisions o JOIN m USING (series_id) WHERE o.realtime_end = {OPEN} AND o.value IS NOT NULL GROUP BY ALL)
SELECT m.series_id, m.series_group, m.region_type, r.min_date, r.max_date FROM m LEFT JOIN r USING (series_group)
"""


def _latest_cross_sections(t: Tables, until: str | None = None) -> DataFrame:
    members = rg.group_members(cat.current_series(t.series_catalog))
    return rg.cross_section(members, vt.current(t.obs_revisions), t.region_shapes, until=until)


def regional_cross_section(spark: SparkSession, base: str, until: str | None = None) -> DataFrame:
    """Cross-section of every regional group on its shapes, at its latest date up to ``until``."""
    t = Tables(spark, base)
    return rg.with_geometry(_latest_cross_sections(t, until), t.region_shapes).drop("geometry_type").select(
        "series_group", "feature_id", "name", "date", "series_id", "value", "geometry"
    )


def regional_map(spark: SparkSession, base: str) -> DataFrame:
    """The latest cross-sections with kind and text of each geometry attached last, ready for a map."""
    t = Tables(spark, base)
    return rg.with_geometry(_latest_cross_sections(t), t.region_shapes)


REGIONAL_CROSS_SECTION_SQL = f"""
WITH m AS (SELECT DISTINCT series_id, series_group, region_type, region_name FROM series_catalog
           WHERE realtime_end = {OPEN} AND series_group IS NOT NULL),
cur AS (SELECT DISTINCT series_id, date, value FROM obs_revisions WHERE realtime_end = {OPEN}),
g AS (SELECT m.series_group, MAX(m.region_type) AS region_type FROM m GROUP BY ALL),
d AS (SELECT m.series_group, MAX(c.date) AS date FROM cur c JOIN m USING (series_id) WHERE c.value IS NOT NULL GROUP BY ALL),
byname AS (SELECT series_group, region_name AS name, MAX(series_id) AS series_id FROM m WHERE region_name IS NOT NULL GROUP BY ALL)
SELECT g.series_group, s.feature_id, s.name, d.date, b.series_id, c.value, s.geometry
FROM g LEFT JOIN d USING (series_group) JOIN region_shapes s ON s.region_type = g.region_type
LEFT JOIN byname b ON b.series_group = g.series_group AND b.name = s.name
LEFT JOIN cur c ON c.series_id = b.series_id AND c.date = d.date
"""


def regional_values(spark: SparkSession, base: str, region_type: str, frequency: str, units: str = "lin",
                    target: str | None = None, method: str = "avg", start: str | None = None, end: str | None = None) -> DataFrame:
    """Cross-sections of all groups of one region type and stored frequency, at every date or those from ``start`` to ``end``.

    Values are first converted to the ``target`` frequency by ``method``, if one is given, and then
    to ``units``. A date counts if any member has a value then; shapes without one stay.
    """
    t = Tables(spark, base)
    series = cat.with_attributes(cat.current_series(t.series_catalog).filter(F.col("region_type") == region_type), frequency)
    members = rg.group_members(series)
    values = vt.current(t.obs_revisions).select("series_id", "date", "value").join(series.select("series_id", "frequency_short"), "series_id")
    if target is not None:
        converted = rs.resample(values, target, method).withColumnRenamed("period", "date")
        values = converted.withColumn("frequency_short", F.lit(periods.native_of(target)))
    levels = values.withColumn("level", F.col("value"))
    in_range = tr.apply_units(levels, units)
    if start is not None:
        in_range = in_range.filter(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        in_range = in_range.filter(F.col("date") <= F.lit(end).cast("date"))
    dates = in_range.filter("level IS NOT NULL").join(members.select("series_id", "series_group"), "series_id").select("series_group", "date")
    shapes = rg.shapes_of_groups(rg.group_region_types(members), t.region_shapes)
    matched = shapes.join(rg.member_by_name(members), ["series_group", "name"], "left")
    grid = dates.distinct().join(matched, "series_group")
    return grid.join(in_range.select("series_id", "date", "value"), ["series_id", "date"], "left").select(
        "series_group", "date", "feature_id", "series_id", "value"
    )


def regional_data_transformed(spark: SparkSession, base: str) -> DataFrame:
    """Growth of the census divisions on the year before, from 2015 to 2024, on their shapes."""
    grown = regional_values(spark, base, "censusdivision", "Annual", "pc1", start="2015-01-01", end="2024-12-31")
    return grown.withColumnRenamed("value", "pch")


REGIONAL_DATA_TRANSFORMED_SQL = f"""
WITH m AS (SELECT DISTINCT series_id, series_group, region_type, region_name FROM series_catalog
           WHERE realtime_end = {OPEN} AND series_group IS NOT NULL AND region_type = 'censusdivision' AND frequency = 'Annual'),
cur AS (SELECT DISTINCT o.series_id, o.date, o.value FROM obs_revisions o JOIN m USING (series_id) WHERE o.realtime_end = {OPEN}),
p AS (SELECT a.series_id, a.date, a.value, CASE WHEN b.value <> 0 THEN 100 * (a.value / b.value - 1) END AS pch
      FROM cur a LEFT JOIN cur b ON b.series_id = a.series_id AND b.date = CAST(a.date - INTERVAL 12 MONTH AS DATE)
      WHERE a.date BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'),
d AS (SELECT DISTINCT m.series_group, p.date FROM p JOIN m USING (series_id) WHERE p.value IS NOT NULL),
g AS (SELECT series_group, MAX(region_type) AS region_type FROM m GROUP BY ALL),
byname AS (SELECT series_group, region_name AS name, MAX(series_id) AS series_id FROM m WHERE region_name IS NOT NULL GROUP BY ALL)
SELECT d.series_group, d.date, s.feature_id, b.series_id, p.pch
FROM d JOIN g USING (series_group) JOIN region_shapes s ON s.region_type = g.region_type
LEFT JOIN byname b ON b.series_group = d.series_group AND b.name = s.name
LEFT JOIN p ON p.series_id = b.series_id AND p.date = d.date
"""


def regional_performance(spark: SparkSession, base: str) -> DataFrame:
    """Yearly growth of every region of every group, whatever its frequency, beside the group's mean.

    Members of any frequency meet on yearly averages. The mean takes in members without a
    shape; shapes without a member stay, with nothing but the mean.
    """
    t = Tables(spark, base)
    members = rg.group_members(cat.current_series(t.series_catalog))
    values = vt.current(t.obs_revisions, cluster=("series_id",)).join(members.select("series_id"), "series_id", "left_semi")
    yearly = tr.shifted_by_months(rs.resample(values, "a", "avg"), 12)
    grown = yearly.select("series_id", "period", "value", pct_change(F.col("value"), F.col("base")).alias("growth"))
    years = grown.join(members.select("series_id", "series_group"), "series_id").groupBy("series_group", "period").agg(
        F.avg("growth").alias("group_growth"), F.count("value").alias("known")
    )
    shapes = rg.shapes_of_groups(rg.group_region_types(members), t.region_shapes)
    matched = shapes.join(rg.member_by_name(members), ["series_group", "name"], "left")
    grid = years.filter("known > 0").join(matched, "series_group")
    return grid.join(grown, ["series_id", "period"], "left").select(
        "series_group", "period", "feature_id", "series_id", "value", "growth", "group_growth"
    )


REGIONAL_PERFORMANCE_SQL = f"""
WITH m AS (SELECT DISTINCT series_id, series_group, region_type, region_name FROM series_catalog
           WHERE realtime_end = {OPEN} AND series_group IS NOT NULL),
y AS (SELECT series_id, CAST(date_trunc('year', date) AS DATE) AS period, AVG(value) AS value
      FROM (SELECT DISTINCT series_id, date, value FROM obs_revisions WHERE realtime_end = {OPEN}) JOIN m USING (series_id) GROUP BY ALL),
g AS (SELECT a.*, CASE WHEN b.value <> 0 THEN 100 * (a.value / b.value - 1) END AS growth
      FROM y a LEFT JOIN y b ON b.series_id = a.series_id AND b.period = CAST(a.period - INTERVAL 12 MONTH AS DATE)),
h AS (SELECT series_group, period, AVG(growth) AS group_growth FROM g JOIN m USING (series_id) GROUP BY ALL HAVING COUNT(value) > 0),
n AS (SELECT series_group, region_name AS name, MAX(series_id) AS series_id FROM m GROUP BY ALL)
SELECT h.series_group, h.period, s.feature_id, n.series_id, g.value, g.growth, h.group_growth
FROM h JOIN (SELECT DISTINCT series_group, region_type FROM m) r USING (series_group) JOIN region_shapes s USING (region_type)
LEFT JOIN n ON n.series_group = h.series_group AND n.name = s.name
LEFT JOIN g ON g.series_id = n.series_id AND g.period = h.period
"""
