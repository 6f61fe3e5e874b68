"""Regional cross-sections: group members, latest dates, and the join to map shapes.

Shapes are joined by exact region name (the code is offered as an alternative
key). Values are computed on narrow rows and the geometry text, which can be
large, is attached only at the very end so it never travels through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_members(series_current: DataFrame) -> DataFrame:
    """(series_id, series_group, region_type, region_name, region_code) of regional series."""
    return series_current.filter(F.col("series_group").isNotNull()).select(
        "series_id", "series_group", "region_type", "region_name", "region_code"
    )


def group_region_types(members: DataFrame) -> DataFrame:
    return members.groupBy("series_group").agg(F.max("region_type").alias("region_type"))


def member_by_name(members: DataFrame, key: str = "region_name") -> DataFrame:
    """One member per (group, region name); the greatest series id wins a shared name."""
    return members.filter(F.col(key).isNotNull()).groupBy("series_group", F.col(key).alias("name")).agg(
        F.max("series_id").alias("series_id")
    )


def group_date_range(members: DataFrame, values: DataFrame) -> DataFrame:
    """Least and greatest date with a non-NULL value over all members of each group."""
    v = values.filter(F.col("value").isNotNull()).join(members.select("series_id", "series_group"), "series_id")
    return v.groupBy("series_group").agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def shapes_of_groups(groups: DataFrame, shapes: DataFrame) -> DataFrame:
    """Every shape of each group's region type (equi join on region_type), geometry left out."""
    narrow = shapes.select("region_type", "feature_id", "name")
    return groups.join(narrow, "region_type").select("series_group", "feature_id", "name")


def cross_section(members: DataFrame, values: DataFrame, shapes: DataFrame, key: str = "region_name",
                  until: str | None = None) -> DataFrame:
    """Latest cross-section of every group on its shapes, shapes without data kept.

    ``until`` leaves out later dates, so the cross-section of a past day comes back.
    """
    if until is not None:
        values = values.filter(F.col("date") <= F.lit(until).cast("date"))
    latest = group_date_range(members, values).select("series_group", F.col("max_date").alias("date"))
    groups = group_region_types(members).join(latest, "series_group", "left")
    on_shapes = groups.join(shapes.select("region_type", "feature_id", "name"), "region_type")
    matched = on_shapes.join(member_by_name(members, key), ["series_group", "name"], "left")
    vals = values.select("series_id", "date", "value")
    out = matched.join(vals, ["series_id", "date"], "left")
    return out.select("series_group", "feature_id", "name", "date", "series_id", "value")


def with_geometry(df: DataFrame, shapes: DataFrame) -> DataFrame:
    """Attach geometry type and GeoJSON text by feature id, as the last step."""
    return df.join(shapes.select("feature_id", "geometry_type", "geometry"), "feature_id", "left")
