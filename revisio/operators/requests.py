"""Many observation requests answered by one job, each with its own settings.

A request names a series and says how its values are wanted. One table holds them all:

``request_id``  any value that tells requests apart
``series_id``   the series
``frequency``   target calendar code; none keeps the stored frequency
``method``      ``avg``, ``sum`` or ``eop``; none is ``avg``
``units``       unit code; none is ``lin``
``vintages``    comma-separated days; without any, the current values
``releases``    ``known`` (all values known on the vintage, also if none is given), ``first`` (each
                date's first release, if out by then) or ``changed`` (values new or revised on that day)
``start``, ``end``  the periods wanted; earlier ones still serve as bases of growth
``descending``, ``offset``, ``size``  order and page of the answer

Only ``request_id`` and ``series_id`` must be there; other columns can be absent or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import periods
from ..functions.units import UNIT_CODES
from . import resample as rs
from . import transforms as tr
from . import vintages as vt

OPTIONAL = {
    "frequency": "string", "method": "string", "units": "string", "vintages": "string", "releases": "string",
    "start": "date", "end": "date", "descending": "boolean", "offset": "long", "size": "long",
}
PAGED = "descending IS NOT NULL OR offset IS NOT NULL OR size IS NOT NULL"
RELEASES = ("known", "first", "changed")


def _code(name: str, default: str | Column) -> Column:
    """A setting in lower case without outer spaces; ``default`` where it is absent or blank."""
    text = F.lower(F.trim(name))
    return F.coalesce(F.when(text != "", text), F.lit(default) if isinstance(default, str) else default)


def check_requests(requests: DataFrame, series: DataFrame) -> DataFrame:
    """``requests`` with settings filled in, ``days`` (the vintages as dates) and ``reason``.

    ``series`` is the current catalog. ``reason`` is NULL for a request that can be answered,
    else the first of: unknown series, unknown frequency, finer than stored, unknown method,
    unknown units, unknown releases, unreadable vintage, negative page.
    """
    for name, kind in OPTIONAL.items():
        column = F.col(name) if name in requests.columns else F.lit(None)
        requests = requests.withColumn(name, column.cast(kind))
    stored = series.select("series_id", F.lower(F.trim("frequency_short")).alias("stored"))
    filled = requests.join(stored, "series_id", "left").withColumns({
        "frequency": _code("frequency", F.col("stored")), "method": _code("method", "avg"),
        "units": _code("units", "lin"), "releases": _code("releases", "known"),
    })
    items = F.filter(F.transform(F.split(F.coalesce("vintages", F.lit("")), ","), lambda d: F.trim(d)), lambda d: d != "")
    days = F.transform(items, lambda d: F.when(d.rlike(r"^\d{4}-\d{2}-\d{2}$"), d.try_cast("date")))
    filled = filled.withColumn("days", F.when(F.size(items) == 0, F.array(vt.open_end())).otherwise(F.array_distinct(days)))
    target = periods.native_rank(periods.native_codes(F.col("frequency")))
    reason = (
        F.when(F.col("stored").isNull(), "unknown series")
        .when(target.isNull(), "unknown frequency")
        .when(target < periods.native_rank(F.col("stored")), "finer than stored")
        .when(~F.col("method").isin(*periods.METHODS), "unknown method")
        .when(~F.col("units").isin(*UNIT_CODES), "unknown units")
        .when(~F.col("releases").isin(*RELEASES), "unknown releases")
        .when(F.exists("days", lambda d: d.isNull()), "unreadable vintage")
        .when((F.col("offset") < 0) | (F.col("size") < 0), "negative page")
    )
    return filled.withColumn("reason", reason)


def _chosen(obs: DataFrame, releases: str) -> DataFrame:
    """The rows of a revision table that answer requests for ``releases``, valid from ``begin`` to ``finish``."""
    if releases == "known":
        return obs.withColumns({"begin": F.col("realtime_start"), "finish": F.col("realtime_end")})
    if releases == "first":
        first = vt.first_release(obs)
        return first.withColumns({"begin": F.col("first_published"), "finish": vt.open_end()})
    rows = vt.with_previous_interval(vt.distinct_rows(obs))
    same = (F.col("prev_end") == F.date_sub("realtime_start", 1)) & F.col("prev_value").eqNullSafe(F.col("value"))
    fresh = rows.filter(~F.coalesce(same, F.lit(False)))
    return fresh.withColumns({"begin": F.col("realtime_start"), "finish": F.col("realtime_start")})


def answer_requests(obs: DataFrame, checked: DataFrame) -> DataFrame:
    """``request_id, series_id, vintage, period, value`` and ``position`` for all requests without a ``reason``.

    Values are chosen, converted and transformed within each vintage, so both ends of a growth
    rate come from one snapshot and no request sees another. ``position`` counts the rows of an
    answer from 1 in the order asked for; it is NULL for requests without order or page.

    Each stored value meets the requests for its series once and is copied only to the vintages
    at which it was known. One shuffle by request and vintage then serves all further steps.
    """
    jobs = checked.filter("reason IS NULL")
    asked = jobs.agg(
        F.collect_set("releases").alias("releases"), F.max(F.expr(PAGED)).alias("paged")
    ).first()
    settings = jobs.select("request_id", "series_id", "releases", "days", "method", "units", F.col("frequency").alias("target"))
    keys = ("request_id", "series_id", "vintage")
    parts = []
    for releases in sorted(asked.releases) or ["known"]:
        wanted = settings.filter(F.col("releases") == releases).drop("releases")
        rows = obs.join(wanted.select("series_id").distinct(), "series_id", "left_semi")
        met = _chosen(rows, releases).select("series_id", "date", "value", "begin", "finish").join(wanted, "series_id")
        seen = F.filter("days", lambda day: (day >= F.col("begin")) & (day <= F.col("finish")))
        parts.append(met.withColumn("vintage", F.explode(seen)).drop("days", "begin", "finish"))
    known = parts[0]
    for part in parts[1:]:
        known = known.unionByName(part)
    known = known.repartition(*keys).dropDuplicates([*keys, "date"])
    converted = rs.resample_each(known, (*keys, "target", "units")).withColumnRenamed("period", "date")
    converted = converted.withColumn("native", periods.native_codes(F.col("target")))
    answers = tr.apply_units(converted, F.col("units"), "native", keys).select(*keys, F.col("date").alias("period"), "value")
    limits = jobs.select("request_id", "start", "end", "descending", "offset", "size")
    answers = answers.join(limits, "request_id").filter(
        "(start IS NULL OR period >= start) AND (end IS NULL OR period <= end)"
    )
    if not asked.paged:
        return answers.select(*keys, "period", "value", F.lit(None).cast("long").alias("position"))
    days = F.struct(F.unix_date("vintage").alias("vintage"), F.unix_date("period").alias("period"))
    sign = F.when(F.col("descending"), -1).otherwise(1)
    order = Window.partitionBy("request_id").orderBy(days["vintage"] * sign, days["period"] * sign)
    first = F.coalesce("offset", F.lit(0))
    placed = answers.withColumn("position", F.row_number().over(order).cast("long")).filter(
        (F.col("position") > first) & (F.col("size").isNull() | (F.col("position") <= first + F.col("size")))
    )
    return placed.select(*keys, "period", "value", F.when(F.expr(PAGED), F.col("position")).alias("position"))
