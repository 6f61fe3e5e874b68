"""Real-time (vintage) operators over a revision table.

A revision table has one row per value and validity interval:
``series_id, date, realtime_start, realtime_end, value``; the closed interval says
when the value was the published one and the current value ends 9999-12-31.
Rows equal in (series_id, date, realtime_start) are copies.

Partitioning: the per-date operators shuffle on (series_id, date), which spreads
even a series that holds a large share of all rows over many tasks.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import series_key, to_date_loose, to_number, utc_date
from ..session import OPEN_END

KEY = ["series_id", "date", "realtime_start"]


def _date(value: str | _dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def open_end() -> Column:
    return F.lit(OPEN_END).cast("date")


def distinct_rows(obs: DataFrame) -> DataFrame:
    """Collapse copies; a row's identity is (series_id, date, realtime_start)."""
    return obs.dropDuplicates(KEY)


def current(obs: DataFrame, cluster: tuple[str, ...] = ()) -> DataFrame:
    """The current value of every date: rows whose interval is still open.

    ``cluster`` (for example ``("series_id",)``) shuffles the rows once on those
    columns before collapsing copies, so a following aggregate or window keyed by
    series reuses the partitioning instead of shuffling again.
    """
    rows = obs.filter(F.col("realtime_end") == open_end())
    if cluster:
        rows = rows.repartition(*cluster)
    return rows.dropDuplicates(["series_id", "date"])


def as_of(obs: DataFrame, day: str | _dt.date, cluster: tuple[str, ...] = ()) -> DataFrame:
    """Every series as known on ``day`` (both bounds inclusive).

    Intervals of one date never overlap, so at most one row per (series_id, date)
    survives; the filter is pushed into the Parquet scan. ``cluster`` works as in
    :func:`current`.
    """
    d = _date(day)
    rows = obs.filter((F.col("realtime_start") <= d) & (F.col("realtime_end") >= d))
    if cluster:
        rows = rows.repartition(*cluster)
    return rows.dropDuplicates(["series_id", "date"])


def real_time_period(obs: DataFrame, start: str, end: str) -> DataFrame:
    """Rows published at some point in [start, end], clipped to the period."""
    s, e = _date(start), _date(end)
    kept = distinct_rows(obs.filter((F.col("realtime_start") <= e) & (F.col("realtime_end") >= s)))
    return kept.withColumn("realtime_start", F.greatest("realtime_start", s)).withColumn(
        "realtime_end", F.least("realtime_end", e)
    )


def first_release(obs: DataFrame) -> DataFrame:
    """The first published value of every date, with ``first_published``.

    Aggregates of plain dates and numbers per date: they combine map-side in hash maps,
    and no revision is sorted.
    """
    return obs.groupBy("series_id", "date").agg(
        F.min_by("value", "realtime_start").alias("value"),
        F.min("realtime_start").alias("first_published"),
        F.min_by("realtime_end", "realtime_start").alias("first_end"),
    )


def parse_vintage_list(text: str) -> list[_dt.date]:
    """Comma-separated YYYY-MM-DD dates; empty items are dropped, a bad item is an error."""
    out = []
    for item in text.split(","):
        item = item.strip()
        if not item:
            continue
        try:
            out.append(_dt.date.fromisoformat(item))
        except ValueError as exc:
            raise ValueError(f"not a vintage date: {item!r}") from exc
    return sorted(set(out))


def at_vintages(obs: DataFrame, vintages: Iterable[str | _dt.date]) -> DataFrame:
    """Snapshots at each listed vintage, long form: (series_id, vintage, date, value, ...).

    The list is a request argument, so it is inlined as a literal array and each
    row expands to the vintages its interval covers, without a join. Rows outside the
    span of the list are left out before copies are collapsed.
    """
    vs = sorted({str(v) for v in vintages})
    if not vs:
        return distinct_rows(obs).limit(0).withColumn("vintage", F.lit(None).cast("date"))
    arr = F.array(*[_date(v) for v in vs])
    covered = F.filter(arr, lambda v: (v >= F.col("realtime_start")) & (v <= F.col("realtime_end")))
    known = (F.col("realtime_start") <= _date(vs[-1])) & (F.col("realtime_end") >= _date(vs[0]))
    return distinct_rows(obs.filter(known)).withColumn("vintage", F.explode(covered))


def vintage_dates(obs: DataFrame) -> DataFrame:
    """The days on which each series gained or changed a value."""
    return obs.select("series_id", F.col("realtime_start").alias("vintage_date")).distinct()


def revision_triangle(obs: DataFrame) -> DataFrame:
    """One row per stored value: the first and last vintage number at which it was the published one.

    Number 0 is the vintage that first published the date. Vintages are numbered by a
    running count over the distinct days on which intervals of a series start or end, so
    both ends of an interval find their number by an equi join.
    """
    rows = distinct_rows(obs)
    starts = obs.select("series_id", F.col("realtime_start").alias("day"), F.lit(1).alias("starts"))
    ends = obs.select("series_id", F.col("realtime_end").alias("day"), F.lit(0).alias("starts"))
    days = starts.unionByName(ends).groupBy("series_id", "day").agg(F.max("starts").alias("starts"))
    number = F.sum("starts").over(Window.partitionBy("series_id").orderBy("day"))
    numbers = days.select("series_id", "day", number.alias("number"))
    first = numbers.select("series_id", F.col("day").alias("realtime_start"), F.col("number").alias("first"))
    last = numbers.select("series_id", F.col("day").alias("realtime_end"), F.col("number").alias("last"))
    released = F.min("first").over(Window.partitionBy("series_id", "date"))
    return (
        rows.join(first, ["series_id", "realtime_start"])
        .join(last, ["series_id", "realtime_end"])
        .select(
            "series_id",
            "date",
            (F.col("first") - released).alias("first_number"),
            (F.col("last") - released).alias("last_number"),
            F.col("realtime_start").alias("vintage_date"),
            "value",
        )
    )


def with_previous_interval(obs: DataFrame) -> DataFrame:
    """Adds the previous interval's end and value for the same date (per-date window)."""
    w = Window.partitionBy("series_id", "date").orderBy("realtime_start")
    return obs.withColumn("prev_end", F.lag("realtime_end").over(w)).withColumn(
        "prev_value", F.lag("value").over(w)
    )


def vintages_in_window(obs: DataFrame, start: str, end: str) -> DataFrame:
    """The distinct vintages (realtime_start values) of each series inside [start, end]."""
    s, e = _date(start), _date(end)
    return (
        obs.filter((F.col("realtime_start") >= s) & (F.col("realtime_start") <= e))
        .select("series_id", F.col("realtime_start").alias("vintage"))
        .distinct()
    )


def all_vintages(obs: DataFrame, start: str, end: str) -> DataFrame:
    """Every observation at every vintage of its series inside the window, long form.

    Range join done as an equi join: each interval is clipped to the window and
    expanded to the months it touches, vintages are keyed by their month, and the
    join runs on (series_id, month) with the containment test as a residual. The
    expansion is bounded by the window, and the key spreads a hot series.
    """
    s, e = _date(start), _date(end)
    rows = distinct_rows(
        obs.filter((F.col("realtime_start") <= e) & (F.col("realtime_end") >= s))
    ).select("series_id", "date", "realtime_start", "realtime_end", "value")
    months = F.sequence(
        F.trunc(F.greatest("realtime_start", s), "month"),
        F.trunc(F.least("realtime_end", e), "month"),
        F.expr("INTERVAL 1 MONTH"),
    )
    rows = rows.withColumn("vmonth", F.explode(months))
    vint = vintages_in_window(obs, start, end).withColumn("vmonth", F.trunc("vintage", "month"))
    joined = rows.join(vint, ["series_id", "vmonth"]).filter(
        (F.col("vintage") >= F.col("realtime_start")) & (F.col("vintage") <= F.col("realtime_end"))
    )
    return joined.select("series_id", "vintage", "date", "value", "realtime_start", "realtime_end")


def new_and_revised(obs: DataFrame, start: str, end: str) -> DataFrame:
    """Per vintage in the window, only the values that were new or changed on it.

    A row valid at vintage v that started before v was already valid the day
    before, so only rows starting on v can be new or revised. Such a row is kept
    unless the previous interval of its date ends the day before with a value
    equal to it (NULLs equal each other): one per-date window, no vintage join.
    """
    s, e = _date(start), _date(end)
    # A previous interval counts only if it reaches the day before the window or later.
    near = (F.col("realtime_start") <= e) & (F.col("realtime_end") >= F.date_sub(s, 1))
    rows = with_previous_interval(distinct_rows(obs.filter(near)))
    started = rows.filter((F.col("realtime_start") >= s) & (F.col("realtime_start") <= e))
    unchanged = (F.col("prev_end") == F.date_sub("realtime_start", 1)) & F.col("prev_value").eqNullSafe(
        F.col("value")
    )
    kept = started.filter(~F.coalesce(unchanged, F.lit(False)))
    return kept.select("series_id", F.col("realtime_start").alias("vintage"), "date", "value")


# ---------------------------------------------------------------------------
# Building revision intervals from dated snapshots (the fetch log)


def parse_fetch_log(fetch_log: DataFrame) -> DataFrame:
    """Typed snapshot rows: series_id, date, vintage, fetched_at, value (NULL date = unreadable)."""
    return fetch_log.select(
        series_key("request_key").alias("series_id"),
        to_date_loose("date").alias("date"),
        utc_date("fetched_at").alias("vintage"),
        F.col("fetched_at"),
        to_number("value").alias("value"),
    )


def snapshot_values(snapshots: DataFrame, *by: str) -> DataFrame:
    """One value per (series_id, date, vintage): latest fetch wins, ties to the greater value.

    ``by`` names further columns that keep rows apart; rows partitioned by them are not shuffled.
    """
    w = Window.partitionBy(*by, "series_id", "date").orderBy("vintage", "fetched_at", "value")
    more = F.lead(F.lit(True)).over(w).isNotNull()
    last = snapshots.withColumn("follows", more & F.lead("vintage").over(w).eqNullSafe(F.col("vintage"))).filter("NOT follows")
    value = F.when(F.col("fetched_at").isNotNull(), F.col("value"))
    return last.select(*by, "series_id", "date", "vintage", "fetched_at", value.alias("value"))


def intervals_from_snapshots(snapshots: DataFrame, *by: str) -> DataFrame:
    """Turn per-vintage values into revision intervals.

    Per (series_id, date) in vintage order, a snapshot equal (NULL-safe) to the
    previous one is dropped; each remaining one is valid from its vintage to the
    day before the next remaining one, the last to 9999-12-31. All windows share one
    shuffle on (series_id, date) and one sort, which is all that a task holds. ``by`` is as in
    ``snapshot_values``.
    """
    vals = snapshot_values(snapshots, *by)
    w = Window.partitionBy(*by, "series_id", "date").orderBy("vintage")
    changed = vals.withColumn("prev", F.lag("value").over(w)).withColumn("rn", F.row_number().over(w))
    changed = changed.filter((F.col("rn") == 1) | ~F.col("prev").eqNullSafe(F.col("value")))
    nxt = F.lead("vintage").over(w)
    return changed.select(
        *by,
        "series_id",
        "date",
        F.col("vintage").alias("realtime_start"),
        F.coalesce(F.date_sub(nxt, 1), open_end()).alias("realtime_end"),
        "value",
    )


def build_revision_history(fetch_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(intervals, rejected rows) from a fetch log; rejected rows have an unreadable date."""
    snaps = parse_fetch_log(fetch_log)
    rejected = fetch_log.filter(to_date_loose("date").isNull())
    return intervals_from_snapshots(snaps.filter(F.col("date").isNotNull())), rejected


def latest_fetch_values(fetch_log: DataFrame) -> DataFrame:
    """Per (series_id, date) the value of the newest fetch (ties to the greater value).

    The tie is settled per fetch first, so both steps are hash aggregates that share one shuffle.
    """
    snaps = parse_fetch_log(fetch_log).filter(F.col("date").isNotNull()).repartition("series_id", "date")
    fetches = snaps.groupBy("series_id", "date", "fetched_at").agg(F.max("value").alias("value"))
    found = fetches.groupBy("series_id", "date").agg(
        F.max_by("value", "fetched_at").alias("value"), F.max("fetched_at").alias("newest")
    )
    return found.withColumnRenamed("newest", "fetched_at")
