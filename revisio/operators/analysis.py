"""Multi-series analysis: alignment, correlation, spreads, revisions, as-of joins, surprises.

The as-of operators avoid range joins: they find a candidate with windows over
small, calendar-bounded tables, check it with an equi join keyed by date, and
send only the rare probes whose candidate fails the check through an exact
range join, so the result is exact without pairing every probe with every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.units import pct_change, safe_ratio
from ..operators import vintages as vt


# --- ranking helpers -------------------------------------------------------------------


def most_popular(catalog_current: DataFrame, k: int) -> DataFrame:
    """The k series with the highest popularity (NULL last), ties by id, with rank 1..k.

    A top-k (TakeOrderedAndProject) keeps k rows per task before the single merge,
    so the ranked table is bounded by k and safe to broadcast.
    """
    order = [F.col("popularity").desc_nulls_last(), F.col("series_id").asc()]
    top = catalog_current.select("series_id", "popularity").orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


# --- alignment, correlation, spreads ------------------------------------------------------


def align_wide(values: DataFrame, chosen: DataFrame, k: int) -> DataFrame:
    """One row per date any chosen series has, columns s1..sk by rank (conditional aggregation)."""
    v = values.join(F.broadcast(chosen.select("series_id", "rank")), "series_id")
    cols = [F.max(F.when(F.col("rank") == i, F.col("value"))).alias(f"s{i}") for i in range(1, k + 1)]
    return v.groupBy("date").agg(*cols)


def rank_pairs(chosen: DataFrame, k: int) -> DataFrame:
    """All pairs (a, b) of the chosen series with a < b, built by an equi join on rank.

    Each ranked series expands to the ranks above it, so the pairs come from a
    join on rank rather than a cartesian product; the table is bounded by k^2/2.
    """
    ids = chosen.select("series_id", "rank")
    above = F.when(F.col("rank") < k, F.sequence(F.col("rank") + 1, F.lit(k)))
    left = ids.select(F.col("series_id").alias("x"), F.explode(above).alias("rank"))
    pairs = left.join(ids.withColumnRenamed("series_id", "y"), "rank")
    return pairs.select(F.least("x", "y").alias("series_a"), F.greatest("x", "y").alias("series_b"))


def pair_correlations(values: DataFrame, chosen: DataFrame, k: int) -> DataFrame:
    """Sample Pearson correlation of every pair of chosen series over common non-NULL dates."""
    v = values.filter(F.col("value").isNotNull()).join(F.broadcast(chosen.select("series_id")), "series_id")
    a = v.select(F.col("series_id").alias("series_a"), "date", F.col("value").alias("xa"))
    b = v.select(F.col("series_id").alias("series_b"), "date", F.col("value").alias("xb"))
    common = a.join(b, "date").filter(F.col("series_a") < F.col("series_b"))
    stats = common.groupBy("series_a", "series_b").agg(
        F.count("*").alias("n_common"),
        F.covar_samp("xa", "xb").alias("cov"),
        F.stddev_samp("xa").alias("sa"),
        F.stddev_samp("xb").alias("sb"),
    )
    pairs = F.broadcast(rank_pairs(chosen, k))
    out = pairs.join(stats, ["series_a", "series_b"], "left")
    corr = F.when((F.col("n_common") >= 3) & (F.col("sa") > 0) & (F.col("sb") > 0), safe_ratio(F.col("cov"), F.col("sa") * F.col("sb")))
    return out.select("series_a", "series_b", F.coalesce("n_common", F.lit(0)).cast("bigint").alias("n_common"), corr.alias("corr"))


def spreads(values: DataFrame, eligible: DataFrame) -> DataFrame:
    """value_a - value_b for every pair of eligible series on each common non-NULL date.

    The pair set is quadratic in the eligible series by definition, so callers pass
    a narrow eligibility filter; the join itself is an equi join on date.
    """
    v = values.filter(F.col("value").isNotNull()).join(eligible.select("series_id"), "series_id", "left_semi")
    a = v.select(F.col("series_id").alias("series_a"), "date", F.col("value").alias("va"))
    b = v.select(F.col("series_id").alias("series_b"), "date", F.col("value").alias("vb"))
    joined = a.join(b, "date").filter(F.col("series_a") < F.col("series_b"))
    return joined.select("series_a", "series_b", "date", (F.col("va") - F.col("vb")).alias("spread"))


def named_spreads(values: DataFrame, pairs: DataFrame) -> DataFrame:
    """value_a - value_b for the ``pairs`` (series_a, series_b) of a table, on each common non-NULL date.

    Only series that are named take part, and each pair only meets its own two series.
    """
    v = values.filter(F.col("value").isNotNull()).select("series_id", "date", "value")
    asked = pairs.select("series_a", "series_b").distinct()
    a = v.join(asked.withColumnRenamed("series_a", "series_id"), "series_id").select(
        F.col("series_id").alias("series_a"), "series_b", "date", F.col("value").alias("va")
    )
    b = v.withColumnsRenamed({"series_id": "series_b", "value": "vb"})
    return a.join(b, ["series_b", "date"]).select("series_a", "series_b", "date", (F.col("va") - F.col("vb")).alias("spread"))


# --- revisions -------------------------------------------------------------------------------


def revision_summary(obs: DataFrame) -> DataFrame:
    """First release against latest value per series; copies change neither, so they stay in."""
    per_date = obs.groupBy("series_id", "date").agg(
        F.min_by("value", "realtime_start").alias("first"),
        F.max_by("value", "realtime_end").alias("last"),
        F.max("realtime_end").alias("until"),
    )
    per_date = per_date.withColumn("latest", F.when(F.col("until") == vt.open_end(), F.col("last")))
    both = F.col("first").isNotNull() & F.col("latest").isNotNull()
    diff = F.when(both, F.abs(F.col("latest") - F.col("first")))
    return per_date.groupBy("series_id").agg(
        F.count_if(both).cast("bigint").alias("n_dates"),
        F.count_if(both & (F.col("latest") != F.col("first"))).cast("bigint").alias("n_revised"),
        F.avg(diff).alias("mean_abs_revision"),
        F.max(diff).alias("max_abs_revision"),
    )


# --- as-of joins ------------------------------------------------------------------------------


def point_in_time(obs: DataFrame, probes: DataFrame) -> DataFrame:
    """For each probe (series_id, as_of): the greatest date known on as_of, its value and start.

    1. Per (series, day) the greatest (date, start) among rows starting that day:
       an aggregate that combines map-side.
    2. A running max over those per-day rows, with the probes merged in (rows
       first on ties). Its partitions hold one row per vintage day or probe, which
       the calendar bounds, however many rows the series has.
    3. The candidate is the answer when its interval still covers as_of; the few
       probes whose candidate was already superseded (a gap in the history) are
       answered by an exact join over that series' rows.
    """
    rows = vt.distinct_rows(obs)
    struct_cols = F.struct("date", "realtime_start", "realtime_end", "value")
    per_day = rows.groupBy("series_id", F.col("realtime_start").alias("t")).agg(F.max(struct_cols).alias("best"))
    probes = probes.select("series_id", "as_of").distinct()
    events = per_day.select("series_id", "t", F.lit(0).alias("kind"), "best", F.lit(None).cast("date").alias("as_of"))
    asks = probes.select(
        "series_id", F.col("as_of").alias("t"), F.lit(1).alias("kind"),
        F.lit(None).cast(per_day.schema["best"].dataType).alias("best"), "as_of",
    )
    w = Window.partitionBy("series_id").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ran = events.unionByName(asks).withColumn("run", F.max("best").over(w)).filter(F.col("kind") == 1)
    ok = ran.filter(F.col("run").isNull() | (F.col("run.realtime_end") >= F.col("as_of")))
    good = ok.select(
        "series_id", "as_of", F.col("run.date").alias("date"), F.col("run.value").alias("value"),
        F.col("run.realtime_start").alias("realtime_start"),
    )
    missed = ran.filter(F.col("run").isNotNull() & (F.col("run.realtime_end") < F.col("as_of"))).select("series_id", "as_of")
    exact = (
        missed.join(rows, "series_id")
        .filter((F.col("realtime_start") <= F.col("as_of")) & (F.col("realtime_end") >= F.col("as_of")))
        .groupBy("series_id", "as_of")
        .agg(F.max(F.struct("date", "realtime_start", "value")).alias("b"))
    )
    exact = missed.join(exact, ["series_id", "as_of"], "left").select(
        "series_id", "as_of", F.col("b.date").alias("date"), F.col("b.value").alias("value"),
        F.col("b.realtime_start").alias("realtime_start"),
    )
    return good.unionByName(exact)


def first_release_growth(obs: DataFrame, tasks: int | None = None) -> DataFrame:
    """Percent change of each date's first release against the previous stored date as
    known on that first release's vintage.

    The candidate base is the previous date of the series; it is checked with an
    equi join on (series_id, date) against the intervals covering the vintage. Only
    dates whose previous date was not yet known then go through an exact search.
    Copies are dropped in the order that the check joins by, so a task sorts its rows once
    and keeps no hash map of them. ``tasks`` is the number of tasks that share the rows; without it
    Spark's settings decide.
    """
    deal = [tasks] if tasks else []
    copy = F.row_number().over(Window.partitionBy(*vt.KEY).orderBy("realtime_start"))
    rows = obs.select(*vt.KEY, "realtime_end", "value").repartition(*deal, "series_id", "date")
    rows = rows.withColumn("copy", copy).filter("copy = 1").drop("copy")
    w = Window.partitionBy("series_id").orderBy("date")
    probes = vt.first_release(rows).repartition(*deal, "series_id").select(
        "series_id", "date", "first_published", "value", F.lag("date").over(w).alias("prev_date")
    )
    known = (F.col("realtime_start") <= F.col("first_published")) & (F.col("realtime_end") >= F.col("first_published"))
    before = rows.select(
        F.col("series_id").alias("of"), F.col("date").alias("day"), "realtime_start", "realtime_end", F.col("value").alias("base")
    )
    same = (F.col("series_id") == F.col("of")) & (F.col("prev_date") == F.col("day"))
    checked = probes.repartition(*deal, "series_id", "prev_date").join(before, same & known, "left").select(*probes.columns, "day", "base")
    search = (
        checked.filter("prev_date IS NOT NULL AND day IS NULL")
        .select("series_id", F.col("date").alias("d"), "first_published")
        .join(rows, "series_id")
        .filter((F.col("date") < F.col("d")) & known)
        .groupBy("series_id", "d")
        .agg(F.max(F.struct("date", "value")).alias("b"))
        .select("series_id", F.col("d").alias("date"), F.col("b.value").alias("earlier"))
    )
    base = F.when(F.col("day").isNotNull(), F.col("base")).otherwise(F.col("earlier"))
    return checked.repartition(*deal, "series_id", "date").join(search, ["series_id", "date"], "left").select(
        "series_id", "date", "first_published", "value", pct_change(F.col("value"), base).alias("pch")
    )


def surprise_index(obs: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Daily mean of z-scored first-release surprises.

    surprise = first value minus what was expected: the value of ``expected`` (series_id, date,
    expected; one row per date), or without that table the previous date's first value. Dates
    that nothing was expected of have no surprise. z divides it by the sample deviation of the
    series' earlier non-NULL surprises (two or more, non-zero). Windows run over the
    first-release table, one row per date.
    """
    fr = vt.first_release(obs)
    w = Window.partitionBy("series_id").orderBy("date")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    if expected is None:
        s = fr.withColumn("expected", F.lag("value").over(w))
    else:
        s = fr.join(expected.select("series_id", "date", "expected"), ["series_id", "date"], "left")
    s = s.withColumn("surprise", F.col("value") - F.col("expected"))
    s = s.withColumn("sd", F.stddev_samp("surprise").over(earlier)).withColumn("k", F.count("surprise").over(earlier))
    # Equal steps differ by rounding, so a deviation this small next to the values is none.
    s = s.withColumn("scale", F.max(F.abs("value")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    z = F.when((F.col("k") >= 2) & (F.col("sd") > F.col("scale") * 1e-12), safe_ratio(F.col("surprise"), F.col("sd")))
    zs = s.select("series_id", F.col("first_published").alias("release_day"), z.alias("z")).filter(F.col("z").isNotNull())
    return zs.groupBy("release_day").agg(
        F.countDistinct("series_id").alias("n_series"), F.avg("z").alias("surprise_index")
    )
