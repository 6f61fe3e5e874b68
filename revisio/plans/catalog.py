"""Catalog queries: series metadata, categories, releases, calendars and sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import vintages as vt
from ..tables import Tables

OPEN = "DATE '9999-12-31'"


def current_series_metadata(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cat.current_series(t.series_catalog).select(
        "series_id", "title", "frequency", "frequency_short", "units", "units_short", "seasonal_adjustment",
        "seasonal_adjustment_short", "last_updated", "popularity", "release_id", "series_group", "realtime_start",
    )


CURRENT_SERIES_METADATA_SQL = f"""
SELECT DISTINCT series_id, trim(title) AS title, frequency, lower(frequency_short) AS frequency_short, units,
       lower(units_short) AS units_short, seasonal_adjustment, lower(seasonal_adjustment_short) AS seasonal_adjustment_short,
       last_updated, popularity, release_id, series_group, realtime_start
FROM series_catalog WHERE realtime_end = {OPEN}
"""


def series_metadata_as_of(spark: SparkSession, base: str, rt_start: str = "2018-01-01", rt_end: str = "2022-12-31") -> DataFrame:
    t = Tables(spark, base)
    rows = cat.versions_in_period(t.series_catalog, "series_id", rt_start, rt_end)
    return rows.select("series_id", "realtime_start", "realtime_end", F.trim("title").alias("title"), "units", "popularity")


SERIES_METADATA_AS_OF_SQL = """
SELECT DISTINCT series_id, greatest(realtime_start, DATE '2018-01-01') AS realtime_start,
       least(realtime_end, DATE '2022-12-31') AS realtime_end, trim(title) AS title, units, popularity
FROM series_catalog WHERE realtime_start <= DATE '2022-12-31' AND realtime_end >= DATE '2018-01-01'
"""


def category_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Categories for a table of keys (here the category ids of the series links)."""
    t = Tables(spark, base)
    keys = t.series_categories.select("category_id").distinct()
    return t.category_tree.join(keys, "category_id", "left_semi").select("category_id", "name", "parent_id")


CATEGORY_LOOKUP_SQL = """
SELECT c.category_id, c.name, c.parent_id FROM category_tree c
WHERE c.category_id IN (SELECT category_id FROM series_categories)
"""


def category_children(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cat.category_children(t.category_tree)


CATEGORY_CHILDREN_SQL = """
SELECT c.parent_id, c.category_id, c.name FROM category_tree c
WHERE c.parent_id IS NOT NULL AND c.parent_id <> c.category_id
  AND c.parent_id IN (SELECT category_id FROM category_tree)
"""


def category_related(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cat.category_related(t.category_tree)


CATEGORY_RELATED_SQL = """
WITH l AS (SELECT DISTINCT category_id, unnest(related_ids) AS related_id FROM category_tree)
SELECT l.category_id, l.related_id, c.name AS related_name
FROM l JOIN category_tree c ON c.category_id = l.related_id
WHERE l.related_id IS NOT NULL AND l.related_id <> l.category_id
"""


def category_series(spark: SparkSession, base: str, frequency: str | None = "Monthly", units: str | None = None,
                    seasonal_adjustment: str | None = None, exclude_tag: str = "open use: credit the source") -> DataFrame:
    """Series of each category whose current row has the given attributes, without those that carry the tag."""
    t = Tables(spark, base)
    cur = cat.with_attributes(cat.current_series(t.series_catalog), frequency, units, seasonal_adjustment)
    tagged = t.series_tags.filter(F.col("tag_name") == exclude_tag).select("series_id")
    cur = cur.join(tagged, "series_id", "left_anti").select("series_id", "title", "popularity")
    links = t.series_categories.select("category_id", "series_id").distinct()
    return links.join(cur, "series_id").select("category_id", "series_id", "title", "popularity")


CATEGORY_SERIES_SQL = f"""
WITH s AS (SELECT DISTINCT series_id, trim(title) AS title, popularity FROM series_catalog
           WHERE realtime_end = {OPEN} AND frequency = 'Monthly'
             AND series_id NOT IN (SELECT series_id FROM series_tags WHERE tag_name = 'open use: credit the source'))
SELECT DISTINCT l.category_id, s.series_id, s.title, s.popularity FROM series_categories l JOIN s USING (series_id)
"""


def category_subtree(spark: SparkSession, base: str, root: int = 0) -> DataFrame:
    t = Tables(spark, base)
    return cat.category_subtree(t.category_tree, root)


CATEGORY_SUBTREE_SQL = """
WITH RECURSIVE r(category_id, depth, path) AS (
  SELECT category_id, 0, [category_id] FROM category_tree WHERE category_id = 0
  UNION ALL
  SELECT c.category_id, r.depth + 1, list_append(r.path, c.category_id)
  FROM category_tree c JOIN r ON c.parent_id = r.category_id
  WHERE c.parent_id <> c.category_id AND NOT list_contains(r.path, c.category_id))
SELECT category_id, CAST(depth AS INTEGER) AS depth, path FROM r
"""


def top_series_per_category(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k most popular current series of each category (a per-group top-k)."""
    t = Tables(spark, base)
    links = t.series_categories.select("category_id", "series_id").distinct()
    cur = cat.current_series(t.series_catalog).select("series_id", "popularity")
    ranked = cat.top_per_group(
        links.join(cur, "series_id"), "category_id", k,
        [F.col("popularity").desc_nulls_last(), F.col("series_id").asc()],
    )
    return ranked.select("category_id", F.col("rank").cast("int").alias("rank"), "series_id", "popularity")


TOP_SERIES_PER_CATEGORY_SQL = f"""
WITH s AS (SELECT DISTINCT series_id, popularity FROM series_catalog WHERE realtime_end = {OPEN}),
l AS (SELECT DISTINCT category_id, series_id FROM series_categories)
SELECT category_id, CAST(rank AS INTEGER) AS rank, series_id, popularity FROM (
  SELECT l.category_id, s.series_id, s.popularity,
         row_number() OVER (PARTITION BY l.category_id ORDER BY s.popularity DESC NULLS LAST, s.series_id) AS rank
  FROM l JOIN s USING (series_id)) WHERE rank <= 5
"""


def releases_current(spark: SparkSession, base: str, as_of: str = "2010-01-01") -> DataFrame:
    t = Tables(spark, base)
    rows = cat.versions_as_of(t.release_catalog, "release_id", as_of)
    return rows.select("release_id", "name", "press_release", "link", "notes", "realtime_start", "realtime_end")


RELEASES_CURRENT_SQL = """
SELECT DISTINCT release_id, name, press_release, link, notes, realtime_start, realtime_end FROM release_catalog
WHERE realtime_start <= DATE '2010-01-01' AND realtime_end >= DATE '2010-01-01'
"""


def release_calendar(t: Tables, include_no_data: bool = True) -> DataFrame:
    """Calendar rows with a name and a has_data flag (a member series has a vintage that day)."""
    cal = t.release_calendar.groupBy("release_id", "date").agg(F.max("release_name").alias("cal_name"))
    versions = t.release_catalog.select(
        F.col("release_id").alias("v_release"), "realtime_start", "realtime_end", F.col("name").alias("cat_name")
    )
    valid_then = (
        (F.col("release_id") == F.col("v_release"))
        & (F.col("realtime_start") <= F.col("date"))
        & (F.col("realtime_end") >= F.col("date"))
    )
    named = cal.join(versions, valid_then, "left").groupBy("release_id", "date").agg(
        F.coalesce(F.max("cal_name"), F.max("cat_name")).alias("release_name")
    )
    members = cat.current_series(t.series_catalog).filter(F.col("release_id").isNotNull()).select("series_id", "release_id")
    days = (
        t.obs_revisions.select("series_id", F.col("realtime_start").alias("date")).distinct()
        .join(members, "series_id").select("release_id", "date").distinct()
        .withColumn("has_data", F.lit(True))
    )
    out = named.join(days, ["release_id", "date"], "left").withColumn("has_data", F.coalesce("has_data", F.lit(False)))
    if not include_no_data:
        out = out.filter("has_data")
    return out


def collection_schedule(spark: SparkSession, base: str, today: str = "2026-12-31") -> DataFrame:
    """Coming dates of every release, oldest first, with the time of day (UTC) its series get updated."""
    t = Tables(spark, base)
    second = F.pmod(F.unix_seconds(F.col("last_updated").cast("timestamp")), F.lit(86400))
    times = (
        t.series_catalog.filter("release_id IS NOT NULL AND last_updated IS NOT NULL")
        .groupBy("release_id").agg(F.min(second).alias("earliest"), F.max(second).alias("latest"))
    )
    members = cat.current_series(t.series_catalog).groupBy("release_id").agg(F.count("*").alias("n_series"))
    dates = t.release_calendar.filter(F.col("date") > F.lit(today).cast("date")).select("release_id", "date").distinct()
    return (
        dates.join(times, "release_id", "left").join(members, "release_id", "left")
        .select("release_id", "date", _clock("earliest").alias("from_time"), _clock("latest").alias("to_time"),
                F.coalesce("n_series", F.lit(0)).alias("n_series"))
        .orderBy("release_id", "date")
    )


def _clock(second: str) -> F.Column:
    """``HH:MM`` of a second of the day."""
    return F.expr(f"lpad({second} div 3600, 2, '0') || ':' || lpad({second} % 3600 div 60, 2, '0')")


COLLECTION_SCHEDULE_SQL = f"""
WITH u AS (SELECT release_id, strftime(last_updated::TIMESTAMP, '%H:%M') AS hm FROM series_catalog WHERE last_updated IS NOT NULL),
h AS (SELECT release_id, MIN(hm) AS from_time, MAX(hm) AS to_time FROM u GROUP BY ALL),
n AS (SELECT release_id, COUNT(DISTINCT series_id) AS n_series FROM series_catalog WHERE realtime_end = {OPEN} GROUP BY ALL)
SELECT c.release_id, c.date, h.from_time, h.to_time, COALESCE(n.n_series, 0) AS n_series
FROM (SELECT DISTINCT release_id, date FROM release_calendar WHERE date > DATE '2026-12-31') c
LEFT JOIN h USING (release_id) LEFT JOIN n USING (release_id) ORDER BY c.release_id, c.date
"""


def release_calendar_with_data(
    spark: SparkSession, base: str, include_no_data: bool = True, release_id: int | None = None
) -> DataFrame:
    """Release dates, each flagged by whether a member series changed that day.

    The full calendar comes newest first, that of one ``release_id`` oldest first.
    """
    t = Tables(spark, base)
    if release_id is not None:
        return release_calendar(t, include_no_data).filter(F.col("release_id") == release_id).orderBy("date")
    return release_calendar(t, include_no_data).orderBy(F.col("date").desc(), F.col("release_id"))


RELEASE_CALENDAR_WITH_DATA_SQL = f"""
WITH c AS (SELECT release_id, date, MAX(release_name) AS cal_name FROM release_calendar GROUP BY ALL),
n AS (SELECT c.release_id, c.date, MAX(r.name) AS cat_name FROM c JOIN release_catalog r
        ON r.release_id = c.release_id AND r.realtime_start <= c.date AND r.realtime_end >= c.date GROUP BY ALL),
m AS (SELECT DISTINCT series_id, release_id FROM series_catalog WHERE realtime_end = {OPEN} AND release_id IS NOT NULL),
d AS (SELECT DISTINCT m.release_id, o.realtime_start AS date FROM obs_revisions o JOIN m USING (series_id))
SELECT c.release_id, c.date, COALESCE(c.cal_name, n.cat_name) AS release_name, d.release_id IS NOT NULL AS has_data
FROM c LEFT JOIN n USING (release_id, date) LEFT JOIN d USING (release_id, date)
"""


def release_series(spark: SparkSession, base: str, frequency: str | None = None, units: str | None = None,
                   seasonal_adjustment: str | None = None) -> DataFrame:
    """Series of each release whose current row has the given attributes."""
    t = Tables(spark, base)
    cur = cat.current_series(t.series_catalog).filter(F.col("release_id").isNotNull())
    return cat.with_attributes(cur, frequency, units, seasonal_adjustment).select("release_id", "series_id", "title", "frequency")


RELEASE_SERIES_SQL = f"""
SELECT DISTINCT release_id, series_id, trim(title) AS title, frequency FROM series_catalog
WHERE realtime_end = {OPEN} AND release_id IS NOT NULL
"""


def release_sources(spark: SparkSession, base: str) -> DataFrame:
    """Publishers of each current release; an entry without id takes the id its name has elsewhere."""
    t = Tables(spark, base)
    entries = cat.release_source_entries(cat.current_rows(t.release_catalog, "release_id"))
    entries = entries.groupBy("release_id", "name").agg(F.max("source_id").alias("source_id"), F.max("link").alias("link"))
    named = cat.source_ids_by_name(t.release_catalog)
    out = entries.join(named, "name", "left").withColumn("source_id", F.coalesce("source_id", "named_id"))
    return out.select("release_id", "name", "source_id", "link")


RELEASE_SOURCES_SQL = f"""
WITH cur AS (SELECT DISTINCT release_id, unnest(sources) AS s FROM release_catalog WHERE realtime_end = {OPEN}),
e AS (SELECT release_id, s.name AS name, MAX(s.source_id) AS source_id, MAX(s.link) AS link FROM cur GROUP BY ALL),
ids AS (SELECT s.name AS name, MIN(s.source_id) AS named_id
        FROM (SELECT unnest(sources) AS s FROM release_catalog) WHERE s.source_id IS NOT NULL GROUP BY ALL)
SELECT e.release_id, e.name, COALESCE(e.source_id, ids.named_id) AS source_id, e.link FROM e LEFT JOIN ids USING (name)
"""


def series_categories_lookup(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    names = t.category_tree.select("category_id", F.col("name").alias("category_name"))
    return t.series_categories.select("series_id", "category_id").distinct().join(names, "category_id").select(
        "series_id", "category_id", "category_name"
    )


SERIES_CATEGORIES_LOOKUP_SQL = """
SELECT DISTINCT l.series_id, l.category_id, c.name AS category_name
FROM series_categories l JOIN category_tree c USING (category_id)
"""


def series_release(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    cur = cat.current_series(t.series_catalog).filter(F.col("release_id").isNotNull()).select("series_id", "release_id")
    rel = cat.current_rows(t.release_catalog, "release_id").select("release_id", F.col("name").alias("release_name"))
    return cur.join(rel, "release_id").select("series_id", "release_id", "release_name")


SERIES_RELEASE_SQL = f"""
SELECT DISTINCT s.series_id, s.release_id, r.name AS release_name
FROM series_catalog s JOIN release_catalog r ON r.release_id = s.release_id AND r.realtime_end = {OPEN}
WHERE s.realtime_end = {OPEN}
"""


def sources_list(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    entries = cat.release_source_entries(cat.current_rows(t.release_catalog, "release_id")).filter(F.col("source_id").isNotNull())
    out = entries.groupBy("source_id").agg(
        F.max("name").alias("name"), F.max("link").alias("link"), F.countDistinct("release_id").alias("n_releases")
    )
    return out.orderBy("source_id")


SOURCES_LIST_SQL = f"""
WITH e AS (SELECT release_id, unnest(sources) AS s FROM release_catalog WHERE realtime_end = {OPEN})
SELECT s.source_id AS source_id, MAX(s.name) AS name, MAX(s.link) AS link, COUNT(DISTINCT release_id) AS n_releases
FROM e WHERE s.source_id IS NOT NULL GROUP BY ALL ORDER BY source_id
"""


def source_releases(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    cur = cat.current_rows(t.release_catalog, "release_id")
    entries = cat.release_source_entries(cur).filter(F.col("source_id").isNotNull()).select("source_id", "release_id").distinct()
    names = cur.select("release_id", F.col("name").alias("release_name"))
    return entries.join(names, "release_id").select("source_id", "release_id", "release_name")


SOURCE_RELEASES_SQL = f"""
WITH cur AS (SELECT DISTINCT * FROM release_catalog WHERE realtime_end = {OPEN}),
e AS (SELECT release_id, name, unnest(sources) AS s FROM cur)
SELECT DISTINCT s.source_id AS source_id, release_id, name AS release_name FROM e WHERE s.source_id IS NOT NULL
"""


def series_listing_page(spark: SparkSession, base: str, offset: int = 100, limit: int = 50) -> DataFrame:
    """One page of current series sorted by popularity (NULL last) then id, with positions.

    Sort, offset and limit plan as a bounded top-(offset+limit) merge; the page
    itself, at most ``limit`` rows, is then numbered.
    """
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must be non-negative")
    t = Tables(spark, base)
    order = [F.col("popularity").desc_nulls_last(), F.col("series_id").asc()]
    cur = cat.current_series(t.series_catalog).select("series_id", "popularity")
    page = cur.orderBy(*order).offset(offset).limit(limit)
    return page.withColumn("position", F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).select(
        F.col("position").cast("bigint").alias("position"), "series_id", "popularity"
    )


SERIES_LISTING_PAGE_SQL = f"""
SELECT position, series_id, popularity FROM (
  SELECT series_id, popularity, row_number() OVER (ORDER BY popularity DESC NULLS LAST, series_id) AS position
  FROM (SELECT DISTINCT series_id, popularity FROM series_catalog WHERE realtime_end = {OPEN}))
WHERE position > 100 AND position <= 150
"""


def series_updates(spark: SparkSession, base: str, start: str = "2026-06-01T00:00:00Z",
                   end: str = "2027-01-01T00:00:00Z", geography: str = "all") -> DataFrame:
    """Series whose current row was updated in [start, end), newest first, marked regional or macro."""
    if geography not in ("all", "regional", "macro"):
        raise ValueError("geography must be all, regional or macro")
    t = Tables(spark, base)
    s = F.to_timestamp(F.lit(start))
    e = F.to_timestamp(F.lit(end))
    cur = cat.current_series(t.series_catalog).filter((F.col("last_updated") >= s) & (F.col("last_updated") < e))
    out = cur.select(
        "series_id", "last_updated",
        F.when(F.col("series_group").isNotNull(), F.lit("regional")).otherwise(F.lit("macro")).alias("geography"),
    )
    if geography != "all":
        out = out.filter(F.col("geography") == geography)
    return out.orderBy(F.col("last_updated").desc(), F.col("series_id"))


SERIES_UPDATES_SQL = f"""
SELECT DISTINCT series_id, last_updated, CASE WHEN series_group IS NOT NULL THEN 'regional' ELSE 'macro' END AS geography
FROM series_catalog WHERE realtime_end = {OPEN}
  AND last_updated >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND last_updated < TIMESTAMPTZ '2027-01-01 00:00:00+00'
ORDER BY last_updated DESC, series_id
"""


def validate_series_catalog(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rule violations per distinct catalog row; valid and rejected rows are written apart."""
    from ..operators import quality as qa
    from ..session import new_work_path

    t = Tables(spark, base)
    checked = qa.catalog_violations(t.series_catalog)
    out = out or new_work_path(spark, "catalog-validation")
    checked.filter("valid").drop("violations", "valid").write.mode("overwrite").parquet(f"{out}/valid")
    checked.filter("NOT valid").write.mode("overwrite").parquet(f"{out}/rejected")
    checked.select(F.explode("violations").alias("rule")).groupBy("rule").count().write.mode("overwrite").parquet(
        f"{out}/rule_counts"
    )
    return checked.select("series_id", "realtime_start", "violations", "valid")


VALIDATE_SERIES_CATALOG_SQL = """
WITH r AS (SELECT DISTINCT * FROM series_catalog),
v AS (SELECT series_id, realtime_start, list_sort(list_filter([
        CASE WHEN NOT regexp_full_match(series_id, '[A-Za-z0-9]+') THEN 'bad_id' END,
        CASE WHEN lower(frequency_short) NOT IN ('d', 'w', 'bw', 'm', 'q', 'sa', 'a') THEN 'bad_frequency' END,
        CASE WHEN upper(seasonal_adjustment_short) NOT IN ('NSA', 'SA', 'SSA', 'SAAR', 'NSAAR') THEN 'bad_season' END,
        CASE WHEN region_type IS NOT NULL AND region_type NOT IN ('bea', 'msa', 'frb', 'necta', 'state', 'country',
             'county', 'censusregion', 'censusdivision') THEN 'bad_region_type' END,
        CASE WHEN popularity < 0 THEN 'negative_popularity' END,
        CASE WHEN realtime_start > realtime_end THEN 'bad_interval' END,
        CASE WHEN release_id IS NULL OR release_id < 0 THEN 'missing_release' END], lambda x: x IS NOT NULL)) AS violations
      FROM r)
SELECT series_id, realtime_start, violations, len(violations) = 0 AS valid FROM v
"""
