"""Parsers for landed service documents: (doc_id, endpoint, request_key, fetched_at, body).

Every parser filters its endpoint, keeps bodies that are valid JSON, reads them
with a declared schema (no inference) and resolves repeated keys with one
aggregate: the item of the latest fetched_at wins, ties to the larger doc_id.
The aggregate is max(struct(fetched_at, doc_id, fields...)), which combines
map-side, so many fetches of one key never gather in one task before reducing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import first_filled, series_key, to_date_iso, to_instant, to_number, utc_date
from ..session import lift_recursion_limits

# Envelope keys per endpoint, in order of preference.
ENVELOPES = {
    "series": ("seriess", "series"),
    "category/series": ("seriess", "series"),
    "series/observations": ("observations",),
    "category/children": ("categories",),
    "series/tags": ("tags",),
    "releases": ("releases", "release"),
    "release/dates": ("release_dates",),
    "release/sources": ("sources",),
    "release/tables": ("elements",),
    "series/vintagedates": ("vintage_dates",),
    "v2/release/observations": ("series",),
    "regional/series/group": ("series_group",),
    "regional/shapes": ("features",),
    "regional/data": ("meta",),
}

OBSERVATION_ITEM = "struct<realtime_start:string, realtime_end:string, date:string, value:string>"
SERIES_ITEM = (
    "struct<id:string, series_id:string, realtime_start:string, realtime_end:string, title:string, "
    "observation_start:string, observation_end:string, frequency:string, frequency_short:string, units:string, "
    "units_short:string, seasonal_adjustment:string, seasonal_adjustment_short:string, last_updated:string, "
    "popularity:bigint, group_popularity:bigint, notes:string>"
)
CATEGORY_ITEM = "struct<id:bigint, name:string, parent_id:bigint>"
TAG_ITEM = "struct<name:string, group_id:string, notes:string, created:string, popularity:bigint, series_count:bigint>"
RELEASE_ITEM = (
    "struct<id:bigint, release_id:bigint, realtime_start:string, realtime_end:string, name:string, "
    "press_release:boolean, link:string, url:string, notes:string>"
)
RELEASE_DATE_ITEM = "struct<release_id:bigint, release_name:string, date:string>"
SOURCE_ITEM = "struct<id:bigint, realtime_start:string, realtime_end:string, name:string, link:string, url:string, notes:string>"
ELEMENT_FIELDS = (
    "struct<element_id:bigint, release_id:bigint, series_id:string, parent_id:bigint, line:string, type:string, "
    "name:string, level:string>"
)
BULK_PAGE = (
    "struct<has_more:boolean, next_cursor:string, "
    "release:struct<release_id:bigint, name:string, url:string, sources:array<struct<name:string, url:string>>>, "
    "series:array<struct<series_id:string, title:string, frequency:string, units:string, seasonal_adjustment:string, "
    "last_updated:string, copyright_id:string, notes:string, observations:array<struct<date:string, value:string>>>>>"
)
GROUP_ITEM = (
    "struct<title:string, region_type:string, series_group:string, season:string, units:string, frequency:string, "
    "min_date:string, max_date:string>"
)
FEATURE_ITEM = "struct<type:string, id:string, properties:map<string,string>, geometry:string>"
REGION_ROW = "struct<region:string, code:string, value:string, series_id:string>"


def valid_json(body: Column) -> Column:
    """True for whole JSON texts, objects that repeat a key included."""
    keyed = F.from_json(body, "map<string,string>", {"allowSingleQuotes": "false"})
    return F.try_parse_json(body).isNotNull() | keyed.isNotNull()


def docs_for(landed: DataFrame, *endpoints: str) -> DataFrame:
    """Documents of the given endpoints whose body is valid JSON."""
    return landed.filter(F.col("endpoint").isin(*endpoints) & valid_json(F.col("body")))


def newest(df: DataFrame, key: list[str], fields: list[str]) -> DataFrame:
    """One row per key with ``fields`` from the latest (fetched_at, doc_id)."""
    best = F.max(F.struct("fetched_at", "doc_id", *fields)).alias("_b")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_b.{f}").alias(f) for f in ["fetched_at", "doc_id", *fields]])


# --- quarantine ---------------------------------------------------------------------------


def document_status(landed: DataFrame) -> DataFrame:
    """(doc_id, endpoint, status) of every document; see :func:`with_status`."""
    return with_status(landed).select("doc_id", "endpoint", "status")


def with_status(landed: DataFrame) -> DataFrame:
    """The documents with their ``status``: ok, malformed, missing_envelope or empty."""
    d = landed.withColumn("top", F.from_json("body", "map<string,string>"))
    env = None
    for ep, keys in ENVELOPES.items():
        if ep == "regional/data":
            continue
        pick = None
        for k in keys:
            cand = F.when(F.map_contains_key("top", F.lit(k)), F.lit(k))
            pick = cand if pick is None else F.coalesce(pick, cand)
        env = F.when(F.col("endpoint") == ep, pick) if env is None else env.when(F.col("endpoint") == ep, pick)
    object_values = F.filter(F.map_values("top"), lambda v: F.startswith(F.ltrim(v), F.lit("{")))
    regional_value = F.when(F.map_contains_key("top", F.lit("meta")), F.col("top")["meta"]).otherwise(
        F.get(object_values, F.lit(0))
    )
    value = F.when(F.col("endpoint") == "regional/data", regional_value).otherwise(
        F.element_at("top", env.cast("string"))
    )
    present = F.when(F.col("endpoint") == "regional/data", regional_value.isNotNull()).otherwise(env.isNotNull())
    compact = F.regexp_replace(F.coalesce(value, F.lit("")), r"\s", "")
    empty = compact.isin("[]", "{}")
    status = (
        F.when(F.col("body").isNull() | ~valid_json(F.col("body")), F.lit("malformed"))
        .when(~F.coalesce(present, F.lit(False)), F.lit("missing_envelope"))
        .when(empty, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return d.withColumn("status", status).drop("top")


# --- observations and series -----------------------------------------------------------


def observation_rows(landed: DataFrame) -> DataFrame:
    docs = docs_for(landed, "series/observations")
    parsed = docs.select(
        "doc_id", "fetched_at", series_key("request_key").alias("series_id"),
        F.from_json("body", f"struct<observations:array<{OBSERVATION_ITEM}>>").alias("p"),
    )
    items = parsed.select("doc_id", "fetched_at", "series_id", F.explode("p.observations").alias("o"))
    typed = items.select(
        "doc_id", "fetched_at", "series_id",
        to_date_iso("o.date").alias("date"), to_date_iso("o.realtime_start").alias("realtime_start"),
        to_date_iso("o.realtime_end").alias("realtime_end"), to_number("o.value").alias("value"),
    ).filter(F.col("date").isNotNull() & F.col("realtime_start").isNotNull() & F.col("realtime_end").isNotNull())
    out = newest(typed, ["series_id", "date", "realtime_start"], ["realtime_end", "value"])
    return out.select("series_id", "date", "realtime_start", "realtime_end", "value", "fetched_at")


def series_items(landed: DataFrame) -> DataFrame:
    """Raw series items of series and category/series documents, with their document."""
    docs = docs_for(landed, "series", "category/series")
    p = F.from_json("body", f"struct<seriess:array<{SERIES_ITEM}>, series:array<{SERIES_ITEM}>>")
    parsed = docs.select("doc_id", "fetched_at", "request_key", p.alias("p"))
    items = parsed.select(
        "doc_id", "fetched_at", "request_key", F.explode(F.coalesce("p.seriess", "p.series")).alias("s")
    )
    return items.withColumn("series_id", first_filled(F.col("s.id"), F.nullif(F.col("s.series_id"), F.lit("")))).filter(
        F.col("series_id").isNotNull()
    )


SERIES_FIELDS = [
    "realtime_end", "title", "frequency", "frequency_short", "units", "units_short", "seasonal_adjustment",
    "seasonal_adjustment_short", "observation_start", "observation_end", "last_updated", "popularity",
    "group_popularity", "notes",
]


def typed_series(items: DataFrame) -> DataFrame:
    def s(field: str) -> Column:
        return F.col(f"s.{field}")

    return items.select(
        "doc_id", "fetched_at", "series_id",
        to_date_iso(s("realtime_start")).alias("realtime_start"), to_date_iso(s("realtime_end")).alias("realtime_end"),
        s("title").alias("title"), s("frequency").alias("frequency"), F.lower(s("frequency_short")).alias("frequency_short"),
        s("units").alias("units"), F.lower(s("units_short")).alias("units_short"),
        s("seasonal_adjustment").alias("seasonal_adjustment"),
        F.lower(s("seasonal_adjustment_short")).alias("seasonal_adjustment_short"),
        to_date_iso(s("observation_start")).alias("observation_start"), to_date_iso(s("observation_end")).alias("observation_end"),
        to_instant(s("last_updated")).alias("last_updated"), s("popularity").alias("popularity"),
        s("group_popularity").alias("group_popularity"), s("notes").alias("notes"),
    )


def series_rows(landed: DataFrame, keep_provenance: bool = False) -> DataFrame:
    out = newest(typed_series(series_items(landed)), ["series_id", "realtime_start"], SERIES_FIELDS)
    cols = ["series_id", "realtime_start", *SERIES_FIELDS]
    return out.select(*cols, "fetched_at", "doc_id") if keep_provenance else out.select(*cols)


def category_series_links(landed: DataFrame) -> DataFrame:
    items = series_items(landed.filter(F.col("endpoint") == "category/series"))
    return items.select(F.col("request_key").try_cast("bigint").alias("category_id"), "series_id").filter(
        F.col("category_id").isNotNull()
    ).distinct()


# --- categories, tags -------------------------------------------------------------------


def category_rows(landed: DataFrame) -> DataFrame:
    docs = docs_for(landed, "category/children")
    parsed = docs.select("doc_id", "fetched_at", F.from_json("body", f"struct<categories:array<{CATEGORY_ITEM}>>").alias("p"))
    items = parsed.select("doc_id", "fetched_at", F.inline("p.categories")).withColumnRenamed("id", "category_id")
    items = items.filter(F.col("category_id").isNotNull())
    return newest(items, ["category_id"], ["name", "parent_id"]).select("category_id", "name", "parent_id")


def tag_items(landed: DataFrame) -> DataFrame:
    docs = docs_for(landed, "series/tags")
    parsed = docs.select(
        "doc_id", "fetched_at", "request_key", F.from_json("body", f"struct<tags:array<{TAG_ITEM}>>").alias("p")
    )
    return parsed.select("doc_id", "fetched_at", "request_key", F.inline("p.tags")).filter(F.col("name").isNotNull())


def tag_rows(landed: DataFrame) -> DataFrame:
    items = tag_items(landed).withColumn("created", to_instant("created"))
    out = newest(items, ["name"], ["group_id", "notes", "created", "popularity", "series_count"])
    return out.select("name", "group_id", "notes", "created", "popularity", "series_count")


def tag_links(landed: DataFrame) -> DataFrame:
    return tag_items(landed).select(series_key("request_key").alias("series_id"), F.col("name").alias("tag_name")).distinct()


# --- releases, dates, sources, tables ------------------------------------------------------


def release_rows(landed: DataFrame) -> DataFrame:
    docs = docs_for(landed, "releases")
    p = F.from_json("body", f"struct<releases:array<{RELEASE_ITEM}>, release:array<{RELEASE_ITEM}>>")
    parsed = docs.select("doc_id", "fetched_at", p.alias("p"))
    items = parsed.select("doc_id", "fetched_at", F.explode(F.coalesce("p.releases", "p.release")).alias("r"))
    typed = items.select(
        "doc_id", "fetched_at",
        F.coalesce("r.id", "r.release_id").alias("release_id"),
        to_date_iso("r.realtime_start").alias("realtime_start"), to_date_iso("r.realtime_end").alias("realtime_end"),
        F.col("r.name").alias("name"), F.col("r.press_release").alias("press_release"),
        first_filled(F.col("r.link"), F.col("r.url")).alias("link"), F.col("r.notes").alias("notes"),
    ).filter(F.col("release_id").isNotNull())
    out = newest(typed, ["release_id", "realtime_start"], ["realtime_end", "name", "press_release", "link", "notes"])
    return out.select("release_id", "realtime_start", "realtime_end", "name", "press_release", "link", "notes")


def release_date_rows(landed: DataFrame) -> DataFrame:
    docs = docs_for(landed, "release/dates")
    parsed = docs.select("doc_id", "fetched_at", F.from_json("body", f"struct<release_dates:array<{RELEASE_DATE_ITEM}>>").alias("p"))
    items = parsed.select("doc_id", "fetched_at", F.inline("p.release_dates")).withColumn("date", to_date_iso("date"))
    items = items.filter(F.col("release_id").isNotNull() & F.col("date").isNotNull())
    named_when = F.when(F.col("release_name").isNotNull(), F.struct("fetched_at", "doc_id"))
    return items.groupBy("release_id", "date").agg(F.max_by("release_name", named_when).alias("release_name"))


def source_rows(landed: DataFrame) -> DataFrame:
    docs = docs_for(landed, "release/sources")
    parsed = docs.select(
        "doc_id", "fetched_at", F.col("request_key").try_cast("bigint").alias("release_id"),
        F.from_json("body", f"struct<sources:array<{SOURCE_ITEM}>>").alias("p"),
    ).filter(F.col("release_id").isNotNull())
    items = parsed.select("doc_id", "fetched_at", "release_id", F.explode("p.sources").alias("s")).select(
        "doc_id", "fetched_at", "release_id", F.col("s.id").alias("source_id"), F.col("s.name").alias("name"),
        first_filled(F.col("s.link"), F.col("s.url")).alias("link"),
    )
    ids = items.filter(F.col("source_id").isNotNull()).groupBy("name").agg(F.min("source_id").alias("named_id"))
    resolved = items.join(ids, "name", "left").withColumn("source_id", F.coalesce("source_id", "named_id"))
    resolved = resolved.filter(F.col("source_id").isNotNull())
    return newest(resolved, ["release_id", "source_id"], ["name", "link"]).select("release_id", "source_id", "name", "link")


ELEMENTS_SQL = """
WITH RECURSIVE els(doc_id, fetched_at, js, depth) AS (
  SELECT doc_id, fetched_at, e.js, 0
  FROM {docs} LATERAL VIEW explode(map_values(from_json(body, 'struct<elements: map<string,string>>').elements)) e AS js
  UNION ALL
  SELECT doc_id, fetched_at, c.js, depth + 1
  FROM els LATERAL VIEW explode(from_json(js, 'struct<children: array<string>>').children) c AS js
)
SELECT doc_id, fetched_at, from_json(js, {fields}) AS e FROM els
"""


def element_rows(landed: DataFrame) -> DataFrame:
    """Every element of every release table tree, at any depth, one row per (release, element).

    A recursive CTE walks the ``children`` lists as JSON text, since a Spark schema
    cannot be recursive; an element repeated nested and at top level collapses.
    """
    docs = docs_for(landed, "release/tables")
    spark = landed.sparkSession
    lift_recursion_limits(spark)
    els = spark.sql(ELEMENTS_SQL, docs=docs.select("doc_id", "fetched_at", "body"), fields=ELEMENT_FIELDS)
    flat = els.select("doc_id", "fetched_at", "e.*").withColumn("level", F.col("level").try_cast("int"))
    flat = flat.filter(F.col("release_id").isNotNull() & F.col("element_id").isNotNull())
    out = newest(flat, ["release_id", "element_id"], ["parent_id", "series_id", "line", "type", "name", "level"])
    return out.select("release_id", "element_id", "parent_id", "series_id", "line", "type", "name", "level")


# --- bulk release pages ---------------------------------------------------------------------


def bulk_pages(landed: DataFrame) -> DataFrame:
    docs = docs_for(landed, "v2/release/observations")
    return docs.select("doc_id", "fetched_at", F.from_json("body", BULK_PAGE).alias("p"))


def bulk_observation_rows(landed: DataFrame) -> DataFrame:
    """(release_id, series_id, date, vintage, value) over all pages; a series may span pages."""
    pages = bulk_pages(landed)
    series = pages.select("doc_id", "fetched_at", F.col("p.release.release_id").alias("release_id"), F.explode("p.series").alias("s"))
    obs = series.select(
        "doc_id", "fetched_at", "release_id", F.col("s.series_id").alias("series_id"), F.explode("s.observations").alias("o")
    )
    typed = obs.select(
        "doc_id", "fetched_at", "release_id", "series_id", to_date_iso("o.date").alias("date"),
        utc_date("fetched_at").alias("vintage"), to_number("o.value").alias("value"),
    ).filter(F.col("date").isNotNull() & F.col("series_id").isNotNull())
    out = newest(typed, ["release_id", "series_id", "date", "vintage"], ["value"])
    return out.select("release_id", "series_id", "date", "vintage", "value")


def bulk_series_rows(landed: DataFrame) -> DataFrame:
    pages = bulk_pages(landed)
    series = pages.select("doc_id", "fetched_at", F.col("p.release.release_id").alias("release_id"), F.explode("p.series").alias("s"))
    flat = series.select(
        "doc_id", "fetched_at", "release_id", F.col("s.series_id").alias("series_id"), F.col("s.title").alias("title"),
        F.col("s.frequency").alias("frequency"), F.col("s.units").alias("units"),
        F.col("s.seasonal_adjustment").alias("seasonal_adjustment"), to_instant("s.last_updated").alias("last_updated"),
        F.col("s.copyright_id").alias("copyright_id"), F.col("s.notes").alias("notes"),
    ).filter(F.col("series_id").isNotNull())
    fields = ["title", "frequency", "units", "seasonal_adjustment", "last_updated", "copyright_id", "notes"]
    return newest(flat, ["release_id", "series_id"], fields).select("release_id", "series_id", *fields)


def bulk_release_rows(landed: DataFrame) -> DataFrame:
    pages = bulk_pages(landed).select("doc_id", "fetched_at", "p.release.*")
    out = newest(pages.filter(F.col("release_id").isNotNull()), ["release_id"], ["name", "url", "sources"])
    return out.select("release_id", "name", F.col("url").alias("link"), "sources")


# --- regional --------------------------------------------------------------------------------


def series_group_rows(landed: DataFrame) -> DataFrame:
    docs = docs_for(landed, "regional/series/group")
    groups = docs.select(
        "doc_id", "fetched_at",
        F.explode(F.from_json(F.get_json_object("body", "$.series_group"), f"array<{GROUP_ITEM}>")).alias("g"),
    )
    typed = groups.select(
        "doc_id", "fetched_at", "g.series_group", "g.title", "g.region_type", "g.season", "g.units", "g.frequency",
        to_date_iso("g.min_date").alias("min_date"), to_date_iso("g.max_date").alias("max_date"),
    ).filter(F.col("series_group").isNotNull())
    fields = ["title", "region_type", "season", "units", "frequency", "min_date", "max_date"]
    return newest(typed, ["series_group"], fields).select("series_group", *fields)


def shape_rows(landed: DataFrame) -> DataFrame:
    docs = docs_for(landed, "regional/shapes")
    feats = docs.select(
        "doc_id", "fetched_at", F.col("request_key").alias("region_type"),
        F.explode(F.from_json("body", f"struct<features:array<{FEATURE_ITEM}>>").getField("features")).alias("f"),
    )
    typed = feats.select(
        "doc_id", "fetched_at", "region_type", F.col("f.id").alias("feature_id"),
        F.col("f.properties")["name"].alias("name"), F.col("f.properties")["code"].alias("code"),
        F.get_json_object("f.geometry", "$.type").alias("geometry_type"), F.col("f.geometry").alias("geometry"),
    ).filter(F.col("feature_id").isNotNull())
    fields = ["name", "code", "geometry_type", "geometry"]
    return newest(typed, ["region_type", "feature_id"], fields).select("region_type", "feature_id", *fields)


def regional_value_rows(landed: DataFrame) -> DataFrame:
    """Both layouts: meta.data keyed by date, or a title keyed by year (January 1)."""
    docs = docs_for(landed, "regional/data")
    top = docs.select("doc_id", "fetched_at", F.col("request_key").alias("series_group"), F.from_json("body", "map<string,string>").alias("top"))
    meta = top.filter(F.map_contains_key("top", F.lit("meta"))).select(
        "doc_id", "fetched_at", "series_group",
        F.explode(F.from_json(F.col("top")["meta"], f"struct<data:map<string,array<{REGION_ROW}>>>").getField("data")).alias("k", "rows"),
    ).withColumn("date", to_date_iso("k"))
    by_year = (
        top.filter(~F.map_contains_key("top", F.lit("meta")))
        .select("doc_id", "fetched_at", "series_group", F.explode("top").alias("title", "js"))
        .select("doc_id", "fetched_at", "series_group", F.explode(F.from_json("js", f"map<string,array<{REGION_ROW}>>")).alias("k", "rows"))
        .withColumn("date", F.when(F.col("k").rlike("^[0-9]{4}$"), F.make_date(F.col("k").cast("int"), F.lit(1), F.lit(1))))
    )
    both = meta.unionByName(by_year).select("doc_id", "fetched_at", "series_group", "date", F.explode("rows").alias("r"))
    typed = both.select(
        "doc_id", "fetched_at", "series_group", "date", F.col("r.series_id").alias("series_id"),
        F.col("r.region").alias("region"), F.col("r.code").alias("code"), to_number("r.value").alias("value"),
    ).filter(F.col("date").isNotNull() & F.col("series_id").isNotNull())
    out = newest(typed, ["series_group", "date", "series_id"], ["region", "code", "value"])
    return out.select("series_group", "date", "series_id", "region", "code", "value")


def vintage_date_rows(landed: DataFrame) -> DataFrame:
    docs = docs_for(landed, "series/vintagedates")
    parsed = docs.select(
        series_key("request_key").alias("series_id"),
        F.explode(F.from_json("body", "struct<vintage_dates:array<string>>").getField("vintage_dates")).alias("v"),
    )
    return parsed.select("series_id", to_date_iso("v").alias("vintage_date")).filter(F.col("vintage_date").isNotNull()).distinct()
