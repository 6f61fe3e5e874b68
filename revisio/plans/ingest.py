"""Landing jobs: quarantine broken documents, parse each endpoint, write typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import vintages as vt
from ..operators.graphs import reachable
from ..session import new_work_path
from ..sources import landed as ld
from ..sources import store
from ..sources.parts import PartedTable
from ..tables import Tables


def quarantine_bad_docs(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Status of every landed document; non-ok ones and the counts per endpoint and status are written."""
    t = Tables(spark, base)
    status = ld.document_status(t.landed_docs)
    out = out or new_work_path(spark, "landed-quarantine")
    bad = ld.with_status(t.landed_docs).filter(F.col("status") != "ok")
    bad.write.mode("overwrite").parquet(f"{out}/documents")
    status.groupBy("endpoint", "status").count().write.mode("overwrite").parquet(f"{out}/counts")
    return status


_ENVELOPE_CASE = " ".join(
    f"WHEN endpoint = '{ep}' THEN " + (
        f"CASE WHEN json_exists(body, '$.{keys[0]}') THEN '{keys[0]}' "
        + (f"WHEN json_exists(body, '$.{keys[1]}') THEN '{keys[1]}' " if len(keys) > 1 else "")
        + "END"
    )
    for ep, keys in ld.ENVELOPES.items() if ep != "regional/data"
)

QUARANTINE_BAD_DOCS_SQL = f"""
WITH good AS (SELECT doc_id, endpoint, CAST(body AS JSON) AS body FROM landed_docs WHERE json_valid(body)),
obj AS (SELECT * FROM good WHERE json_type(body) = 'OBJECT'),
e AS (SELECT *, CASE {_ENVELOPE_CASE} END AS env FROM obj),
v AS (SELECT doc_id, endpoint,
             CASE WHEN endpoint = 'regional/data' THEN COALESCE(json_extract(body, '$.meta'),
                       (SELECT json_extract(body, '$."' || k || '"') FROM unnest(json_keys(body)) AS u(k)
                        WHERE json_type(json_extract(body, '$."' || k || '"')) = 'OBJECT' LIMIT 1))
                  WHEN env IS NOT NULL THEN json_extract(body, '$.' || env) END AS val FROM e)
SELECT doc_id, endpoint, CASE WHEN val IS NULL THEN 'missing_envelope'
            WHEN CAST(val AS VARCHAR) IN ('[]', '{{}}') THEN 'empty' ELSE 'ok' END AS status FROM v
UNION ALL
SELECT doc_id, endpoint, 'malformed' FROM landed_docs WHERE NOT json_valid(body)
UNION ALL
SELECT doc_id, endpoint, 'missing_envelope' FROM good WHERE json_type(body) <> 'OBJECT'
"""


def ingest_observation_docs(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed observation rows from landed documents, written as a table clustered by series."""
    t = Tables(spark, base)
    rows = ld.observation_rows(t.landed_docs)
    out = out or new_work_path(spark, "observations")
    store.write_clustered(rows, out, sort=("date", "realtime_start"))
    return store.read_table(spark, out)


INGEST_OBSERVATION_DOCS_SQL = """
WITH d AS (SELECT doc_id, fetched_at, upper(trim(request_key)) AS series_id, body FROM landed_docs
           WHERE endpoint = 'series/observations' AND json_valid(body)),
i AS (SELECT doc_id, fetched_at, series_id, unnest(from_json(json_extract(body, '$.observations'),
             '[{"realtime_start":"VARCHAR","realtime_end":"VARCHAR","date":"VARCHAR","value":"VARCHAR"}]')) AS o FROM d),
t AS (SELECT doc_id, fetched_at, series_id,
             CASE WHEN regexp_full_match(o.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(o.date, '%Y-%m-%d')::DATE END AS date,
             CASE WHEN regexp_full_match(o.realtime_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(o.realtime_start, '%Y-%m-%d')::DATE END AS realtime_start,
             CASE WHEN regexp_full_match(o.realtime_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(o.realtime_end, '%Y-%m-%d')::DATE END AS realtime_end,
             CASE WHEN regexp_full_match(o.value, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(o.value AS DOUBLE) END AS value
      FROM i)
SELECT series_id, date, realtime_start, realtime_end, value, fetched_at FROM t
WHERE date IS NOT NULL AND realtime_start IS NOT NULL AND realtime_end IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, date, realtime_start ORDER BY fetched_at DESC, doc_id DESC) = 1
"""


def ingest_series_docs(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    rows = ld.series_rows(t.landed_docs)
    out = out or new_work_path(spark, "series")
    store.write_clustered(rows, out, sort=("realtime_start",))
    return store.read_table(spark, out)


def extract_category_series_links(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    links = ld.category_series_links(t.landed_docs)
    out = out or new_work_path(spark, "category-series")
    links.write.mode("overwrite").parquet(out)
    return store.read_table(spark, out)


EXTRACT_CATEGORY_SERIES_LINKS_SQL = """
WITH d AS (SELECT TRY_CAST(request_key AS BIGINT) AS category_id, body FROM landed_docs
           WHERE endpoint = 'category/series' AND json_valid(body)),
i AS (SELECT category_id, unnest(from_json(COALESCE(json_extract(body, '$.seriess'), json_extract(body, '$.series')),
             '[{"id":"VARCHAR","series_id":"VARCHAR"}]')) AS s FROM d WHERE category_id IS NOT NULL)
SELECT DISTINCT category_id, COALESCE(NULLIF(s.id, ''), NULLIF(s.series_id, '')) AS series_id FROM i
WHERE COALESCE(NULLIF(s.id, ''), NULLIF(s.series_id, '')) IS NOT NULL
"""


def ingest_category_docs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ld.category_rows(t.landed_docs)


def ingest_tag_docs(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Tag rows from series tag documents; series-to-tag links are written beside them."""
    t = Tables(spark, base)
    out = out or new_work_path(spark, "tags")
    ld.tag_links(t.landed_docs).write.mode("overwrite").parquet(f"{out}/series_tags")
    ld.tag_rows(t.landed_docs).write.mode("overwrite").parquet(f"{out}/tags")
    return store.read_table(spark, f"{out}/tags")


def ingest_release_docs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ld.release_rows(t.landed_docs)


def ingest_release_date_docs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ld.release_date_rows(t.landed_docs)


def ingest_source_docs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ld.source_rows(t.landed_docs)


def ingest_release_table_docs(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    out = out or new_work_path(spark, "elements")
    ld.element_rows(t.landed_docs).write.mode("overwrite").parquet(out)
    return store.read_table(spark, out)


def ingest_vintage_date_docs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ld.vintage_date_rows(t.landed_docs)


INGEST_VINTAGE_DATE_DOCS_SQL = """
WITH d AS (SELECT upper(trim(request_key)) AS series_id, unnest(from_json(json_extract(body, '$.vintage_dates'), '["VARCHAR"]')) AS v
           FROM landed_docs WHERE endpoint = 'series/vintagedates' AND json_valid(body))
SELECT DISTINCT series_id, try_strptime(v, '%Y-%m-%d')::DATE AS vintage_date FROM d
WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL
"""


def ingest_bulk_release_docs(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Observation rows from paged bulk documents; series and release rows are written too."""
    t = Tables(spark, base)
    out = out or new_work_path(spark, "bulk-release")
    ld.bulk_series_rows(t.landed_docs).write.mode("overwrite").parquet(f"{out}/series")
    ld.bulk_release_rows(t.landed_docs).write.mode("overwrite").parquet(f"{out}/releases")
    return ld.bulk_observation_rows(t.landed_docs)


def ingest_series_group_docs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ld.series_group_rows(t.landed_docs)


def ingest_shape_docs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ld.shape_rows(t.landed_docs)


def ingest_regional_docs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ld.regional_value_rows(t.landed_docs)


# Typed tables the landing job refreshes, with the parser that builds each.
LANDING_TABLES = {
    "observations": ld.observation_rows,
    "series": ld.series_rows,
    "category_series": ld.category_series_links,
    "categories": ld.category_rows,
    "tags": ld.tag_rows,
    "series_tags": ld.tag_links,
    "releases": ld.release_rows,
    "release_dates": ld.release_date_rows,
    "release_sources": ld.source_rows,
    "elements": ld.element_rows,
    "vintage_dates": ld.vintage_date_rows,
    "bulk_observations": ld.bulk_observation_rows,
    "bulk_series": ld.bulk_series_rows,
    "bulk_releases": ld.bulk_release_rows,
    "series_groups": ld.series_group_rows,
    "shapes": ld.shape_rows,
    "regional_values": ld.regional_value_rows,
}


def ingest_all_endpoints(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The landing job: quarantine, then every parser over the ok documents, each table written.

    Returns one row per written table with its row count, read back from storage.
    """
    t = Tables(spark, base)
    out = out or new_work_path(spark, "landing")
    ld.document_status(t.landed_docs).write.mode("overwrite").parquet(f"{out}/document_status")
    # One folder for each endpoint, so that a parser reads the documents of its own alone.
    ok = ld.with_status(t.landed_docs).filter(F.col("status") == "ok").drop("status")
    ok.write.mode("overwrite").partitionBy("endpoint").parquet(f"{out}/documents")
    ok = spark.read.schema(ok.schema).parquet(f"{out}/documents")
    for name, parse in LANDING_TABLES.items():
        parse(ok).write.mode("overwrite").parquet(f"{out}/{name}")
    counts = [
        spark.read.parquet(f"{out}/{name}").agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name in ["document_status", *LANDING_TABLES]
    ]
    return reduce(DataFrame.unionByName, counts)


TREE_SQL = """
WITH RECURSIVE tree(release_id, element_id, parent_id, depth, name, series_id, path) AS (
  SELECT release_id, element_id, parent_id, 0, name, series_id, array(element_id) FROM {els} WHERE parent_id IS NULL
  UNION ALL
  SELECT e.release_id, e.element_id, e.parent_id, t.depth + 1, e.name, e.series_id, concat(t.path, array(e.element_id))
  FROM {els} e JOIN tree t ON e.release_id = t.release_id AND e.parent_id = t.element_id
  WHERE NOT array_contains(t.path, e.element_id)
)
SELECT release_id, element_id, parent_id, depth, name, series_id FROM tree
"""


def release_table_tree(spark: SparkSession, base: str) -> DataFrame:
    """Each release table tree from its roots, with depth and each series line's latest value."""
    t = Tables(spark, base)
    els = ingest_release_table_docs(spark, base)
    tree = spark.sql(TREE_SQL, els=els)
    latest = (
        vt.current(t.obs_revisions).filter(F.col("value").isNotNull())
        .groupBy("series_id").agg(F.max(F.struct("date", "value")).alias("l"))
        .select("series_id", F.col("l.date").alias("obs_date"), F.col("l.value").alias("value"))
    )
    out = tree.join(latest, "series_id", "left")
    return out.select("release_id", "element_id", "parent_id", "depth", "name", "series_id", "obs_date", "value")


def release_table_sections(spark: SparkSession, base: str, start: int | None = None,
                           observation_date: str = "2020-01-01") -> DataFrame:
    """What lies below an element of a release table, with each line's value of one observation date.

    Without ``start``, every element is one in turn. Elements have their least depth below the start.
    """
    t = Tables(spark, base)
    els = ingest_release_table_docs(spark, base)
    starts = els.select("release_id", F.col("element_id").alias("start"))
    if start is not None:
        starts = starts.filter(F.col("start") == start)
    links = els.select("release_id", F.col("parent_id").alias("parent"), F.col("element_id").alias("child"))
    below = reachable(links, starts, within=("release_id",)).withColumnsRenamed({"start": "start_id", "node": "element_id"})
    values = vt.current(t.obs_revisions.filter(F.col("date") == F.lit(observation_date).cast("date")))
    lines = els.select("release_id", "element_id", "name", "series_id").join(values.select("series_id", "value"), "series_id", "left")
    return below.join(lines, ["release_id", "element_id"]).select(
        "release_id", "start_id", "element_id", "depth", "name", "series_id", "value"
    )


MERGE_FIELDS = ["series_id", "realtime_start", "realtime_end", "title", "last_updated", "popularity"]


def merge_series_catalog_updates(spark: SparkSession, base: str, batch_unit: str = "year",
                                 out: str | None = None, earlier: str | None = None) -> DataFrame:
    """Apply landed series documents batch by batch (by fetch time) to a stored series table.

    Each batch is parsed like the series ingest and merged by (series_id, realtime_start): a
    key is replaced only by a later (fetched_at, doc_id). A batch rewrites only the parts of the
    table that its series lie in, and the result does not depend on how the documents were split.
    The table is ``out``/merged; a later call goes on from it when ``earlier`` names it.
    """
    t = Tables(spark, base)
    cols = MERGE_FIELDS + ["fetched_at", "doc_id"]

    def newest(rows: DataFrame) -> DataFrame:
        return store.newest_per_key(rows, ["series_id", "realtime_start"], ["fetched_at", "doc_id"])

    merged = PartedTable(out or new_work_path(spark, "series-merge"), "merged", newest)
    schema = ld.series_rows(t.landed_docs, keep_provenance=True).select(*cols).schema
    if earlier:
        merged.add(spark.read.parquet(earlier).select(*cols), "earlier")
    start = F.date_trunc(batch_unit, "fetched_at")
    for row in t.landed_docs.select(start.alias("start")).distinct().orderBy("start").collect():
        update = ld.series_rows(t.landed_docs.filter(start == F.lit(row.start)), keep_provenance=True)
        merged.add(update.select(*cols), f"{row.start:%Y-%m-%d-%H}")
    return merged.read(spark, schema).select(*MERGE_FIELDS)
