"""Archive queries over nested bibliographic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import archive as ar
from ..session import new_work_path
from ..tables import Tables


def archive_flatten_records(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Name rows of every record; subject and contents link tables are written beside them."""
    t = Tables(spark, base)
    out = out or new_work_path(spark, "archive-links")
    ar.subjects(t.archive_records).write.mode("overwrite").parquet(f"{out}/subjects")
    ar.contents(t.archive_records).write.mode("overwrite").parquet(f"{out}/contents")
    return ar.names(t.archive_records).select("record_id", "author_id", "role", "name")


ARCHIVE_FLATTEN_RECORDS_SQL = """
WITH n AS (SELECT record_id, unnest(names) AS n FROM archive_records)
SELECT record_id, n.author_id AS author_id, n.role AS role, MAX(n.name) AS name FROM n GROUP BY ALL
"""


def archive_record_lookup(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return t.archive_records.select(
        "record_id", "record_type", "parent_id", "title", "date_issued", F.array_join("language", ",").alias("language")
    )


ARCHIVE_RECORD_LOOKUP_SQL = """
SELECT record_id, record_type, parent_id, title, date_issued, array_to_string(language, ',') AS language FROM archive_records
"""


def archive_title_items(spark: SparkSession, base: str, page: int | None = None, size: int | None = None) -> DataFrame:
    t = Tables(spark, base)
    kids = ar.page(ar.children_of_titles(t.archive_records), "position", page, size)
    return kids.select("title_id", "position", "record_id", "record_type", "title")


ARCHIVE_TITLE_ITEMS_SQL = """
SELECT c.parent_id AS title_id, row_number() OVER (PARTITION BY c.parent_id ORDER BY c.record_id) AS position,
       c.record_id, c.record_type, c.title
FROM archive_records c JOIN archive_records p ON p.record_id = c.parent_id AND p.record_type = 'title'
"""


def archive_contents(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ar.contents(t.archive_records).orderBy("record_id", "position")


ARCHIVE_CONTENTS_SQL = """
WITH e AS (SELECT record_id, unnest(toc) AS e FROM archive_records)
SELECT record_id, e.position AS position, e.label AS label, e.page AS page FROM e ORDER BY record_id, position
"""


def archive_authors(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    n = ar.names(t.archive_records)
    return n.groupBy("author_id").agg(F.max("name").alias("name"), F.countDistinct("record_id").alias("n_records"))


ARCHIVE_AUTHORS_SQL = """
WITH n AS (SELECT record_id, unnest(names) AS n FROM archive_records)
SELECT n.author_id AS author_id, MAX(n.name) AS name, COUNT(DISTINCT record_id) AS n_records FROM n GROUP BY ALL
"""


def archive_author_records(spark: SparkSession, base: str, role: str = "creator") -> DataFrame:
    ar.check_role(role)
    t = Tables(spark, base)
    n = ar.names(t.archive_records).filter(F.col("role") == role).select("author_id", "record_id").distinct()
    recs = t.archive_records.select("record_id", "record_type", "title")
    return n.join(recs, "record_id").select("author_id", "record_id", "record_type", "title")


ARCHIVE_AUTHOR_RECORDS_SQL = """
WITH n AS (SELECT record_id, record_type, title, unnest(names) AS n FROM archive_records)
SELECT DISTINCT n.author_id AS author_id, record_id, record_type, title FROM n WHERE n.role = 'creator'
"""


def archive_subjects(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    s = ar.subjects(t.archive_records)
    return s.groupBy("kind", "subject_id").agg(F.max("label").alias("label"), F.countDistinct("record_id").alias("n_records"))


ARCHIVE_SUBJECTS_SQL = """
WITH s AS (SELECT record_id, unnest(subjects) AS s FROM archive_records)
SELECT s.kind AS kind, s.subject_id AS subject_id, MAX(s.label) AS label, COUNT(DISTINCT record_id) AS n_records
FROM s GROUP BY ALL
"""


def archive_subject_records(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    s = ar.subjects(t.archive_records).select("kind", "subject_id", "record_id")
    return s.join(t.archive_records.select("record_id", "title"), "record_id").select("kind", "subject_id", "record_id", "title")


ARCHIVE_SUBJECT_RECORDS_SQL = """
WITH s AS (SELECT record_id, title, unnest(subjects) AS s FROM archive_records)
SELECT DISTINCT s.kind AS kind, s.subject_id AS subject_id, record_id, title FROM s
"""


def archive_timelines(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    tl = t.archive_records.filter(F.col("record_type") == "timeline")
    return tl.select("record_id", "title", F.coalesce(F.size("events"), F.lit(0)).cast("bigint").alias("n_events"))


ARCHIVE_TIMELINES_SQL = """
SELECT record_id, title, COALESCE(len(events), 0) AS n_events FROM archive_records WHERE record_type = 'timeline'
"""


def archive_timeline_events(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    ev = ar.timeline_events(t.archive_records)
    return ev.orderBy(F.col("record_id"), F.col("date").asc_nulls_last(), F.col("event_id"))


ARCHIVE_TIMELINE_EVENTS_SQL = """
WITH e AS (SELECT record_id, unnest(events) AS e FROM archive_records WHERE record_type = 'timeline')
SELECT record_id, e.event_id AS event_id,
       CASE WHEN regexp_full_match(e.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(e.date, '%Y-%m-%d')::DATE END AS date,
       e.text AS text
FROM e ORDER BY record_id, date NULLS LAST, event_id
"""
