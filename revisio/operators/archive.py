"""Document archive: nested records flattened into link tables, and lookups over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import to_date_iso
from .quality import ARCHIVE_ROLES


def names(records: DataFrame) -> DataFrame:
    """(record_id, author_id, role, name), one row per distinct (record, author, role)."""
    rows = records.select("record_id", F.explode("names").alias("n")).select(
        "record_id", F.col("n.author_id").alias("author_id"), F.col("n.role").alias("role"), F.col("n.name").alias("name")
    )
    return rows.dropDuplicates(["record_id", "author_id", "role"])


def subjects(records: DataFrame) -> DataFrame:
    """(record_id, kind, subject_id, label), one row per distinct (record, kind, subject)."""
    rows = records.select("record_id", F.explode("subjects").alias("s")).select(
        "record_id", F.col("s.kind").alias("kind"), F.col("s.subject_id").alias("subject_id"), F.col("s.label").alias("label")
    )
    return rows.dropDuplicates(["record_id", "kind", "subject_id"])


def contents(records: DataFrame) -> DataFrame:
    """(record_id, position, label, page) for every table-of-contents entry."""
    return records.select("record_id", F.inline("toc"))


def timeline_events(records: DataFrame) -> DataFrame:
    tl = records.filter(F.col("record_type") == "timeline")
    ev = tl.select("record_id", F.inline("events"))
    return ev.select("record_id", "event_id", to_date_iso("date").alias("date"), "text")


def children_of_titles(records: DataFrame) -> DataFrame:
    """Items and articles whose parent is a title record, numbered per title by record id."""
    titles = records.filter(F.col("record_type") == "title").select(F.col("record_id").alias("title_id"))
    kids = records.filter(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("title_id"), "record_id", "record_type", "title"
    )
    kids = kids.join(titles, "title_id", "left_semi")
    w = Window.partitionBy("title_id").orderBy("record_id")
    return kids.withColumn("position", F.row_number().over(w).cast("bigint"))


def page(df: DataFrame, position: str, page_number: int | None, size: int | None) -> DataFrame:
    """Keep page ``page_number`` (from 1) of ``size`` positions; no page given keeps all."""
    if page_number is None or size is None:
        return df
    if page_number < 1 or size < 0:
        raise ValueError("pages start at 1 and sizes are non-negative")
    lo = (page_number - 1) * size + 1
    return df.filter((F.col(position) >= lo) & (F.col(position) < lo + size))


def check_role(role: str) -> str:
    if role not in ARCHIVE_ROLES:
        raise ValueError(f"unknown role {role!r}; expected one of {', '.join(ARCHIVE_ROLES)}")
    return role
