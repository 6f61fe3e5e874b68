"""Streaming queries, each run to completion over what is available and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import stable_work_path
from ..streaming import feeds
from ..tables import Tables


def update_feed_stream(spark: SparkSession, base: str, files_per_batch: int | None = None) -> DataFrame:
    """The series catalog as a stream of (series_id, last_updated), each emitted once.

    The sink and checkpoint are keyed by the source path, so running again resumes
    the same stream and emits nothing twice.
    """
    t = Tables(spark, base)
    src = t.path("series_catalog")
    root = stable_work_path(spark, "update-feed", src)
    return feeds.run_update_feed(spark, src, f"{root}/sink", f"{root}/checkpoint", files_per_batch)


UPDATE_FEED_STREAM_SQL = """
SELECT DISTINCT series_id, last_updated FROM series_catalog WHERE last_updated IS NOT NULL
"""


def revision_history_stream(spark: SparkSession, base: str, files_per_batch: int | None = None) -> DataFrame:
    """The fetch log as a stream into a stored revision history, changed in parts by each batch."""
    t = Tables(spark, base)
    src = t.path("fetch_log")
    root = stable_work_path(spark, "revision-stream", src)
    return feeds.run_revision_stream(spark, src, f"{root}/history", f"{root}/checkpoint", files_per_batch)
