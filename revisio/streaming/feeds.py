"""Structured Streaming jobs: the series update feed and continuous revision ingest.

Both write to sinks with a checkpoint in the shared folder, so a restart resumes
from the last committed batch and never emits a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import SHORT_READS, settings
from ..sources.history import add_fetches, read_history


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table stored as one file or a folder.

    The stream source wants a folder or a glob; turning the last character into a
    one-character class makes a glob that matches exactly the given name.
    """
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def update_feed(source: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Each (series_id, last_updated) once; rows behind the watermark are dropped.

    ``last_updated`` is the event time; the key contains it, so a repeated row
    always meets its first copy in the deduplication state, and a copy arriving
    after that state expired is behind the watermark and dropped as late.
    """
    rows = source.filter(F.col("last_updated").isNotNull()).select("series_id", "last_updated")
    return rows.withWatermark("last_updated", lateness).dropDuplicatesWithinWatermark(["series_id", "last_updated"])


def run_update_feed(spark: SparkSession, source_path: str, sink: str, checkpoint: str,
                    files_per_batch: int | None = None, lateness: str = "7 days") -> DataFrame:
    """Process everything available in ``source_path`` (Parquet files, in file order), then stop.

    The sink is an append-only Parquet table; it is returned read back.
    """
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = update_feed(reader.parquet(stream_path(source_path)), lateness)
    query = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("series_id string, last_updated timestamp").parquet(sink)


def run_revision_stream(spark: SparkSession, source_path: str, history: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Stream the fetch log into the stored revision history under ``history``, and read it back.

    No watermark on ``date``: any period can be revised at any time. Each batch changes only the
    parts of the history that its series lie in. It goes by its batch id, so one that is run
    again after a failure lands exactly once.
    """
    reader = spark.readStream.schema(spark.read.parquet(source_path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A batch's files are dealt to tasks before the batch is handed over.
    with settings(spark, SHORT_READS):
        query = (
            reader.parquet(stream_path(source_path))
            .writeStream.foreachBatch(lambda batch, batch_id: add_fetches(history, batch, str(batch_id)))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return read_history(spark, history)
