"""A stored revision history that takes in fetches in any order, late ones too."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import vintages as vt
from ..session import SHORT_READS, settings, task_count
from .parts import PartedTable

INTERVALS = "series_id string, date date, realtime_start date, realtime_end date, value double"
# Rows are dealt to tasks by part and slice of the dates, so that a very long series is spread over several.
PLACE = ["part", "slice"]
# For plans whose tasks are counted out already, so that there is nothing to adapt while they run.
AS_PLANNED = {"spark.sql.adaptive.enabled": "false"}


def _slice(tasks: int) -> Column:
    """Slices for more tasks lie within those for fewer: stored neighbours stay together, which packs well."""
    return F.pmod(F.xxhash64("date"), F.lit(2 ** max(4, (tasks // 16).bit_length() - 1)))


def _history(path: str, parts: int = 64) -> PartedTable:
    return PartedTable(path, "intervals", vt.intervals_from_snapshots, parts=parts)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The revision intervals of the history under ``path``."""
    return _history(path).read(spark, INTERVALS).drop("part")


def add_fetches(path: str, fetches: DataFrame, batch: str, parts: int = 64) -> DataFrame:
    """Add a batch of raw fetch rows to the history under ``path``, and return what it changed.

    The batch may be older than what is stored. Afterwards the intervals equal those built from
    all fetches at once, and only files of the batch's own series were written anew. Rows that are
    stored already change nothing under another ``batch`` name.

    Changes have one row for each interval, by series, date and start: ``insert`` and ``update``
    with the new end and value, ``delete`` with the old ones. Only dates in the batch can appear.
    They are kept beside the history, in a folder for each batch.
    """
    with settings(fetches.sparkSession, SHORT_READS):
        return _add_fetches(_history(path, parts), fetches, batch)


def _add_fetches(history: PartedTable, fetches: DataFrame, batch: str) -> DataFrame:
    spark = fetches.sparkSession
    tasks = task_count(spark, fetches.count())
    rows = vt.parse_fetch_log(fetches).filter("date IS NOT NULL").withColumns({"part": history.part(), "slice": _slice(tasks)})
    log = history.log(vt.snapshot_values(rows.repartition(tasks, *PLACE), *PLACE).drop("slice"), batch)
    # Both tables below come from the comparison, which is made once.
    with settings(spark, AS_PLANNED):
        compared = _before_and_after(log, batch).persist()
    try:
        is_new = F.col("new_end").isNotNull()
        new = [F.col("new_end").alias("realtime_end"), F.col("new_value").alias("value")]
        history.replace(compared.filter(is_new).select("part", *vt.KEY, *new))
        place = f"{history.path}/changes/batch={batch}"
        found = changes(compared)
        found.write.mode("overwrite").parquet(place)
    finally:
        compared.unpersist()
    return spark.read.schema(found.schema).parquet(place)


def _before_and_after(log: DataFrame, batch: str) -> DataFrame:
    """The intervals of a log with a batch (``new_end``, ``new_value``) beside those without it (``old_``).

    Rows of other batches count for both, so that one shuffle serves both.
    """
    states = F.when(F.col("batch") == batch, F.array(F.lit("new"))).otherwise(F.array(F.lit("old"), F.lit("new")))
    tasks = task_count(log.sparkSession, 2 * log.count())
    dealt = log.withColumn("slice", _slice(tasks)).repartition(tasks, *PLACE).withColumn("state", F.explode(states))
    intervals = vt.intervals_from_snapshots(dealt, *PLACE, "state")
    sides = {f"{state}_{name}": F.max(F.when(F.col("state") == state, F.col(column)))
             for state in ("old", "new") for name, column in (("end", "realtime_end"), ("value", "value"))}
    return intervals.groupBy(*PLACE, *vt.KEY).agg(*[side.alias(name) for name, side in sides.items()])


def changes(compared: DataFrame) -> DataFrame:
    """The intervals of named series in which the two sides of a comparison differ; NULL values equal each other."""
    old, new = F.col("old_end"), F.col("new_end")
    kind = F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    differing = compared.filter(~(old.eqNullSafe(new) & F.col("old_value").eqNullSafe(F.col("new_value"))))
    value = F.when(new.isNull(), F.col("old_value")).otherwise(F.col("new_value"))
    return differing.filter("series_id IS NOT NULL").select(*vt.KEY, kind.alias("change"), F.coalesce(new, old).alias("realtime_end"), value.alias("value"))
