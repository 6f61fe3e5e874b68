"""Small helpers the operators of this package share."""

from __future__ import annotations

from collections.abc import Callable, Hashable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.session import new_work_path


class Memo(dict):
    """A dictionary that computes a missing value and starts anew once it holds ``limit`` keys."""

    def __init__(self, make: Callable[[Hashable], object], limit: int = 400_000):
        super().__init__()
        self.make = make
        self.limit = limit

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs one task and not the whole lineage.
    """
    spark: SparkSession = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a number for each row in column ``name``, the same at every read.

    Rows are numbered by their file and their place in it, so ``df`` must come from Parquet
    files; one that does not is stored first. The driver lists the files, not the rows.
    """
    if not df.inputFiles():
        df = stored(df, "rows")
    placed = df.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_index"))
    paths = sorted(row._path for row in placed.select("_path").distinct().collect())
    files = df.sparkSession.createDataFrame(list(enumerate(paths)), "_file long, _path string")
    number = F.shiftleft("_file", 36) + F.col("_index")
    return placed.join(F.broadcast(files), "_path").withColumn(name, number).drop("_path", "_index", "_file")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for rows whose labels a model must not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, usable: Column, rows: int) -> DataFrame:
    """Up to ``rows`` labelled documents (``text``, ``target``), chosen by a hash of the id.

    Only ids and labels are ranked; the texts join afterwards against that bounded
    list. A document that was labelled more than once counts with its highest label, and an
    id that several documents share with the first of their texts.
    """
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(target).isin(0, 1) & usable)
        .groupBy("doc_id")
        .agg(F.max(target).alias("target"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id", "target").agg(F.min("text").alias("text")).select("doc_id", "text", "target")
