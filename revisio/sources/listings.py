"""Long listings stored in order, so that any page of them is read on its own.

Each file of a listing holds one range of its order. The row counts of the files tell in which of
them a page lies, and the place of a row in its file tells its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def store_listing(rows: DataFrame, path: str, *order: Column | str, files: int | None = None) -> None:
    """Write ``rows`` to ``path`` in the given order, which should tell all of them apart.

    Rows are sampled to find the ranges, so they should come from a table and not from a long
    computation. Without ``files``, Spark chooses their number by size.
    """
    ranged = rows.repartitionByRange(*([files] if files else []), *order).sortWithinPartitions(*order)
    # A split file would have two first rows, so a task writes all its rows to one.
    ranged.write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(f"{path}/rows")
    file = F.col("_metadata.file_path").alias("file")
    counts = rows.sparkSession.read.parquet(f"{path}/rows").groupBy(file).agg(F.count("*").alias("n"))
    counts.coalesce(1).write.mode("overwrite").parquet(f"{path}/counts")


def read_page(spark: SparkSession, path: str, offset: int, size: int) -> DataFrame:
    """Rows ``offset`` + 1 to ``offset`` + ``size`` of a stored listing with their ``position``, in order.

    Only the files that hold the page are read. A page beyond the end is empty.
    """
    if offset < 0 or size < 0:
        raise ValueError("offset and size must not be negative")
    number = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("int")
    held, begin = {}, 0
    for file, n in spark.read.parquet(f"{path}/counts").orderBy(number).collect():
        if begin < offset + size and begin + n > offset:
            held[file] = begin
        begin += n
    rows = spark.read.parquet(f"{path}/rows")
    before = F.lit(0)
    for file, begin in held.items():
        before = F.when(F.col("_metadata.file_path") == file, begin).otherwise(before)
    position = (before + F.col("_metadata.row_index") + 1).cast("long")
    page = rows.filter(F.col("_metadata.file_path").isin(list(held))).withColumn("position", position)
    return page.filter(F.col("position").between(offset + 1, offset + size)).orderBy("position")
