"""Stored tables that grow by batches and rewrite only the parts a batch concerns.

Under one path lie ``batches`` (the rows of each batch, a folder for each) and the table
derived from them. Both are divided by a hash of one column, so that a batch about few keys
touches few parts. A batch writes its own rows first, and then derives its parts anew from all
batches. So it can be run again after a stop at any point, in any order, and the table is the
same.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class PartedTable:
    """A table at ``path``/``name`` that ``derive`` makes of the rows of all batches.

    ``derive`` must treat each value of the column ``by`` on its own. ``parts`` must be the same
    for all calls on a path; a part should hold about as much as a few tasks can rewrite.
    """

    path: str
    name: str
    derive: Callable[[DataFrame], DataFrame]
    by: str = "series_id"
    parts: int = 64

    def add(self, rows: DataFrame, batch: str) -> None:
        """Add a batch, and derive the parts that it touched anew.

        ``batch`` names it: the same name again replaces its rows.
        """
        self.replace(self.derive(self.log(rows, batch).drop("batch", "part")))

    def log(self, rows: DataFrame, batch: str) -> DataFrame:
        """Store the rows of a batch, and return those of all batches in the parts that it touched."""
        self._write(rows, f"batches/batch={batch}", "static")
        fields = [field for field in rows.schema if field.name != "part"]
        log = self._read(rows.sparkSession, "batches", T.StructType([*fields, T.StructField("batch", T.StringType())]))
        own = log.filter(F.col("batch") == batch).select("part").distinct().collect()
        return log.filter(F.col("part").isin([row.part for row in own]))

    def replace(self, derived: DataFrame) -> None:
        """Put ``derived`` in the place of the parts of the table that it holds."""
        self._write(derived, self.name, "dynamic")

    def part(self) -> Column:
        """The part that a row lies in."""
        return F.pmod(F.xxhash64(self.by), F.lit(self.parts)).cast("int")

    def read(self, spark: SparkSession, schema: str | T.StructType) -> DataFrame:
        """The derived table, with its ``part``."""
        return self._read(spark, self.name, T.StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def _read(self, spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
        whole = T.StructType([*schema.fields, T.StructField("part", T.IntegerType())])
        return spark.read.schema(whole).parquet(f"{self.path}/{folder}")

    def _write(self, rows: DataFrame, folder: str, overwrite: str) -> None:
        """Replace all parts of a folder (static), or only those that ``rows`` hold (dynamic).

        Rows that come with their ``part`` are written by the tasks that hold them.
        """
        if "part" not in rows.columns:
            # A rebalance joins small parts in one task and splits those of a very frequent key.
            rows = rows.withColumn("part", self.part()).hint("rebalance", "part")
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", overwrite)
        writer.partitionBy("part").parquet(f"{self.path}/{folder}")
