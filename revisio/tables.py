"""Loading the project's tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "fetch_log",
    "obs_revisions",
    "landed_docs",
    "series_catalog",
    "series_categories",
    "series_tags",
    "category_tree",
    "tag_catalog",
    "release_catalog",
    "release_calendar",
    "region_shapes",
    "archive_records",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).obs_revisions`` reads that table."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.base, name)

    def path(self, name: str) -> str:
        return table_path(self.base, name)
