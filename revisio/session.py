"""Session helpers: a local session builder and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OPEN_END = "9999-12-31"
# A shuffle into many tasks holds all rows that a task reads. Rows of narrow tables take up to twenty times
# as much memory as in Parquet files, so that Spark's usual 128 MB of files a task would spill to disk.
SHORT_READS = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.files.openCostInBytes": "512k"}


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with the settings the operators assume (UTC, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("revisio")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
    )
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is ``spark.checkpoint.dir`` as the cluster sets it. Only when the setting is
    absent and the session runs in local mode is a fresh local folder created and
    registered; on a cluster an absent setting is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="revisio-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def task_count(spark: SparkSession, rows: int, rows_a_task: int = 500_000) -> int:
    """How many tasks sort ``rows`` rows in memory: each takes about as many, however long the table is."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // rows_a_task))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session has these settings within it, and its own again afterwards."""
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def lift_recursion_limits(spark: SparkSession) -> None:
    """Let recursive queries run to their end, as deep and as wide as the data are.

    The queries of this library never enter a node twice, so they end by themselves;
    Spark's default limits would stop them at 100 levels or a million rows.
    """
    spark.conf.set("spark.sql.cteRecursionLevelLimit", "-1")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stable_work_path(spark: SparkSession, name: str, *parts: str) -> str:
    """A path under the shared folder that is the same for the same job and inputs.

    Streaming checkpoints and stored tables use it, so that a rerun resumes from
    where the last run stopped instead of starting over.
    """
    named = [os.path.abspath(p) if "/" in p and "://" not in p and not p.startswith("file:") else p for p in parts]
    key = uuid.uuid5(uuid.NAMESPACE_URL, "|".join(named)).hex[:16]
    return f"{checkpoint_root(spark)}/{name}-{key}"
