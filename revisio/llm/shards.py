"""Uniform shuffle into shards whose row counts differ by at most one.

How many rows of each input partition go to each block of each shard is drawn first,
exactly as a shuffle of all rows would deal them: the counts follow the multivariate
hypergeometric distribution. Each partition then permutes its own rows over its counts,
the rows are exchanged once, and every block permutes what it received. Shard sizes and
slots are exact without a global sort, and no task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisio.tables import load

# The generator of numpy draws exactly only from fewer rows than this.
LARGEST_DRAW = 10**9


def drawn(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn from ``good + bad`` are good, for any number of rows.

    From very many rows a set is drawn by taking each with equal probability; what it
    misses or has too many is then drawn from the rest or from the set, which leaves all sets of
    ``n`` rows equally likely.
    """
    if n == 0 or good == 0:
        return 0
    if good < LARGEST_DRAW and bad < LARGEST_DRAW:
        return int(rng.hypergeometric(good, bad, n))
    p = n / (good + bad)
    a, b = int(rng.binomial(good, p)), int(rng.binomial(bad, p))
    if a + b <= n:
        return a + drawn(rng, good - a, bad - b, n - a - b)
    return a - drawn(rng, a, b, a + b - n)


def partition_counts(rows: np.ndarray, blocks: np.ndarray, partition: int, seed: int) -> np.ndarray:
    """Rows that ``partition`` sends to each block: its line of the communication matrix.

    Partitions are halved again and again, and the draw at each split is seeded by the
    split. All tasks thus agree on the matrix, though each computes one line of it.
    """
    ends = np.concatenate([[0], np.cumsum(rows)])
    low, high, room = 0, len(rows), blocks.astype(np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        wanted, rest = int(ends[middle] - ends[low]), int(room.sum())
        left = np.zeros_like(room)
        for i in np.flatnonzero(room):
            rest -= int(room[i])
            left[i] = drawn(rng, int(room[i]), rest, wanted)
            wanted -= int(left[i])
        low, high, room = (low, middle, left) if partition < middle else (middle, high, room - left)
    return room


def _dealer(sent, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, blocks = sent.value
        me, at = TaskContext.get().partitionId(), 0
        expected = int(rows[me]) if me < len(rows) else 0
        rng = np.random.default_rng([seed, 1, me])
        if expected:
            to = rng.permutation(np.repeat(np.arange(len(blocks)), partition_counts(rows, blocks, me, seed)))
        for batch in batches:
            if at + len(batch) > expected:
                raise ValueError("the input changed between the count and the shuffle; store it first")
            yield batch.append_column("_block", pa.array(to[at : at + len(batch)], pa.int64())).append_column(
                "_order", pa.array(rng.random(len(batch)), pa.float64())
            )
            at += len(batch)
        if at != expected:
            raise ValueError("the input changed between the count and the shuffle; store it first")

    return deal


def shuffle_into_shards(rows: DataFrame, shards: int = 40, seed: int = 17, block_rows: int = 100_000) -> DataFrame:
    """``rows`` with ``shard``, from 0, and ``slot``, the gapless position in the shard.

    Every order of all rows is equally likely. Shard sizes differ by at most one row, so
    equal texts spread over the shards like any others, and an empty table gives no rows.
    ``rows`` is read twice and must come in the same partitions both times, as a stored
    table does; the job stops if it does not. Columns of these names that it already has are replaced.
    """
    rows = rows.drop("shard", "slot")
    spark = rows.sparkSession
    counted = dict(rows.groupBy(F.spark_partition_id()).count().collect())
    per_partition = np.array([counted.get(i, 0) for i in range(max(counted, default=-1) + 1)], dtype=np.int64)
    total = int(per_partition.sum())
    parts = max(1, -(-total // (shards * block_rows)))
    # Shards first, then the blocks of each; both as even as whole rows allow.
    sizes = np.array([total // shards + (s < total % shards) for s in range(shards)])
    blocks = np.stack([sizes // parts + (b < sizes % parts) for b in range(parts)], axis=1)
    starts = np.cumsum(blocks, axis=1) - blocks
    sent = spark.sparkContext.broadcast((per_partition, blocks.ravel()))
    schema = rows.withColumns({"_block": F.lit(0).cast("long"), "_order": F.lit(0.0)}).schema
    dealt = rows.mapInArrow(_dealer(sent, seed), schema)
    begins = spark.createDataFrame(
        [(i, i // parts, int(s)) for i, s in enumerate(starts.ravel())], "_block long, shard int, _start long"
    )
    place = F.row_number().over(Window.partitionBy("_block").orderBy("_order")) - 1
    return (
        dealt.withColumn("_place", place)
        .join(F.broadcast(begins), "_block")
        .withColumn("slot", F.col("_start") + F.col("_place"))
        .drop("_block", "_order", "_place", "_start")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shuffled shards of equal row counts, with size and checksum of each text."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(docs).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
