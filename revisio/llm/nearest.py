"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into equal segments, and each is summed up by its mean and deviation.
For two vectors these give a lower bound of their distance, and with their lengths an
upper bound of their inner product: the sum over segments of n * (m1 * m2 + s1 * s2).
Bounds are taken over ever finer segments; only candidates that can still reach the k-th best
score found so far go on, and the exact products of the last of them decide.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisio.tables import load

LEVELS = (2, 8, 32)
QUERY_BLOCK, ROW_BLOCK, STEP, PAIRS = 4096, 16384, 64, 50_000


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that a plain product of two rows is the bound."""
    dim = vectors.shape[1]
    parts = np.array_split(np.arange(dim), min(segments, dim)) if dim else []
    out = []
    for part in parts:
        values = vectors[:, part]
        out += [values.mean(1) * np.sqrt(len(part)), values.std(1) * np.sqrt(len(part))]
    return np.stack(out, axis=1) if out else np.zeros((len(vectors), 1))


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple:
    """Query position, row position and score of the ``k`` best rows for each query, ties to smaller ids.

    ``rows`` come sorted by id. A row with the id of the query is the query's own.
    """
    levels = [(segment_statistics(queries, n), segment_statistics(rows, n)) for n in LEVELS]
    found = []
    for first in range(0, len(queries), STEP):
        part = slice(first, first + STEP)
        bound = levels[0][0][part] @ levels[0][1].T
        bound[query_ids[part, None] == ids[None, :]] = -np.inf
        seeds = np.argpartition(-bound, min(k, len(ids)) - 1, axis=1)[:, :k]
        scores = np.einsum("qd,qkd->qk", queries[part], rows[seeds])
        scores[~np.isfinite(np.take_along_axis(bound, seeds, 1))] = -np.inf
        least = scores.min(1) if len(ids) >= k else np.full(len(scores), -np.inf)
        # Rounding of a bound stays far below one millionth of the lengths' product.
        slack = 1e-6 * np.sqrt((queries[part] ** 2).sum(1)) * np.sqrt((rows**2).sum(1).max()) + 1e-6
        open_pairs = (bound >= (least - slack)[:, None]) & np.isfinite(bound)
        # Rows that no query of the step can use any more meet no finer level.
        left = np.flatnonzero(open_pairs.any(0))
        open_pairs = open_pairs[:, left]
        for of_queries, of_rows in levels[1:]:
            open_pairs &= of_queries[part] @ of_rows[left].T >= (least - slack)[:, None]
            some = open_pairs.any(0)
            left, open_pairs = left[some], open_pairs[:, some]
        q, r = np.nonzero(open_pairs)
        r = left[r]
        exact = np.empty(len(q))
        for at in range(0, len(q), PAIRS):
            some = slice(at, at + PAIRS)
            exact[some] = np.einsum("ij,ij->i", queries[q[some] + first], rows[r[some]])
        order = np.lexsort((ids[r], -exact, q))
        q, r, exact = q[order], r[order], exact[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        found.append((q[rank < k] + first, r[rank < k], exact[rank < k]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _searcher(k: int) -> Callable[[pa.Table], pa.Table]:
    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        asks = table.column("asks").to_numpy(zero_copy_only=False)
        ids = table.column("vec_id").to_numpy()
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
        if asks.all() or not asks.any():
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        q, r, score = best_in_block(vectors[asks], ids[asks], vectors[~asks], ids[~asks], k)
        return pa.table({"query_id": ids[asks][q], "vec_id": ids[~asks][r], "score": score.astype(np.int64)})

    return search


def nearest_rows(vectors: DataFrame, asks: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best rows for every row that ``asks``.

    ``vectors`` has ``vec_id`` and ``vector`` (array<long>, null for rows that take no
    part). The score is the inner product, exact up to 2**53, and ties go to the smaller
    id. Rows are candidates for every query but those with their own id; vectors of
    different lengths do not meet. Repeated rows count once. Queries and rows meet in
    blocks, so that a task holds one block of each and passes on ``k`` rows a query.
    """
    rows = (
        vectors.filter("vec_id IS NOT NULL AND vector IS NOT NULL")
        .select(F.col("vec_id").cast("long").alias("vec_id"), "vector", asks.alias("asks"), F.size("vector").alias("dim"))
        .dropDuplicates(["vec_id", "vector"])
    )
    counted = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = counted[0] // ROW_BLOCK + 1, counted[1] // QUERY_BLOCK + 1
    spot = F.xxhash64("vec_id")

    def dealt(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(spot, F.lit(n))).withColumn(other, F.explode(F.expr(f"sequence(0L, {others - 1}L)")))

    candidates = dealt(rows.withColumn("asks", F.lit(False)), "row_block", row_blocks, "query_block", query_blocks)
    queries = dealt(rows.filter("asks"), "query_block", query_blocks, "row_block", row_blocks)
    best = (
        candidates.unionByName(queries)
        .groupBy("dim", "row_block", "query_block")
        .applyInArrow(_searcher(k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product of 8-bit steps, of every fiftieth embedding."""
    rows = load(spark, folder, "embeddings")
    whole = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)
    )
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return nearest_rows(rows.select("vec_id", F.when(whole, steps).alias("vector")), F.col("vec_id") % 50 == 0)
