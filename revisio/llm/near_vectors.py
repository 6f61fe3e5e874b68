"""Near-duplicate embeddings: cells by spherical k-means, blocked cosine products inside them.

Every vector lives in the cell of its nearest centre. A linked pair can lie on two sides
of a border, so a vector also visits each later cell whose border is no farther from it
than two linked vectors can be apart. Each pair thus meets in exactly one cell, and no
link depends on how good the centres are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.llm.common import stored
from revisio.llm.components import connected_components
from revisio.llm.near_documents import forest
from revisio.tables import load

BLOCK = 1500


def usable_vector(column: str) -> F.Column:
    """True for vectors without null, NaN or infinite components that are not all zero."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = np.asarray(vectors, dtype=np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def spherical_centres(units: np.ndarray, cells: int, steps: int = 10, seed: int = 3) -> np.ndarray:
    """Distinct unit centres of at most ``cells`` groups of unit vectors."""
    rng = np.random.default_rng(seed)
    centres = units[rng.choice(len(units), min(cells, len(units)), replace=False)]
    for _ in range(steps):
        cell = np.concatenate([(part @ centres.T).argmax(1) for part in np.array_split(units, len(units) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, units)
        norms = np.sqrt((sums**2).sum(1, keepdims=True))
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return np.unique(centres, axis=0)


def visited_cells(units: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, cell, and whether the cell is the row's own, for every cell each row takes part in."""
    reach = np.sqrt(2 - 2 * cosine) + 1e-6
    near = units @ centres.T
    own = near.argmax(1)
    gap = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))
    border = (near[np.arange(len(units)), own][:, None] - near) / gap[own]
    take = (border <= reach) & (np.arange(len(centres)) > own[:, None])
    take[np.arange(len(units)), own] = True
    row, cell = np.nonzero(take)
    return row, cell, cell == own[row]


def _placed(sent, cosine: float):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("embedding")
            lengths = flat.value_lengths().to_numpy()
            for dim in np.unique(lengths):
                part = batch.filter(pa.array(lengths == dim))
                units = unit_rows(part.column("embedding").flatten().to_numpy().reshape(-1, dim))
                for first in range(0, len(units), 1024):
                    row, cell, home = visited_cells(units[first : first + 1024], sent.value.get(int(dim)), cosine)
                    rows = part.take(pa.array(row + first))
                    yield rows.append_column("dim", pa.array(np.full(len(row), dim), pa.int32())).append_column(
                        "cell", pa.array(cell, pa.int32())
                    ).append_column("home", pa.array(home))

    return place


def _linker(cosine: float):
    def link(table: pa.Table) -> pa.Table:
        """Links of each vector in two blocks of a cell, and its place in a forest of them."""
        table = table.sort_by("vec_id")
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        own, home = table.column("own").to_numpy(), table.column("home").to_numpy(zero_copy_only=False)
        units = unit_rows(table.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
        linked = units @ units.T >= cosine
        # Visitors meet only residents, and a block meets itself in the task of that block alone.
        linked &= home[:, None] | home[None, :]
        if own.min() != own.max():
            linked &= own[:, None] != own[None, :]
        np.fill_diagonal(linked, False)
        counts, root = linked @ copies, forest(linked)
        some = counts > 0
        return pa.table({"a": ids[some], "b": ids[root[some]], "links": counts[some].astype(np.int64)})

    return link


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.93, cell_rows: int = 20_000, sample_rows: int = 20_000, least_cells: int = 4
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Rows of equal, non-null ``label`` are linked when the cosine of their embeddings is
    ``cosine`` or more; vectors of different lengths never are. Null vectors, zero vectors
    and vectors with null or non-finite components are linked with nothing. Repeated
    vectors count as one link each. Centres are fitted on at most ``sample_rows`` vectors, one for
    each ``cell_rows`` rows of the largest label, but no fewer than ``least_cells``; they decide
    only how the work is dealt out.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    usable = usable_vector("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    # Equal vectors are linked by themselves: the smallest id stands for all of them.
    # Two hashes with different beginnings, 128 bits together, tell them apart.
    equal = F.struct(*(F.xxhash64(F.lit(n), "label", "embedding").alias(f"h{n}") for n in range(2)))
    same = F.when(usable, equal)
    first = stored(
        rows.filter(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    centres = {}
    per_label = first.groupBy("label", F.size("embedding").alias("dim")).count()
    for dim, n in per_label.groupBy("dim").agg(F.max("count")).collect():
        sample = first.filter(F.size("embedding") == dim).orderBy(F.xxhash64("vec_id")).limit(sample_rows)
        units = unit_rows(np.array([r.embedding for r in sample.select("embedding").collect()]))
        centres[dim] = spherical_centres(units, max(least_cells, n // cell_rows))
    sent = spark.sparkContext.broadcast(centres)
    placed = stored(
        first.mapInArrow(
            _placed(sent, cosine), first.withColumns({"dim": F.lit(0), "cell": F.lit(0), "home": F.lit(True)}).schema
        ),
        "cells",
    )
    cell = ["label", "dim", "cell"]
    # Read back from files, so that Spark can split the join where one cell has very many rows.
    blocks = stored(placed.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "cell-blocks")
    tasks = (
        placed.join(blocks, cell)
        .withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks"))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    )
    links = stored(
        tasks.groupBy(*cell, "low", "high").applyInArrow(_linker(cosine), "a long, b long, links long"), "vector-links"
    )
    counts = links.groupBy(F.col("a").alias("same_id")).agg(F.sum("links").alias("links"))
    groups = connected_components(links).withColumnRenamed("node", "same_id")
    firsts = first.select(equal.alias("same"), F.col("vec_id").alias("same_id"), "copies")
    component = F.coalesce("component", "same_id", "vec_id")
    return (
        rows.select("vec_id", same.alias("same"))
        .join(firsts, "same", "left")
        .join(counts, "same_id", "left")
        .join(groups, "same_id", "left")
        .select(
            "vec_id",
            (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            component.alias("component_id"),
            F.col("vec_id").eqNullSafe(component).alias("kept"),
        )
    )


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of equal label, with one vector kept of each."""
    return near_duplicate_vectors(load(spark, folder, "embeddings"))
