"""Near-duplicate documents by MinHash sketches, banding and exact verification.

1. Every text becomes its set of five-word shingles. A sketch places the shingles in
   bins round after round: in each round every shingle goes to one random bin, which
   keeps the smallest hash of the first round that reached it. Long texts are done after
   a round or two, and a last series of rounds, one for each bin, fills what is still
   empty. Two texts agree in a coordinate with the probability of their similarity.
2. Texts with equal sets are linked at once, and one of each goes on.
3. Coordinates are joined in bands; texts that share a band meet at the site of the
   smallest id among them.
4. A site compares the full sets of all its texts, by a product of incidence matrices,
   and reports a forest of the links it found. Large sites are split into blocks. Each
   block is first compared in itself and with the site's smallest id, which settles a
   large group of near copies in one pass. Only texts that this leaves open meet the
   other blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.llm.common import stored
from revisio.llm.components import connected_components
from revisio.llm.words import BETWEEN_BLANKS, distinct, hashed_words, mix
from revisio.tables import load

SHINGLE_WORDS = 5
BANDS, ROWS = 25, 5
BINS = BANDS * ROWS
_SALTS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_ROUND = np.arange(2 * BINS, dtype=np.uint64) << np.uint64(56)
_PLACES = _SALTS[:SHINGLE_WORDS] | np.uint64(1)
_BAND_PLACES = _SALTS[:ROWS] | np.uint64(1)
_EMPTY = np.uint64(2**64 - 1)
# Bounds of a block of texts that are compared at once.
BLOCK_TEXTS, BLOCK_SHINGLES = 600, 600_000


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; a shorter text is one shingle, an empty one none."""
    words = hashed_words((text or "").encode(), BETWEEN_BLANKS)[0]
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        total += words[i : i + n] * _PLACES[i]
    return distinct(mix(total))


def sketch(items: np.ndarray) -> np.ndarray:
    """``BINS`` coordinates of a set of hashes that has at least one element."""
    out = np.full(BINS, _EMPTY)
    done = 0
    while done < BINS:
        # About enough rounds for every bin to be reached, so that short texts take few steps.
        rounds = min(BINS - done, max(1, 7 * BINS // len(items)))
        hashed = mix(items[None, :] ^ _SALTS[done : done + rounds, None])
        values = _ROUND[done : done + rounds, None] | (hashed >> np.uint64(8))
        np.minimum.at(out, (hashed % np.uint64(BINS)).astype(np.int64).ravel(), values.ravel())
        done += rounds
        if not (out == _EMPTY).any():
            return out
    for b in np.flatnonzero(out == _EMPTY):
        out[b] = _ROUND[BINS + b] | (mix(items ^ _SALTS[BINS + b]) >> np.uint64(8)).min()
    return out


def bands(items: np.ndarray) -> np.ndarray:
    """One key for each band of the sketch."""
    coordinates = mix(sketch(items)).reshape(BANDS, ROWS)
    return mix((coordinates * _BAND_PLACES).sum(1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t.as_py()) for t in batch.column("text")]
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "same": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                "bands": pa.array([bands(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            }
        )


def forest(similar: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest row it is connected with."""
    root = np.arange(len(similar))
    linked = similar | np.eye(len(similar), dtype=bool)
    while True:
        least = np.where(linked, root[None, :], len(root)).min(1)
        least = np.minimum(least, least[least])
        if (least == root).all():
            return root
        root = least


def common_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Number of elements that each pair of ``sets`` has in common."""
    items = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(items, kind="stable")
    items, row = items[order], row[order]
    new = np.concatenate([[True], items[1:] != items[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    column, row = np.unique(column[shared], return_inverse=True)[1], row[shared]
    counts = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        lo, hi = np.searchsorted(column, [first, first + columns])
        present = np.zeros((len(sets), columns), dtype=np.float32)
        present[row[lo:hi], column[lo:hi] - first] = 1
        counts += present @ present.T
    np.fill_diagonal(counts, [len(s) for s in sets])
    return counts


def _verifier(percent: int):
    def verify(table: pa.Table) -> pa.Table:
        """Links of each text with the smallest id of its group at this site."""
        table = table.sort_by("doc_id")
        ids = table.column("doc_id").to_numpy()
        sets = [shingles(t.as_py()) for t in table.column("text")]
        sizes = np.array([len(s) for s in sets])
        common = common_counts(sets).astype(np.int64)
        root = forest(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))
        linked = root != np.arange(len(root))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    return verify


def _compared(texts: DataFrame, tasks: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` among the texts that ``tasks(doc_id, site, low, high)`` bring together."""
    met = texts.join(tasks.hint("shuffle_hash"), "doc_id").groupBy("site", "low", "high")
    return met.applyInArrow(_verifier(percent), "a long, b long")


def _blocks(among: str = "true") -> Column:
    """Number of blocks that the texts of a site need, counting those for which ``among`` holds."""
    texts, items = F.expr(f"count_if({among})"), F.expr(f"coalesce(sum(n_shingles) FILTER (WHERE {among}), 0)")
    return F.ceil(F.greatest(texts / BLOCK_TEXTS, items / BLOCK_SHINGLES))


def _with_smallest(members: DataFrame) -> DataFrame:
    """Tasks that compare each block of a site in itself and with the site's smallest id."""
    # Read back from files, so that Spark can split the join where very many texts share a site.
    blocks = stored(members.groupBy("site").agg(_blocks().alias("blocks")), "site-blocks")
    own = "IF(doc_id = site, sequence(0L, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    return members.join(blocks, "site").select("doc_id", "site", F.explode(F.expr(own)).alias("low"), F.lit(-1).alias("high"))


def _still_open(members: DataFrame, links: DataFrame) -> DataFrame:
    """Tasks for what the first comparison left open at sites of several blocks.

    Texts connected with the site's smallest id are one group already and need not meet
    again. Each of the others meets all texts of the site, two blocks a task.
    """
    near = links.select(F.col("a").alias("doc_id"), F.col("b").alias("site"), F.lit(True).alias("near")).distinct()
    known = members.join(near, ["doc_id", "site"], "left").withColumn("near", F.expr("near IS NOT NULL OR doc_id = site"))
    blocks = known.groupBy("site").agg(
        _blocks().alias("blocks"), _blocks("near").alias("done"), _blocks("NOT near").alias("open")
    )
    own = "IF(near, pmod(xxhash64(doc_id), done), done + pmod(xxhash64(doc_id), open))"
    other = "filter(sequence(IF(near, done, 0L), done + open - 1), x -> x <> own)"
    return (
        known.join(blocks.filter("blocks > 1 AND open > 0"), "site")
        .withColumn("own", F.expr(own))
        .withColumn("other", F.explode(F.expr(other)))
        .select("doc_id", "site", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when the shingles they share are at least ``percent`` of all
    shingles of the two. ``component_id`` is the smallest id reachable over links and
    ``kept`` marks it. Null and empty texts have no shingles and are linked with nothing;
    a row without id is kept alone, with a null component. Rows that share an id share its links to
    near copies; where ids can repeat, give each row a number of its own first.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(
        texts.mapInArrow(_sketched, "doc_id long, n_shingles long, same binary, bands array<long>"), "sketches"
    )
    usable = found.filter("same IS NOT NULL AND doc_id IS NOT NULL")
    # One document of each set of shingles; equal sets have equal bands. Read back from files, so
    # that Spark can split the joins with it where one set has very many copies.
    first = stored(usable.groupBy("same").agg(F.min("doc_id").alias("doc_id")), "first-copies")
    keys = usable.join(first, ["same", "doc_id"], "left_semi").select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("site"), F.count("*").alias("n")).filter("n > 1")
    members = stored(keys.join(shared, "band").select("site", "doc_id", "n_shingles").distinct(), "sites")
    # The texts that have a partner to meet are few; all comparisons read them from here. Their
    # number grows with the input, so they are matched by a shuffle at every size.
    met = members.select("doc_id").distinct().hint("shuffle_hash")
    candidates = stored(texts.join(met, "doc_id", "left_semi"), "candidates")
    links = stored(_compared(candidates, _with_smallest(members), percent), "near-links")
    links = links.unionByName(_compared(candidates, _still_open(members, links), percent))
    groups = connected_components(links).withColumnRenamed("node", "same_id")
    component = F.coalesce("component", "same_id", "doc_id")
    return (
        found.select("doc_id", "n_shingles", "same")
        .join(first.withColumnRenamed("doc_id", "same_id"), "same", "left")
        .join(groups, "same_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            F.col("doc_id").eqNullSafe(component).alias("kept"),
        )
    )


def near_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, with one document kept of each."""
    return near_duplicates(load(spark, folder, "documents"), percent=85)
