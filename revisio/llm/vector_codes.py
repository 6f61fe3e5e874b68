"""Vectors compressed to one small number for each of their parts.

Every part position has a codebook, learned by a few rounds of k-means in exact integers.
The distances of all parts to a few fixed pivots are computed once and stored with the
vectors (LAESA). In each round, the distance between a pivot and a codebook entry less that
between the pivot and a part is a lower bound of the distance between part and entry. Bounds
say which entries to try first, and which need no exact evaluation at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.llm.common import stored
from revisio.tables import load

SCALE = 256
# Squared distances of parts stay exact in 64 bits up to this size of a scaled component.
LARGEST = 2**26
# Distances to pivots are stored as 32-bit floats; bounds allow for that much relative error.
ROUNDING = 1e-6


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the entries of one codebook that lie far from each other."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        apart = np.square(entries[:, None] - entries[chosen][None]).sum(2).min(1)
        chosen.append(int(apart.argmax()))
    return entries[chosen]


def distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(parts[:, None] - pivots[None]).sum(2))


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple:
    """Nearest entry of every part (ties: the first), its squared distance, and the evaluations needed.

    All parts try their entries in order of the lower bounds, side by side; a part drops out
    once its next bound exceeds the best distance it has.
    """
    entry_to_pivots = distances(entries, pivots)
    bounds = np.zeros((len(parts), len(entries)))
    for pivot in range(len(pivots)):
        near, far = to_pivots[:, pivot, None], entry_to_pivots[None, :, pivot]
        np.maximum(bounds, np.abs(near - far) - ROUNDING * (near + far + 1), out=bounds)
    order = bounds.argsort(1)
    bounds = np.square(np.take_along_axis(bounds, order, 1))
    codes = np.full(len(parts), len(entries))
    best = np.full(len(parts), np.iinfo(np.int64).max)
    open_parts, evaluated = np.arange(len(parts)), 0
    for step in range(len(entries)):
        open_parts = open_parts[bounds[open_parts, step] <= best[open_parts]]
        if not len(open_parts):
            break
        tried = order[open_parts, step]
        exact = np.square(parts[open_parts] - entries[tried]).sum(1)
        old, code = best[open_parts], codes[open_parts]
        better = (exact < old) | ((exact == old) & (tried < code))
        best[open_parts], codes[open_parts] = np.where(better, exact, old), np.where(better, tried, code)
        evaluated += len(open_parts)
    return codes, best, evaluated


def _arrays(column: pa.ListArray, *shape: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, *shape)


class Codebooks:
    """The entries of all part positions, and the fixed pivots that help to search them."""

    def __init__(self, seeds: np.ndarray, pivots: int):
        self.entries = seeds.transpose(1, 0, 2)
        self.pivots = np.stack([choose_pivots(entries, pivots) for entries in self.entries])

    def assign(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parts, codes and squared distances, each by row and part position."""
        count, kept, width = self.pivots.shape
        parts = _arrays(batch.column("parts"), count, width).astype(np.int64)
        to_pivots = _arrays(batch.column("to_pivots"), count, kept).astype(np.float64)
        codes, errors = np.empty((2, len(parts), count), np.int64)
        for n in range(count):
            codes[:, n], errors[:, n], _ = nearest_entries(parts[:, n], to_pivots[:, n], self.entries[n], self.pivots[n])
        return parts, codes, errors

    def refined(self, vectors: DataFrame) -> np.ndarray:
        """The entries after one round: the floor of the mean of the parts nearest to each."""
        count, size, width = self.entries.shape

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((count * size, width + 1), np.int64)
            for batch in batches:
                parts, codes, _ = self.assign(batch)
                places = (codes + np.arange(count) * size).ravel()
                np.add.at(sums[:, 1:], places, parts.reshape(-1, width))
                sums[:, 0] += np.bincount(places, minlength=len(sums))
            used = np.flatnonzero(sums[:, 0])
            flat = pa.array(sums[used].ravel())
            yield pa.record_batch(
                {"place": pa.array(used), "sums": pa.FixedSizeListArray.from_arrays(flat, width + 1).cast(pa.list_(pa.int64()))}
            )

        partial = vectors.select("parts", "to_pivots").mapInArrow(add_up, "place long, sums array<long>")
        totals = partial.groupBy("place").agg(*(F.sum(F.col("sums")[n]).alias(f"s{n}") for n in range(width + 1)))
        entries = self.entries.reshape(-1, width).copy()
        for place, rows, *sums in totals.collect():
            entries[place] = [total // rows for total in sums]
        return entries.reshape(count, size, width)

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, pivots: int = 4
) -> tuple[DataFrame, Codebooks | None]:
    """``vec_id, label, code, error`` of every usable vector, and the codebooks behind the codes.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are left out. Rows whose
    vector is null, empty or holds null or non-finite components are left out, as are those of
    another length than the vector with the smallest id. Components become ``floor(256 * x)`` and must
    stay below 2**26 then. A length that ``parts`` does not divide is filled up with zeros.

    Codebooks start from the vectors with the smallest ids. ``code`` holds the entry of each part
    as two hex digits, ``error`` the sum of the squared distances. Results do not depend on
    ``pivots``. Repeated rows are coded as often as they come. Without usable vectors there are
    no codebooks. The driver receives sums for the entries of the codebooks, never vectors
    beyond the first ones.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    usable = vectors.filter((F.size("embedding") > 0) & F.coalesce(finite, F.lit(False)))
    usable = usable.select("vec_id", "label", whole.alias("parts"))
    first = usable.orderBy("vec_id", "parts").first()
    label = vectors.schema["label"].dataType.simpleString()
    vec_id = vectors.schema["vec_id"].dataType.simpleString()
    if first is None:
        return usable.selectExpr("vec_id", "label", "'' AS code", "0L AS error"), None
    length = len(first.parts)
    filled = -(-length // parts) * parts
    rows = usable.filter(F.size("parts") == length)
    seeds = [row.parts for row in rows.orderBy("vec_id", "parts").limit(entries).collect()]
    seeds = np.array([seed + [0] * (filled - length) for seed in seeds], np.int64)
    books = Codebooks(seeds.reshape(len(seeds), parts, filled // parts), pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.zeros((len(batch), filled), np.int64)
            whole[:, :length] = _arrays(batch.column("parts"), length)
            if np.abs(whole).max(initial=0) >= LARGEST:
                raise ValueError(f"components must stay below {LARGEST // SCALE} in size")
            split = whole.reshape(len(batch), *books.pivots.shape[::2])
            found = np.stack([distances(split[:, n], pivots) for n, pivots in enumerate(books.pivots)], 1)
            columns = {"vec_id": batch.column("vec_id"), "label": batch.column("label")}
            for name, values in (("parts", whole.astype(np.int32)), ("to_pivots", found.astype(np.float32))):
                width = values[0].size if len(values) else 0
                offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * width)
                columns[name] = pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))
            yield pa.record_batch(columns)

    columns = f"vec_id {vec_id}, label {label}"
    table = stored(rows.mapInArrow(measure, f"{columns}, parts array<int>, to_pivots array<float>"), "vector-parts")
    for _ in range(rounds):
        books.entries = books.refined(table)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, codes, errors = books.assign(batch)
            text = [bytes(row).hex() for row in codes.astype(np.uint8)]
            made = {"code": pa.array(text, pa.string()), "error": pa.array(errors.sum(1))}
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "label": batch.column("label"), **made})

    return table.mapInArrow(encode, f"{columns}, code string, error long"), books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with the error of each vector and of all vectors of its label."""
    codes, books = compress_vectors(load(spark, folder, "embeddings"))
    codes = stored(codes, "vector-codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(labels, F.col("label").eqNullSafe(F.col("of")))
    digest = F.lit(books.digest() if books else hashlib.sha256().hexdigest())
    return joined.select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
