"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its lower-cased words and of their beginnings, so that an
insult is still known when it carries an unseen ending. Besides one weight for each
term the model holds a short vector for each, and the product of two vectors weighs
the two terms standing in one document: an insult next to the name of a group, say,
which single weights miss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.llm.common import held_out, labelled_sample
from revisio.llm.words import IN_WORDS, distinct, hashed_words
from revisio.tables import load

BEGINNINGS = (4, 5, 6)


def text_terms(text: str | None) -> np.ndarray:
    """Distinct 32-bit ids of the words of a whole text and of their first few bytes."""
    words, _, _, firsts = hashed_words((text or "").lower().encode(), IN_WORDS, BEGINNINGS)
    return distinct((np.concatenate([words, *firsts]) >> np.uint64(32)).astype(np.uint32))


class FactorizationMachine:
    """Bias, one weight and one ``factors``-long vector for each kept term."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, vectors: np.ndarray, bias: float = 0.0):
        self.terms, self.weights, self.vectors, self.bias = terms, weights, vectors, bias

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        """Probability of the positive class for rows of positions in ``terms``."""
        return 1 / (1 + np.exp(-np.clip(self._margins(*flat(rows))[0], -30, 30)))

    def _margins(self, at: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        sums = np.stack([np.bincount(row, v, n) for v in self.vectors[at].T], axis=1)
        squares = np.bincount(row, (self.vectors[at] ** 2).sum(1), n)
        linear = np.bincount(row, self.weights[at], n)
        return self.bias + linear + ((sums**2).sum(1) - squares) / 2, sums

    def fit(self, rows: list[np.ndarray], target: np.ndarray, epochs: int, rate: float, decay: float, seed: int) -> None:
        """Adaptive-gradient steps over shuffled batches."""
        rng = np.random.default_rng(seed)
        share = np.clip(target.mean(), 1e-3, 1 - 1e-3)
        self.bias = float(np.log(share / (1 - share)))
        seen_w = np.full(len(self.terms), 1e-2)
        seen_v = np.full(self.vectors.shape, 1e-2)
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
                at, row, n = flat([rows[i] for i in batch])
                margins, sums = self._margins(at, row, n)
                error = 1 / (1 + np.exp(-np.clip(margins, -30, 30))) - target[batch]
                self.bias -= rate * float(error.mean()) * 0.1
                terms, place = np.unique(at, return_inverse=True)
                per = error[row]
                step = np.bincount(place, per, len(terms)) + decay * self.weights[terms]
                seen_w[terms] += step**2
                self.weights[terms] -= rate * step / np.sqrt(seen_w[terms])
                pull = per[:, None] * (sums[row] - self.vectors[at])
                step = np.stack([np.bincount(place, p, len(terms)) for p in pull.T], axis=1) + decay * self.vectors[terms]
                seen_v[terms] += step**2
                self.vectors[terms] -= 0.2 * rate * step / np.sqrt(seen_v[terms])


def flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
    """All entries of ``rows``, the row of each, and the number of rows."""
    sizes = np.array([len(r) for r in rows], dtype=np.int64)
    entries = np.concatenate(rows) if rows else np.empty(0, dtype=np.int64)
    return entries, np.repeat(np.arange(len(rows)), sizes), len(rows)


def fit_terms(
    rows: list[np.ndarray],
    target: np.ndarray,
    factors: int = 4,
    epochs: int = 16,
    rate: float = 0.2,
    decay: float = 0.001,
    seed: int = 7,
    min_rows: int = 3,
    kept_terms: int = 4096,
) -> FactorizationMachine:
    """Fit on rows of term ids.

    The model keeps the ``kept_terms`` terms, each in ``min_rows`` rows or more, whose
    presence depends most on the class (by chi-squared). A text of thousands of rare
    words then does not drown the few that matter.
    """
    terms = telling_terms(rows, target, min_rows, kept_terms)
    vectors = np.random.default_rng(seed).normal(0, 0.01, (len(terms), factors))
    model = FactorizationMachine(terms, np.zeros(len(terms)), vectors)
    if len(rows):
        model.fit([positions(model.terms, r) for r in rows], target, epochs, rate, decay, seed)
    return model


def telling_terms(rows: list[np.ndarray], target: np.ndarray, min_rows: int, kept: int) -> np.ndarray:
    """The sorted ids of the terms whose presence depends most on the class."""
    if not rows or not 0 < target.sum() < len(target):
        return np.empty(0, dtype=np.int64)
    terms, counts = np.unique(np.concatenate(rows), return_counts=True)
    terms, counts = terms[counts >= min_rows], counts[counts >= min_rows]
    of_class = np.zeros(len(terms))
    for row, label in zip(rows, target, strict=True):
        if label:
            of_class[positions(terms, row)] += 1
    share = target.mean()
    surprise = (of_class - counts * share) ** 2 / (counts * share * (1 - share))
    # 10.8: one chance in a thousand for a term that does not depend on the class.
    best = np.argsort(-surprise, kind="stable")[:kept]
    return np.sort(terms[best[surprise[best] > 10.8]]).astype(np.int64)


def positions(terms: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Where those of ``ids`` that the sorted ``terms`` hold stand in them, each once."""
    if not len(terms):
        return np.empty(0, dtype=np.int64)
    at = np.minimum(np.searchsorted(terms, ids), len(terms) - 1)
    return np.unique(at[terms[at] == ids])


def _terms_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_terms(t.as_py()).tobytes() for t in batch.column("text")]
        yield pa.record_batch(
            {"doc_id": batch.column("doc_id"), "terms": pa.array(rows, pa.binary()), "target": batch.column("target")}
        )


def train(sample: DataFrame, **settings: object) -> FactorizationMachine:
    """Fit on a bounded table of ``text`` and ``target``; only hashed terms reach the driver."""
    rows = sample.select("doc_id", "text", F.col("target").cast("int").alias("target")).mapInArrow(
        _terms_of_batches, sample.select("doc_id", F.lit(b"").alias("terms"), F.lit(0).alias("target")).schema
    )
    table = rows.toArrow().sort_by([("doc_id", "ascending"), ("terms", "ascending")])
    terms = [np.frombuffer(t.as_buffer(), dtype=np.uint32) for t in table.column("terms")]
    return fit_terms(terms, table.column("target").to_numpy().astype(float), **settings)


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; null and empty texts get the score of a text without known terms."""
    sent = docs.sparkSession.sparkContext.broadcast((model.terms, model.weights, model.vectors, model.bias))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = FactorizationMachine(*sent.value)
        for batch in batches:
            rows = [positions(fitted.terms, text_terms(t.as_py())) for t in batch.column("_text")]
            yield batch.drop_columns(["_text"]).append_column("score", pa.array(fitted.scores(rows), pa.float64()))

    schema = docs.drop("score").withColumn("score", F.lit(0.0)).schema
    return docs.drop("score").withColumn("_text", F.col("text")).mapInArrow(scored, schema)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1, sample_rows: int = 8_000
) -> DataFrame:
    """Score every document for toxicity, learning from ``labels`` outside one held-out fold.

    ``sample_rows`` bounds the labelled documents the model is fitted on. Without any
    usable label every score is 0.5. All columns of ``docs`` are kept.
    """
    sample = labelled_sample(docs, labels, "toxic", ~held_out(F.col("doc_id"), folds, fold), sample_rows)
    return score(docs, train(sample))


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """One row for each document with its toxicity score and the decision at ``threshold``."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    scores = score_toxicity(docs, load(spark, folder, "labels"))
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id"), 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
