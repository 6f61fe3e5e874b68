"""Quality scores from a logistic regression over hashed word n-grams.

The weights come from follow-the-regularised-leader updates, which keep a weight at
zero until its n-gram has proved itself, and a text is scored by one sparse dot
product. Tokens are reduced to what carries over between texts: marks stay as they
are, a word becomes its shape where the word itself says nothing (all capitals, or a
repetition of the word before it).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.llm.common import held_out, labelled_sample
from revisio.llm.words import IN_WORDS, hashed_words
from revisio.tables import load

BITS = 20
SAME, CAPITALS = 1, 2
_LOWER = np.isin(np.arange(256), [*range(97, 123)])
_UPPER = np.isin(np.arange(256), [*range(65, 91)])


def ngram_slots(text: str | None) -> np.ndarray:
    """Slots, one for each word and each pair of neighbours of the whole text."""
    data = (text or "").encode()
    words, start, end, _ = hashed_words(data, IN_WORDS)
    raw = np.frombuffer(data, dtype=np.uint8)
    small, large = (np.concatenate([[0], np.cumsum(t[raw], dtype=np.int64)]) for t in (_LOWER, _UPPER))
    capitals = (small[end] == small[start]) & (large[end] - large[start] > 1)
    same = np.flatnonzero(words[1:] == words[:-1]) + 1
    words[same] = SAME
    words[capitals] = CAPITALS
    mixed = words * np.uint64(0x9E3779B97F4A7C15)
    pairs = (mixed[:-1] ^ (mixed[1:] >> np.uint64(7))) * np.uint64(0xD6E8FEB86659FD93)
    return (np.concatenate([mixed, pairs]) >> np.uint64(64 - BITS)).astype(np.int32)


class FollowTheLeader:
    """Logistic regression with per-coordinate rates and an L1 penalty that keeps weights at zero."""

    def __init__(self, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.2, l2: float = 0.01):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(2**BITS + 1)
        self.n = np.zeros(2**BITS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        kept = np.abs(z) > self.l1
        return np.where(kept, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2), 0.0)

    def learn(self, at: np.ndarray, values: np.ndarray, label: float) -> None:
        w = self.weights(at)
        step = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
        grown = self.n[at] + step**2
        self.z[at] += step - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] = grown


def features(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots with the square root of their share of the text, and the bias slot."""
    at, counts = np.unique(slots, return_counts=True)
    values = (np.sqrt(counts / max(1, counts.sum())) * 4).astype(np.float32)
    return np.append(at, np.int32(2**BITS)), np.append(values, np.float32(1))


def fit_ngrams(rows: list[np.ndarray], target: np.ndarray, epochs: int = 3, seed: int = 11) -> np.ndarray:
    """Weights for every slot and, last, the bias."""
    model = FollowTheLeader()
    rng = np.random.default_rng(seed)
    rows = [features(r) for r in rows]
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            model.learn(*rows[i], target[i])
    return model.weights()


def probability(slots: np.ndarray, weights: np.ndarray) -> float:
    at, values = features(slots)
    return float(1 / (1 + np.exp(-np.clip(weights[at] @ values, -30, 30))))


def _slots_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [ngram_slots(t.as_py()).tobytes() for t in batch.column("text")]
        yield pa.record_batch(
            {"doc_id": batch.column("doc_id"), "slots": pa.array(rows, pa.binary()), "target": batch.column("target")}
        )


def train(sample: DataFrame) -> np.ndarray:
    """Fit on a bounded table of ``text`` and ``target``; only hashed n-grams reach the driver."""
    rows = sample.select("doc_id", "text", F.col("target").cast("int").alias("target")).mapInArrow(
        _slots_of_batches, sample.select("doc_id", F.lit(b"").alias("slots"), F.lit(0).alias("target")).schema
    )
    table = rows.toArrow().sort_by([("doc_id", "ascending"), ("slots", "ascending")])
    slots = [np.frombuffer(s.as_buffer(), dtype=np.int32) for s in table.column("slots")]
    return fit_ngrams(slots, table.column("target").to_numpy().astype(float))


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; null and empty texts get the score that the bias gives."""
    sent = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [probability(ngram_slots(t.as_py()), sent.value) for t in batch.column("_text")]
            yield batch.drop_columns(["_text"]).append_column("score", pa.array(values, pa.float64()))

    schema = docs.drop("score").withColumn("score", F.lit(0.0)).schema
    return docs.drop("score").withColumn("_text", F.col("text")).mapInArrow(scored, schema)


def score_quality(
    docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, sample_rows: int = 6_000
) -> DataFrame:
    """Score every document for quality, learning from ``labels`` outside one held-out fold.

    ``sample_rows`` bounds the labelled documents the weights are fitted on. Without any
    usable label every score is 0.5. All columns of ``docs`` are kept.
    """
    sample = labelled_sample(docs, labels, "quality", ~held_out(F.col("doc_id"), folds, fold), sample_rows)
    return score(docs, train(sample))


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """One row for each document with its quality score and the decision at ``threshold``."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    scores = score_quality(docs, load(spark, folder, "labels"))
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id"), 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
