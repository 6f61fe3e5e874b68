"""Packing documents into training sequences, in order, by dynamic programming.

The ids of consecutive documents form one line, and windows of at most ``length`` ids are
cut from it. A window may end where a document or a sentence ends, or, at a price, every
few ids inside long sentences. Each window costs its padding plus the price of its cut;
the cheapest way to reach a cut is the least over all cuts one window back, which a
monotone queue keeps at its head.
"""

from __future__ import annotations

import os
import struct
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from revisio.llm.common import Memo
from revisio.tables import load

# Ids that are packed together; the last window of each such stretch may be short.
STRETCH = 2_000_000
SENTENCE_PRICE, WORD_PRICE, WORD_STEP = 8.0, 48.0, 64
# Words whose ids a task remembers.
KNOWN_WORDS = 1_000_000
# Marks that the vocabulary always separates from the letters before them.
MARKS = b".,;:!?$&%*#"
# How the vocabulary spells letters of two bytes.
BYTE_LETTERS = {
    code: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0] for code in range(0xAA, 0x100)
}


def window_ends(ends: np.ndarray, prices: np.ndarray, length: int) -> np.ndarray:
    """The cheapest choice among the rising positions ``ends`` that covers them all.

    Windows are at most ``length`` long; ``prices`` holds what a cut at each position
    costs. Consecutive positions must not be farther apart than ``length``.
    """
    position = [0, *ends.tolist()]
    price = [0.0, *prices.tolist()]
    best = [0.0] * len(position)
    back = [0] * len(position)
    # Padding is length - (end - start), so a start is worth its best cost plus its position.
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    for j in range(1, len(position)):
        end = position[j]
        while position[queue[0][1]] < end - length:
            queue.popleft()
        value, back[j] = queue[0]
        best[j] = value + length - end + price[j]
        value = best[j] + end
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(position) - 1
    while j:
        cuts.append(position[j])
        j = back[j]
    return np.array(cuts[::-1], dtype=np.int64)


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may end, at most ``step`` apart, and the price of each."""
    price = np.full(len(ids) + 1, np.inf)
    price[step::step] = WORD_PRICE
    price[1:][sentence_ends[ids]] = SENTENCE_PRICE
    price[doc_ends] = 0.0
    at = np.flatnonzero(np.isfinite(price))
    return at[at > 0], price[at[at > 0]]


def pieces(lengths: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Rows of document, start in it, length, window and offset in the window, in order."""
    doc_ends = np.cumsum(lengths)
    doc_starts = doc_ends - lengths
    ends = np.unique(np.concatenate([doc_ends, cuts]))
    starts = np.concatenate([[0], ends[:-1]])
    doc = np.searchsorted(doc_ends, starts, side="right")
    window = np.searchsorted(cuts, starts, side="right")
    window_starts = np.concatenate([[0], cuts[:-1]])
    return np.stack([doc, starts - doc_starts[doc], ends - starts, window, starts - window_starts[window]], axis=1)


def _packer(vocabulary: bytes, length: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_buffer(vocabulary)
        model = tokenizer.model

        def encoded(part: bytes) -> bytes:
            word = part.rstrip(MARKS)
            letters = word.decode()
            if not letters.isalpha() or not (letters.isascii() or max(letters) <= "\xff"):
                ids = tokenizer.encode(part.decode(), add_special_tokens=False).ids
            elif word != part:
                return known[word] + known[part[len(word) :]]
            else:
                # Letters up to U+00FF need no normalising but lower case.
                spelled = letters.lower() if letters.isascii() else letters.lower().translate(BYTE_LETTERS)
                ids = [token.id for token in model.tokenize(spelled)]
            return struct.pack(f"<{len(ids)}I", *ids)

        known = Memo(encoded, KNOWN_WORDS)
        sentence_ends = np.zeros(max(tokenizer.get_vocab_size(), end_id + 1), dtype=bool)
        for mark in (".", "!", "?"):
            sentence_ends[tokenizer.encode(mark, add_special_tokens=False).ids[-1:]] = True
        sequence = TaskContext.get().partitionId() << 33
        last = np.array([end_id], dtype="<u4").tobytes()
        docs: list[int | None] = []
        texts: list[bytes] = []
        size = 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            buffer = b"".join(texts)
            ids = np.frombuffer(buffer, dtype="<u4")
            lengths = np.array([len(t) // 4 for t in texts])
            cuts = window_ends(*cut_places(ids, np.cumsum(lengths), sentence_ends, min(WORD_STEP, length)), length)
            doc, start, count, window, offset = pieces(lengths, cuts).T
            ends = np.concatenate([[0], np.cumsum(count) * 4])
            rows = {
                "doc_id": pa.array([docs[i] for i in doc], pa.int64()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(count, pa.int64()),
                "ids": pa.array([buffer[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
                "doc_tokens": pa.array(lengths[doc], pa.int64()),
                "sequence_id": pa.array(window + sequence, pa.int64()),
                "offset": pa.array(offset, pa.int64()),
            }
            sequence += len(cuts)
            docs.clear()
            texts.clear()
            return pa.record_batch(rows)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                # The vocabulary drops white space, so its parts can be encoded one by one.
                texts.append(b"".join(map(known.__getitem__, (text.as_py() or "").encode().split())) + last)
                docs.append(doc_id)
                size += len(texts[-1]) // 4
                if size >= STRETCH:
                    yield packed()
                    size = 0
        if docs:
            yield packed()

    return pack


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``length`` ids.

    ``vocabulary`` is the path of a tokenizer file that drops white space. A document is
    the ids of its whole text, null as empty, and then ``end_id``; repeated rows are packed
    as often as they come. A piece has its ``ids`` (little-endian, four bytes each), its
    ``start`` in the document and its ``offset`` in the sequence ``sequence_id``. Documents
    stay in the order of the table, and each partition fills sequences of its own, so
    that nothing is shuffled and a lost task is simply run again.
    """
    with open(vocabulary, "rb") as file:
        pack = _packer(file.read(), length, end_id)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pack,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 ids, with a checksum of the ids of each piece.

    ``tokenizers`` is the folder of the vocabulary files, ``TOKENIZER_DIR`` if not given.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(load(spark, folder, "documents"), vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
