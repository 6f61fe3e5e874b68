"""Packed sequences against the tokenizer itself. All texts are made up for the test."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from revisio.llm.packing import pack_documents

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD = [
    None, "", " \t\n", "Hello,  WORLD!!! it's 3.14%", "\u00c9t\u00e9 na\u00efve stra\u00dfe \u0130stanbul", "\u4f60\u597d\u3002 \U0001f600\U0001f600x",
    "e\u0301 \u00a0nbsp\u2003em \u200bzero", "<|endoftext|> </s> [INST]", "a.b.c?!x $5&7*#", "word" * 3000, "don't 'll we've", "\x00\x1f\x85 end",
]


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs the vocabulary file")
@pytest.mark.parametrize("length", [16, 4096])
def test_pieces_hold_every_id_once(spark, length):
    rng = random.Random(5)
    texts = ODD + [". ".join("".join(rng.choices("abcd ,", k=rng.randint(1, 90))) for _ in range(rng.randint(1, 60))) for _ in range(100)]
    rows = [(n, t, "x") for n, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (200, texts[-1], "x"), (200, texts[-1], "x")], "doc_id long, text string, ids string")
    pieces = pack_documents(docs.repartition(3), VOCABULARY, length).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    of_docs, of_sequences = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert len(ids) == p.length > 0
        of_docs.setdefault(p.doc_id, []).append((p.start, ids, p.doc_tokens))
        of_sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for n, text in [*enumerate(texts), (200, texts[-1])]:
        whole = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        copies = 1 + (n == 200)
        held = sorted(start + i for start, ids, _ in of_docs[n] for i in range(len(ids)))
        assert held == sorted([*range(len(whole))] * copies), text
        assert all(ids == whole[start : start + len(ids)] and size == len(whole) for start, ids, size in of_docs[n]), text
    for parts in of_sequences.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= length


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs the vocabulary file")
def test_no_documents_make_no_sequences(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).collect() == []
