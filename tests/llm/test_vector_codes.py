"""Vector codes against a plain computation of every distance, on made-up vectors."""

import hashlib

import numpy as np
import pytest

from revisio.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors: dict[int, np.ndarray], parts: int, entries: int, rounds: int) -> tuple[dict, str]:
    """Codes and errors by id with every distance computed, in Python's own integers."""
    whole = {i: np.floor(v.astype(np.float64) * 256).astype(int).reshape(parts, -1).tolist() for i, v in sorted(vectors.items())}
    books = [[list(whole[i][p]) for i in list(whole)[:entries]] for p in range(parts)]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for split in whole.values():
                groups.setdefault(nearest(split[p], book)[1], []).append(split[p])
            books[p] = [[sum(c) // len(c) for c in zip(*groups[n], strict=True)] if n in groups else e for n, e in enumerate(book)]
    found = {}
    for i, split in whole.items():
        pairs = [nearest(part, book) for part, book in zip(split, books, strict=True)]
        found[i] = ("".join(f"{n:02x}" for _, n in pairs), sum(d for d, _ in pairs))
    flat = ",".join(str(c) for book in books for entry in book for c in entry)
    return found, hashlib.sha256(flat.encode()).hexdigest()


@pytest.mark.parametrize(("width", "entries"), [(4, 64), (1, 8), (2, 500)])
def test_codes_match_plain_distances(spark, width, entries):
    rng = np.random.default_rng(width)
    # Few different values, so that many distances tie.
    vectors = {i * 3: (rng.integers(-4, 5, 16 * width) / 16).astype(np.float32) for i in range(300)}
    rows = [(i, v.tolist(), i % 2, "x") for i, v in vectors.items()]
    odd = [(-1, None, 0, None), (-2, [None] + [0.0] * (16 * width - 1), 1, None), (1, [float("nan")] * 16 * width, 1, None)]
    odd += [(2, [float("-inf")] * 16 * width, None, None), (4, [0.5], None, None)]
    codes, books = vc.compress_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), entries=min(entries, 255))
    want, digest = plain_codes(vectors, 16, min(entries, 255), 2)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want
    assert books.digest() == digest


def test_bounds_spare_most_evaluations():
    rng = np.random.default_rng(1)
    parts = rng.integers(-100, 100, (5000, 4))
    entries = parts[:64]
    pivots = vc.choose_pivots(entries, 4)
    codes, errors, evaluated = vc.nearest_entries(parts, vc.distances(parts, pivots).astype(np.float32), entries, pivots)
    every = np.square(parts[:, None] - entries[None]).sum(2)
    assert (codes == every.argmin(1)).all() and (errors == every.min(1)).all()
    assert evaluated < every.size / 4


def test_labels_share_errors_and_empty_tables_have_none(spark, tmp_path):
    rows = [(1, [0.0] * 16, 5, None), (1, [0.0] * 16, 5, None), (2, [1.0] * 16, None, None), (3, [1.5] * 16, None, None)]
    for name, data in (("some", rows), ("none", [])):
        spark.createDataFrame(data, SCHEMA).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
    got = sorted((r.vec_id, r.code, r.label_error) for r in vc.vector_codes(spark, f"{tmp_path}/some").collect())
    # The repeated vector takes two entries of each codebook; its code is the first.
    assert got == [(1, "00" * 16, 0), (1, "00" * 16, 0), (2, "02" * 16, 0), (3, "03" * 16, 0)]
    assert vc.vector_codes(spark, f"{tmp_path}/none").collect() == []
