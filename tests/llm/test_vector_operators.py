"""Vector operators against brute force on made-up vectors, odd rows included."""

import numpy as np
from pyspark.sql import functions as F

from revisio.llm import near_vectors, nearest


def test_links_match_brute_force_over_several_cells(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 8))
    vectors = np.concatenate([base, base + rng.normal(size=base.shape) * 0.25, base[:5]])
    rows = [(i, i % 2, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, 0, None), (901, 0, [0.0] * 8), (902, 0, [float("nan")] * 8), (903, None, rows[0][2]), (904, 0, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(table, cell_rows=5).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = np.arange(len(rows)) % 2
    links = (unit @ unit.T >= 0.93) & (same[:, None] == same[None, :]) & ~np.eye(len(rows), dtype=bool)
    assert [got[i].n_links for i in range(len(rows))] == links.sum(1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))


def test_search_is_exact_with_ties(spark):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-3, 4, size=(300, 12))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(990, None)], "vec_id long, vector array<long>")
    got = [(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest.nearest_rows(table, F.col("vec_id") % 50 == 0, 4).collect()]
    want = []
    for q in range(0, 300, 50):
        order = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(300) if i != q)[:4]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(order)]
    assert sorted(got) == want


def test_search_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "ROW_BLOCK", 90)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 3)
    rng = np.random.default_rng(7)
    # Groups of different lengths, so that coarse bounds settle most pairs.
    vectors = np.rint(rng.normal(size=(400, 16)) * 5 + rng.integers(-60, 60, (8, 1)).repeat(50, 0))
    table = spark.createDataFrame([(i, v.astype(int).tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest.nearest_rows(table, F.col("vec_id") % 40 == 0, 3).collect()}
    for q in range(0, 400, 40):
        order = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(400) if i != q)[:3]
        assert [got[q, n + 1] for n in range(3)] == [(i, -s) for s, i in order]


def test_links_over_several_blocks_of_a_cell(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 10)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(20, 6)).repeat(6, 0) + rng.normal(size=(120, 6)) * 0.2
    table = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, label int, embedding array<double>")
    got = {r.vec_id: r.n_links for r in near_vectors.near_duplicate_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [got[i] for i in range(120)] == ((unit @ unit.T >= 0.93).sum(1) - 1).tolist()
