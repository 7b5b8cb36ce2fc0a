"""Largest inner products against all products of vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import top_products
from rivulet.llm.top_products import best_products


def _expected(vectors, asks, k):
    found = []
    for i in asks:
        scores = sorted((-int(np.dot(vectors[i].astype(object), v.astype(object))), j) for j, v in vectors.items() if j != i)
        found += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores[:k])]
    return sorted(found)


@pytest.mark.parametrize("blocks", [(16384, 2048), (50, 3)])
def test_against_all_products(spark, monkeypatch, blocks):
    monkeypatch.setattr(top_products, "VECTORS", blocks[0])
    monkeypatch.setattr(top_products, "QUERIES", blocks[1])
    rng = np.random.default_rng(7)
    rows = rng.standard_normal((300, 12)) * rng.exponential(1, (300, 1))
    rows[20:40] = rows[20]  # ties
    vectors = {i: np.floor(256 * r).astype(np.int64) for i, r in enumerate(rows)}
    odd = [(1000, None), (1005, [None] + [1e9] * 11), (1010, [float("nan")] * 12), (1015, [float("inf")] * 12), (None, [9.0] * 12), (3, rows[3].tolist())]
    table = spark.createDataFrame([(i, r.tolist(), "x") for i, r in enumerate(rows)] + [(*r, "x") for r in odd], "vec_id long, embedding array<double>, score string")
    got = sorted(map(tuple, top_products.top_products(table, F.col("vec_id") % 5 == 0).collect()))
    assert got == _expected(vectors, range(0, 300, 5), 5)


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0]), (2, [])], "vec_id long, embedding array<double>")
    got = sorted(map(tuple, top_products.top_products(table, F.lit(True), scale=1).collect()))
    assert got == [(0, 1, 1, 1), (0, 2, 2, 0), (1, 1, 0, 1), (1, 2, 2, 0), (2, 1, 0, 0), (2, 2, 1, 0)]
    assert top_products.top_products(table.limit(0), F.lit(True)).count() == 0
    assert top_products.top_products(table, F.lit(False)).count() == 0


def test_most_products_are_skipped(monkeypatch):
    rng = np.random.default_rng(1)
    rows = np.floor(256 * rng.standard_normal((5000, 32)) * 0.7 ** np.arange(32) * rng.exponential(1, (5000, 1))).astype(np.int64)
    turn = np.linalg.eigh((rows.T @ rows).astype(float))[1][:, ::-1]
    scored = []
    plain = np.einsum
    monkeypatch.setattr(np, "einsum", lambda how, a, b: scored.append(len(a)) or plain(how, a, b))
    ids = np.arange(5000)
    who, at, _ = best_products(rows, ids, rows[:50], ids[:50], turn, 5)
    full = rows[:50] @ rows.T
    full[np.arange(50), np.arange(50)] = -(1 << 62)
    assert (at.reshape(50, 5) == np.argsort(-full, axis=1, kind="stable")[:, :5]).all()
    assert sum(scored) < 0.1 * full.size
