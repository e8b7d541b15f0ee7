"""Neighbours against brute force over all rows; the index against comparing every code."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk.llm import hash_search as hs


def _brute_force(ids, vectors, query, k):
    size = lambda v: math.sqrt(sum(x * x for x in v))
    own = dict(zip(ids, vectors))[query]
    scores = [(-sum(a * b for a, b in zip(own, v)) / size(own) / size(v), i) for i, v in zip(ids, vectors) if i != query]
    return [(i, -s) for s, i in sorted((round(s, 12), i) for s, i in scores)[:k]]


@pytest.mark.parametrize("radius", [0, 3, 7, 8, 15, 24])
def test_index_finds_every_code_within_the_radius(radius):
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 256, (500, 3), dtype=np.uint8)
    codes[:200] &= 3
    index = hs.SubstringIndex(codes)
    for code in codes[::50]:
        near = np.flatnonzero([sum(int(a ^ b).bit_count() for a, b in zip(row, code)) <= radius for row in codes])
        assert index.within(code, radius).tolist() == near.tolist()


def test_recall_on_unstructured_vectors(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = table.collect()
    ids, vectors = [r.vec_id for r in rows], [r.embedding for r in rows]
    got = {}
    for r in hs.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    asked = [i for i in ids if i % 50 == 0]
    expected = {q: _brute_force(ids, vectors, q, 5) for q in asked}
    assert set(got) == set(asked) and all(len(v) == 5 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) for q in asked)
    assert hits >= 0.95 * 5 * len(asked)
    scores = {(q, i): s for q, found in expected.items() for i, s in found}
    assert all(abs(scores.get((q, i), s) - s) < 1e-12 for q, found in got.items() for i, s in found)


def test_odd_vectors_ties_and_small_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [5.0, 0.0]), (3, [0.0, 1.0]), (4, None), (50, [0.0, 0.0]), (100, [nan, 1.0]),
            (150, [inf, 1.0]), (200, [None, 1.0]), (5, []), (None, [1.0, 1.0]), (250, [1e-30, 0.0]), (250, [-1.0, 0.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, score int")
    got = hs.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=3).filter("query_id = 0").orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 1.0), (2, 1.0), (250, 1.0)]
    few = hs.nearest_neighbours(table.filter("vec_id in (0, 3)"), F.col("vec_id") % 50 == 0, k=5).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in few] == [(0, 1, 3, 0.0)]
    assert hs.nearest_neighbours(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_cosines_of_very_large_and_very_small_vectors():
    vectors = np.array([[1e200, 0.0], [3e-200, 4e-200], [1.0, 1.0]])
    for query in (np.array([1e200, 1e200]), np.array([2e-300, 2e-300])):
        assert np.allclose(hs.cosines(query, vectors), [0.5 ** 0.5, 7 / 50 ** 0.5, 1.0], rtol=1e-12)
