"""Exact search against a plain sort of all scores."""

import random

import pytest

from wharf.llm import top_k

SCHEMA = "vec_id long, score string, embedding array<double>, query long"


def best_by_sort(queries, rows, k):
    found = []
    for asked, _, wanted, _ in queries:
        scores = sorted((-sum(a * b for a, b in zip(wanted, vector)), i) for i, _, vector, _ in rows if i != asked)
        found += [(asked, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("density", [0.1, 0.9])
@pytest.mark.parametrize("k", [3, 500])
def test_sparse_and_dense_vectors(spark, monkeypatch, density, k):
    """Few different values give many ties, also with the last score that is returned."""
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 60)
    rng = random.Random(k)
    rows = [(i, "x", [float(rng.randint(-2, 2)) * (rng.random() < density) for _ in range(12)], None) for i in range(200)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = top_k.top_k(vectors.where("vec_id % 5 = 0"), vectors, k)
    assert sorted(map(tuple, found.collect())) == best_by_sort(rows[::5], rows, k)


def test_odd_vectors(spark):
    usable = [(1, "x", [1.0, 2.0], None), (2, "x", [3.0], None), (3, "x", [], None), (2, "x", [3.0], None)]
    unusable = [(4, "x", None, None), (5, "x", [1.0, None], None), (6, "x", [float("nan")], None), (7, "x", [float("-inf")], None)]
    vectors = spark.createDataFrame([*usable, *unusable, (None, "x", [9.0], None)], SCHEMA)
    found = sorted(map(tuple, top_k.top_k(vectors.where("vec_id = 1 or vec_id = 4"), vectors, 5).collect()))
    assert found == [(1, 1, 2, 3.0), (1, 2, 2, 3.0), (1, 3, 3, 0.0)]
    assert top_k.top_k(vectors.limit(0), vectors, 5).count() == 0
    assert top_k.top_k(vectors, vectors.limit(0), 5).count() == 0


def test_one_vector_in_most_rows(spark):
    vectors = spark.createDataFrame([(i, "x", [1.0, float(i == 99)], None) for i in range(100)], SCHEMA)
    found = top_k.top_k(vectors.where("vec_id in (0, 99)"), vectors, 4).collect()
    assert sorted((r.query_id, r.vec_id) for r in found) == [(0, 1), (0, 2), (0, 3), (0, 4), (99, 0), (99, 1), (99, 2), (99, 3)]
