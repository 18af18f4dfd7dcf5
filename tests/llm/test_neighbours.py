"""Nearest neighbours against all inner products."""

import numpy as np
import pytest

from shotline.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, rank int"


def expected(rows, queries, k):
    good = [(i, np.array(v, float)) for i, v in rows if v and i is not None and None not in v and len(v) == 8 and np.isfinite(np.array(v, float)).all() and any(v)]
    made = []
    for name, query in [x for x in good if x[0] in queries]:
        scores = sorted((-float(np.einsum("ij,ij->i", query[None], v[None])[0]), i) for i, v in good if i != name)
        made += [(name, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(made)


@pytest.fixture(scope="module")
def rows():
    """Invented vectors of many lengths: many equal ones, and rows that no search can use."""
    draw = np.random.default_rng(3)
    made = (draw.standard_normal((900, 8)) * draw.uniform(0.1, 3, (900, 1))).astype(np.float32)
    made[300:600] = made[300]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [1.0] * 7 + [float("inf")], [1.0] * 7 + [None], [1.0] * 9]
    return [(i, x.tolist()) for i, x in enumerate(made)] + [(2000 + i, x) for i, x in enumerate(odd)] + [(None, made[0].tolist())]


@pytest.mark.parametrize("per_pass", [10, 1000])
def test_a_certain_search_equals_all_inner_products(spark, rows, monkeypatch, per_pass):
    monkeypatch.setattr(neighbours, "SEGMENT_ROWS", 100)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 7)
    vectors = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=12, probability=1, queries_per_pass=per_pass)
    assert sorted(map(tuple, found.collect())) == expected(rows, range(0, 3000, 50), 12)


def test_fewer_vectors_than_asked_for_and_none(spark, rows):
    few = spark.createDataFrame([(i, v, "x", 1) for i, v in rows[:3]], SCHEMA)
    assert sorted(map(tuple, neighbours.nearest_neighbours(few, few).collect())) == expected(rows[:3], range(3), 20)
    assert neighbours.nearest_neighbours(few.limit(0), few).collect() == []
    assert neighbours.nearest_neighbours(few, few.limit(0)).collect() == []


def test_most_neighbours_are_found_among_few_candidates():
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((100, 32))
    vectors = centres[draw.integers(0, 100, 10_000)] + 0.3 * draw.standard_normal((10_000, 32))
    forest = neighbours.Forest(vectors, np.sqrt((vectors**2).sum(axis=1).max()), trees=64)
    scored = []
    products = forest._products
    forest._products = lambda queries, query, row, reach: scored.append(len(row)) or products(queries, query, row, reach)
    queries = vectors[:200]
    query, row, _ = forest.search(queries, np.ones((200, 10_000), bool), np.full(200, -np.inf), k=20, probability=0.9)
    best = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    assert np.mean([len(set(best[i]) & set(row[query == i])) / 20 for i in range(200)]) >= 0.9
    assert sum(scored) < 0.35 * 200 * 10_000
