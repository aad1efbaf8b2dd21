"""Vector search against all inner products, on vectors made for the test."""

import numpy as np

from starlathe.llm import vector_search

SCHEMA = "vec_id long, vector array<long>, score string"


def all_matches(queries, entries, k):
    found = set()
    for own, query in queries:
        scores = sorted((-sum(a * b for a, b in zip(query, vector)), i) for i, vector in entries if i != own)[:k]
        found |= {(own, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    return found


def test_matches_equal_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PAGE", 100)
    monkeypatch.setattr(vector_search, "NODE", 10)
    monkeypatch.setattr(vector_search, "QUERIES", 20)
    rng = np.random.default_rng(4)
    centres = rng.integers(-60, 60, (5, 8))
    vectors = [(int(i) + 2 ** 60, [int(x) for x in centres[i % 5] + rng.integers(-4, 5, 8)]) for i in range(900)]
    vectors += [(i, [9, 9, 9]) for i in range(300)]  # one very common, shorter vector
    queries = vectors[::20] + [(-1, [0] * 8)]
    frame = lambda rows: spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)
    found = vector_search.top_matches(frame(queries), frame(vectors), k=7).collect()
    assert len(found) == 7 * len(queries) and {tuple(r) for r in found} == all_matches(queries, vectors, 7)


def test_nodes_that_cannot_hold_a_match_are_not_read(monkeypatch):
    monkeypatch.setattr(vector_search, "NODE", 10)
    rng = np.random.default_rng(1)
    rows = np.repeat(np.eye(6) * 50, 50, 0) + rng.integers(0, 3, (300, 6))
    space = vector_search.Space(6, float((rows ** 2).sum(1).max()))
    page = vector_search.Page(space, np.arange(300), rows)
    read = []
    page.nodes = [(parents, ids, type("Rows", (), {"__getitem__": lambda self, part, own=own: read.append(len(own[part])) or own[part]})())
                  for parents, ids, own in page.nodes]
    scores, ids = page.best(-1, rows[0], space.from_queries(rows[:1], page.routes)[0], np.inf, 5)
    assert list(scores) == sorted(rows @ rows[0], reverse=True)[:5] and sum(read) < 150


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, []), (None, [1.0, 1.0]), (7, [-0.01])]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 64)
    found = {tuple(r) for r in vector_search.top_matches(vectors, vectors, k=20).collect()}
    assert found == {(1, 1, 6, 0), (1, 2, 7, -64), (6, 1, 1, 0), (6, 2, 7, 0), (7, 1, 6, 0), (7, 2, 1, -64)}
    assert vector_search.top_matches(vectors.limit(0), vectors).count() == vector_search.top_matches(vectors, vectors.limit(0)).count() == 0
