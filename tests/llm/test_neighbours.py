"""Nearest vectors against comparing all with all."""

import numpy as np
import pytest

from postlens.llm.neighbours import Forest, nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<double>, score string, block int"


def exact(ids, vectors, query, own, k):
    scores = (vectors * query).sum(axis=1)
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != own][:k]
    return [(ids[i], scores[i]) for i in order]


def made(kind: str, n: int) -> np.ndarray:
    draw = np.random.default_rng(n)
    if kind == "alike in all directions":
        return draw.standard_normal((n, 32))
    spread = draw.standard_normal((n // 40, 32))[draw.integers(n // 40, size=n)] + 0.1 * draw.standard_normal((n, 32))
    return spread if kind == "in groups" else spread * draw.uniform(0.1, 3, (n, 1))


@pytest.mark.parametrize("kind", ["alike in all directions", "in groups", "of all lengths"])
def test_recall(kind):
    vectors, ids = made(kind, 8000), np.arange(8000) * 3
    asked = np.arange(0, 8000, 40)
    rows, near, scores = Forest(ids, vectors, 24).search(vectors[asked], ids[asked], 20, 0.05)
    hits = 0
    for i, at in enumerate(asked):
        best = dict(exact(ids, vectors, vectors[at], ids[at], 20))
        got = dict(zip(near[rows == i].tolist(), scores[rows == i]))
        assert len(got) == 20 and ids[at] not in got
        hits += len(best.keys() & got.keys())
    assert hits / (20 * len(asked)) >= 0.94


def test_few_candidates_for_grouped_vectors(monkeypatch):
    from postlens.llm import neighbours

    compared, compare = [0], neighbours._Found.compare
    monkeypatch.setattr(neighbours._Found, "compare", lambda self, rows, columns: (compared.__setitem__(0, compared[0] + len(rows) * len(columns)), compare(self, rows, columns)))
    vectors, ids = made("in groups", 20000), np.arange(20000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    Forest(ids, vectors, 24).search(vectors[:500], ids[:500], 20, 0.05)
    assert compared[0] < 0.2 * 500 * 20000


def test_odd_vectors_and_ties(spark, folder):
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in draw.integers(-1, 2, 6)]) for i in range(300)]
    rows += [(i, [1.0, 0.5, 0.0, 0.0, 2.0, 1.0]) for i in range(300, 400)]  # equal ones
    good = [(i, v) for i, v in rows if any(v)]
    odd = [None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0], [2.0, 1.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(3)
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 7 = 0 or vec_id >= 1000"), folder, k=20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    ids, vectors = np.array([i for i, _ in good]), np.array([v for _, v in good])
    expected = {i: exact(ids, vectors, np.array(v), i, 20) for i, v in good if i % 7 == 0}
    expected |= {1006: [(1007, 4.0)], 1007: [(1006, 4.0)]}
    # So few vectors are all compared, so that nothing is missed.
    assert got == expected


def test_an_empty_table_gives_no_rows(spark, folder):
    none = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(none, none, folder).collect() == []
