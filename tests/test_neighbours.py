"""Nearest neighbours against all distances."""

import numpy as np

from mercata.operators import neighbours

SCHEMA = "name bigint, v array<double>, label int"


def brute_force(rows, queries, k):
    usable = lambda side: [(i, np.array(v)) for i, v, _ in side if v and None not in v and np.isfinite(v).all()]
    found = set()
    for q, x in usable(queries):
        near = sorted((float(np.sqrt(((y - x) ** 2).sum())), i) for i, y in usable(rows))[:k]
        found |= {(q, rank, i) for rank, (_, i) in enumerate(near, 1)}
    return found


def test_matches_all_distances(spark, monkeypatch):
    """Clusters, a vector that many rows share, and unusable vectors, in blocks small enough for skipping."""
    for name, value in {"SAMPLE": 60, "CENTRES": 8, "BLOCK": 50, "STEP": 16}.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(centre, 0.1, (60, 5)) for centre in rng.normal(0, 3, (8, 5))] + [np.ones((120, 5))])
    data = [(int(i), [float(c) for c in points[i]], int(i) % 3) for i in rng.permutation(len(points))]
    odd = [(9001, None, 1), (9002, [1.0, None, 1.0, 1.0, 1.0], 1), (9003, [float("nan")] * 5, 1), (9004, [float("inf")] * 5, 1)]
    rows, queries = data[150:] + odd, data[:150] + odd
    got = neighbours.nearest(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(queries, SCHEMA), 3, "name", "v")
    assert {(r.query, r["rank"], r.id) for r in got.collect()} == brute_force(rows, queries, 3)


def test_votes_and_few_rows(spark):
    rows = spark.createDataFrame([(1, [0.0], 7), (2, [1.0], 8), (3, [1.5], 8), (4, [90.0], 5)], SCHEMA)
    queries = spark.createDataFrame([(1, [0.1], 0), (2, None, 0), (3, [80.0], 0)], SCHEMA)
    label = lambda frame, k: {r.name: r.predicted for r in neighbours.vote(frame, queries, k, "name", "v", "label").collect()}
    assert label(rows, 3) == {1: 8, 2: None, 3: 8}
    assert label(rows, 2) == {1: 7, 2: None, 3: 5}  # a tie goes to the nearer row
    assert label(rows.where("name = 4"), 3) == {1: 5, 2: None, 3: 5}
    assert label(rows.where("false"), 3) == {1: None, 2: None, 3: None}
