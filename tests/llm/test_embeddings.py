"""Vector links and exact search against all pairs."""

import numpy as np

from mercata.llm import embedding_dedup
from mercata.llm.embedding_dedup import near_vectors
from mercata.llm.exact_search import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string"
INF = float("inf")


def corpus():
    rng = np.random.default_rng(4)
    base = rng.standard_normal((700, 24))
    base[200:350] = base[200] + 0.12 * rng.standard_normal((150, 24))  # a crowd
    base[350:380] = base[20:50] + 0.1 * rng.standard_normal((30, 24))
    base[400] = base[401] = base[402]
    rows = [(int(i) * 10, [float(np.float32(x)) for x in v], i % 2, "x") for i, v in enumerate(base)]
    odd = [None, [], [0.0] * 24, [1.0, None] * 12, [1.0, INF] * 12, [float("nan")] * 24, [2.0] * 7]
    return rows + [(1 + i, v, 0, None) for i, v in enumerate(odd)] + [(9, rows[0][1], None, None)]


def valid(v):
    return v is not None and all(x is not None and np.isfinite(x) for x in v)


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF", 64)  # so that small data is split and compared in blocks
    rows = corpus()
    want_links, name = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    some = [r for r in rows if valid(r[1]) and any(r[1]) and r[2] is not None and len(r[1]) == 24]
    unit = np.array([r[1] for r in some]); unit /= np.linalg.norm(unit, axis=1)[:, None]
    pairs = [(some[a][0], some[b][0]) for a, b in np.argwhere(np.triu(unit @ unit.T >= 0.98, 1)) if some[a][2] == some[b][2]]
    for a, b in pairs:
        want_links[a] += 1
        want_links[b] += 1
    for _ in range(len(rows)):
        before = dict(name)
        for a, b in pairs:
            name[a] = name[b] = min(name[a], name[b])
        if name == before:
            break
    got = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(pairs) > 1000 and {r.vec_id: r.n_links for r in got} == want_links
    assert {r.vec_id: r.component_id for r in got} == name and all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_search_matches_brute_force(spark):
    rows = corpus()
    frame = spark.createDataFrame(rows + rows[:3], SCHEMA)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_vectors(frame.where("vec_id % 50 < 10"), frame).collect()}
    whole = {r[0]: [int(np.floor(256 * x)) for x in r[1]] for r in rows if valid(r[1])}
    want = {}
    for q in (q for q in whole if q % 50 < 10):
        best = sorted((-sum(x * y for x, y in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(best)}
    assert got == want


def test_empty_and_tiny_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_vectors(empty).count() == 0 and nearest_vectors(empty, empty).count() == 0
    tiny = spark.createDataFrame([(1, [1.0], 0, None), (None, [1.0], 0, None), (2, [1e30], 0, None)], SCHEMA)
    assert sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in near_vectors(tiny).collect()) == [
        (0, 0, None, True), (1, 1, 1, True), (2, 1, 1, False)]
    assert [(r.query_id, r["rank"], r.vec_id) for r in nearest_vectors(tiny, tiny).orderBy("query_id").collect()] == [(1, 1, 2), (2, 1, 1)]
