"""Event-invitation jobs: SQL statements where exact, Python twins for graph search and Q values."""

from __future__ import annotations

from collections import deque

import pytest
from pyspark.sql import functions as F

from mercata.plans import events
from tests.oracle import assert_same, duckdb_result

CASES = [
    (events.event_interaction_matrix, events.EVENT_INTERACTION_MATRIX_SQL, ["user_id", "event_id"]),
    (events.member_profiles, events.MEMBER_PROFILES_SQL, ["user_id"]),
    (events.cooccurring_member_pairs, events.COOCCURRING_MEMBER_PAIRS_SQL, ["user_a", "user_b"]),
    (events.member_profile_similarity, events.MEMBER_PROFILE_SIMILARITY_SQL, ["user_a", "user_b"]),
    (events.meetup_content_similarity, events.MEETUP_CONTENT_SIMILARITY_SQL, ["event_a", "event_b"]),
    (events.meetup_popularity, events.MEETUP_POPULARITY_SQL, ["event_id"]),
    (events.member_neighbour_scores, events.MEMBER_NEIGHBOUR_SCORES_SQL, ["user_id", "event_id"]),
    (events.missing_report, events.MISSING_REPORT_SQL, ["column_name"]),
    (events.replay_sample, events.REPLAY_SAMPLE_SQL, ["draw"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql, key):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), sql, tables, key, rel=1e-9, abs_=1e-12)


def test_friend_graph_hops_brute_force(spark, odd_dir):
    members = duckdb_result("SELECT user_id, friends FROM members", odd_dir)
    ids = set(members["user_id"])
    adj: dict = {u: set() for u in ids}
    for u, friends in members.itertuples(index=False):
        for f in (friends or "").split(" "):
            if f.isdigit() and int(f) in ids and int(f) != u:
                adj[u].add(int(f))
                adj[int(f)].add(u)
    sources = set(duckdb_result("SELECT DISTINCT user_id FROM meetups", odd_dir)["user_id"]) & ids
    dist = {s: 0 for s in sources}
    queue = deque(sorted(sources))
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    src = {s: s for s in sources}
    for node in sorted(dist, key=lambda n: dist[n]):
        if dist[node] > 0:
            src[node] = min(src[p] for p in adj[node] if dist.get(p) == dist[node] - 1)
    got = {r.user_id: (r.hops, r.source, r.predecessor) for r in events.friend_graph_hops(spark, odd_dir).collect()}
    want = {n: (d, src[n], None if d == 0 else min(p for p in adj[n] if dist.get(p) == d - 1))
            for n, d in dist.items()}
    assert got == want


def test_action_values_brute_force(spark, odd_dir):
    t = events.transitions(events.table(spark, odd_dir, "events")).toPandas()
    keys = sorted(set(zip(t.state, t.action)))
    q = {k: 0.0 for k in keys}
    for _ in range(events.Q_ROUNDS):
        new = {}
        for k in keys:
            rows = t[(t.state == k[0]) & (t.action == k[1])]
            targets = []
            for r in rows.itertuples():
                nxt = [q[x] for x in keys if x[0] == r.next_state]
                targets.append(r.reward + (0.0 if r.terminal else events.GAMMA * (max(nxt) if nxt else 0.0)))
            new[k] = q[k] + events.ALPHA * (sum(targets) / len(targets) - q[k])
        q = new
    got = {(r.state, r.action): r for r in events.action_values(spark, odd_dir).collect()}
    assert set(got) == set(keys)
    for k in keys:
        assert got[k].q == pytest.approx(q[k], abs=1e-12)
        best = min((x for x in keys if x[0] == k[0]), key=lambda x: (-q[x], x[1]))
        assert got[k].greedy == (best == k)


def test_impute_and_drop_incomplete(spark, odd_dir):
    imputed = events.impute_members(spark, odd_dir)
    n = duckdb_result("SELECT count(*) AS n FROM members", odd_dir)["n"][0]
    assert imputed.count() == n
    assert imputed.filter(F.col("gender").isNull() | F.col("locale").isNull()).count() == 0
    assert imputed.filter(F.col("gender").isin("", "None")).count() == 0
    kept = {r.user_id for r in events.drop_incomplete_members(spark, odd_dir).collect()}
    raw = duckdb_result("SELECT * FROM members", odd_dir)
    for row in raw.itertuples(index=False):
        d = row._asdict()
        bad = any(v is None or (isinstance(v, float) and v != v) or str(v).strip() in ("None", "?")
                  or (str(v).strip() == "" and c != "friends") for c, v in d.items())
        assert (d["user_id"] in kept) == (not bad)


def test_interest_model_on_holdout(spark, sf_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    out = events.event_interest_model(spark, sf_dir)
    assert out.count() == out.select("user_id", "event_id").distinct().count()
    assert out.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator().evaluate(
        out.select(F.col("probability").alias("rawPrediction"), F.col("label").cast("double").alias("label")))
    assert auc >= 0.5


def test_friend_influence_and_features_cover_every_pair(spark, sf_dir):
    infl = events.friend_influence(spark, sf_dir)
    assert infl.count() == duckdb_result("SELECT count(DISTINCT user_id) AS n FROM members", sf_dir)["n"][0]
    feats = events.event_recommendation_features(spark, sf_dir)
    assert feats.count() == events.interactions(events.table(spark, sf_dir, "event_responses")).count()
    assert feats.filter(F.col("user_reco").isNull()).count() == 0


def test_friend_features_worked_example(spark):
    # 1 and 2 are friends, and so are 1 and 3. Interest: 1 has 1, 2 has 3, 3 has none.
    links = spark.createDataFrame([(1, 2), (2, 1), (1, 3), (3, 1)], "src bigint, dst bigint")
    scores = spark.createDataFrame([(1, 9, 1), (2, 8, 1), (2, 9, 1), (2, 7, 1)], "user_id bigint, event_id bigint, score int")
    got = {r.user_id: (r.friend_share, r.influence) for r in events.friend_features(links, scores).collect()}
    # Link 1-2 weighs 4 and link 1-3 weighs 1. Friends 2 and 3 give all to 1, who gives 4/5 and 1/5.
    assert got == {1: (0.5, 2.0), 2: (0.25, 0.8), 3: (0.25, 0.2)}


def test_event_property_similarity_brute_force(spark, sf_dir):
    import hashlib

    import numpy as np

    code = lambda t: -1 if t is None or not t.strip(" ") else int(hashlib.sha224(t.encode()).hexdigest()[:4], 16)
    rows = spark.read.parquet(f"{sf_dir}/meetups.parquet").collect()
    answered = set(duckdb_result("SELECT DISTINCT event_id FROM event_responses", sf_dir)["event_id"])
    values = np.array([[int(r.start_time[:4]) * 100 + int(r.start_time[5:7]), *map(code, (r.city, r.state, r.zip, r.country)),
                        r.lat or 0, r.lng or 0] for r in rows], float)
    total = np.abs(values[[r.event_id in answered for r in rows]]).sum(axis=0)
    scaled = {r.event_id: v for r, v in zip(rows, values / np.where(total > 0, total, np.inf))}
    got = {(r.event_a, r.event_b): r.sim for r in events.event_property_similarity(spark, sf_dir).collect()}
    want = duckdb_result(events.EVENT_PROPERTY_PAIRS_SQL, sf_dir)
    assert set(got) == set(want.itertuples(index=False, name=None)) and got
    for (a, b), sim in got.items():
        x, y = scaled[a], scaled[b]
        assert abs(sim - (np.corrcoef(x, y)[0, 1] if x.std() and y.std() else 0)) < 1e-9


def test_friend_features_broadcast_no_table_of_members(spark):
    links = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 2)], "src long, dst long")
    scores = spark.createDataFrame([(1, 1), (3, -1)], "user_id long, score int")
    found = events.friend_features(links, scores)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.user_id: (r.friend_share, r.influence) for r in found.collect()} == {1: (0.25, 0.5), 2: (0.5, 0.0), 3: (0.25, -0.5)}
