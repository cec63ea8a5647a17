"""Recommendations through similar members and songs, against plain loops over all pairs."""

from collections import defaultdict

import pytest

from mercata.plans import events


def ranked(scores, k):
    """The ``k`` best (id, score), ties to the smaller id."""
    return sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]


def near(pairs, k):
    lists = defaultdict(dict)
    for a, b, sim in pairs:
        lists[a][b] = lists[b][a] = sim
    return {a: ranked(others, k) for a, others in lists.items()}


def rows_of(found):
    out = defaultdict(list)
    for r in sorted(found.collect()):
        assert r[1] == len(out[r[0]]) + 1
        out[r[0]].append((r[2], r[3]))
    return out


def same(found, want):
    assert found.keys() == want.keys()
    for user, own in want.items():
        assert [i for i, _ in found[user]] == [i for i, _ in own] and [s for _, s in found[user]] == pytest.approx([s for _, s in own], abs=2e-9)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_meetups(spark, request, folder):
    tables = request.getfixturevalue(folder)
    sims = [(r.user_a, r.user_b, round(r.sim, 9)) for r in events.member_profile_similarity(spark, tables).collect()]
    answers = defaultdict(dict)
    for r in events.event_interaction_matrix(spark, tables).collect():
        answers[r.user_id][r.event_id] = r.score
    known = {r.event_id for r in spark.read.parquet(f"{tables}/meetups.parquet").select("event_id").collect()}
    want = {}
    for user, others in near([p for p in sims if p[2] > 0], 40).items():
        scores = defaultdict(float)
        for other, sim in others:
            for event, score in answers[other].items():
                scores[event] += sim * score
        if own := ranked({e: round(s, 9) for e, s in scores.items() if round(s, 9) > 0 and e in known and e not in answers[user]}, 10):
            want[user] = own
    assert want
    same(rows_of(events.meetup_recommendations(spark, tables)), want)
