"""Near-duplicate components against all pairs of shingle sets."""

import random
import re

from mercata.llm.components import components
from mercata.llm.minhash_dedup import near_duplicates

SCHEMA = "doc_id bigint, text string, a string"


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {r[0]: shingle_set(r[1]) for r in rows if r[0] is not None}
    name = {d: d for d in sets}
    ids = sorted(sets)
    changed = True
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return {d: (len(sets[d]), name[d], name[d] == d) for d in sets}


def corpus(seed=8):
    """Texts made up for the test: chains of edits, copies, a passage that most texts share."""
    rng = random.Random(seed)
    prose = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(99)) for _ in range(n)]
    common, rows = prose(40), []
    for family in range(12):
        text = prose(rng.choice([4, 12, 80, 200]))
        for copy in range(15):
            rows.append((family * 100 + rng.randrange(100) + len(rows) * 5000, " ".join(text), "x"))
            text = list(text)
            text[rng.randrange(len(text))] = "edit" + str(rng.randrange(999))
    rows += [(7_000_000 + i, " ".join(common + prose(30)), "y") for i in range(60)]
    return rows + [(1, rows[5][1].upper(), None), (2, None, None), (3, " \n", None), (4, "", None), (5, "one", None), (6, "ONE", None)]


def test_matches_all_pairs(spark):
    rows = corpus()
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows)


def test_odd_rows(spark):
    rows = [(3, "a b c d e f", None), (3, "a b c d e f", None), (None, "a b c d e f", None), (9, "a b c d e f", None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [
        (0, None, True), (3, 3, True), (3, 3, True), (9, 3, False)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 240)] + [(7, 7), (None, 5), (300, 5)]
    got = dict(components(spark.createDataFrame(links, "x bigint, y bigint"), "x", "y").collect())
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, 300, *range(200, 240)]}
