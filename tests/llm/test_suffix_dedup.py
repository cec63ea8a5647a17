"""Byte-level passage removal against a direct statement of its rule."""

import hashlib
import random

from mercata.llm.suffix_dedup import remove_repeated_bytes

SCHEMA = "doc_id bigint, text string, doc string"


def brute_force(rows, length):
    seen, out = set(), {}
    for doc, text in sorted({(r[0], r[1]) for r in rows if r[0] is not None}):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            if raw[i:i + length] in seen:
                gone[i:i + length] = [True] * length
            seen.add(raw[i:i + length])
        out[doc] = bytes(b for b, g in zip(raw, gone) if not g)
    return out


def corpus(seed=5):
    """Texts made up for the test: shared passages, copies, edits, periodic and accented text."""
    rng = random.Random(seed)
    words = ["alpha", "été", "gamma", "straße", "of", "the", "zeta", "日本", "x"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(n))
    passages = [prose(30) for _ in range(4)]
    rows = []
    for i in range(60):
        text = prose(rng.randrange(0, 60))
        for _ in range(rng.randrange(3)):
            text += rng.choice(passages)[rng.randrange(40):] + prose(rng.randrange(5))
        rows.append((i * 7, text, "x"))
    rows += [(1, rows[20][1], "copy"), (2, "ab" * 300, None), (3, "b" + "ab" * 200, None), (4, None, None), (5, "", None)]
    near = rows[30][1].replace("alpha", "omega", 1)
    return rows + [(1000 + i, near[:i * 3] + "!" + near[i * 3:], "near") for i in range(20)]


def test_matches_brute_force(spark):
    rows = corpus()
    got = {r.doc_id: r for r in remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = brute_force(rows, 100)
    assert len(got) == len(rows)
    for doc, kept in want.items():
        assert hashlib.sha256(got[doc].kept).digest() == hashlib.sha256(kept).digest(), doc
        assert got[doc].n_bytes - sum(s.end - s.start for s in got[doc].spans) == len(kept)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "a passage made up for this test " * 3 + "with an end of its own, long enough to repeat as a whole"
    rows = [(3, text, None), (3, text, None), (None, text, None), (9, text, None)]
    got = sorted((r.doc_id or 0, len(r.kept)) for r in remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect())
    kept = len(brute_force([(3, text)], 100)[3])
    assert got == [(0, len(text)), (3, kept), (3, kept), (9, 0)]
    assert remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
