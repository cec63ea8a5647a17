"""Word passage removal against a direct statement of its rule."""

import random
import re

from mercata.llm.substring_dedup import remove_repeated_words

SCHEMA = "doc_id bigint, text string, suffix string"


def brute_force(rows, size):
    first, out = {}, {}
    for doc, text in sorted({(r[0], r[1] or "") for r in rows if r[0] is not None}):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            if first.setdefault(tuple(words[i:i + size]), doc) < doc:
                gone[i:i + size] = [True] * size
        out[doc] = [w for w, g in zip(words, gone) if not g]
    return out


def corpus(seed=3):
    """Texts made up for the test: shared passages, copies, edits, odd white space."""
    rng = random.Random(seed)
    words = ["alpha", "été", "gamma", "straße", "of", "the", "a b", "日本", "x"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(30)) for _ in range(n))
    passages = [prose(40) for _ in range(4)]
    rows = []
    for i in range(80):
        text = prose(rng.randrange(0, 50))
        for _ in range(rng.randrange(3)):
            text += "\n\t" + rng.choice(passages)[rng.randrange(80):] + "\x0b " + prose(rng.randrange(5))
        rows.append((i * 7, text, "x"))
    rows += [(1, rows[20][1], None), (2, "la " * 60, None), (3, " la" * 50, None), (4, None, None), (5, " \n", None)]
    near = rows[31][1].split(" ")
    return rows + [(1000 + i, " ".join(near[:i] + ["new"] + near[i:]), "near") for i in range(30)]


def test_matches_brute_force(spark):
    rows = corpus()
    got = {r.doc_id: r for r in remove_repeated_words(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for doc, kept in brute_force(rows, 13).items():
        assert re.findall(r"[^\x20\x09-\x0D]+", got[doc].kept) == kept, doc
        assert got[doc].n_words - sum(s.end - s.start for s in got[doc].spans) == len(kept)


def test_text_without_repeats_keeps_its_layout(spark):
    rows = [(1, "  one\n\ntwo\tthree ", None), (1, "  one\n\ntwo\tthree ", None), (None, "w " * 40, None), (8, "w " * 40, None)]
    got = remove_repeated_words(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.kept for r in got) == sorted(r[1] for r in rows)
    assert remove_repeated_words(spark.createDataFrame([], SCHEMA)).count() == 0
