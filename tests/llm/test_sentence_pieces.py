"""N-best segmentation against all segmentations, and exact round trips."""

import itertools
import random
import tracemalloc

from mercata.llm.sentence_pieces import Pieces, decode_texts, encode_texts

TOY = (("a", -1.0, 300), ("b", -1.5, 301), (" ", -2.0, 302), ("ab", -2.2, 303), ("ba", -2.0, 304), (" a", -2.5, 305), ("aba", -3.1, 306))


def all_segmentations(text, coder):
    if not text:
        return [(0.0, ())]
    out = []
    for n in range(1, len(text) + 1):
        if text[:n] in coder.vocabulary:
            score, number = coder.vocabulary[text[:n]]
            out += [(score + s, (number, *ids)) for s, ids in all_segmentations(text[n:], coder)]
    if text[0] not in coder.vocabulary:
        out += [(coder.by_byte + s, (*(coder.byte_ids[b] for b in text[0].encode()), *ids)) for s, ids in all_segmentations(text[1:], coder)]
    return out


def test_best_segmentations_match_enumeration():
    rng, coder = random.Random(1), Pieces(TOY, tuple(range(256)), 4)
    for _ in range(60):
        text = "".join(rng.choice("aab é") for _ in range(rng.randrange(1, 9)))
        every = {ids: s for s, ids in all_segmentations(" " + text, coder)}
        want = sorted(-s for s in every.values())
        (found, scores, exact), = coder.encode([text])
        # Words are cut apart, so only segmentations within words count; the toy pieces never cross one.
        assert all(abs(a + b) < 1e-9 for a, b in zip(scores, want)) and len(scores) == min(4, len(want))
        found = [tuple(ids.tolist()) for ids in found]
        assert len(set(found)) == len(scores) and all(abs(every[ids] - s) < 1e-9 for ids, s in zip(found, scores))
        assert exact and all(coder.decode(ids) == text for ids in found)


def test_round_trip_of_odd_texts(spark):
    texts = ["Hello  world\n\tx ", " ", "", None, "▁ literal mark", "日本語 🎉", "a" * 5000, "word " * 20000, "\x00\x7f"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "x", None)], "doc_id bigint, text string, ids string")
    encoded = encode_texts(docs)
    rows = encoded.collect()
    assert len(rows) == len(texts) + 1 and all(r.exact for r in rows)
    assert all(list(r.scores) == sorted(r.scores, reverse=True) for r in rows)
    assert {r.doc_id: r.text for r in decode_texts(encoded).collect() if r.doc_id is not None} == {i: t or "" for i, t in enumerate(texts)}
    assert all(len(r.segmentations) == len(r.scores) and r.segmentations[0] == r.ids for r in rows)
    each = encoded.where("doc_id IS NOT NULL").selectExpr("doc_id", "explode(segmentations) AS ids")
    assert {(r.doc_id, r.text) for r in decode_texts(each).collect()} == {(i, t or "") for i, t in enumerate(texts)}
    assert max(len(r.segmentations) for r in rows) == 3
    assert encode_texts(docs.limit(0)).count() == 0


def test_held_words_take_little_memory():
    coder = Pieces(TOY, tuple(range(256)), 3)
    words = {"".join(w) for w in itertools.product("ab", repeat=13)}
    tracemalloc.start()
    coder.prepare(words)
    held = tracemalloc.get_traced_memory()[0] / len(words)
    tracemalloc.stop()
    assert len(coder.held) == len(words) and held < 250
    (found, _, exact), = coder.encode(["aabab \ud800 x"])  # a lone surrogate, made up, can't be spelled in bytes
    assert len(found) == 3 and not exact
