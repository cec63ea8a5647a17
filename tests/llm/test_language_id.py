"""Language identification: automaton and parse against plain search, and accuracy on held-out documents."""

import random

from mercata.llm.language_id import Parser, _automaton, document_languages, identify, learn, normalise
from mercata.llm.worker_memory import kept


def test_automaton_accepts_substrings_only():
    rng = random.Random(2)
    for _ in range(30):
        text = "".join(rng.choice("abc") for _ in range(40))
        edges = _automaton(text)
        for _ in range(200):
            word, state = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 9))), 0
            for char in word:
                state = edges[state].get(char, -1) if state >= 0 else -1
            assert (state >= 0) == (word in text)


def test_phrases_match_plain_search():
    rng = random.Random(3)
    sample = "".join(rng.choice("abcd ") for _ in range(300))
    texts = ["".join(rng.choice("abcdz ") for _ in range(n)) for n in (1, 5, 100, 250)]
    got = Parser((("x", sample),)).costs(texts)[:, 0]
    for text, cost in zip(texts, got):
        text, phrases, held = normalise(text), 1, ""
        for char in text:
            if held + char not in sample:
                phrases, held = phrases + 1, char if char in sample else ""
            else:
                held += char
        assert round(cost / Parser((("x", sample),))._bits[0]) == phrases


def test_accuracy_on_held_out_documents(spark, sf_dir):
    truth = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf_dir).where("held_out").join(truth, "doc_id").where("lang is not null").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, lang string, id string"
    docs = spark.createDataFrame([(1, "the cat and the dog", "en", None), (2, "der Hund und die Katze", "de", None),
                                  (3, None, "de", None), (4, " 12 !", None, None), (None, "the dog", None, None), (5, "日本" * 9000, None, None),
                                  (6, "½ ² ①", None, None)], schema)
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, learn(docs)).collect()}
    assert got[1][0] == "en" and got[2][0] == "de" and got[None][0] == "en" and got[3] == got[4] == got[6] == ("und", 0)
    assert got[5][0] in ("en", "de")
    assert {r.lang_pred for r in identify(docs, learn(docs.limit(0))).collect()} == {"und"}


def test_workers_keep_one_thing():
    built = []
    make = lambda name: built.append(name) or name
    assert [kept(make, name) for name in "aabab"] == list("aabab") and built == list("abab")
