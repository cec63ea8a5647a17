"""Collocations against plain counts of all phrases."""

import random
import re
from collections import Counter

from mercata.llm import collocations


def plain(rows, longest=3, least=10, covered=50):
    counts, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            n[lang] += len(words)
            counts.update((lang, words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    hidden = {(lang, words[i:i + k]) for (lang, words), a in found.items() for k in range(2, len(words)) for i in range(len(words) - k + 1)
              if 100 * a >= covered * counts[lang, words[i:i + k]]}
    out = set()
    for (lang, words), a in found.items():
        if (lang, words) not in hidden:
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k in range(1, len(words))
                                 for l, r in [(counts[lang, words[:k]], counts[lang, words[k:]])])
            out.add((lang, " ".join(words), a, l, r, n[lang], score))
    return out


def found(spark, rows, **options):
    docs = spark.createDataFrame([(lang, text, "clash", 1) for lang, text in rows], "lang string, text string, phrase string, a int")
    got = [tuple(r) for r in collocations.collocations(docs.repartition(3), **options).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_phrases_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BATCH_BYTES", 2000)
    rng = random.Random(4)
    signs = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r", " ! ", "\x0b", "-"]
    words = ["New", "new", "York", "york", "city", "É", "é", "a", "b", "\x00", "。", "x\x1c", " ", "the", "of"]
    text = lambda n: "".join(rng.choices(words, range(1, 16))[0] + rng.choice(signs) for _ in range(n))
    rows = [(rng.choice(["en", "de", None, "und", ""]), text(rng.choice([1, 3, 30, 200]))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("fr", "..."), ("fr", None)] + rows[:5] + [("en", "a a a a")] * 12
    want = plain(rows)
    assert len(want) > 100 and found(spark, rows) == want
    assert found(spark, rows, longest=4, least=5, covered=80) == plain(rows, 4, 5, 80)


def test_strength_is_exact(spark):
    rows = [(10**13 - 1, 10**13, 10**13 + 7), (3, 7, 11), (99_999_999_999_999,) * 3, (123_456_789_012, 123_456_789_013, 123_456_789_012)]
    got = spark.createDataFrame(rows, "a bigint, l bigint, r bigint").select("a", "l", "r", collocations.strength("a", "l", "r").alias("score")).collect()
    assert all(x.score == 1_000_000 * x.a * x.a // (x.l * x.r) for x in got)


def test_empty_tables(spark):
    assert found(spark, []) == set()
    assert found(spark, [("en", "only one")]) == set()


def test_documents(spark, sf_dir):
    got = [tuple(r) for r in collocations.document_collocations(spark, sf_dir).collect()]
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select("lang", "text").collect()
    want, of_lang = [], {}
    for row in plain(rows):
        of_lang.setdefault(row[0], []).append(row)
    for lang, own in of_lang.items():
        own.sort(key=lambda r: (-r[6], -r[2], r[1].encode()))
        want += [(lang, i + 1, *r[1:]) for i, r in enumerate(own[:2000])]
    assert sorted(got) == sorted(want) and got
