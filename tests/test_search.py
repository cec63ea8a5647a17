"""Search-relevance jobs: SQL statements where exact, Python twins for the word-level rules."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from mercata.operators import product_text as pt


def _norm(s: str | None) -> str:
    s = re.sub(r"[^\w]|_", " ", (s or "").lower())
    return " ".join(s.split())


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _overlap(term: str, title: str) -> float:
    total = 0.0
    field_words = set(title.split())
    for w in term.split():
        if w in title:
            total += 1
        elif total == 0 and len(w) > 3 and sum(1 for z in field_words if _lev(w, z) <= 1) >= 2:
            total += 0.5
    return total


def test_product_text_examples(spark):
    examples = {
        "3 indoor lights": "3 indoor lights", "2 interior doors": "2 interior doors", "6' door": "6 foot door",
        '3/4 in. x 10 ft. Pipe': "3/4 inch xby 10 foot pipe", '24" by 36" Mirror': "24 inch xby 36 inch mirror",
        "3x4 board, 12pack": "3 xby 4 board 12 pack", "1,200 sq. ft. heater": "1200 square foot heater",
        "2.5-gal. bucket/lid": "2.5 gallon bucket lid", "90° elbow ½ in": "90 degree elbow 1/2 inch", "120V 60-Watt bulb": "120 volt 60 watt bulb",
        "Three stone someone": "3 stone someone", "2 in the box": "2 in the box", "": "", None: None,
    }
    df = spark.createDataFrame([(k, v) for k, v in examples.items()], "text string, want string")
    for r in df.select("text", "want", pt.normal_form(F.col("text")).alias("got")).collect():
        assert r.got == r.want, r.text


def test_spelling_is_mended_from_titles(spark):
    rows = [(1, "toliet seat", "toilet seat"), (2, "vynyl floor", "vinyl floor"), (3, "toilet", "toilets and toilet brush"), (4, None, "x")]
    pairs = spark.createDataFrame(rows, "id bigint, q string, t string")
    fixes = pt.spelling_fixes(F.col("q"), F.col("t"), pairs)
    assert dict(fixes.collect()) == {"toliet": "toilet", "vynyl": "vinyl"}
    assert {r.id: r.q for r in pt.mend(pairs, "id", "q", fixes).collect()} == {1: "toilet seat", 2: "vinyl floor", 3: "toilet", 4: None}
