"""License detection on hand-written statements, and base phrases against plain search."""

import random
import re

from pyspark.sql import functions as F

from mercata.llm import licenses

SCHEMA = "doc_id bigint, text string, words string"


def found(spark, texts):
    rows = licenses.license_statements(spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)).collect()
    return {r.doc_id: (r.n_words, {d.label for d in r.detections if not d.base}, sorted((d.start, d.label) for d in r.detections if d.base)) for r in rows}


def test_statements(spark):
    got = found(spark, [
        "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.", "Released under the MIT License.",
        "This work is licensed under the GNU General Public License, version 3.", "// SPDX-License-Identifier: BSD-3-Clause",
        "My driving licence was permitted by the summit licensee.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        None, "", "É\x7fMIT-LICENSE\nmit license"])
    assert got[0] == (8, {"apache-2.0"}, [(3, "apache")]) and got[1][1] == {"cc-by-nc"}
    assert got[2] == (5, {"mit"}, [(3, "mit")]) and got[3] == (12, {"gpl-3.0"}, [(7, "gpl")])
    assert got[4][1] == {"bsd-3-clause"} and got[5][1:] == (set(), []) and got[6][1] == {"mit"}
    assert got[7] == got[8] == (0, set(), []) and got[9] == (5, {"mit"}, [(1, "mit"), (3, "mit")])


def test_spellings(spark):
    want = {
        "Licensed under the GPL v3": "gpl-3.0", "GPLv2": "gpl-2.0", "General Public License v3": "gpl-3.0", "released under the GNU GPL 3": "gpl-3.0",
        "GNU General Public License (GPL) version 2": "gpl-2.0", "GPL-2.0-only": "gpl-2.0", "distributed under the LGPLv2.1": "lgpl-2.1",
        "GNU Lesser General Public License v3.0": "lgpl-3.0", "AGPLv3": "agpl-3.0", "MPL v2.0": "mpl-2.0", "Mozilla Public License 2.0": "mpl-2.0",
        "released under the GPL": "gpl", "licensed under the LGPL": "lgpl", "the MPL license": "mpl", "GNU Lesser General Public Licence": "lgpl",
        "released under the Mozilla Public License": "mpl", "covered by the GPL": "gpl", "released under Apache 2.0": "apache-2.0",
        "available under CC BY-SA 4.0": "cc-by-sa", "published by MIT": None, "provided by Apache 2.4": None, "a simple example of GPL gas": None,
        "released under Ruby": None, "Licensed under GPL 3.0": "gpl-3.0", "licensed under the Mozilla Public License 2.0": "mpl-2.0"}
    got = found(spark, list(want))
    assert {text: got[i][1] for i, text in enumerate(want)} == {text: {label} - {None} for text, label in want.items()}


def test_base_phrases_match_plain_search(spark):
    rng = random.Random(5)
    texts = [rng.choice(["", " "]).join(rng.choice(["MIT", " license", "Apache", "general ", "public", " ", "-", "é", "x ", "\n"]) for _ in range(n))
             for n in [3, 10, 50] * 30 + [20_000]]
    got = found(spark, texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        want = sorted((at, label) for phrase, label in licenses.BASE.items() for at in range(len(words))
                      if words[at:at + len(phrase.split())] == phrase.split())
        assert got[i][0] == len(words) and got[i][2] == want


def test_documents_without_python(spark, sf_dir):
    rows = licenses.document_licenses(spark, sf_dir)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert rows.where(F.col("n_base") > 0).count() > 5 and rows.where("score < 0 or score > 1").count() == 0
