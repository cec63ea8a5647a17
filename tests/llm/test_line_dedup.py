"""Common lines against a plain count of lines, on small texts made up for the tests."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from mercata.llm import line_dedup

BLANKS = " \t\n\x0b\x0c\r"


def plain(rows, least, min_chars=1, keep_first=False):
    """(lines, dropped lines, kept text) of every document, found by counting."""
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))
    holders, first = defaultdict(set), {}
    for at in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        for n, line in enumerate((at[1] or "").split("\n")):
            holders[key(line)].add((at[0], at[1] or ""))
            first.setdefault(key(line), (at, n))
    out = []
    for row in rows:
        lines = (row[1] or "").split("\n")
        goes = [len(key(x)) >= min_chars and len(holders[key(x)]) >= least and not (keep_first and first[key(x)] == (row, n)) for n, x in enumerate(lines)]
        out.append((row[0], len(lines), sum(goes), "\n".join(x for x, go in zip(lines, goes) if not go)))
    return sorted(out, key=str)


def found(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in rows], "doc_id bigint, text string, line int, dropped string")
    got = line_dedup.line_bitmaps(docs, **options).withColumn("kept", line_dedup.kept_lines(F.col("text"), F.col("dropped")))
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept) for r in got.collect()), key=str)


def test_lines_match_plain_count(spark):
    rng = random.Random(3)
    pool = ["Menu", " menu\t", "MENU\r", "", " ", "É", "é", "Home page", "home  page", "\x0bx", "x", " x", "one", "two"]
    rows = [(i, "\n".join(rng.choice(pool) if rng.random() < .8 else f"own {rng.random()}" for _ in range(rng.choice([1, 2, 5, 30])))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n"), (None, "menu\nnull id"), (None, "menu\nother text"), (5, "menu\nsame id"), (103, "\n".join(["menu"] * 5000 + ["x", "last"]))]
    rows += rows[:3]  # repeated rows
    for least in (2, 10, 30):
        assert found(spark, rows, min_documents=least) == plain(rows, least)
    assert found(spark, rows, min_documents=5, min_chars=4) == plain(rows, 5, 4)
    rows = [r for r in dict.fromkeys(rows) if r[0] is not None and r != (5, "menu\nsame id")]
    assert found(spark, rows, min_documents=2, keep_first=True) == plain(rows, 2, keep_first=True)


def test_empty_table(spark):
    assert found(spark, []) == []


def test_documents(spark, sf_dir):
    result = line_dedup.documents_without_common_lines(spark, sf_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    want = {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in plain(rows, 10)}
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in result.collect()} == want
    assert sum(gone for _, gone, _ in want.values()) > 0
