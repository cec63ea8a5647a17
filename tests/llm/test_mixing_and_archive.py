"""Fair source mixing, and the archive's exact round trip."""

import base64
import hashlib
import random
from fractions import Fraction
from itertools import islice

import pytest

from mercata.llm.archive import read_archive, write_archive
from mercata.llm.source_mixing import fair_slots, mix_sources


def test_every_slot_is_fair():
    rng = random.Random(6)
    cases = [[rng.random() ** 3 + 1e-9 for _ in range(n)] for n in (1, 2, 7, 40, 3000)]
    for weights in [*cases, [1 / 3, 2 / 3], [1e7] + [631.0] * 499]:
        total, slots = sum(map(Fraction, weights)), 100_000
        exact = [float(Fraction(w) / total) for w in weights]
        for slot, (source, block, at) in enumerate(islice(fair_slots(weights, [slots] * len(weights)), slots)):
            assert at == slot  # supplied before and after the slot
            assert abs(block - slot * exact[source]) < 1 + 1e-9 and abs(block + 1 - (slot + 1) * exact[source]) < 1 + 1e-9


def test_sources_that_run_out_leave_the_others_in_proportion():
    placed = list(fair_slots([0.5, 0.3, 0.2, 0.0], [10, 3000, 2000, 2]))
    assert sorted((i, j) for i, j, _ in placed) == [(i, j) for i, n in enumerate((10, 3000, 2000, 2)) for j in range(n)]
    assert [i for i, _, _ in placed[-2:]] == [3, 3] and all(a[2] < b[2] for a, b in zip(placed, placed[1:]))
    assert all(abs(j - slot * (0.3, 0.2)[i - 1]) < 1 + 1e-9 for i, j, slot in placed if i in (1, 2))


def test_many_small_sources_keep_their_weight(spark):
    # One large source and 700 small ones, of 3 % of the weight together.
    docs = spark.range(40_700).selectExpr("id AS doc_id", "if(id < 700, concat('s', id), 'large') AS source", "repeat('x', 100) AS text")
    weights = {f"s{i}": 0.03 / 700 for i in range(700)} | {"large": 0.97}
    placed = mix_sources(docs, weights, block_chars=100).orderBy("position").collect()
    small = 0
    for row in placed[:20_000]:
        small += row.source != "large"
        assert abs(row.position + 1 - small - 0.97 * (row.position + 1)) < 1 + 1e-9
    assert len(placed) == 40_700 and {r.source for r in placed} == set(weights)


def test_mix_keeps_weights_and_rows(spark):
    rng = random.Random(7)
    rows = [(i, "x" * rng.randrange(40), rng.choice(["a", "a", "a", "b", None]), 1) for i in range(6000)]
    docs = spark.createDataFrame(rows + [(None, None, "b", 1), (5, rows[5][1], rows[5][2], 1)], "doc_id bigint, text string, source string, size int")
    weights = {"a": 0.2, "b": 0.5, None: 0.3}
    placed = sorted(mix_sources(docs, weights, block_chars=400).collect(), key=lambda r: r.position)
    assert [r.position for r in placed] == list(range(6002))
    ends = {s: max(r.slot for r in placed if r.source == s) for s in weights}
    size = {i: len(t) for i, t, _, _ in rows}
    held, total = dict.fromkeys(weights, 0), 0
    for row in placed:
        if row.slot >= min(ends.values()):
            break
        held[row.source] += size.get(row.doc_id, 0)
        total += size.get(row.doc_id, 0)
        assert all(abs(held[s] - w * total) < 3 * 400 for s, w in weights.items())  # a block started counts whole
    assert total > 30_000
    with pytest.raises(ValueError):
        mix_sources(docs, {"a": 1.0})
    assert mix_sources(docs.limit(0)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    pages = [(3, "http://a/\r\nx", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b", None), (9, "u", ""), (None, "n", "<p>é</p>"), (4, "v", "long" * 50000), (4, "v", "long" * 50000)]
    frame = spark.createDataFrame([(*p, "clash") for p in pages], "page_id bigint, url string, html string, payload string")
    write_archive(frame, str(tmp_path / "one"))
    got = read_archive(spark, str(tmp_path / "one")).collect()
    key = lambda r: (str(r[0]), str(r[1]))
    want = sorted(((i, u and u.replace("\r", "%0D").replace("\n", "%0A"), (h or "").encode()) for i, u, h in pages), key=key)
    assert [(r.page_id, r.url, bytes(r.payload)) for r in sorted(got, key=lambda r: key((r.page_id, r.url)))] == want
    for r in got:
        assert r.payload_bytes == len(r.payload) and r.payload_digest == base64.b32encode(hashlib.sha1(r.payload).digest()).decode()
        assert r.header.endswith("\r\n\r\n") and f"sha1:{r.payload_digest}\r\n" in r.header
    assert {(r.page_id, r.record_type, r.refers_to) for r in got} == {
        (1, "response", None), (3, "revisit", 1), (2, "response", None), (9, "revisit", 2), (None, "response", None), (4, "response", None)}
    assert spark.read.parquet(str(tmp_path / "one" / "payloads")).count() == 3
    write_archive(frame.limit(0), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).count() == 0
