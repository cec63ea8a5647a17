"""Document jobs: SQL statements for the exact ones, brute-force twins for the rest."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from mercata.operators import text as tx


# MurmurHash3 (x86, 32-bit), stated plainly to check the buckets of hashed terms.

_C1, _C2, _MASK = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & _MASK


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit of ``data`` as a signed 32-bit integer."""
    h = seed & _MASK
    n_blocks = len(data) // 4
    for i in range(n_blocks):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = _rotl((k * _C1) & _MASK, 15) * _C2 & _MASK
        h = _rotl(h ^ k, 13)
        h = (h * 5 + 0xE6546B64) & _MASK
    tail = data[4 * n_blocks:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = _rotl((k * _C1) & _MASK, 15) * _C2 & _MASK
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & _MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & _MASK
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def test_murmur3_matches_mllib_hashing(spark):
    words = ["a", "ab", "abc", "abcd", "abcde", "été", "日本語", "😀x", ""]
    df = spark.createDataFrame([(i, [w]) for i, w in enumerate(words)], "i int, t array<string>")
    vecs = HashingTF(inputCol="t", outputCol="v", numFeatures=1 << 18).transform(df).collect()
    for row in vecs:
        want = int(row.v.indices[0])
        assert murmur3_32(words[row.i].encode("utf-8")) % (1 << 18) == want


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("count", [tx.term_counts, tx.word_ngrams, tx.char_trigrams])
def test_only_texts_are_shuffled_to_count_within_documents(spark, count):
    docs = spark.createDataFrame([(1, "one two one"), (1, "one"), (2, None)], "doc_id long, text string")
    found = count(docs)
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\)", found._jdf.queryExecution().executedPlan().toString())
    assert len(shuffles) == 1 and shuffles[0].count("#") == 1  # by document alone, before words are taken
    assert 3 in {r[-1] for r in found.collect()}


@pytest.mark.parametrize("weigh", [tx.tf_idf, tx.tf_idf_l2])
def test_terms_of_documents_are_not_shuffled_to_weigh_them(spark, weigh):
    docs = spark.createDataFrame([(1, "one two one"), (2, "two"), (3, None), (None, "three")], "doc_id long, text string")
    found = weigh(docs)
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\)", found._jdf.queryExecution().executedPlan().toString())
    assert len(shuffles) == 1 and shuffles[0].startswith("term#")  # the parts' vocabularies
    weights = {(r.doc_id, r.term): r[-1] for r in found.collect()}
    once, twice = np.log(5 / 2), np.log(5 / 3)
    if weigh is tx.tf_idf:
        want = {(1, "one"): 2 * once, (1, "two"): twice, (2, "two"): twice, (None, "three"): once}
    else:
        length = np.hypot(2 * (once + 1), twice + 1)
        want = {(1, "one"): 2 * (once + 1) / length, (1, "two"): (twice + 1) / length, (2, "two"): 1.0, (None, "three"): 1.0}
    assert weights == pytest.approx(want)
