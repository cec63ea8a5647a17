"""Token alignment against whole texts encoded in one go and aligned byte by byte."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mercata.llm import token_alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def plain(rows, tokenizers):
    """The expected row of every text, from its tokens' byte ranges."""
    first, second = tokenizers
    letters = {number: token for token, number in first.get_vocab().items()}
    byte_of = {c: b for b, c in enumerate(_shown())}
    out, counts = {}, Counter()
    for number, text in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        spelled_a = [bytes(byte_of[c] for c in letters[i]) for i in a]
        spelled_b = [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(spelled_a) != (" " + text).encode() or b"".join(spelled_b) != (" " + text).encode():
            out[number] = (0, 0, [], "")
            continue
        # Where each token ends, and its place.
        at_a, at_b = ({end: i for i, end in enumerate(accumulate(map(len, parts)))} for parts in (spelled_a, spelled_b))
        both = sorted(at_a.keys() & at_b.keys())
        group = lambda ids, at, low, high: ",".join(map(str, ids[at.get(low, -1) + 1:at[high] + 1]))
        written = ";".join(f"{group(a, at_a, low, high)}|{group(b, at_b, low, high)}" for low, high in zip([0, *both], both))
        links = [(a[at_a[end]], b[at_b[end]]) for end in both]
        counts.update(links)
        out[number] = (len(a), len(b), links, hashlib.sha256(written.encode()).hexdigest())
    most = defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return {k: (a, b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for k, (a, b, links, digest) in out.items()}


def _shown():
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 400))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


def found(spark, rows, tmp_path, partitions=3):
    folder = str(tmp_path / "tables")
    spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id bigint, text string, links string").repartition(partitions).write.parquet(f"{folder}/documents.parquet")
    return {r[0]: tuple(r)[1:] for r in token_alignment.aligned_documents(spark, folder).collect()}


def test_texts_match_whole_encoding(spark, tokenizers, tmp_path, monkeypatch):
    monkeypatch.setattr(token_alignment, "BATCH_BYTES", 3000)
    rng = random.Random(8)
    parts = ["a", "b ", " ", "  ", "\n", "\n ", " \n", "\t", "don't", "It's", "1234", " 3.5", "naïve", "über", "日本語", " 中文", "😀", "é", " ", "　 x",
             "\x00", "\x1f", " \x85", "—", "“q”", "<|endoftext|>", "</s>", "<0x41>", "the ", "International", "\r\n", " ", "''''", " !", "    if x:", "﻿", "​ "]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.choice([1, 2, 3, 8, 40])))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, " "), (1003, "▁"), (1004, "x ▁ y"), (1005, "a" * 1500), (1006, " a"), (1007, "a ")]
    want = plain(rows, tokenizers)
    got = found(spark, rows, tmp_path)
    assert got == want and got[1003][:2] == (0, 0) and sum(w[0] > 0 for w in want.values()) > 380


def test_documents(spark, tokenizers, sf_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    want = plain(rows, tokenizers)
    got = {r[0]: tuple(r)[1:] for r in token_alignment.aligned_documents(spark, sf_dir).collect()}
    assert got == want


def test_empty_table_and_null_ids(spark, tmp_path):
    assert found(spark, [], tmp_path, 1) == {}
    documents, counts = token_alignment.align_tokens(spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id bigint, text string"))
    assert [(r.doc_id, r.n_groups) for r in documents.orderBy("n_groups").collect()] == [(1, 0), (None, 2), (None, 2)]
    assert {r["count"] for r in counts.collect()} == {2}
