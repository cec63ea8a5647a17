"""Align the tokens of two tokenizers and count which ids end together.

Where a byte-level BPE and a SentencePiece model both end a token, a text falls into groups, and
the last tokens of a group are linked. The shorter of two linked tokens always ends the longer
one, so the possible links follow from the two vocabularies: they are numbered once, and a
count of every link is a vector of that length. Links of tokens with the same bytes come first
and carry the number of the first vocabulary's id. Tasks count these in a vector of the
vocabulary's length; only the other links are counted by a shuffle of id pairs.

Both tokenizers always cut before a single space with a character behind it. Texts are split there, and
each distinct stretch of a batch is encoded and aligned once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_dir
from ..sources.tables import table

BATCH_BYTES = 2 << 20  # of text that a task aligns at once
_LINKS = "id bigint, n_a bigint, n_b bigint, n_groups bigint, links array<int>, groups_sha256 string"
# First bytes of a stretch that are surely no white space: visible ASCII, and all but the four lead bytes of Unicode's spaces.
_VISIBLE = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xF5)]) & ~np.isin(np.arange(256), [0xE1, 0xE2, 0xE3])


def _ranges(lengths: np.ndarray) -> np.ndarray:
    """0 … n-1 for every n of ``lengths``, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def _joined(parts: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Neighbouring ``parts``, joined into one value for each of ``lengths``."""
    return pc.binary_join(pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64), parts), pa.scalar("", parts.type))


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of neighbouring ``values``, one for each of ``lengths``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def byte_level_vocabulary(definition: str) -> dict[int, bytes]:
    """Token bytes by id, from the JSON definition of a byte-level BPE tokenizer."""
    shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]  # these stand for themselves, the others follow 255
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    return {number: bytes(letters[c] for c in token) for token, number in json.loads(definition)["model"]["vocab"].items()
            if all(c in letters for c in token)}


def piece_vocabulary(model: bytes) -> dict[int, bytes]:
    """Piece bytes by id, from a SentencePiece model: its word mark is a space, a byte piece that byte."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    plain = {n: pieces.id_to_piece(n) for n in range(pieces.get_piece_size()) if not (pieces.is_control(n) or pieces.is_unknown(n) or pieces.is_unused(n))}
    if any("▁" in text.lstrip("▁") for text in plain.values()):
        raise ValueError("no piece may go on after a space")
    return {n: bytes([int(text[1:-1], 16)]) if pieces.is_byte(n) else text.replace("▁", " ").encode() for n, text in plain.items()}


def possible_links(a: dict[int, bytes], b: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every link that texts can hold: ``same``, the id of ``b`` with the bytes of each id of ``a`` (-1 for none), and the other pairs of ids, sorted.

    Links are numbered in this order: the ids of ``a``, then the other pairs.
    """
    by_bytes: dict[bytes, list[int]] = {}
    for number, token in b.items():
        by_bytes.setdefault(token, []).append(number)
    ids_a: dict[bytes, list[int]] = {}
    for number, token in a.items():
        ids_a.setdefault(token, []).append(number)
    same = np.full(max(a, default=-1) + 1, -1, np.int64)
    for number, token in a.items():
        same[number] = max(by_bytes.get(token, [-1]))
    pairs = {(x, y) for x, token in a.items() for i in range(len(token)) for y in by_bytes.get(token[i:], ())}
    pairs |= {(x, y) for y, token in b.items() for i in range(len(token)) for x in ids_a.get(token[i:], ())}
    return same, np.array(sorted(p for p in pairs if same[p[0]] != p[1]), np.int64).reshape(-1, 2)


class Aligner:
    """Two tokenizers, with what their vocabularies tell of tokens and links."""

    def __init__(self, definition: str, model: bytes, bytes_a: pa.Array, bytes_b: pa.Array, same: np.ndarray, others: np.ndarray):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True  # their strings inside a text are text
        self.bytes_a, self.bytes_b = bytes_a, bytes_b  # by id
        self.same, self.codes = same, others[:, 0] << 32 | others[:, 1]
        # "12," "12|" and "7," "7;": an id inside a group, or at the end of its side.
        self.names = pa.array([f"{i}{end}" for end in ",|;" for i in range(max(len(self.bytes_a), len(self.bytes_b)))], pa.large_string())

    def encode(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers, with the number of ids of each stretch. Every stretch begins with a space, which the second adds."""
        a = [found.ids for at in range(0, len(stretches), 2000)  # what else comes with the ids takes much memory
             for found in self.a.encode_batch(stretches[at:at + 2000], add_special_tokens=False)]
        b = self.b.encode([s[1:] for s in stretches], num_threads=1)
        flat = lambda ids: np.fromiter(chain.from_iterable(ids), np.int64)
        return flat(a), np.array([len(x) for x in a], np.int64), flat(b), np.array([len(x) for x in b], np.int64)

    def align(self, stretches: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """For every stretch: its tokens on both sides, its groups, and these in writing; ``links`` of all groups in order.

        A stretch whose tokens don't spell it is not ``good`` and has none of these.
        """
        a, n_a, b, n_b = self.encode(stretches.to_pylist())
        spelled = stretches.cast(pa.binary())
        good = (pc.equal(_joined(self.bytes_a.take(pa.array(a)), n_a), spelled).to_numpy(False)
                & pc.equal(_joined(self.bytes_b.take(pa.array(b)), n_b), spelled).to_numpy(False))
        a, b, n_a, n_b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)], n_a * good, n_b * good
        # Stretches stand one after the other, so all places where tokens end are in rising order.
        end_a, end_b = (np.cumsum(pc.binary_length(t.take(pa.array(i))).to_numpy(False).astype(np.int64)) for t, i in ((self.bytes_a, a), (self.bytes_b, b)))
        last_a, last_b = np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)
        at_a, at_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
        x, y = a[at_a], b[at_b]
        links = np.where(self.same[x] == y, x, len(self.same) + np.searchsorted(self.codes, x << 32 | y))
        # In writing, a group's first side stands before its second: each token moves by what of the other side comes first.
        before_a = np.concatenate([[0], at_b + 1])[np.cumsum(last_a) - last_a]
        before_b = np.concatenate([at_a + 1, [len(a)]])[np.cumsum(last_b) - last_b]
        order = np.empty(len(a) + len(b), np.int64)
        width = len(self.names) // 3
        order[np.arange(len(a)) + before_a] = a + width * last_a
        order[np.arange(len(b)) + before_b] = b + 2 * width * last_b
        ends = np.cumsum(n_a)
        groups = np.concatenate([[0], np.cumsum(last_a)])
        return {"good": good, "n_a": n_a, "n_b": n_b, "n_groups": groups[ends] - groups[ends - n_a], "links": links,
                "writing": _joined(self.names.take(pa.array(order)), n_a + n_b)}

    def documents(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Per text the counts of tokens on both sides and of groups, the links of all groups in order, and the digests of the groups."""
        full = pc.binary_join_element_wise("", pc.fill_null(texts, ""), " ")
        words = pc.split_pattern(full, " ")  # the first is empty: every text begins with a space now
        sizes, words = pc.list_value_length(words).to_numpy(False).astype(np.int64), words.flatten()
        filled = pc.binary_length(words).to_numpy(False) > 0
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        start = np.frombuffer(words.buffers()[1], np.int64 if pa.types.is_large_string(words.type) else np.int32)[words.offset:words.offset + len(words)]
        visible = np.zeros(len(words), bool)
        visible[filled] = _VISIBLE[data[start[filled]]]
        place = _ranges(sizes)
        # A stretch starts where a word does, with one space before it; the other words go on with their stretch.
        starts = visible & np.concatenate([[False], filled[:-1]]) | (place == 1)
        inside = place > 0
        runs = np.diff(np.concatenate([np.flatnonzero(starts[inside]), [inside.sum()]]))
        spaced = pc.binary_join_element_wise("", words.filter(pa.array(inside)), " ")
        stretches = _joined(spaced, runs).dictionary_encode()
        which = stretches.indices.to_numpy(False).astype(np.int64)
        found = self.align(stretches.dictionary)
        count = _sums(starts, sizes)  # stretches of every text
        empty = pc.equal(pc.binary_length(full), 1).to_numpy(False)
        bad = empty | (_sums(~found["good"][which], count) > 0)
        which, count = which[np.repeat(~bad, count)], count * ~bad
        groups = found["n_groups"][which]
        first = np.cumsum(found["n_groups"]) - found["n_groups"]
        links = found["links"][np.repeat(first[which], groups) + _ranges(groups)]
        writing = _joined(found["writing"].take(pa.array(which)), count)
        digests = ["" if b else hashlib.sha256(w.as_buffer()[:-1]).hexdigest() for b, w in zip(bad, writing.cast(pa.large_binary()))]
        return _sums(found["n_a"][which], count), _sums(found["n_b"][which], count), _sums(groups, count), links, digests


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES`` of text; a longer text stands alone."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(False).astype(np.int64))
        at = 0
        while at < len(ends):
            done = ends[at - 1] if at else 0
            to = max(at + (not held), int(np.searchsorted(ends, done + BATCH_BYTES - size, "right")))
            if to > at:
                held.append(batch.slice(at, to - at))
                size += int(ends[to - 1] - done)
            if to < len(ends):
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, size = [], 0
            at = to
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def align_tokens(docs: DataFrame, byte_bpe: str | None = None, pieces: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align whole texts; returns the documents and the links.

    Documents have their id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``links`` (the link of each group by number)
    and ``groups_sha256``, the digest of all groups as ``a1,a2|b1;a3|b2``. Links have ``link`` (the number), ``a`` and ``b``
    (the ids) and ``count``, their groups in all texts; links that never occur are missing.

    ``byte_bpe`` is a tokenizer's JSON file, ``pieces`` a SentencePiece model that puts a space before a text; they default to
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR, and only the driver reads them. The first
    tokenizer gets the same space. Texts that are null or empty, or that either side doesn't spell byte by byte, have no
    tokens and no digest. Rows with a null or repeated id are aligned like any other. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_bpe or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    tokens = byte_level_vocabulary(definition), piece_vocabulary(model)
    same, others = possible_links(*tokens)
    by_id = [pa.array([t.get(i, b"") for i in range(max(t) + 1)], pa.binary()) for t in tokens]
    shared = spark.sparkContext.broadcast((definition, model, *by_id, same, others))  # as large as the vocabularies make it, whatever the texts

    def scan(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        aligner = Aligner(*shared.value)
        for batch in _pieces(batches):
            n_a, n_b, groups, links, digests = aligner.documents(batch.column(1))
            ends = np.concatenate([[0], np.cumsum(groups)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_a), pa.array(n_b), pa.array(groups),
                                              pa.ListArray.from_arrays(ends, pa.array(links.astype(np.int32))), pa.array(digests, pa.string())],
                                             names=["id", "n_a", "n_b", "n_groups", "links", "groups_sha256"])

    path = output_dir(spark, "aligned-tokens")
    docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(scan, _LINKS).write.parquet(path)
    aligned = spark.read.parquet(path)

    def count(batches):
        same, others = shared.value[-2:]
        regular, irregular = np.zeros(len(same), np.int64), np.zeros(len(others), np.int64)
        for batch in batches:
            links = batch.column(0).flatten().to_numpy(False)
            regular += np.bincount(links[links < len(same)], minlength=len(same))
            irregular += np.bincount(links[links >= len(same)] - len(same), minlength=len(others))
        a, b = np.concatenate([np.stack([np.arange(len(same)), same], 1), others]).T.astype(np.int32)
        totals = np.concatenate([regular, irregular])
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen.astype(np.int32), a[seen], b[seen], totals[seen])], names=["link", "a", "b", "count"])

    counts = (aligned.select("links").mapInArrow(count, "link int, a int, b int, count bigint")
              .groupBy("link", "a", "b").agg(F.sum("count").alias("count")))
    return aligned.withColumnRenamed("id", id_col), counts


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of every document align, and how many of its links are the most frequent ones of their second id."""
    documents, counts = align_tokens(table(spark, tables_dir, "documents"))
    best = counts.groupBy("b").agg(F.max("count").alias("most"))
    # Both vocabularies together allow some 350,000 links, so their counts fit everywhere.
    known = counts.join(best, "b").select("link", "count", (F.col("count") == F.col("most")).alias("best")).toPandas()
    totals, leads = np.zeros((2, int(known["link"].max()) + 1 if len(known) else 0), np.int64)
    totals[known["link"]], leads[known["link"]] = known["count"], known["best"]
    shared = spark.sparkContext.broadcast((totals, leads))

    def score(batches):
        totals, leads = shared.value
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("links"))
            n, links = pc.list_value_length(lists).to_numpy(False).astype(np.int64), lists.flatten().to_numpy(False)
            rows = {name: batch.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups")}
            rows |= {"n_links": pa.array(n), "n_best": pa.array(_sums(leads[links], n)), "count_sum": pa.array(_sums(totals[links], n)),
                     "groups_sha256": batch.column("groups_sha256")}
            yield pa.RecordBatch.from_pydict(rows)

    return documents.mapInArrow(score, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                                       "count_sum bigint, groups_sha256 string")
