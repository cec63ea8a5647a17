"""Remove byte passages that occur earlier in the corpus, by distributed prefix doubling.

Positions are ranked by the bytes that follow them; equal ranks mean equal
bytes. Spark sorts positions by rank, those with a rank of their own are done,
and the others are ranked again by a pair: their rank and the rank at an offset
as long as what is already compared, until the threshold is passed. Two measures
keep the rows few: the first round ranks only positions sampled by content, half
a threshold long, and whole neighbourhoods that occur earlier are settled at once
(:mod:`.repeats`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table
from .repeats import documents, open_windows, removed_units, settle, texts
from .stretches import BYTE_CODES, Stretches


def _bytes(text: bytes) -> Stretches:
    return Stretches(BYTE_CODES[np.frombuffer(text, np.uint8)])


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 100) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string which also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same
    one. Returns one row per row of ``docs``: the id, ``n_bytes``, ``spans`` (removed
    ``start, end`` offsets) and ``kept`` (the other bytes, which may split a character).

    A null text is empty; texts shorter than ``length`` stay whole. Rows without
    an id stay whole and remove nothing elsewhere. Rows that repeat an id are
    taken as one document, each getting that document's result. Other columns of
    ``docs`` are ignored. A text needs about 60 times its size in a worker's memory.
    """
    half = length // 2
    docs = documents(docs, id_col, text_col)
    settled = settle(docs, _bytes, length, half, same_document=True)
    joined = docs.join(settled, "doc", "left")

    def pairs(batches):
        for batch in batches:
            for (doc, text), covered, open_at in zip(texts(batch), *(batch.column(i).to_pylist() for i in (2, 3))):
                if not open_at or len(text) < length:
                    continue
                seq = _bytes(text)
                at = open_windows(seq, np.array(covered, np.int64), np.array(open_at), length, half)
                ranks = seq.hash(at, at + half), seq.hash(at + half, at + length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), doc)), pa.array(at.astype(np.int32)),
                     *(pa.array(r.view(np.int64)) for r in ranks)], names=["doc", "at", "rank", "next"])

    ranked = joined.select("doc", "text", "covered", "open").mapInArrow(
        pairs, "doc bigint, at int, rank bigint, next bigint")
    place = F.struct("doc", "at")
    repeated = (ranked.withColumn("first", F.min(place).over(Window.partitionBy("rank", "next")))
                      .where(place > F.col("first"))
                      .groupBy("doc").agg(F.collect_list("at").alias("repeated")))

    def cut(batches):
        for batch in batches:
            out = []
            for (doc, text), covered, again in zip(texts(batch), *(batch.column(i).to_pylist() for i in (2, 3))):
                spans = []
                if covered or again:
                    spans = removed_units(len(text), np.array(covered or [], np.int64),
                                          np.array(again or [], np.int64), length, half).tolist()
                kept, end = [], 0
                for lo, hi in spans:
                    kept.append(text[end:lo])
                    end = hi
                kept.append(text[end:])
                out.append((doc, len(text), [{"start": lo, "end": hi} for lo, hi in spans], b"".join(kept)))
            doc, n_bytes, spans, kept = zip(*out) if out else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(n_bytes, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], names=["doc", "n_bytes", "spans", "kept"])

    return (joined.join(repeated, "doc", "left").select("doc", "text", "covered", "repeated")
            .mapInArrow(cut, "doc bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")
            .withColumnRenamed("doc", id_col))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, bytes removed as earlier 100-byte passages, removed runs, hash of the rest."""
    cut = remove_repeated_bytes(table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
