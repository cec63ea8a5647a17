"""Remove word passages that earlier documents hold too, by sorting their suffixes in prefix ranges.

The suffixes of a corpus are split by variable-length prefixes into groups that
fit a task's memory: Spark samples the suffixes and cuts their sorted order
where the groups have equal size, so a frequent prefix gets a longer dividing
prefix than a rare one. Suffixes are cut to the length of a window, and inside a group
equal ones stand side by side: these are the repeats. No suffix tree is built, as its deeper
nodes would not change which words go. Suffixes that cannot repeat are left out beforehand (:mod:`.repeats`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table
from .repeats import documents, open_windows, removed_units, settle, texts
from .stretches import Stretches, word_bounds, word_codes

GRAM = 5  # words of a sampled gram


def _words(text: bytes) -> Stretches:
    return Stretches(word_codes(text, *word_bounds(text)))


def _repeats_of_groups(batches, words: int):
    """Suffixes whose first ``words`` words also start in a smaller document.

    Rows come sorted by suffix, then document. Only the last suffix is kept between batches.
    """
    last, first = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(0)
        path = np.frombuffer(column.buffers()[2], np.uint32)
        start = np.frombuffer(column.buffers()[1], np.int32)[column.offset] // 4
        path = path[start:start + batch.num_rows * words].reshape(-1, words)
        doc = batch.column(1).to_numpy()
        new = np.empty(len(doc), bool)
        new[0] = last is None or (path[0] != last).any()
        new[1:] = (path[1:] != path[:-1]).any(axis=1)
        node = np.cumsum(new)
        firsts = np.concatenate([[first if first is not None else 0], doc[new]])[node]
        last, first = path[-1].copy(), firsts[-1]
        yield batch.select([1, 2]).filter(pa.array(doc > firsts))


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 13) -> DataFrame:
    """Cut every word inside a run of ``words`` words that also starts in a document with a smaller id.

    Words are runs without ASCII white space, compared as they are. Returns one row
    per row of ``docs``: the id, ``n_words``, ``spans`` (removed word positions, ``start,
    end``) and ``kept``, the text without the removed words and the space behind them.

    A null text is empty; texts with fewer words stay whole, and so does what repeats
    only inside one document. Rows without an id stay whole and remove nothing
    elsewhere. Rows that repeat an id are taken as one document. Other columns of
    ``docs`` are ignored. A text needs about 60 times its size in a worker's memory.
    """
    docs = documents(docs, id_col, text_col)
    settled = settle(docs, _words, words, GRAM, same_document=False)
    joined = docs.join(settled, "doc", "left")

    def suffixes(batches):
        for batch in batches:
            for (doc, text), covered, open_at in zip(texts(batch), *(batch.column(i).to_pylist() for i in (2, 3))):
                if not open_at:
                    continue
                starts, ends = word_bounds(text)
                if len(starts) < words:
                    continue
                codes = word_codes(text, starts, ends)
                at = open_windows(Stretches(codes), np.array(covered, np.int64), np.array(open_at), words, GRAM)
                path = (codes >> np.uint64(32)).astype(np.uint32)[at[:, None] + np.arange(words)]
                packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * words), len(at), [None, pa.py_buffer(path.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [packed.cast(pa.binary()), pa.array(np.full(len(at), doc)), pa.array(at.astype(np.int32))],
                    names=["suffix", "doc", "at"])

    repeated = (joined.select("doc", "text", "covered", "open")
                .mapInArrow(suffixes, "suffix binary, doc bigint, at int")
                .repartitionByRange("suffix").sortWithinPartitions("suffix", "doc")
                .mapInArrow(lambda batches: _repeats_of_groups(batches, words), "doc bigint, at int")
                .groupBy("doc").agg(F.collect_list("at").alias("repeated")))

    def cut(batches):
        for batch in batches:
            out = []
            for (doc, text), covered, again in zip(texts(batch), *(batch.column(i).to_pylist() for i in (2, 3))):
                starts, _ = word_bounds(text)
                spans = []
                if covered or again:
                    spans = removed_units(len(starts), np.array(covered or [], np.int64),
                                          np.array(again or [], np.int64), words, GRAM).tolist()
                kept, end = [], 0
                for lo, hi in spans:
                    kept.append(text[end:starts[lo]])
                    end = starts[hi] if hi < len(starts) else len(text)
                kept.append(text[end:])
                out.append((doc, len(starts), [{"start": lo, "end": hi} for lo, hi in spans], b"".join(kept)))
            doc, n_words, spans, kept = zip(*out) if out else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(n_words, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["doc", "n_words", "spans", "kept"])

    return (joined.join(repeated, "doc", "left").select("doc", "text", "covered", "repeated")
            .mapInArrow(cut, "doc bigint, n_words bigint, spans array<struct<start: bigint, end: bigint>>, kept string")
            .withColumnRenamed("doc", id_col))


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as 13-word runs of earlier documents, hash of the words kept."""
    cut = remove_repeated_words(table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    kept = F.trim(F.regexp_replace("kept", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
