"""Find phrases whose words stand together more often than each part alone would explain.

Occurrences are kept as relations that are written down in the order of piece and position. The relation
of one length yields that of the next: neighbouring positions of a piece are merged,
phrases are counted over the corpus, and only occurrences of frequent phrases go on. A
piece is cut where a phrase isn't frequent, since no frequent longer phrase crosses such a place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import top_k_per_group
from ..session import output_dir
from ..sources.tables import table

BATCH_BYTES = 5 << 20  # of text whose phrases a task counts together
FILTER_BITS = 27  # a filter of frequent phrases has 2**27 bits, 16 MB, whatever their number
_CUT = "."  # stands for every sign that ends a piece
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _CUT.encode() * 9)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Language and joined texts, at most about ``BATCH_BYTES`` together, of rows (lang, text)."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if text.is_valid:
                held.setdefault(lang, []).append(text.as_buffer().to_pybytes())
                size += len(held[lang][-1])
            if size >= BATCH_BYTES:
                yield from ((lang, b"\n".join(texts)) for lang, texts in held.items())
                held, size = {}, 0
    yield from ((lang, b"\n".join(texts)) for lang, texts in held.items())


class _Words:
    """The words of joined texts in order: ``ids``, with -1 between two pieces, into ``known``, the distinct words."""

    def __init__(self, text: bytes):
        spaced = text.translate(_PLAIN).replace(_CUT.encode(), f" {_CUT} ".encode())
        found = pc.ascii_split_whitespace(pa.array([spaced]).cast(pa.large_string())).flatten()
        found = found.filter(pc.not_equal(found, "")).dictionary_encode()
        self.known, ids = found.dictionary.cast(pa.string()), found.indices.to_numpy(False).astype(np.int64)
        cut = pc.index(self.known, pa.scalar(_CUT)).as_py()
        self.ids = np.where(ids == cut, -1, ids)

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of all phrases of ``length`` words, the number of each one's phrase, and where each distinct phrase first starts."""
        inside = self.ids >= 0
        start = np.flatnonzero(np.logical_and.reduce([inside[i:len(inside) - length + 1 + i] for i in range(length)])) if len(inside) >= length else np.zeros(0, np.int64)
        number = self.ids[start]
        first = np.zeros(0, np.int64)
        for i in range(1, length):  # a number for the words so far and the next one
            _, number = np.unique(number * len(self.known) + self.ids[start + i], return_inverse=True)
        if len(start):
            _, first, number = np.unique(number, return_index=True, return_inverse=True)
        return start, number, start[first]

    def spelled(self, starts: np.ndarray, length: int) -> pa.Array:
        return pc.binary_join_element_wise(*[self.known.take(pa.array(self.ids[starts + i])) for i in range(length)], " ")


def _places(langs: pa.Array | str, phrases: pa.Array) -> np.ndarray:
    """The bit of a filter for every phrase."""
    texts = pc.binary_join_element_wise(langs, phrases, " ")
    return (pd.util.hash_array(texts.to_numpy(False), categorize=False) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _counted(relation: DataFrame, length: int) -> DataFrame:
    """(lang, phrase, a): how often every phrase of ``length`` words occurs."""
    def count(batches):
        for lang, text in _blocks(batches):
            words = _Words(text)
            _, number, first = words.phrases(length)
            found = np.bincount(number, minlength=len(first))
            for at in range(0, len(first), 100_000):
                own = first[at:at + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), words.spelled(own, length),
                                                  pa.array(found[at:at + 100_000])], names=["lang", "phrase", "a"])

    # Each batch has a phrase once already, so tasks need no further sums before the shuffle.
    return (relation.mapInArrow(count, "lang string, phrase string, a bigint").repartition("lang", "phrase")
            .groupBy("lang", "phrase").agg(F.sum("a").alias("a")))


def _filter(frequent: DataFrame) -> np.ndarray:
    """A bit for every frequent phrase, and by chance for a few others."""
    def place(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_places(batch.column(0), batch.column(1)) + 1)], names=["place"])  # Spark counts bits from 1

    parts = (frequent.select("lang", "phrase").mapInArrow(place, "place bigint")
             .groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in parts.toLocalIterator():
        start = (row.part - 1) * 4096
        bits[start:start + 4096] = np.frombuffer(row.bits, np.uint8)
    return bits


def _narrowed(relation: DataFrame, frequent: DataFrame, length: int) -> DataFrame:
    """The pieces of ``relation``, cut where a phrase of ``length`` words isn't frequent; what is too short to go on is left out."""
    shared = relation.sparkSession.sparkContext.broadcast(_filter(frequent))

    def keep(batches):
        bits = shared.value
        for lang, text in _blocks(batches):
            words = _Words(text)
            start, number, first = words.phrases(length)
            place = _places(lang, words.spelled(first, length))
            held = start[((bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1)[number]]
            # Kept phrases that start at neighbouring places run into one piece.
            new = np.diff(held, prepend=-2) != 1
            begin, end = held[new], held[np.append(new[1:], True)[:len(held)]] + length
            long = end - begin > length
            begin, end = begin[long], end[long]
            sizes = end - begin
            at = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            ends = np.concatenate([[0], np.cumsum(sizes)])
            pieces = pc.binary_join(pa.LargeListArray.from_arrays(ends, words.known.take(pa.array(words.ids[at]))), pa.scalar(" "))
            for i in range(0, len(pieces), 50_000):
                joined = "\n".join(pieces.slice(i, 50_000).to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([joined])], names=["lang", "text"])

    path = output_dir(relation.sparkSession, f"occurrences-{length + 1}")
    relation.mapInArrow(keep, "lang string, text string").write.parquet(path)
    return relation.sparkSession.read.parquet(path)


def _part(start: int, words: int) -> Column:
    """``words`` words of the column ``phrase`` from word ``start`` (from 0)."""
    return F.array_join(F.slice(F.split("phrase", " "), start + 1, words), " ")


def strength(a: str, l: str, r: str) -> Column:
    """A million times a * a / (l * r), rounded down, exact for counts below 100 trillion."""
    exact = lambda c: F.col(c).cast("decimal(14,0)")
    return F.call_function("div", exact(a) * exact(a) * F.lit(1_000_000).cast("decimal(7,0)"), exact(l) * exact(r))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """Phrases of 2 to ``longest`` words found at least ``least`` times in a language, with scores.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line breaks, pieces into words at spaces and tabs. Returns
    ``lang`` (null: ``und``), ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its parts before and after a cut),
    ``n`` (all words of the language) and ``score``, a million times a * a / (l * r), rounded down. Of all cuts the
    lowest score counts, then the first cut. A phrase is left out if a longer one that holds it occurs in ``covered``
    percent of its places or more. Null and empty texts hold no words; repeated rows count each time. Other columns are ignored.
    """
    relation = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    spark, frequent, total = docs.sparkSession, [], None
    for length in range(1, longest + 1):
        if length > 1:
            relation = _narrowed(relation, frequent[-1], length - 1)
        counts = _counted(relation, length)
        if length == 1:
            path = output_dir(spark, "words")
            counts.write.parquet(path)
            counts = spark.read.parquet(path)
            total = counts.groupBy("lang").agg(F.sum("a").alias("n"))
        path = output_dir(spark, f"phrases-{length}")
        counts.where(F.col("a") >= least).write.parquet(path)
        frequent.append(spark.read.parquet(path))

    scored, hidden = None, None
    for length in range(2, longest + 1):
        found = frequent[length - 1]
        cuts = None
        for k in range(1, length):
            side = found.select("lang", "phrase", "a", F.lit(k).alias("k"), _part(0, k).alias("left"), _part(k, length - k).alias("right"))
            left = frequent[k - 1].select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
            right = frequent[length - k - 1].select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
            side = side.join(left, ["lang", "left"]).join(right, ["lang", "right"]).select("lang", "phrase", "a", "k", "l", "r")
            cuts = side if cuts is None else cuts.unionByName(side)
        cuts = cuts.withColumn("score", strength("a", "l", "r"))
        best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")
        scored = best if scored is None else scored.unionByName(best)
        for shorter in range(2, length):
            for start in range(length - shorter + 1):
                inside = found.select("lang", _part(start, shorter).alias("phrase"), F.col("a").alias("longer"))
                hidden = inside if hidden is None else hidden.unionByName(inside)
    if hidden is not None:
        hidden = hidden.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        scored = scored.join(hidden, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True))).drop("longer")
    return scored.join(total, "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 collocations of every language of the documents with the highest scores."""
    found = collocations(table(spark, tables_dir, "documents"))
    best = top_k_per_group(found, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], 2000)
    return best.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
