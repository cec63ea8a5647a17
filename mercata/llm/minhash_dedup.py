"""Near-duplicate documents from bottom-k sketches of their word shingles.

One hash function gives every shingle a value; a document's sketch is its k
smallest values. Two documents with similarity s share about s * k of them.

1. Documents with the same shingle set form one class, compared once.
2. Inverted lists hold the classes of each retained value. A class enters only
   the lists of its rarest values: it leaves out as many frequent ones as a similar
   document must share anyway, so passages that half the corpus holds make no list.
3. Every class is compared with the first of each of its lists. Where a list then still
   holds several components, lists are made of its members' rarest shingles, now of the
   whole sets. A shingle's place in two sets and the bitmaps of their sketches limit what the
   sets can share, so that only pairs within these limits are compared.
4. A comparison estimates the similarity from the sketch of the union, and
   confirms it on the full shingle sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table
from .components import components, stored
from .repeats import documents, free_shuffles, texts
from .stretches import Stretches, word_bounds, word_codes

KEEP = 192  # values of a sketch, used to estimate a similarity; smaller sets are held whole
LISTED = 32  # of these, the values that lists are made of
BITS = 1024  # of a sketch's bitmap
# At similarity 0.75 a pair shares fewer of its listed values than this about once in 200,000 pairs,
SHARED = 0.375
# and has a lower estimate about as rarely.
ESTIMATE = 0.6


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, A-Z taken as a-z; a shorter text is one run."""
    text = text.lower()
    starts, ends = word_bounds(text)
    if not len(starts):
        return np.zeros(0, np.uint64)
    seq = Stretches(word_codes(text, starts, ends))
    return np.unique(seq.grams(min(words, seq.n)) >> np.uint64(1))  # fits a signed column in the same order


def _bitmap(values: np.ndarray) -> np.ndarray:
    """``BITS`` bits, of which each value sets one."""
    bits = np.zeros(BITS, np.uint8)
    bits[values % np.uint64(BITS)] = 1
    return np.packbits(bits).view(np.int64)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: set size and digest, the values for lists, the sketch, of which half the bits suffice, and its bitmap."""
    def scan(batches):
        for batch in batches:
            out = []
            for doc, text in texts(batch):
                found = shingles(text, words)
                out.append((doc, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                            found[:LISTED].view(np.int64), (found[:KEEP] >> np.uint64(32)).astype(np.int32), _bitmap(found[:KEEP])))
            doc, size, digest, listed, sketch, bits = zip(*out) if out else ([],) * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(size, pa.int64()), pa.array(digest, pa.binary()),
                 pa.array(listed, pa.list_(pa.int64())), pa.array(sketch, pa.list_(pa.int32())), pa.array(bits, pa.list_(pa.int64()))],
                names=["doc", "size", "digest", "listed", "sketch", "bits"])

    return docs.mapInArrow(
        scan, "doc bigint, size bigint, digest binary, listed array<bigint>, sketch array<int>, bits array<bigint>")


def _lists(values: DataFrame, share: float) -> DataFrame:
    """``value, doc, size, rest``: the lists that each class enters, from its ``doc, size, value`` rows.

    A similar class holds at least ``share`` of the values, so of any order the first ones, as
    many as the rest and one more, hold one in common. The order is rarest first. Values that
    nobody else holds come before all others and need no list. ``rest`` counts the class's
    values from this one on: two classes whose first common value this is share no more.
    """
    shared = (values.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("value"))).where("holders > 1"))
    by_doc = Window.partitionBy("doc")
    alone = F.col("size") - F.count(F.lit(1)).over(by_doc)
    return (shared.withColumn("places", F.col("size") - F.ceil(F.col("size") * share) + 1 - alone)
                  .withColumn("place", F.row_number().over(by_doc.orderBy("holders", "value")))
                  .withColumn("rest", F.col("size") - alone - F.col("place") + 1)
                  .where("place <= places").select("value", "doc", "size", "rest"))


def _all_shingles(docs: DataFrame, words: int) -> DataFrame:
    """``doc, size, value``: every shingle of every document."""
    def scan(batches):
        for batch in batches:
            for doc, text in texts(batch):
                found = shingles(text, words).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), doc)), pa.array(np.full(len(found), len(found))), pa.array(found)],
                                                 names=["doc", "size", "value"])

    return docs.mapInArrow(scan, "doc bigint, size bigint, value bigint")


def _possible(percent: int) -> Column:
    """Whether classes ``a`` and ``b`` of one list can share enough, by their ``rest`` and their sketches' bitmaps.

    Two sketches differ in at least as many values as their bitmaps in bits. Sets that a sketch holds whole
    are never refused wrongly, larger ones only where :func:`_likely` would refuse them too.
    """
    sizes = F.col("a_size") + F.col("b_size")
    differ = sum((F.bit_count(F.col("a_bits")[i].bitwiseXOR(F.col("b_bits")[i])) for i in range(BITS // 64)), F.lit(0))
    kept = F.least("a_size", F.lit(KEEP)) + F.least("b_size", F.lit(KEEP))
    shared = F.when(F.greatest("a_size", "b_size") <= KEEP, (100 + percent) * (sizes - differ) >= 2 * percent * sizes)
    return (((100 + percent) * F.least("a_rest", "b_rest") >= percent * sizes)
            & shared.otherwise(kept - differ >= 2 * int(ESTIMATE * KEEP)))


def _likely(a: str, b: str, percent: int) -> Column:
    """Whether two classes may be similar, by the sizes of their sets and the sketch of their union."""
    union = F.slice(F.array_sort(F.array_union(f"{a}_sketch", f"{b}_sketch")), 1, KEEP)
    both = F.size(F.array_intersect(F.array_intersect(f"{a}_sketch", f"{b}_sketch"), union))
    sizes = F.col(f"{a}_size"), F.col(f"{b}_size")
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (both >= F.floor(ESTIMATE * F.size(union)))


def _with_sketch(frame: DataFrame, cards: DataFrame, name: str) -> DataFrame:
    return frame.join(cards.select(F.col("doc").alias(name), F.col("sketch").alias(f"{name}_sketch"),
                                     F.col("size").alias(f"{name}_size")), name)


def _confirm(likely: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    def compare(batches):
        known, held = None, None
        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            text_a, text_b = (batch.column(i).cast(pa.binary()) for i in (2, 3))
            keep = np.zeros(len(a), bool)
            for i in range(len(a)):
                if b[i] != known:  # rows of one b follow each other
                    known, held = b[i], shingles(text_b[i].as_py(), words)
                own = shingles(text_a[i].as_py(), words)
                common = len(np.intersect1d(own, held, assume_unique=True))
                keep[i] = 100 * common >= percent * (len(own) + len(held) - common)
            yield batch.select([0, 1]).filter(pa.array(keep))

    text = lambda name: docs.select(F.col("doc").alias(name), F.col("text").alias(f"{name}_text"))
    return (likely.join(text("a"), "a").join(text("b"), "b").select("a", "b", "a_text", "b_text")
                  .mapInArrow(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 75) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per row of ``docs``: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable by links) and ``kept``, true for one document of each component.

    Words are runs without ASCII white space, A-Z taken as a-z. A text with fewer than
    ``words`` words is one shingle; a null or blank text has none and is linked with nothing.
    Rows without an id are linked with nothing, are kept and have a null component.
    Rows that repeat an id share its component. Other columns of ``docs`` are ignored.
    """
    docs = documents(docs, id_col, text_col)
    sketches = stored(_sketches(docs, words))
    sets = sketches.where("doc is not null and size > 0")
    names = sets.groupBy("digest").agg(F.min("doc").alias("first"))
    classes = (sets.join(names, "digest").where("doc = first").select("doc", "listed").dropDuplicates(["doc"])
                   .select("doc", F.size("listed").alias("size"), F.explode("listed").alias("value")))
    first = F.min("doc").over(Window.partitionBy("value"))
    lists = stored(_lists(classes, SHARED).select("value", "doc", first.alias("first")))
    cards = stored(sets.join(lists.select("doc").distinct(), "doc", "left_semi").select("doc", "size", "sketch", "bits").dropDuplicates(["doc"]))
    free_shuffles(docs.sparkSession)

    to_first = lists.where("doc <> first").select(F.col("doc").alias("a"), F.col("first").alias("b")).distinct()
    to_first = _with_sketch(_with_sketch(to_first, cards, "a"), cards, "b").where(_likely("a", "b", percent)).select("a", "b")
    links = stored(_confirm(to_first, docs, words, percent))

    group = stored(components(links, "a", "b"))
    free_shuffles(docs.sparkSession)
    named = lambda frame, column, name: (
        frame.join(group.select(F.col("id").alias(column), F.col("component").alias(name)), column, "left")
             .withColumn(name, F.coalesce(name, column)))
    apart = lambda frame: named(named(frame, "doc", "own"), "first", "theirs").withColumn("apart", F.col("own") != F.col("theirs"))

    # Lists that hold several components: do any of them belong together? Whole sets tell most that they don't.
    open_lists = apart(lists).where("apart").select("value").distinct()
    open_docs = docs.join(lists.join(open_lists, "value", "left_semi").select("doc").distinct(), "doc", "left_semi")
    lists = stored(_lists(_all_shingles(open_docs.dropDuplicates(["doc"]), words), percent / 100).withColumn("first", first))
    mixed = apart(lists).withColumn("mixed", F.max("apart").over(Window.partitionBy("value"))).where("mixed")
    mixed = mixed.join(cards.select("doc", "bits"), "doc")
    side = lambda frame, name: frame.select("value", F.col("doc").alias(name), *(
        F.col(c).alias(f"{name}_{c}") for c in ("own", "apart", "size", "rest", "bits")))
    possible = (side(mixed.where("apart"), "a").join(side(mixed, "b"), "value")
                .where("a_own <> b_own and (a < b or not b_apart)").where(_possible(percent)).select("a", "b").distinct())
    remaining = _with_sketch(_with_sketch(possible, cards, "a"), cards, "b").where(_likely("a", "b", percent)).select("a", "b")
    bridges = named(named(_confirm(remaining, docs, words, percent), "a", "x"), "b", "y")
    wider = components(bridges, "x", "y").select(F.col("id").alias("component"), F.col("component").alias("wider"))
    group = (group.join(wider, "component", "full")  # a class without an earlier link is in `wider` alone
                  .select(F.coalesce("id", "component").alias("first"), F.coalesce("wider", "component").alias("component")))
    return (sketches.join(names, "digest", "left").join(group, "first", "left")
            .withColumn("component_id", F.when(F.col("doc").isNotNull(), F.coalesce("component", "first", "doc")))
            .select(F.col("doc").alias(id_col), F.col("size").alias("n_shingles"), "component_id",
                    F.coalesce(F.col("doc") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document under links of 75 % shared five-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"))
