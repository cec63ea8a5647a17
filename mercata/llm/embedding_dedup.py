"""Near-duplicate embeddings with a forest of random-projection trees.

Each tree splits the vectors of one label at the median of their projections on a
random direction, and the halves again on the next direction, until a leaf is small.
Vectors close to a split go to both sides, so that similar ones rarely part. All
pairs within a leaf are compared exactly, in blocks when a crowd of similar vectors
can't be split. A pair that meets in several leaves counts in the first of them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table
from .components import components, stored
from .vectors import read, unpack

TREES = 6
LEAF = 1024  # vectors; a larger node is split, a larger leaf compared in blocks of this size
DEPTH = 28  # splits on one path: enough for 2**28 leaves a label
CROWD = 0.3  # a node isn't split if more than this part of it would go to both sides


def _directions(size: int) -> np.ndarray:
    """Unit directions as columns: ``DEPTH`` for each tree."""
    found = np.random.default_rng([17, size]).standard_normal((size, TREES * DEPTH))
    return found / np.linalg.norm(found, axis=0)


def _prepared(vectors: DataFrame) -> DataFrame:
    """``id, space, digest, unit, projections``; ``space`` is null for vectors that link with nothing."""
    def scan(batches):
        directions = {}
        for batch in batches:
            out = []
            for key, label, values in zip(*(c.to_pylist() for c in batch.columns)):
                vector = read(values)
                if key is None or label is None or vector is None or not vector.any():
                    out.append((key, None, None, None, None))
                    continue
                vector = vector / np.abs(vector).max()  # no overflow in the norm
                unit = vector / np.linalg.norm(vector)
                if len(unit) not in directions:
                    directions[len(unit)] = _directions(len(unit))
                space = f"{len(unit)} {label}"
                out.append((key, space, hashlib.blake2b(np.array(values, np.float64).tobytes() + space.encode(), digest_size=16).digest(),
                            unit.tobytes(), (unit @ directions[len(unit)]).astype(np.float32)))
            key, space, digest, unit, projections = zip(*out) if out else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(key, pa.int64()), pa.array(space, pa.string()), pa.array(digest, pa.binary()),
                 pa.array(unit, pa.binary()), pa.array(projections, pa.list_(pa.float32()))],
                names=["id", "space", "digest", "unit", "projections"])

    return vectors.mapInArrow(scan, "id bigint, space string, digest binary, unit binary, projections array<float>")


def _leaves(classes: DataFrame, chord: float) -> DataFrame:
    """``id, tree, space, node``: the leaves of every class in every tree."""
    cut = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(
        t.alias("tree"), F.slice("projections", t * DEPTH + 1, DEPTH).alias("on")))
    margin = F.lit(chord) / F.sqrt(F.substring_index("space", " ", 1).cast("double"))  # one deviation of a pair's distance
    state = (classes.select("id", "space", margin.alias("margin"), F.explode(cut).alias("part"))
                    .select("id", "space", "margin", "part.tree", "part.on", F.lit(1).cast("bigint").alias("node")))
    state = stored(state)
    for level in range(DEPTH):
        on = F.col("on")[level]
        quantiles = F.percentile_approx(on, [0.5 - CROWD / 2, 0.5, 0.5 + CROWD / 2], 500)
        splits = stored(state.groupBy("space", "tree", "node")
                             .agg(F.count(F.lit(1)).alias("size"), F.max("margin").alias("m"), quantiles.alias("q"))
                             .where((F.col("size") > LEAF) & (F.col("q")[2] - F.col("q")[0] > 2 * F.col("m")))
                             .select("space", "tree", "node", F.col("q")[1].alias("middle")))
        if splits.isEmpty():
            break
        sides = F.array_compact(F.array(
            F.when(F.col("middle").isNull(), F.col("node")),
            F.when(on < F.col("middle") + F.col("margin"), 2 * F.col("node")),
            F.when(on >= F.col("middle") - F.col("margin"), 2 * F.col("node") + 1)))
        state = stored(state.join(splits, ["space", "tree", "node"], "left")
                            .select("id", "space", "margin", "tree", "on", F.explode(sides).alias("node")))
    return state.select("id", "tree", "space", "node")


def _local_groups(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows the first row it reaches over the links ``a, b``."""
    first = np.arange(size)
    while True:
        low = np.minimum(first[a], first[b])
        after = first.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == first).all():
            return first
        first = after


def _compare(key, rows: pa.Table, cosine: float) -> pa.Table:
    """Links inside one pair of blocks of a leaf: per class the vectors linked and one link that keeps groups together."""
    leaf, low, high = (k.as_py() for k in key)
    rows = rows.sort_by("id")
    ids, copies, block = (rows.column(c).to_numpy() for c in ("id", "copies", "block"))
    unit = unpack(rows.column("unit"), np.float64)
    leaves = rows.column("leaves").to_pylist()
    earlier = {x: i for i, x in enumerate(sorted({x for own in leaves for x in own if x < leaf}))}
    member = np.zeros((len(ids), len(earlier)), np.float32)
    for i, own in enumerate(leaves):
        member[i, [earlier[x] for x in own if x < leaf]] = 1
    linked = np.triu((unit @ unit.T >= cosine) & (member @ member.T == 0), 1)
    if low != high:
        linked &= block[:, None] != block[None, :]
    a, b = np.nonzero(linked)
    count = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    some = count > 0
    return pa.table({"id": ids[some], "near": ids[_local_groups(len(ids), a, b)][some], "links": count[some].astype(np.int64)})


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label with a cosine similarity of at least ``cosine``.

    Returns one row per row of ``vectors``: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``, true for one
    vector of each component. No link is false; a true one is missed if a split parts its
    vectors by more than the margin in every tree, which hardly ever happens.

    A null label, and a vector that is null, empty, zero or holds a null or non-finite
    component, links with nothing; nor do vectors of different length. A row without an
    id has a null component and is kept. Repeated rows count as vectors of their own that
    share an id. Equal vectors are compared once and counted with their number.
    """
    data = stored(_prepared(vectors.select(F.col(id_col).cast("bigint"), F.col(label_col), F.col(vector_col))))
    valid = data.where("space is not null")
    names = valid.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = stored(valid.join(names, "digest").where("id = first").dropDuplicates(["id"])
                          .select("id", "space", "copies", "unit", "projections"))

    leaves = _leaves(classes, (2 - 2 * cosine) ** 0.5).withColumn("leaf", F.xxhash64("space", "tree", "node"))
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("leaf")) / LEAF)
    places = (leaves.withColumn("blocks", blocks).groupBy("id")
                    .agg(F.collect_list(F.struct("leaf", "blocks")).alias("places"), F.collect_set("leaf").alias("leaves")))
    block = F.pmod(F.xxhash64("id"), F.col("place.blocks"))
    spread = (classes.join(places, "id").select("id", "copies", "unit", "leaves", F.explode("places").alias("place"))
              .withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("place.blocks") - 1)))
              .select(F.col("place.leaf").alias("leaf"), F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high"), "id", "copies", "unit", "leaves", "block"))
    links = stored(spread.groupBy("leaf", "low", "high").applyInArrow(
        lambda key, rows: _compare(key, rows, cosine), "id bigint, near bigint, links bigint"))

    group = components(links, "id", "near").withColumnRenamed("id", "first")
    counts = links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    return (data.select("id", "digest").join(names, "digest", "left").join(counts, "first", "left").join(group, "first", "left")
            .withColumn("component_id", F.coalesce("component", "first", "id"))
            .select(F.col("id").alias(id_col),
                    (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).cast("bigint").alias("n_links"),
                    "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings under a cosine of 0.98 within a label."""
    return near_vectors(table(spark, tables_dir, "embeddings"))
