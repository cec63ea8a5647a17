"""Exact nearest neighbours by Euclidean distance, without comparing everything with everything.

Both sides are sorted into blocks of rows that lie about equally far from the same centre. A
bounded sample of the searched rows limits how far a query's neighbours can be, and the
triangle inequality then rules out most blocks. Only the sample reaches the driver, and it
decides how much is skipped, never what is found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

SAMPLE = 1024  # rows that limit the distance of a query's neighbours
CENTRES = 32  # of these, the ones that blocks are sorted around
BLOCK = 8192  # rows of a block, about
STEP = 128  # queries compared with a block at a time


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors of a column, one a row."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    values = np.concatenate([p.flatten().to_numpy(zero_copy_only=False) for p in parts])
    return values.reshape(len(column), -1)


def _distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """All distances between two small sets of vectors."""
    return np.stack([np.sqrt(((rows - other) ** 2).sum(axis=1)) for other in others], axis=1)


def _usable(vector: str) -> Column:
    return F.col(vector).isNotNull() & F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))


def _blocks(rows: DataFrame, marks: np.ndarray, k: int) -> DataFrame:
    """``rows`` (``id, x``) with ``block, cell, away`` (nearest centre and distance to it) and ``asks``.

    ``asks`` says per cell how far from its centre the row's ``k`` nearest neighbours can lie.
    """
    def place(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            far = _distances(_matrix(batch.column("x")), marks)
            reach = np.sort(far, axis=1)[:, k - 1] if len(marks) >= k else np.full(len(far), np.inf)
            reach = reach * (1 + 1e-9) + 1e-9 * (1 + far.max(axis=1))  # rounding must not hide a neighbour
            centre = far[:, :CENTRES]
            near = centre.min(axis=1)
            asks = [[{"cell": int(c), "low": d[c] - r, "high": d[c] + r} for c in np.flatnonzero(d - n <= 2 * r)]
                    for d, n, r in zip(centre, near, reach)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("x"), pa.array(centre.argmin(axis=1).astype(np.int32)), pa.array(near),
                 pa.array(asks, pa.list_(pa.struct([("cell", pa.int32()), ("low", pa.float64()), ("high", pa.float64())])))],
                names=["id", "x", "cell", "away", "asks"])

    placed = rows.select("id", "x").mapInArrow(
        place, "id bigint, x array<double>, cell int, away double, asks array<struct<cell: int, low: double, high: double>>")
    return (placed.repartitionByRange(rows.count() // BLOCK + 1, "cell", "away", "id")
                  .withColumn("block", F.spark_partition_id()).checkpoint())


def nearest(rows: DataFrame, queries: DataFrame, k: int, id_col: str, vector_col: str) -> DataFrame:
    """The ``k`` nearest ``rows`` of each query: ``query, rank`` (from 1), ``id, distance``; ties go to the smaller id.

    Ids are unique on each side, and vectors are arrays of doubles of one length. Vectors that are null or hold
    null or non-finite components take no part. Fewer than ``k`` rows are all returned. Where the vectors have no
    structure, few blocks can be ruled out, and the work grows with the product of both sides.
    """
    checkpoint_dir(rows.sparkSession)
    rows, queries = (side.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("x")).where(_usable(vector_col))
                     for side in (rows, queries))
    marks = np.array([r.x for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()], float)
    if not len(marks):
        return rows.sparkSession.createDataFrame([], "query bigint, rank int, id bigint, distance double")
    rows, queries = _blocks(rows, marks, k), _blocks(queries, marks, k)

    rings = rows.groupBy("block", "cell").agg(F.min("away").alias("inner"), F.max("away").alias("outer"))
    asked = (queries.select("id", F.col("block").alias("part"), F.inline("asks")).join(rings, "cell")
                    .where("inner <= high and outer >= low").select("id", "part", "block").distinct())
    searched = (rows.select("block", "id", "x").join(asked.select("part", "block").distinct(), "block")
                    .select(F.col("part").alias("asking_part"), F.col("block").alias("asked_block"), "id", "x"))
    asking = asked.join(queries.select("id", "x"), "id")

    def compare(asking: pa.Table, searched: pa.Table) -> pa.Table:
        found = []
        if asking.num_rows and searched.num_rows:
            x, ids = _matrix(searched["x"]), searched["id"].to_numpy()
            q, names = _matrix(asking["x"]), asking["id"].to_numpy()
            norms, most = (x ** 2).sum(axis=1), min(k, len(x))
            for at in range(0, len(q), STEP):
                some = q[at:at + STEP]
                own = (some ** 2).sum(axis=1)[:, None]
                rough = norms + own - 2 * some @ x.T
                limit = np.partition(rough, most - 1, axis=1)[:, most - 1:most] + 1e-9 * (norms.max() + own)
                for i, row in enumerate(rough <= limit):  # exact distances for those that rounding leaves in question
                    near = np.flatnonzero(row)
                    exact = np.sqrt(((x[near] - some[i]) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], exact))[:most]
                    found.append((np.full(most, names[at + i]), ids[near][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(["query", "id", "distance"], columns)))

    near = (asking.groupBy("part", "block").cogroup(searched.groupBy("asking_part", "asked_block"))
                  .applyInArrow(compare, "query bigint, id bigint, distance double"))
    order = Window.partitionBy("query").orderBy("distance", "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "id", "distance")


def vote(rows: DataFrame, queries: DataFrame, k: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``queries`` with ``predicted``, the most common label among the ``k`` nearest ``rows``.

    Ties go to the label of the nearer row. Queries without a usable vector have a null ``predicted``.
    """
    labels = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("predicted"))
    votes = (nearest(rows, queries, k, id_col, vector_col).join(labels, "id")
             .groupBy("query", "predicted").agg(F.count(F.lit(1)).alias("n"), F.min("rank").alias("best")))
    winner = votes.groupBy("query").agg(F.max_by("predicted", F.struct("n", -F.col("best"))).alias("predicted"))
    return queries.join(winner, F.col(id_col) == F.col("query"), "left").drop("query")
