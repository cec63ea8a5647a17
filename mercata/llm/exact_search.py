"""Exact nearest vectors, found coarse to fine with statistics of vector segments.

Cutting two vectors into segments bounds their inner product, and with it their
distance: a segment of m components adds at most m * (mean * mean + deviation * deviation).
Few segments give a loose bound cheaply, more segments a closer one. Only vectors
whose bound reaches the best scores known so far are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import top_k_per_group
from ..sources.tables import table
from .vectors import read, unpack

SEGMENTS = (4, 16)  # per resolution
QUERY_BLOCK, ROW_BLOCK = 2048, 8192
TOGETHER = 32  # queries that share one selection of survivors


def _statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, scaled so that a bound is the inner product of two rows."""
    parts = np.array_split(x, min(segments, x.shape[1]), axis=1)
    root = np.sqrt([p.shape[1] for p in parts])
    return np.hstack([np.stack([p.mean(axis=1) for p in parts], 1) * root, np.stack([p.std(axis=1) for p in parts], 1) * root])


def _scores(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact integer inner products."""
    if np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * q.shape[1] < 2.0 ** 53:
        return (q @ x.T).astype(np.int64)  # doubles hold every partial sum exactly
    exact = np.array([[int(v) for v in row] for row in q], object) @ np.array([[int(v) for v in row] for row in x], object).T
    return np.clip(exact, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def _nearest(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of a block for each query of a block."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and rows.num_rows:
        rows = rows.sort_by("id")
        q_ids, ids = queries.column("id").to_numpy(), rows.column("id").to_numpy()
        q, x = unpack(queries.column("vector"), np.float64), unpack(rows.column("vector"), np.float64)
        width = max(q.shape[1], x.shape[1])
        q, x = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, x))
        slack = 1e-9 * np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(x, axis=1).max()
        levels = [(_statistics(q, s), _statistics(x, s)) for s in SEGMENTS] if width else []
        for at in range(0, len(q), TOGETHER):
            some = slice(at, at + TOGETHER)
            left = np.arange(len(x))
            least = np.full(len(q[some]), -np.inf)
            for of_q, of_x in levels:
                bound = of_q[some] @ of_x[left].T + slack[some]
                likely = left[np.unique(np.argpartition(-bound, min(k, len(left) - 1), axis=1)[:, :k + 1])]
                known = np.where(q_ids[some, None] == ids[likely], -np.inf, _scores(q[some], x[likely]).astype(float))
                if len(likely) > k:
                    least = np.maximum(least, np.sort(known, axis=1)[:, -k])
                left = left[(bound >= least[:, None]).any(axis=0)]
            scores = _scores(q[some], x[left])
            for i, query in enumerate(q_ids[some]):
                other = ids[left] != query
                own, own_ids = scores[i][other], ids[left][other]
                if len(own) > k:
                    enough = own >= np.partition(own, -k)[-k]
                    own, own_ids = own[enough], own_ids[enough]
                best = np.lexsort((own_ids, ~own))[:k]
                out["query_id"].append(np.full(len(best), query))
                out["vec_id"].append(own_ids[best])
                out["score"].append(own[best])
    return pa.table({c: pa.array(np.concatenate(v) if v else [], pa.int64()) for c, v in out.items()})


def nearest_vectors(queries: DataFrame, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, ties going to the smaller id.

    Components are first made integers, ``floor(scale * x)``. Returns ``query_id, rank``
    (from 1), ``vec_id, score``; all vectors if there are fewer than ``k``. A query is never its
    own result. Rows with a null id, a null vector, or a null or non-finite component
    take no part. Rows that repeat an id count once. Shorter vectors are filled up with zeros.
    """
    def whole(batches):
        for batch in batches:
            found = [(key, np.floor(scale * v).tobytes()) for key, v in
                     ((key, read(values)) for key, values in zip(*(c.to_pylist() for c in batch.columns))) if v is not None]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.binary())],
                                             names=["id", "vector"])

    def prepared(frame):
        return (frame.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).where("id is not null")
                     .groupBy("id").agg(F.min("vector").alias("vector")).mapInArrow(whole, "id bigint, vector binary"))

    def blocks(frame, size):
        return max(1, -(-frame.count() // size))

    def dealt(frame, own, own_blocks, other, other_blocks):
        return (frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int"))
                     .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))))

    query_blocks, row_blocks = blocks(queries, QUERY_BLOCK), blocks(vectors, ROW_BLOCK)
    left = dealt(prepared(queries), "q", query_blocks, "r", row_blocks)
    right = dealt(prepared(vectors), "r", row_blocks, "q", query_blocks)
    found = (left.groupBy("q", "r").cogroup(right.groupBy("q", "r"))
                 .applyInArrow(lambda a, b: _nearest(a, b, k), "query_id bigint, vec_id bigint, score bigint"))
    return (top_k_per_group(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def top_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all embeddings for each one whose id is divisible by 50."""
    vectors = table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)
