"""Graph operators over edge tables: adjacency lists to edges, breadth-first hops.

Breadth-first search runs one join per hop: the current frontier is joined
with the edges, nodes already reached are removed with an anti-join, and the
newly reached nodes (with their smallest source and predecessor) are
checkpointed, so a lost executor repeats at most one hop and the plan never
grows with the number of hops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def adjacency_edges(df: DataFrame, node: str, neighbours: str, nodes: DataFrame | None = None) -> DataFrame:
    """Undirected edges (src, dst) from space-separated neighbour lists, both directions.

    Ids that do not parse, self-links and (when ``nodes`` is given) ids not in
    ``nodes`` are dropped.
    """
    listed = df.select(F.col(node).alias("src"),
                       F.explode(F.split(F.coalesce(F.col(neighbours), F.lit("")), " ")).alias("_d"))
    edges = listed.select("src", F.expr("try_cast(_d AS BIGINT)").alias("dst")).filter(
        F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    if nodes is not None:
        ids = nodes.select(F.col(nodes.columns[0]).alias("_id")).distinct().hint("merge")  # a row for each node: too many to broadcast
        edges = (edges.join(ids.withColumnRenamed("_id", "src"), "src", "left_semi")
                      .join(ids.withColumnRenamed("_id", "dst"), "dst", "left_semi"))
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def bfs_hops(edges: DataFrame, sources: DataFrame, max_hops: int | None = None) -> DataFrame:
    """(node, hops, source, predecessor) for every node reachable from ``sources``.

    ``sources`` has one column of node ids (hop 0, no predecessor). At each
    hop a node takes the smallest source and the smallest predecessor among
    its neighbours reached at the previous hop.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    col0 = sources.columns[0]
    reached = (sources.select(F.col(col0).alias("node")).distinct()
                      .select("node", F.lit(0).alias("hops"), F.col("node").alias("source"),
                              F.lit(None).cast("bigint").alias("predecessor"))).checkpoint()
    frontier = reached
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        step = (frontier.select(F.col("node").alias("src"), "source")
                        .join(edges, "src")
                        .join(reached.select(F.col("node").alias("dst")), "dst", "left_anti")
                        .groupBy(F.col("dst").alias("node"))
                        .agg(F.min("source").alias("source"), F.min("src").alias("predecessor"))
                        .select("node", F.lit(hop).alias("hops"), "source", "predecessor")).checkpoint()
        if step.isEmpty():
            break
        reached = reached.unionByName(step).checkpoint()
        frontier = step
    return reached
