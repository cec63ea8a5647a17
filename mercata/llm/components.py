"""Connected components of a link table by randomised contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import output_dir


def stored(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the cluster's shared folder and read it back.

    Cuts the plan like ``checkpoint()``, but also drops what the optimiser knows about the
    columns, which grows with every turn of a loop and soon takes longer than the work.
    """
    spark = frame.sparkSession
    path = output_dir(spark, "steps")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``id, component`` for every id that has a link, the component named by its smallest id.

    Each round gives the ids a new random order, merges every id into the first
    one among itself and its neighbours, and carries on with the smaller graph. A
    fixed share of the ids goes in each round, whatever the graph's shape. Links to
    itself or with a null end are ignored; links may repeat and have either direction.
    """
    one_way = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    edges = stored(one_way.union(one_way.select("b", "a")).distinct())
    nodes = edges.select(F.col("a").alias("id"), F.col("a").alias("at")).distinct()
    for turn in count():
        if edges.isEmpty():
            break
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("order"), F.col(c).alias("to"))
        goal = stored(edges.groupBy("a").agg(F.min(order("b")).alias("near"))
                           .select("a", F.least("near", order("a"))["to"].alias("to")))
        nodes = stored(nodes.join(goal.withColumnRenamed("a", "at"), "at", "left")
                            .select("id", F.coalesce("to", "at").alias("at")))
        edges = stored(edges.join(goal, "a").select("b", F.col("to").alias("x"))
                            .join(goal.withColumnRenamed("a", "b"), "b")
                            .select(F.col("x").alias("a"), F.col("to").alias("b")).where("a <> b").distinct())
    names = nodes.groupBy("at").agg(F.min("id").alias("component"))
    return nodes.join(names, "at").select("id", "component")
