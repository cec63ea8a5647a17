"""Ranks and positions without a single-partition window.

``row_number().over(Window.orderBy(...))`` with no partition moves every row
into one task. :func:`global_positions` instead range-partitions the rows,
numbers them inside each partition and adds the row count of all earlier
partitions (a table with one row per partition, so its size is bounded by the
partition count and safe to broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..session import checkpoint_dir

_LOCAL_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in the low 33 bits


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition and sort ``df`` by ``order``, tagged with the partition id.

    The result is checkpointed: partition bounds come from sampling, so the
    row placement is fixed once and both the per-partition totals and the
    rows themselves are read from the same materialised copy.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)))
              .checkpoint())


def _offsets(ranged: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Per partition id, the totals of all earlier partitions (one row per partition)."""
    totals = ranged.groupBy("_pid").agg(*[expr.alias(name) for name, expr in sums.items()])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_pid", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_off_{name}")
                                   for name in sums])


def global_positions(df: DataFrame, order: Sequence[str | Column], position_col: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of every row in the total order ``order``.

    ``order`` must identify rows uniquely (add a key as the last tie-break).
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = _ranged(df, order, partitions)
    offsets = _offsets(ranged, {"n": F.count(F.lit(1))})
    return (ranged.join(F.broadcast(offsets), "_pid")
                  .withColumn(position_col, (F.col("_off_n") + F.col("_local")).cast("bigint"))
                  .drop("_pid", "_local", "_off_n"))


def cumulative_sums(df: DataFrame, order: Sequence[str | Column], columns: Sequence[str],
                    partitions: int | None = None) -> DataFrame:
    """Running totals of ``columns`` along the total order ``order`` (inclusive).

    Each output column ``cum_<col>`` is the sum over this row and every row
    before it. Rows are range-partitioned; each partition is summed locally
    in Arrow batches and shifted by the totals of the partitions before it,
    a table of one row per partition.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = _ranged(df, order, partitions)
    cols = list(columns)
    schema = StructType(list(ranged.schema.fields)
                        + [StructField(f"_loc_{c}", DoubleType()) for c in cols])

    def _local(batches):
        carry = {c: 0.0 for c in cols}
        for pdf in batches:
            for c in cols:
                run = pdf[c].astype("float64").fillna(0.0).cumsum() + carry[c]
                if len(run):
                    carry[c] = float(run.iloc[-1])
                pdf[f"_loc_{c}"] = run
            yield pdf

    local = ranged.mapInPandas(_local, schema)
    offsets = _offsets(ranged, {c: F.sum(F.col(c).cast("double")) for c in cols})
    out = local.join(F.broadcast(offsets), "_pid")
    for c in cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_loc_{c}") + F.col(f"_off_{c}"))
    return out.drop("_pid", "_local", *[f"_loc_{c}" for c in cols], *[f"_off_{c}" for c in cols])


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1…k.

    The filter on a constant ``k`` lets Spark insert a partial group limit
    before the shuffle, so a hot group sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered 1…k (a top-k report)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
