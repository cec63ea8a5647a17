"""Pairs of members that share a group, computed without a hot task.

A plain self-join on the group key puts every pair of a large group into one
task. Here each group of ``n`` members is cut into ``b = ceil(n / block)``
hash blocks and the join key is ``(group, block_a, block_b)``: every task
sees at most ``block x block`` candidate pairs, whatever the group size. Small
groups get one block and are joined exactly as a plain self-join would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within_groups(df: DataFrame, group: str, member: str, carry: Sequence[str] = (),
                        block: int = 2048, ordered: bool = False) -> DataFrame:
    """Pairs ``(group, a, b)`` of distinct members of one group.

    ``df`` must hold each (group, member) once. With ``ordered=False`` each
    unordered pair appears once with ``a < b``; with ``ordered=True`` both
    orders appear. Columns in ``carry`` come along as ``<col>_a``/``<col>_b``.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    blocked = (df.join(sizes, group)
                 .withColumn("_b", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block))).cast("int"))
                 .withColumn("_blk", F.pmod(F.xxhash64(F.col(member)), F.col("_b")).cast("int")))
    fan = F.explode(F.sequence(F.lit(0), F.col("_b") - 1))
    left = blocked.select(F.col(group), F.col("_blk").alias("_i"), fan.alias("_j"),
                          F.col(member).alias("a"), *[F.col(c).alias(f"{c}_a") for c in carry])
    right = blocked.select(F.col(group), fan.alias("_i"), F.col("_blk").alias("_j"),
                           F.col(member).alias("b"), *[F.col(c).alias(f"{c}_b") for c in carry])
    cond = (F.col("a") != F.col("b")) if ordered else (F.col("a") < F.col("b"))
    return (left.join(right, [group, "_i", "_j"])
                .filter(cond)
                .drop("_i", "_j"))
