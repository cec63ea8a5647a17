"""Exact order statistics and distribution tests without gathering a group into one task.

``percentile`` collects every value of a group into one buffer, so a group
holding a third of the table would sit in one task. :func:`group_quantiles`
instead sorts all rows by (group, value) with a range-partitioned global
position, finds each group's first position and size, and joins back only
the order statistics that the quantiles need (two per quantile).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import global_positions


def group_quantiles(df: DataFrame, group: str | None, value: str, probs: Sequence[float]) -> DataFrame:
    """(group, q_0 … q_k): quantiles by linear interpolation at position p·(n − 1).

    NULL values are ignored; a NULL group is a group of its own. With
    ``group=None`` the whole table is one group (the output has no group
    column).
    """
    g = group or "_all"
    data = df.select((F.col(group) if group else F.lit(0)).alias(g), F.col(value).cast("double").alias("_v")) \
        .filter(F.col("_v").isNotNull())
    placed = global_positions(data, [F.col(g).asc_nulls_first(), F.col("_v")], "_pos")
    bounds = placed.groupBy(g).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    wanted = bounds.select(g, "_start", "_n", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_i", "_p")) \
        .withColumn("_h", F.col("_p") * (F.col("_n") - 1)) \
        .withColumn("_lo", F.col("_start") + F.floor("_h")) \
        .withColumn("_hi", F.col("_start") + F.ceil("_h"))
    stats = placed.select(F.col("_pos"), F.col("_v"))
    lo = stats.select(F.col("_pos").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = stats.select(F.col("_pos").alias("_hi"), F.col("_v").alias("_vhi"))
    q = (wanted.join(lo, "_lo").join(hi, "_hi")
               .withColumn("_q", F.col("_vlo") + (F.col("_h") - F.floor("_h")) * (F.col("_vhi") - F.col("_vlo"))))
    names = [f"q_{i}" for i in range(len(probs))]
    pivoted = q.groupBy(g).pivot("_i", list(range(len(probs)))).agg(F.first("_q"))
    out = pivoted.select(g, *[F.col(f"`{i}`").alias(n) for i, n in enumerate(names)])
    return out if group else out.drop(g)


def kolmogorov_sf(lam: float) -> float:
    """P(K > lam) for the Kolmogorov distribution (two-sided asymptotic KS p-value)."""
    if lam <= 0:
        return 1.0
    if lam < 1.18:
        s = sum(math.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8 * lam * lam)) for k in range(1, 200))
        return max(0.0, min(1.0, 1.0 - math.sqrt(2 * math.pi) / lam * s))
    s = sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 200))
    return max(0.0, min(1.0, 2.0 * s))
