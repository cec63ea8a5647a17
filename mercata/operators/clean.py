"""Cleaning, imputation and splitting operators.

Fitted statistics (means, modes, medians) come from training rows only and
are applied to any rows. Splits and folds are driven by seeded hashes of a
key, so they do not depend on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import TWO_POW_32, seeded_hash
from . import stats
from .ranking import global_positions
from .scalars import scalars


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs with a constant per column."""
    return df.fillna(dict(values))


def drop_incomplete(df: DataFrame, sentinels: Sequence[str] = ("?",)) -> DataFrame:
    """Turn sentinel texts into NULL, then drop rows with any NULL."""
    cols = []
    for c, t in df.dtypes:
        col = F.col(c)
        cols.append(F.when(col.isin(*sentinels), None).otherwise(col).alias(c) if t == "string" else col)
    return df.select(*cols).dropna()


def impute(train: DataFrame, df: DataFrame, cols: Sequence[str], strategy: str = "mean") -> DataFrame:
    """Fill NULLs with the training mean, or the training mode (ties: smallest value)."""
    fills = {}
    for c in cols:
        if strategy == "mean":
            fills[c] = scalars(train.agg(F.avg(c).alias("v")))["v"]
        else:
            counts = train.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
            fills[c] = scalars(counts.agg(F.min_by(c, F.struct(-F.col("_n"), F.col(c))).alias("v")))["v"]
    return df.select(*[F.coalesce(F.col(c), F.lit(fills[c])).alias(c) if c in fills else F.col(c)
                       for c in df.columns])


def impute_group_median(df: DataFrame, col: str, by: str) -> DataFrame:
    """Fill NULLs of ``col`` with the exact median of the row's ``by`` group."""
    med = stats.group_quantiles(df, by, col, [0.5]).withColumnRenamed("q_0", "_med")
    joined = df.join(med, df[by].eqNullSafe(med[by]), "left").drop(med[by])
    return joined.withColumn(col, F.coalesce(F.col(col), F.col("_med"))).drop("_med")


def clip_values(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Clamp columns to [lo, hi]; NaN becomes lo (or 0), NULL stays NULL."""
    out = []
    for c in df.columns:
        if c not in bounds:
            out.append(F.col(c))
            continue
        lo, hi = bounds[c]
        x = F.nanvl(F.col(c).cast("double"), F.lit(float(lo if lo is not None else 0.0)))
        if lo is not None:
            x = F.greatest(x, F.lit(float(lo)))
        if hi is not None:
            x = F.least(x, F.lit(float(hi)))
        out.append(F.when(F.col(c).isNull(), None).otherwise(x).alias(c))
    return df.select(*out)


def bucket(col: Column, splits: Sequence[float]) -> Column:
    """Index of the band [splits[i], splits[i+1]) holding the value (lower bound inclusive);
    below the first split is 0; NULL stays NULL."""
    idx = F.lit(0)
    for i, s in enumerate(sorted(splits)):
        idx = F.when(col >= F.lit(s), F.lit(i + 1)).otherwise(idx)
    return F.when(col.isNull(), None).otherwise(idx)


def map_prefix(col: Column, mapping: Mapping[str, str], length: int = 3, default: str = "other") -> Column:
    """Group a text by its first ``length`` characters through ``mapping``; unmapped is ``default``."""
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(lookup, F.substring(col, 1, length)), F.lit(default))


def flag_excess_precision(cols: Sequence[str]) -> Column:
    """True if any positive value among ``cols`` has more than two decimals."""
    arr = F.array(*[F.col(c).cast("double") for c in cols])
    return F.exists(arr, lambda v: (v > 0) & (v != F.round(v, 2)))


def split_holdout(df: DataFrame, key: str, fraction: float = 0.2, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(train, holdout): a row is held out when its seeded key hash falls below ``fraction``."""
    held = seeded_hash(key, seed=seed) / F.lit(TWO_POW_32) < F.lit(fraction)
    return df.filter(~held), df.filter(held)


def split_by_time(df: DataFrame, col: str, ranges: Mapping[str, tuple[object, object]]) -> DataFrame:
    """Tag each row with the name of the first [start, end] range holding ``col``; others get NULL."""
    tag = None
    for name, (lo, hi) in ranges.items():
        cond = F.col(col).between(F.lit(lo), F.lit(hi))
        tag = F.when(cond, F.lit(name)) if tag is None else tag.when(cond, F.lit(name))
    return df.withColumn("split", tag)


def assign_folds(df: DataFrame, key: str, k: int = 5, stratify: str | None = None, seed: int = 42) -> DataFrame:
    """Add ``fold``: seeded hash mod k, or, stratified, the row's rank within its label mod k.

    The stratified rank orders each label's rows by (seeded hash, key) with a
    distributed global position, so a large label never sits in one task.
    """
    h = seeded_hash(key, seed=seed)
    if stratify is None:
        return df.withColumn("fold", (h % k).cast("int"))
    placed = global_positions(df.withColumn("_h", h), [F.col(stratify).asc_nulls_first(), "_h", key], "_pos")
    start = placed.groupBy(stratify).agg(F.min("_pos").alias("_start"))
    return (placed.join(start, placed[stratify].eqNullSafe(start[stratify]), "left").drop(start[stratify])
                  .withColumn("fold", ((F.col("_pos") - F.col("_start")) % k).cast("int"))
                  .drop("_h", "_pos", "_start"))
