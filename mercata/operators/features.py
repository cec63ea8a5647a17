"""Row-level feature transforms, set operations over several inputs, and evaluation helpers.

Everything here is a column expression or a single aggregate: no per-row
Python, and no job per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash


def datetime_parts(df: DataFrame, col: str, fmt: str = "dd/MM/yyyy HH:mm:ss") -> DataFrame:
    """Year, month, day, hour, minute and second of a text time in ``fmt`` (NULL if it does not parse)."""
    ts = F.try_to_timestamp(F.col(col), F.lit(fmt))
    return df.withColumns({f"{col}_{p}": fn(ts) for p, fn in (("year", F.year), ("month", F.month),
                                                                  ("day", F.dayofmonth), ("hour", F.hour),
                                                                  ("minute", F.minute), ("second", F.second))})


def log_target(col: Column) -> Column:
    """ln(1 + x), with non-positive values as 0."""
    return F.when(col > 0, F.log1p(col)).otherwise(F.lit(0.0))


def inverse_log_target(col: Column) -> Column:
    return F.expm1(col)


def boxcox_skewed(df: DataFrame, cols: Sequence[str], threshold: float = 0.75, lam: float = 0.15) -> DataFrame:
    """``((1 + x)^λ − 1)/λ`` on the columns whose absolute population skewness exceeds the threshold.

    One aggregate measures every column's skewness.
    """
    skews = df.agg(*[F.skewness(F.col(c).cast("double")).alias(c) for c in cols]).first().asDict()
    chosen = [c for c in cols if skews[c] is not None and abs(skews[c]) > threshold]
    return df.withColumns({c: (F.pow(F.lit(1.0) + F.col(c), F.lit(lam)) - 1) / lam for c in chosen})


def normalize_rows(col: Column, p: float = 3.0) -> Column:
    """Each array divided by its p-norm (unchanged when the norm is 0)."""
    norm = F.pow(F.aggregate(col, F.lit(0.0), lambda a, v: a + F.pow(F.abs(v), F.lit(p))), F.lit(1.0 / p))
    return F.when(norm > 0, F.transform(col, lambda v: v / norm)).otherwise(col)


def random_projection(df: DataFrame, key: str, col: str, k: int, seed: int = 42) -> DataFrame:
    """Sparse ±1 random projection of an array column to ``k`` dimensions.

    Entry (i, j) of the projection matrix is derived from a seeded hash of
    (i, j): with density 1/√d it is ±√(1/density)/√k, else 0, so no matrix is
    stored or shipped; each row's coordinates are summed in one aggregate
    over its exploded components.
    """
    dim = len(df.select(col).first()[0]) if df.select(col).first() else 0
    density = 1.0 / (dim ** 0.5) if dim else 1.0
    scale = (1.0 / density) ** 0.5 / (k ** 0.5)
    comps = df.select(key, F.posexplode(col).alias("i", "x"))
    out = comps.select(key, "i", "x", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("j"))
    u = seeded_hash(F.col("i"), F.col("j"), seed=seed) / F.lit(4294967296.0)
    weight = F.when(u < density / 2, F.lit(-scale)).when(u < density, F.lit(scale)).otherwise(F.lit(0.0))
    sums = out.groupBy(key, "j").agg(F.sum(F.col("x") * weight).alias("v"))
    return sums.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("j", "v"))).alias("_p")) \
        .select(key, F.transform("_p", lambda s: s["v"]).alias("projection"))


def weighted_mean(df: DataFrame, value: str, weight: str, by: Sequence[str] = ()) -> DataFrame:
    """Σ value·weight / Σ weight per group (NULL when the weights sum to 0)."""
    return df.groupBy(*by).agg(F.try_divide(F.sum(F.col(value) * F.col(weight)), F.sum(weight)).alias("mean"))


def union_tagged(frames: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Stack frames by column name (missing columns are NULL), each row tagged with its frame's name."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def distinct_keys(frames: Sequence[DataFrame], cols: Sequence[str]) -> DataFrame:
    """Distinct key tuples over all inputs."""
    out = frames[0].select(*cols)
    for df in frames[1:]:
        out = out.union(df.select(*cols))
    return out.distinct()


def common_keys(frames: Sequence[DataFrame], cols: Sequence[str]) -> DataFrame:
    """Key tuples present in every input."""
    out = frames[0].select(*cols).distinct()
    for df in frames[1:]:
        out = out.intersect(df.select(*cols))
    return out


def lagged(df: DataFrame, col: str, key: str, order: Sequence[str], default: float = 0.0,
           name: str | None = None) -> DataFrame:
    """Previous value of ``col`` per key in ``order``; the first row gets ``default``."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(name or f"prev_{col}", F.lag(col, 1, default).over(w))


def pad_sequences(col: Column, maxlen: int, padding: str = "post", truncating: str = "post",
                  value: float = 0.0) -> Column:
    """Cut or pad an array to ``maxlen`` at the start ("pre") or the end ("post")."""
    n = F.size(col)
    cut = F.when(n > maxlen, F.slice(col, 1, maxlen) if truncating == "post" else F.slice(col, -maxlen, maxlen)) \
        .otherwise(col)
    pad = F.array_repeat(F.lit(value), F.greatest(F.lit(maxlen) - F.size(cut), F.lit(0)))
    return F.concat(cut, pad) if padding == "post" else F.concat(pad, cut)


def concat_fields(cols: Sequence[str]) -> Column:
    """Text fields joined, each preceded by a marker `` cs00<i> `` (NULL as empty)."""
    parts = []
    for i, c in enumerate(cols):
        parts += [F.lit(f" cs00{i} "), F.coalesce(F.col(c).cast("string"), F.lit(""))]
    return F.concat(*parts)


def filter_sparse_features(long: DataFrame, feature: str = "feature", value: str = "value",
                           min_nnz: int = 2) -> DataFrame:
    """Keep the rows of features with at least ``min_nnz`` non-zero values (long format)."""
    keep = (long.filter(F.col(value) != 0).groupBy(feature).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") >= min_nnz).select(feature))
    return long.join(keep, feature, "left_semi")


def regression_metrics(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """MSE, RMSE, MAE, RMSLE (on values clipped at 0) and R² per group, in one aggregate."""
    e = F.col(pred) - F.col(label)
    le = F.log1p(F.greatest(F.col(pred), F.lit(0.0))) - F.log1p(F.greatest(F.col(label), F.lit(0.0)))
    agg = df.groupBy(*by).agg(F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
                              F.sqrt(F.avg(le * le)).alias("rmsle"), F.var_pop(label).alias("_v"))
    return agg.select(*by, "mse", F.sqrt("mse").alias("rmse"), "mae", "rmsle",
                      F.when(F.col("_v") > 0, F.lit(1.0) - F.col("mse") / F.col("_v")).alias("r2"))


def accuracy_at_k(scores: DataFrame, key: str, cls: str, score: str, label: str,
                  ks: Sequence[int] = (1, 5)) -> DataFrame:
    """Percent of rows whose label is among their k best-scored classes (ties: smaller class)."""
    w = Window.partitionBy(key).orderBy(F.col(score).desc(), F.col(cls))
    ranked = scores.withColumn("_r", F.row_number().over(w))
    hit = ranked.filter(F.col(cls) == F.col(label)).select(key, "_r")
    keys = scores.select(key).distinct().join(hit, key, "left")
    return keys.agg(*[(100.0 * F.avg(F.coalesce((F.col("_r") <= k).cast("double"), F.lit(0.0)))).alias(f"top{k}")
                      for k in ks])


def average_predictions(cols: Sequence[str], weights: Sequence[float] | None = None) -> Column:
    """Mean of prediction columns, or their weighted sum (weights are not renormalised)."""
    if weights is None:
        return sum((F.col(c) for c in cols), F.lit(0.0)) / len(cols)
    return sum((F.col(c) * w for c, w in zip(cols, weights)), F.lit(0.0))


def geometric_ensemble(scores: DataFrame, key: str, model: str, view: str, cls: str, score: str) -> DataFrame:
    """Softmax over classes per (key, model, view), geometric mean over models and views, arg-max.

    Returns (key, cls, prob) of the winning class per key (ties: smaller class).
    """
    soft = scores.withColumn("_e", F.exp(F.col(score) - F.max(score).over(Window.partitionBy(key, model, view))))
    soft = soft.withColumn("_p", F.col("_e") / F.sum("_e").over(Window.partitionBy(key, model, view)))
    geo = soft.groupBy(key, cls).agg(F.exp(F.avg(F.log("_p"))).alias("prob"))
    return geo.groupBy(key).agg(F.min_by(F.struct(F.col(cls), F.col("prob")),
                                         F.struct(-F.col("prob"), F.col(cls))).alias("_b")) \
        .select(key, F.col(f"_b.{cls}").alias(cls), F.col("_b.prob").alias("prob"))


def align_predictions(frames: Mapping[str, DataFrame], key: str, pred: str = "prediction") -> DataFrame:
    """Several models' predictions side by side, keyed (a full outer join on the key)."""
    out = None
    for name, df in frames.items():
        part = df.select(key, F.col(pred).alias(name))
        out = part if out is None else out.join(part, key, "full_outer")
    return out
