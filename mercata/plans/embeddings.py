"""Embedding-table jobs: component profiles, correlations, scalers, projections and classifiers.

Vectors are fixed-length arrays. Per-component statistics explode each row
into (vec_id, component, x) and aggregate by component in one pass, with a
map-side partial step, so the cost is one scan whatever the dimension.
Cross-component products (covariance, correlation) go through MLlib's
distributed Gram matrix on centred vectors: the result is dimension ×
dimension, independent of the row count.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from operator import add

import numpy as np
from pyspark.ml.classification import (LinearSVC, LogisticRegression, MultilayerPerceptronClassifier, NaiveBayes,
                                       OneVsRest, RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import is_holdout, seeded_hash
from ..operators import stats
from ..operators.neighbours import vote
from ..operators.scalars import scalars
from ..sources.tables import table

DIM = 64
LOW_VARIANCE = 0.01
CORR_LOW = 0.6
TARGET_SHARE = 0.1
SCALE_MAX = 5.0
RESAMPLES = 10
KEEP_TOP = 20
PROJECTED = 10
CHANNELS = 4


def vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(vec_id, x array<double>[64], label) for rows with a full vector."""
    df = table(spark, tables_dir, "embeddings", "vec_id", "embedding", "label")
    return (df.filter(F.col("embedding").isNotNull() & (F.size("embedding") >= DIM))
              .select("vec_id", F.transform(F.slice("embedding", 1, DIM), lambda v: v.cast("double")).alias("x"),
                      "label"))


def _is_train() -> Column:
    return ~is_holdout("vec_id")


def components(vecs: DataFrame) -> DataFrame:
    """(vec_id, component, x): one row per vector component."""
    return vecs.select("vec_id", F.posexplode("x").alias("component", "v")) \
        .select("vec_id", F.col("component").cast("int"), F.col("v").alias("x"))


def column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample variance, range, counts and norms of every component."""
    comps = components(vectors(spark, tables_dir))
    return comps.groupBy("component").agg(
        F.avg("x").alias("mean"), F.var_samp("x").alias("variance"), F.min("x").alias("min"),
        F.max("x").alias("max"), F.count("x").alias("count"), F.count_if(F.col("x") != 0).alias("nonzeros"),
        F.sum(F.abs("x")).alias("l1"), F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("l2"))


def _moments(vecs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Per-component mean and population variance (dimension-sized, to the driver)."""
    agg = components(vecs).groupBy("component").agg(F.avg("x").alias("m"), F.var_pop("x").alias("v")).collect()
    mean, var = np.zeros(DIM), np.zeros(DIM)
    for r in agg:
        mean[r.component], var[r.component] = r.m, r.v
    return mean, var


def _centred(vecs: DataFrame, mean: np.ndarray) -> DataFrame:
    m = F.array(*[F.lit(float(v)) for v in mean])
    return vecs.select("vec_id", array_to_vector(F.zip_with("x", m, lambda a, b: a - b)).alias("c"))


def covariance(vecs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(mean, population covariance, correlation): MLlib's distributed Gram on centred vectors.

    The correlation has NaN where a component is constant; there the
    covariance is 0.
    """
    mean, var = _moments(vecs)
    corr = Correlation.corr(_centred(vecs, mean), "c", "pearson").first()[0].toArray()
    sd = np.sqrt(var)
    const = sd == 0
    corr[const, :] = np.nan
    corr[:, const] = np.nan
    cov = np.nan_to_num(corr) * np.outer(sd, sd)
    return mean, cov, corr


def correlation(vecs: DataFrame) -> np.ndarray:
    """Pearson correlation matrix; NaN where a component is constant."""
    return covariance(vecs)[2]


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every component pair i < j; NULL when a component is constant."""
    corr = correlation(vectors(spark, tables_dir))
    rows = [(i, j, None if np.isnan(corr[i, j]) else float(corr[i, j]))
            for i in range(DIM) for j in range(i + 1, DIM)]
    return spark.createDataFrame(rows, "i int, j int, corr double")


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, v: a + v)


def row_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: log of the mean magnitude, sum, spread, extremes, zero counts, skew and kurtosis."""
    v = vectors(spark, tables_dir)
    x = F.col("x")
    n = F.size(x).cast("double")
    mean = _sum(x) / n
    d = F.transform(x, lambda e: e - mean)
    m2 = _sum(F.transform(d, lambda e: e * e)) / n
    m3 = _sum(F.transform(d, lambda e: e * e * e)) / n
    m4 = _sum(F.transform(d, lambda e: e * e * e * e)) / n
    var = m2 * n / (n - 1)
    skew = F.when(m2 > 0, F.sqrt(n * (n - 1)) / (n - 2) * m3 / F.pow(m2, 1.5))
    kurt = F.when(m2 > 0, (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * m4 / (m2 * m2) - 3 * (n - 1)))
    nz = F.filter(x, lambda e: e != 0)
    return v.select(
        "vec_id", F.log1p(_sum(F.transform(x, lambda e: F.abs(e))) / n).alias("log_mean"),
        _sum(x).alias("sum"), F.sqrt(var).alias("std"), var.alias("variance"), F.array_max(x).alias("max"),
        F.size(F.filter(x, lambda e: e == 0)).cast("int").alias("zeros"),
        F.array_min(nz).alias("nz_min"), F.array_max(nz).alias("nz_max"), skew.alias("skew"), kurt.alias("kurtosis"))


def _per_component(vecs: DataFrame, aggs: dict) -> dict[str, np.ndarray]:
    """Dimension-sized per-component statistics of ``vecs`` gathered to the driver."""
    rows = components(vecs).groupBy("component").agg(*[e.alias(k) for k, e in aggs.items()]).collect()
    out = {k: np.zeros(DIM) for k in aggs}
    for r in rows:
        for k in aggs:
            out[k][r.component] = r[k]
    return out


def _apply(vecs: DataFrame, fn, *params: np.ndarray) -> Column:
    arrs = [F.array(*[F.lit(float(v)) for v in p]) for p in params]
    return F.transform("x", lambda e, i: fn(e, *[F.element_at(a, i + 1) for a in arrs]))


def standardize_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores with training means and sample deviations (0 where a deviation is 0)."""
    v = vectors(spark, tables_dir)
    s = _per_component(v.filter(_is_train()), {"m": F.avg("x"), "sd": F.stddev_samp("x")})
    z = _apply(v, lambda e, m, sd: F.when(sd > 0, (e - m) / sd).otherwise(F.lit(0.0)), s["m"], s["sd"])
    return v.select("vec_id", z.alias("z"))


def robust_scale_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(x − training median) / training interquartile range, or x − median for a zero range."""
    v = vectors(spark, tables_dir)
    q = stats.group_quantiles(components(v.filter(_is_train())), "component", "x", [0.25, 0.5, 0.75]).collect()
    q25, med, q75 = np.zeros(DIM), np.zeros(DIM), np.zeros(DIM)
    for r in q:
        q25[r.component], med[r.component], q75[r.component] = r.q_0, r.q_1, r.q_2
    scaled = _apply(v, lambda e, md, lo, hi: F.when(hi - lo != 0, (e - md) / (hi - lo)).otherwise(e - md),
                    med, q25, q75)
    return v.select("vec_id", scaled.alias("scaled"))


def min_max_scale_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5·(x − training min)/(training range); 2.5 where the range is 0."""
    v = vectors(spark, tables_dir)
    s = _per_component(v.filter(_is_train()), {"lo": F.min("x"), "hi": F.max("x")})
    scaled = _apply(v, lambda e, lo, hi: F.when(hi > lo, SCALE_MAX * (e - lo) / (hi - lo))
                    .otherwise(F.lit(SCALE_MAX / 2)), s["lo"], s["hi"])
    return v.select("vec_id", scaled.alias("scaled"))


def polynomial_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree-one and degree-two monomials of the first three components."""
    v = vectors(spark, tables_dir)
    a, b, c = (F.col("x")[i] for i in range(3))
    return v.select("vec_id", F.array(a, a * a, b, a * b, b * b, c, a * c, b * c, c * c).alias("terms"))


def pca_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores on the two leading principal components of the training covariance."""
    v = vectors(spark, tables_dir)
    mean, cov, _ = covariance(v.filter(_is_train()))
    vals, vecs_ = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:2]
    cols = []
    for k in order:
        w = vecs_[:, k]
        cols.append(_sum(_apply(v, lambda e, m, wk: (e - m) * wk, mean, w)))
    return v.select("vec_id", cols[0].alias("pc1"), cols[1].alias("pc2"))


def low_variance_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components whose population variance is at most 0.01."""
    comps = components(vectors(spark, tables_dir))
    return comps.groupBy("component").agg(F.var_pop("x").alias("variance")) \
        .filter(F.col("variance") <= LOW_VARIANCE)


def correlated_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """x_i + x_j per row for component pairs with 0.6 < r < 1."""
    v = vectors(spark, tables_dir)
    corr = correlation(v)
    pairs = [(i, j) for i in range(DIM) for j in range(i + 1, DIM)
             if not np.isnan(corr[i, j]) and CORR_LOW < corr[i, j] < 1]
    if not pairs:
        return spark.createDataFrame([], "vec_id bigint, i int, j int, value double")
    sums = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                              (F.col("x")[i] + F.col("x")[j]).alias("value")) for i, j in pairs])
    return v.select("vec_id", F.explode(sums).alias("p")).select("vec_id", "p.i", "p.j", "p.value")


def log_scale_nonzero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log the non-zero unit sales, z-score them among themselves, then z-score the whole column."""
    sales = table(spark, tables_dir, "store_sales", "id", "unit_sales").dropDuplicates(["id"])
    x = F.greatest(F.col("unit_sales"), F.lit(0.0))
    step1 = sales.select("id", F.when(x != 0, F.log(x)).otherwise(F.lit(0.0)).alias("v"), (x != 0).alias("nz"))
    s2 = scalars(step1.filter("nz").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s")))
    m2, sd2 = s2["m"], s2["s"]
    step2 = step1.withColumn("v", F.when(F.col("nz") & F.lit(bool(sd2)), (F.col("v") - F.lit(m2 or 0.0))
                                         / F.lit(sd2 or 1.0)).otherwise(F.col("v")))
    s3 = scalars(step2.agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s")))
    if s3["s"]:
        return step2.select("id", ((F.col("v") - F.lit(s3["m"])) / F.lit(s3["s"])).alias("value"))
    return step2.select("id", F.col("v").alias("value"))


def _features(v: DataFrame) -> DataFrame:
    return v.filter(F.col("label").isNotNull()).select(
        "vec_id", array_to_vector("x").alias("features"), F.col("label").cast("double").alias("label"))


def feature_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L1 coefficients, forest importances and resampled selection frequency of every component."""
    train = _features(vectors(spark, tables_dir)).filter(_is_train()).cache()
    lasso = LinearRegression(regParam=0.01, elasticNetParam=1.0, standardization=True).fit(train)
    forest = RandomForestRegressor(numTrees=30, maxDepth=6, seed=42).fit(train)
    imp = forest.featureImportances.toArray()
    imp = imp / imp.sum() if imp.sum() > 0 else np.full(DIM, 1.0 / DIM)
    chosen = np.zeros(DIM)
    for r in range(RESAMPLES):
        half = train.filter(seeded_hash("vec_id", seed=1000 + r) % 2 == 0)
        coef = LinearRegression(regParam=0.02, elasticNetParam=1.0, standardization=True).fit(half).coefficients
        chosen += np.abs(coef.toArray()) > 0
    freq = chosen / RESAMPLES
    coef = np.abs(lasso.coefficients.toArray())
    order = sorted(range(DIM), key=lambda j: (-freq[j], -coef[j], j))
    keep = set(order[:KEEP_TOP])
    train.unpersist()
    rows = [(j, float(coef[j]), float(imp[j]), float(freq[j]), j in keep) for j in range(DIM)]
    return spark.createDataFrame(rows, "component int, coefficient double, importance double, frequency double, "
                                       "keep boolean")


def compare(train: DataFrame, test: DataFrame) -> DataFrame:
    """(model, accuracy, log_loss) of several classifiers fitted on ``train`` and scored on ``test``.

    Both frames hold ``features`` (vector) and ``label`` (0-based class index).
    """
    spark = train.sparkSession
    n_classes = int(train.agg(F.max("label")).first()[0]) + 1
    n_features = len(train.select("features").first()[0])
    models = {
        "softmax": LogisticRegression(family="multinomial", maxIter=100, regParam=0.001),
        "random_forest": RandomForestClassifier(numTrees=50, maxDepth=8, seed=42),
        "gaussian_bayes": NaiveBayes(modelType="gaussian"),
        "perceptron": MultilayerPerceptronClassifier(layers=[n_features, 32, n_classes], maxIter=100, seed=42),
        "linear_svm": OneVsRest(classifier=LinearSVC(maxIter=50, regParam=0.01)),
    }
    rows = []
    for name, est in models.items():
        pred = est.fit(train).transform(test)
        acc = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        loss = None
        if "probability" in pred.columns:
            p = F.greatest(F.lit(1e-15), F.element_at(vector_to_array("probability"), F.col("label").cast("int") + 1))
            loss = pred.agg(-F.avg(F.log(p))).first()[0]
        rows.append((name, float(acc), None if loss is None else float(loss)))
    return spark.createDataFrame(rows, "model string, accuracy double, log_loss double")


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy and log loss of softmax, forest, Gaussian Bayes, perceptron and linear SVM on the
    embedding labels."""
    data = _features(vectors(spark, tables_dir))
    train, test = data.filter(_is_train()).cache(), data.filter(~_is_train()).cache()
    out = compare(train, test)
    train.unpersist()
    test.unpersist()
    return out


def knn_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label of each test embedding by the vote of its three nearest training embeddings, and whether it is right."""
    data = vectors(spark, tables_dir)
    found = vote(data.filter(_is_train()), data.filter(~_is_train()), 3, "vec_id", "x", "label")
    return found.select("vec_id", F.col("predicted").cast("int"), (F.col("predicted") == F.col("label")).alias("correct"))


def project_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding shortened to ten numbers by a seeded sparse random projection.

    One factor in eight is not zero, and is the same on every run. NULL if a component is NULL.
    """
    code = lambda i, j: int(hashlib.md5(f"42:{i}:{j}".encode()).hexdigest()[:8], 16)
    scale = 0.8 ** 0.5
    factor = lambda i, j: scale if code(i, j) < 1 << 28 else -scale if code(i, j) < 1 << 29 else 0.0
    used = [[(i, f) for i in range(DIM) if (f := factor(i, j))] for j in range(PROJECTED)]
    part = lambda i, f: F.get("embedding", F.lit(i)).cast("double") * f
    sums = F.array(*[reduce(add, (part(i, f) for i, f in row), F.lit(0.0)) for row in used])
    whole = ~F.exists("embedding", lambda v: v.isNull())
    return table(spark, tables_dir, "embeddings", "vec_id", "embedding").select("vec_id", F.when(whole, sums).alias("projection"))


def embedding_channel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average mean and deviation per channel, as needed to normalise images before training.

    Each embedding is taken as an image of four channels with sixteen values. Images weigh the
    same, and differences between them don't enter the deviation.
    """
    values = table(spark, tables_dir, "embeddings", "embedding").where(~F.exists("embedding", lambda v: v.isNull()))
    size = DIM // CHANNELS
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, v: a + v)
    channel = lambda c: F.transform(F.slice("embedding", c * size + 1, size), lambda v: v.cast("double"))
    images = values.select(F.explode(F.array(*[F.struct(F.lit(c).alias("channel"), channel(c).alias("x")) for c in range(CHANNELS)])).alias("_c")) \
        .select("_c.channel", "_c.x", (total(F.col("_c.x")) / size).alias("m"))
    spread = F.sqrt(total(F.transform("x", lambda v: (v - F.col("m")) * (v - F.col("m")))) / (size - 1))
    stats_ = images.groupBy("channel").agg(F.avg("m").alias("mean"), F.avg(spread).alias("deviation"))
    channels = spark.range(CHANNELS).select(F.col("id").cast("int").alias("channel"))
    return channels.join(stats_, "channel", "left")


def calibrate_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift p = sigmoid(embedding[0]) from the label-1 share to a 10% target share."""
    df = table(spark, tables_dir, "embeddings", "vec_id", "embedding", "label")
    s = scalars(df.agg((F.count_if(F.col("label") == 1) / F.count(F.lit(1))).alias("s")))["s"]
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.try_element_at("embedding", F.lit(1)).cast("double")))
    t = TARGET_SHARE
    return df.select("vec_id", p.alias("p")).select(
        "vec_id", "p", (F.lit(t) * F.col("p") / (F.lit(t) * F.col("p") + F.lit(s) * (1 - F.col("p")))).alias("calibrated"))


# ---------------------------------------------------------------------------
# SQL statements of the same results, over views named like the tables.

_COMPONENTS_CTE = """
v AS (SELECT vec_id, embedding, label FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) >= 64),
c AS (SELECT vec_id, (i - 1)::INT AS component, embedding[i]::DOUBLE AS x FROM v, range(1, 65) t(i))
"""

COLUMN_STATS_SQL = "WITH " + _COMPONENTS_CTE + """
SELECT component, avg(x) AS mean, var_samp(x) AS variance, min(x) AS min, max(x) AS max, count(x) AS count,
       count(*) FILTER (WHERE x <> 0) AS nonzeros, sum(abs(x)) AS l1, sqrt(sum(x * x)) AS l2
FROM c GROUP BY component
"""

LOW_VARIANCE_COLUMNS_SQL = "WITH " + _COMPONENTS_CTE + """
SELECT component, var_pop(x) AS variance FROM c GROUP BY component HAVING var_pop(x) <= 0.01
"""

POLYNOMIAL_EXPAND_SQL = """
SELECT vec_id, [a, a * a, b, a * b, b * b, c, a * c, b * c, c * c] AS terms
FROM (SELECT vec_id, embedding[1]::DOUBLE AS a, embedding[2]::DOUBLE AS b, embedding[3]::DOUBLE AS c FROM embeddings
      WHERE embedding IS NOT NULL AND len(embedding) >= 64)
"""

MIN_MAX_SCALE_EMBEDDINGS_SQL = "WITH " + _COMPONENTS_CTE + """,
tr AS (SELECT component, min(x) AS lo, max(x) AS hi FROM c
       WHERE ('0x' || substr(md5('42:' || vec_id::VARCHAR), 1, 8))::UBIGINT >= 858993459 GROUP BY component)
SELECT vec_id, list(CASE WHEN hi > lo THEN 5 * (x - lo) / (hi - lo) ELSE 2.5 END ORDER BY component) AS scaled
FROM c JOIN tr USING (component) GROUP BY vec_id
"""

STANDARDIZE_EMBEDDINGS_SQL = "WITH " + _COMPONENTS_CTE + """,
tr AS (SELECT component, avg(x) AS m, stddev_samp(x) AS sd FROM c
       WHERE ('0x' || substr(md5('42:' || vec_id::VARCHAR), 1, 8))::UBIGINT >= 858993459 GROUP BY component)
SELECT vec_id, list(CASE WHEN sd > 0 THEN (x - m) / sd ELSE 0.0 END ORDER BY component) AS z
FROM c JOIN tr USING (component) GROUP BY vec_id
"""

ROBUST_SCALE_EMBEDDINGS_SQL = "WITH " + _COMPONENTS_CTE + """,
tr AS (SELECT component, quantile_cont(x, 0.25) AS lo, quantile_cont(x, 0.5) AS md, quantile_cont(x, 0.75) AS hi
       FROM c WHERE ('0x' || substr(md5('42:' || vec_id::VARCHAR), 1, 8))::UBIGINT >= 858993459 GROUP BY component)
SELECT vec_id, list(CASE WHEN hi - lo <> 0 THEN (x - md) / (hi - lo) ELSE x - md END ORDER BY component) AS scaled
FROM c JOIN tr USING (component) GROUP BY vec_id
"""

CALIBRATE_PRIORS_SQL = """
WITH s AS (SELECT count(*) FILTER (WHERE label = 1) / count(*) AS s FROM embeddings),
p AS (SELECT vec_id, 1 / (1 + exp(-(embedding[1]::DOUBLE))) AS p FROM embeddings)
SELECT vec_id, p, 0.1 * p / (0.1 * p + s * (1 - p)) AS calibrated FROM p, s
"""

LOG_SCALE_NONZERO_SQL = """
WITH d AS (SELECT DISTINCT id, greatest(unit_sales, 0.0) AS x FROM (SELECT DISTINCT * FROM store_sales)),
s1 AS (SELECT id, CASE WHEN x <> 0 THEN ln(x) ELSE 0.0 END AS v, x <> 0 AS nz FROM d),
m2 AS (SELECT avg(v) AS m, stddev_pop(v) AS s FROM s1 WHERE nz),
s2 AS (SELECT id, CASE WHEN nz AND m2.s > 0 THEN (v - m2.m) / m2.s ELSE v END AS v FROM s1, m2),
m3 AS (SELECT avg(v) AS m, stddev_pop(v) AS s FROM s2)
SELECT id, CASE WHEN m3.s > 0 THEN (v - m3.m) / m3.s ELSE v END AS value FROM s2, m3
"""

PROJECT_EMBEDDINGS_SQL = """
WITH f AS (SELECT i, j, ('0x' || md5('42:' || i || ':' || j)[1:8])::BIGINT AS u FROM range(64) a(i), range(10) b(j)),
w AS (SELECT i, j, CASE WHEN u < 268435456 THEN sqrt(0.8) WHEN u < 536870912 THEN -sqrt(0.8) ELSE 0 END AS f FROM f),
p AS (SELECT vec_id, j, sum(embedding[i + 1]::DOUBLE * f) AS v FROM embeddings, w
      WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL)) = 0 GROUP BY 1, 2)
SELECT e.vec_id, q.projection FROM embeddings e
LEFT JOIN (SELECT vec_id, list(v ORDER BY j) AS projection FROM p GROUP BY 1) q USING (vec_id)
"""

EMBEDDING_CHANNEL_STATS_SQL = """
WITH v AS (SELECT row_number() OVER () AS image, embedding FROM embeddings
           WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL)) = 0),
x AS (SELECT image, i // 16 AS channel, embedding[i + 1]::DOUBLE AS x FROM v, range(64) r(i)),
s AS (SELECT image, channel, avg(x) AS m, stddev_samp(x) AS d FROM x GROUP BY 1, 2)
SELECT c::INT AS channel, avg(m) AS mean, avg(d) AS deviation FROM range(4) r(c) LEFT JOIN s ON s.channel = c GROUP BY 1
"""

KNN_CLASSIFY_SQL = """
WITH v AS (SELECT vec_id, embedding[1:64]::DOUBLE[] AS x, label,
                  ('0x' || substr(md5('42:' || vec_id::VARCHAR), 1, 8))::UBIGINT >= 858993459 AS train
           FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) >= 64),
near AS (SELECT q.vec_id, q.label AS own, t.label,
                row_number() OVER (PARTITION BY q.vec_id ORDER BY list_distance(q.x, t.x), t.vec_id) AS place
         FROM v q JOIN v t ON t.train AND NOT q.train QUALIFY place <= 3),
votes AS (SELECT vec_id, own, label, count(*) AS n, min(place) AS best FROM near GROUP BY ALL)
SELECT vec_id, first(label ORDER BY n DESC, best)::INTEGER AS predicted,
       first(label ORDER BY n DESC, best) = first(own) AS correct
FROM votes GROUP BY vec_id
"""
