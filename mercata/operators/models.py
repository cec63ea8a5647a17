"""Model training and ensembling on MLlib, over DataFrames with ``features`` and ``label``.

Every fit is distributed MLlib; folds come from seeded key hashes, so fold
membership never depends on partitioning. Ensembles combine per-fold or
per-learner predictions with joins on the row key, never by row position.
Only model-sized results (coefficients, importances, a learners × learners
Gram matrix) reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import (FMClassifier, GBTClassifier, LogisticRegression,
                                       MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.feature import PolynomialExpansion, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, LinearRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash


def fit_linear(df: DataFrame):
    """Least squares on standardised features (normal equations)."""
    return LinearRegression(solver="normal", standardization=True).fit(df)


def fit_regularized(df: DataFrame, alpha: float, l1_ratio: float):
    """Elastic net (lasso at l1_ratio = 1, ridge at 0)."""
    return LinearRegression(regParam=alpha, elasticNetParam=l1_ratio, standardization=True, maxIter=200).fit(df)


def fit_polynomial_ridge(df: DataFrame, degree: int = 2, alpha: float = 0.6):
    """Ridge regression on all monomials up to ``degree`` (a primal polynomial kernel ridge)."""
    return Pipeline(stages=[
        PolynomialExpansion(inputCol="features", outputCol="poly", degree=degree),
        StandardScaler(inputCol="poly", outputCol="scaled", withMean=False, withStd=True),
        LinearRegression(featuresCol="scaled", regParam=alpha, elasticNetParam=0.0),
    ]).fit(df)


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Add ``weight`` = n / (classes · n_class): each class weighs the same in total."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("t"), F.count(F.lit(1)).alias("k")).first()
    w = counts.select(label, (F.lit(float(total["t"])) / (F.lit(float(total["k"])) * F.col("_n"))).alias("weight"))
    return df.join(F.broadcast(w), label)


def fit_logistic(df: DataFrame, balanced: bool = False, family: str = "auto", reg: float = 0.0):
    """Binary or softmax logistic regression, optionally class-balanced."""
    lr = LogisticRegression(family=family, regParam=reg, maxIter=200)
    if balanced:
        return lr.setWeightCol("weight").fit(class_weights(df))
    return lr.fit(df)


def fit_forest(df: DataFrame, task: str = "classification", trees: int = 100, depth: int = 8, seed: int = 42):
    est = (RandomForestClassifier if task == "classification" else RandomForestRegressor)(
        numTrees=trees, maxDepth=depth, seed=seed)
    return est.fit(df)


def fit_boosted(df: DataFrame, key: str, task: str = "classification", validation: float = 0.2,
                trees: int = 100, depth: int = 5, seed: int = 42):
    """Gradient-boosted trees with early stopping on a seeded validation share of the rows."""
    flagged = df.withColumn("_val", seeded_hash(key, seed=seed) / F.lit(4294967296.0) < validation)
    est = (GBTClassifier if task == "classification" else GBTRegressor)(
        maxIter=trees, maxDepth=depth, seed=seed, validationIndicatorCol="_val", validationTol=0.001)
    return est.fit(flagged)


def fit_factorization_machine(df: DataFrame, factors: int = 10, seed: int = 42):
    """Second-order factorisation machine for clicks (binary labels)."""
    return FMClassifier(factorSize=factors, seed=seed, maxIter=100, stepSize=0.05).fit(df)


def fit_mlp(df: DataFrame, layers: Sequence[int], seed: int = 42):
    """Sigmoid hidden layers with a softmax output; ``layers`` includes input and output sizes."""
    return MultilayerPerceptronClassifier(layers=list(layers), seed=seed, maxIter=200).fit(df)


def fold_of(key: str, k: int, seed: int = 42):
    return (seeded_hash(key, seed=seed) % k).cast("int")


def cross_validate(df: DataFrame, key: str, learner: Estimator, k: int = 5, seed: int = 42) -> DataFrame:
    """(fold, rmse) of a regressor fitted on the other folds, plus ``mean`` and ``std`` rows."""
    data = df.withColumn("_fold", fold_of(key, k, seed))
    rows = []
    for f in range(k):
        model = learner.fit(data.filter(F.col("_fold") != f))
        err = model.transform(data.filter(F.col("_fold") == f)).agg(
            F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0]
        rows.append((str(f), float(err)))
    scores = np.array([r[1] for r in rows])
    rows += [("mean", float(scores.mean())), ("std", float(scores.std()))]
    return df.sparkSession.createDataFrame(rows, "fold string, rmse double")


def fold_ensemble(train: DataFrame, score: DataFrame, key: str, learner: Estimator, k: int = 5,
                  seed: int = 42, output: str = "prediction") -> DataFrame:
    """One model per fold (fitted on the other folds); ``score`` rows get the mean of the k predictions.

    For probabilistic classifiers the positive-class probability is averaged.
    """
    data = train.withColumn("_fold", fold_of(key, k, seed))
    parts = None
    for f in range(k):
        pred = learner.fit(data.filter(F.col("_fold") != f)).transform(score)
        col = vector_to_array("probability")[1] if "probability" in pred.columns else F.col("prediction")
        part = pred.select(key, col.alias("_p"))
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy(key).agg(F.avg("_p").alias(output))


def out_of_fold(df: DataFrame, key: str, learners: Mapping[str, Estimator], k: int = 5, seed: int = 42) -> DataFrame:
    """(key, label, <learner>…): each row predicted by models fitted without its fold."""
    data = df.withColumn("_fold", fold_of(key, k, seed))
    out = data.select(key, "label")
    for name, est in learners.items():
        parts = None
        for f in range(k):
            part = est.fit(data.filter(F.col("_fold") != f)).transform(data.filter(F.col("_fold") == f)) \
                .select(key, F.col("prediction").alias(name))
            parts = part if parts is None else parts.unionByName(part)
        out = out.join(parts, key)
    return out


def nonnegative_blend(preds: DataFrame, cols: Sequence[str], label: str = "label", penalty: float = 1e-4) -> tuple[float, np.ndarray]:
    """Constant c and weights w >= 0 that minimise half the mean of (label - c - Σ w·pred)², plus ``penalty`` · Σ w.

    One aggregate yields the means and covariances of predictions and label; the weights are then
    improved one after the other, each to its best value, until none moves.
    """
    every = [*cols, label]
    pairs = [(a, b) for i, a in enumerate(every) for b in every[i:]]
    sums = preds.agg(*[F.avg(c) for c in every], *[F.covar_pop(a, b) for a, b in pairs]).first()
    mean = np.array(sums[:len(every)], float)
    spread = np.zeros((len(every), len(every)))
    for (a, b), value in zip(pairs, sums[len(every):]):
        spread[every.index(a), every.index(b)] = spread[every.index(b), every.index(a)] = value
    gram, target = spread[:-1, :-1], spread[:-1, -1]
    w, moved = np.zeros(len(cols)), 1.0
    while moved > 1e-12:
        before = w.copy()
        for k in np.flatnonzero(gram.diagonal() > 0):
            w[k] = max(0.0, w[k] + (target[k] - gram[k] @ w - penalty) / gram[k, k])
        moved = np.abs(w - before).max(initial=0.0)
    return float(mean[-1] - mean[:-1] @ w), w


def fit_huber(df: DataFrame, learner: LinearRegression, threshold: float = 1.0, rounds: int = 4) -> LinearRegressionModel:
    """``learner`` fitted with Huber loss: errors beyond ``threshold`` count by their size, not its square.

    Each round fits least squares with weights that turn the squares of the last round's large errors into their size.
    """
    features, label = learner.getFeaturesCol(), learner.getLabelCol()
    model = learner.fit(df)
    for _ in range(rounds):
        error = F.abs(F.col("prediction") - F.col(label))
        weighted = model.transform(df).select(features, label, F.when(error > threshold, threshold / error).otherwise(1.0).alias("huber_weight"))
        model = learner.copy({learner.weightCol: "huber_weight"}).fit(weighted)
    return model


def blend(train: DataFrame, key: str, learners: Mapping[str, Estimator], meta: Estimator,
          fraction: float = 0.5, seed: int = 42):
    """Bases fitted on one seeded half, the meta-model on their predictions for the other half.

    Returns (base models, meta model); the meta model reads a ``features``
    vector of the base predictions in ``learners`` order.
    """
    from pyspark.ml.feature import VectorAssembler
    half = seeded_hash(key, seed=seed) / F.lit(4294967296.0) < fraction
    first, second = train.filter(half), train.filter(~half)
    bases = {name: est.fit(first) for name, est in learners.items()}
    scored = second.select(key, "label")
    for name, model in bases.items():
        scored = scored.join(model.transform(second).select(key, F.col("prediction").alias(name)), key)
    meta_model = meta.fit(VectorAssembler(inputCols=list(learners), outputCol="features").transform(scored))
    return bases, meta_model


def importance_report(models: Sequence, names: Sequence[str]) -> list[tuple[str, float]]:
    """Feature importances averaged over models (for example one per fold), scaled to sum to 1."""
    imp = np.mean([m.featureImportances.toArray() for m in models], axis=0)
    imp = imp / imp.sum() if imp.sum() > 0 else imp
    return sorted(zip(names, imp.tolist()), key=lambda t: -t[1])


def score_table(df: DataFrame, models: Mapping[str, object], key: str) -> DataFrame:
    """Apply several fitted models to a table, keeping the key: (key, <model>…)."""
    out = df.select(key)
    for name, model in models.items():
        pred = model.transform(df)
        col = vector_to_array("probability")[1] if "probability" in pred.columns else F.col("prediction")
        out = out.join(pred.select(key, col.alias(name)), key)
    return out
