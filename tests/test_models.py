"""Model operators recover signals planted in rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import functions as F

from mercata.operators import models


@pytest.fixture(scope="module")
def regression(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(800, 3))
    y = 2.0 * x[:, 0] - 1.0 * x[:, 1] + 0.1 * rng.normal(size=800)
    rows = [(i, Vectors.dense(v.tolist()), float(t)) for i, (v, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, ["id", "features", "label"])


@pytest.fixture(scope="module")
def classification(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(800, 4))
    # Made-up labels: rare positives where the first two features are both high.
    y = ((x[:, 0] + x[:, 1]) > 1.5).astype(float)
    rows = [(i, Vectors.dense(v.tolist()), float(t)) for i, (v, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, ["id", "features", "label"])


def test_linear_family_recovers_coefficients(regression):
    coef = models.fit_linear(regression).coefficients.toArray()
    np.testing.assert_allclose(coef, [2.0, -1.0, 0.0], atol=0.05)
    lasso = models.fit_regularized(regression, 0.05, 1.0).coefficients.toArray()
    assert abs(lasso[2]) < 1e-6 and lasso[0] > 1.5
    poly = models.fit_polynomial_ridge(regression, 2, 0.01)
    rmse = poly.transform(regression).agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0]
    assert rmse < 0.3


def test_classifiers_beat_base_rate(classification):
    base = classification.agg(F.avg("label")).first()[0]
    for model in (models.fit_logistic(classification, balanced=True), models.fit_forest(classification, trees=20),
                  models.fit_boosted(classification, "id", trees=30),
                  models.fit_factorization_machine(classification, 4),
                  models.fit_mlp(classification, [4, 6, 2])):
        acc = model.transform(classification).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        assert acc > max(base, 1 - base) + 0.02


def test_cross_validation_and_ensembles(spark, regression):
    cv = {r.fold: r.rmse for r in models.cross_validate(regression, "id", LinearRegression(), 5).collect()}
    assert set(cv) == {"0", "1", "2", "3", "4", "mean", "std"} and cv["mean"] < 0.2
    fe = models.fold_ensemble(regression, regression, "id", LinearRegression(), 3)
    assert fe.count() == regression.count()
    oof = models.out_of_fold(regression, "id", {"lin": LinearRegression(), "rf": RandomForestRegressor(numTrees=10)}, 3)
    _, w = models.nonnegative_blend(oof, ["lin", "rf"])
    assert (w >= 0).all() and w[0] > w[1]
    bases, meta = models.blend(regression, "id", {"lin": LinearRegression(), "rf": RandomForestRegressor(numTrees=5)},
                               LinearRegression())
    assert set(bases) == {"lin", "rf"} and len(meta.coefficients) == 2
    forests = [models.fit_forest(regression, "regression", trees=10, seed=s) for s in (1, 2)]
    report = models.importance_report(forests, ["a", "b", "c"])
    assert report[0][0] == "a" and sum(v for _, v in report) == pytest.approx(1.0)
    scored = models.score_table(regression, {"lin": models.fit_linear(regression)}, "id")
    assert scored.count() == regression.count()
