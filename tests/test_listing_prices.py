"""Blended prices: weights against a direct solver, Huber loss against outliers, and prices against plain guesses."""

import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from mercata.operators import models
from mercata.plans import listing_prices


def direct(x, y, penalty):
    """The best weights, found by solving for every set of weights above zero."""
    best = None
    for held in (c for k in range(x.shape[1] + 1) for c in combinations(range(x.shape[1]), k)):
        w = np.zeros(x.shape[1])
        own = x[:, held] - x[:, held].mean(0)
        if held:
            w[list(held)] = np.linalg.solve(own.T @ own / len(x), own.T @ (y - y.mean()) / len(x) - penalty)
        c = y.mean() - x.mean(0) @ w
        if (w >= 0).all():
            best = min(best or (np.inf,), (((y - c - x @ w) ** 2).mean() / 2 + penalty * w.sum(), c, tuple(w)))
    return best[1], best[2]


@pytest.mark.parametrize("penalty", [1e-4, 0.05])
def test_blend_matches_direct_solver(spark, penalty):
    rng = np.random.default_rng(5)
    y = rng.normal(3, 1, 500)
    x = np.column_stack([y + rng.normal(0, .4, 500), y + rng.normal(0, .5, 500), -y + rng.normal(0, .1, 500), rng.normal(0, 1, 500)])
    df = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, c double, d double, label double")
    constant, weights = models.nonnegative_blend(df, ["a", "b", "c", "d"], penalty=penalty)
    want, found = direct(x, y, penalty)
    assert constant == pytest.approx(want, abs=1e-7) and weights == pytest.approx(found, abs=1e-7) and weights[2] == 0


def test_huber_loss_bears_outliers(spark):
    rows = [(float(i % 50) / 10, float(i % 50) / 5 + 1 + (40 if i % 10 == 0 else 0)) for i in range(1000)]  # made up: every tenth label is far off
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(spark.createDataFrame(rows, "x double, label double"))
    plain, robust = LinearRegression().fit(df), models.fit_huber(df, LinearRegression(), rounds=40)
    assert abs(robust.intercept - 1) < 0.3 < 3 < abs(plain.intercept - 1) and robust.coefficients[0] == pytest.approx(2, abs=.1)
    error = np.array([robust.coefficients[0] * x + robust.intercept - y for x, y in rows])
    assert np.clip(error, -1, 1).mean() == pytest.approx(0, abs=1e-3)  # where Huber loss is least, its slope is zero


def test_prices_beat_the_mean(spark):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")  # smaller tables have too few validation listings
    found = listing_prices.blended_prices(spark.read.parquet(f"{sf_dir}/listings.parquet")).toPandas()
    listings = spark.read.parquet(f"{sf_dir}/listings.parquet")
    assert len(found) == found["listing_id"].nunique() and (~found["validation"]).sum() == listings.where("split = 'test'").count()
    held = found[found["validation"]]
    mean = listings.where("split = 'train' AND price > 0").agg(F.avg(F.log1p("price"))).first()[0]
    prices = np.log1p(np.stack(held["model_prices"]))
    errors = ((prices - held["label"].to_numpy()[:, None]) ** 2).mean(0)
    print(errors, ((np.log1p(held["price"]) - held["label"]) ** 2).mean(), ((held["label"] - mean) ** 2).mean())
    assert len(held) > 200 and (errors < ((held["label"] - mean) ** 2).mean()).all()
    assert ((np.log1p(held["price"]) - held["label"]) ** 2).mean() <= errors.min() + 1e-3
    constant, weights = direct(prices, held["label"].to_numpy(), 1e-4)
    assert np.log1p(found["price"]).to_numpy() == pytest.approx(np.log1p(np.stack(found["model_prices"])) @ weights + constant, abs=1e-6)
