"""Many small click models at once, from counts of bounded size.

A value is described by how far the positive labels of its other rows lie from the mean, in a few
steps of log-odds. What a row's own fold says never enters its description, nor that of
the fold it is scored in. Any two columns then make a small grid, whatever their values. One pass over
the rows counts the grids of all pairs of columns, and the models are fitted on these counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash
from .interactions import deal, in_parts, places_of

FOLDS = 4
STEP, STEPS = 0.2, 10  # log-odds of a step, and steps to either side of the mean
SIDE = 2 * STEPS + 1
PRIOR = 20.0  # rows without any effect that are added to those of each value
_CELLS = "model int, slice int, x int, y int, rows bigint, positive bigint"


def _steps(known: pd.DataFrame, mean: float, without: set[int]) -> np.ndarray:
    """The step of every value by the rows outside the folds ``without``, and last that of a value without rows."""
    use = [k for k in range(FOLDS) if k not in without]
    rows, positive = (np.append(known[[f"{c}_{k}" for k in use]].to_numpy(float).sum(1), 0.0) for c in ("rows", "positive"))
    odds = np.log((positive + PRIOR * mean) / (rows - positive + PRIOR * (1 - mean))) - np.log(mean / (1 - mean))
    return np.clip(np.round(odds / STEP), -STEPS, STEPS).astype(np.int64) + STEPS


def _cells(df: DataFrame, key: str, label: str, fields: Sequence[str], count: Callable) -> DataFrame:
    """Grids counted by ``count(rows, places, steps)`` (a model, the slices and each row's place in them, and two steps), summed over all rows; rows with a ``slice`` teach nothing."""
    dealt, values = deal(df.withColumn("fold", (seeded_hash(key) % FOLDS).cast("int")), key, fields, [label, "fold", "slice"])
    learn = dealt.where("slice IS NULL")
    mean = learn.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.5
    mean = min(max(mean, 1e-6), 1 - 1e-6)
    in_fold = lambda name, value: [F.sum(F.when(F.col("fold") == k, value).otherwise(0)).cast("double").alias(f"{name}_{k}") for k in range(FOLDS)]
    totals = (learn.select("fold", label, F.posexplode(F.array(*fields)).alias("field", "value")).groupBy("field", "value")
              .agg(*in_fold("rows", F.lit(1)), *in_fold("positive", F.col(label))))

    def work(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        places, known = places_of(rows, known, fields), known.drop(columns=["field", "value"])
        rows = rows.drop(columns=list(fields))  # the places say it all, in less room
        own, found = rows[label].to_numpy(float), []
        for model, (slices, number), x, y in count(rows, places, lambda without: _steps(known, mean, without)):
            cell = (number * SIDE + x) * SIDE + y
            held = np.bincount(cell)
            some = np.flatnonzero(held)
            found.append(np.stack([np.full(len(some), model), slices[some // SIDE ** 2], some // SIDE % SIDE, some % SIDE, held[some],
                                   np.bincount(cell, own)[some].astype(np.int64)]))
        return pd.DataFrame(np.hstack(found).T, columns=["model", "slice", "x", "y", "rows", "positive"])

    return (in_parts(dealt, values.drop("rows"), totals, work, _CELLS)
            .groupBy("model", "slice", "x", "y").agg(F.sum("rows").alias("rows"), F.sum("positive").alias("positive")))


def _logistic(x: np.ndarray, rows: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Weights of the columns of ``x``, by Newton's method with a small penalty."""
    weights, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        move = np.linalg.solve((x.T * (rows * p * (1 - p))) @ x + ridge, x.T @ (positive - rows * p) - weights)
        weights = weights + np.clip(move, -2, 2)
        if np.abs(move).max() < 1e-9:
            break
    return weights


def pair_rewards(df: DataFrame, key: str, label: str, columns: Sequence[str], slices: Column) -> DataFrame:
    """``column_a``, ``column_b``, ``hour`` and ``signed_r`` of a logistic model for each pair of columns.

    Rows whose ``slices`` is null teach the models; the others are scored, each value of ``slices`` (a positive integer) being an
    hour. Signed R is defined as in :func:`~mercata.operators.metrics.signed_r`; it is null if all labels of the hour are equal.
    """
    columns = sorted(columns)
    pairs = list(combinations(range(len(columns)), 2))

    def count(rows, places, steps):
        scored = rows["slice"].notna().to_numpy()
        fold = np.where(scored, -1, rows["fold"])
        at = np.empty(places.shape, np.int64)
        for k in range(-1, FOLDS):
            at[fold == k] = steps({k})[places[fold == k]]
        hours = np.unique(rows["slice"].fillna(0).to_numpy(np.int64), return_inverse=True)
        for model, (a, b) in enumerate(pairs):
            yield model, hours, at[:, a], at[:, b]

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        x = np.column_stack([np.ones(len(cells)), (cells[["x", "y"]] - STEPS) * STEP])
        known = (cells["slice"] == 0).to_numpy()
        weights = _logistic(x[known], cells["rows"].to_numpy(float)[known], cells["positive"].to_numpy(float)[known])
        p = 1 / (1 + np.exp(-x @ weights))
        cells = cells.assign(error=cells["positive"] * (1 - p) ** 2 + (cells["rows"] - cells["positive"]) * p ** 2)[~known]
        sums = cells.groupby("slice")[["rows", "positive", "error"]].sum()
        spread = sums["positive"] * (1 - sums["positive"] / sums["rows"])
        r2 = 1 - sums["error"] / spread.where((sums["positive"] > 0) & (sums["positive"] < sums["rows"]))
        a, b = pairs[int(cells["model"].iloc[0])] if len(cells) else (0, 0)
        return pd.DataFrame({"column_a": columns[a], "column_b": columns[b], "hour": sums.index, "signed_r": np.sign(r2) * np.sqrt(np.abs(r2))})

    cells = _cells(df.withColumn("slice", slices.cast("int")), key, label, columns, count)
    found = cells.groupBy("model").applyInPandas(fit, "column_a string, column_b string, hour int, signed_r double")
    return found.withColumn("signed_r", F.when(~F.isnan("signed_r"), F.col("signed_r")))


def _tree(x: np.ndarray, rows: np.ndarray, positive: np.ndarray, ask: np.ndarray, depth: int = 4) -> np.ndarray:
    """Shares of positive rows that a decision tree on the columns of ``x`` gives to ``ask``."""
    n, p = rows.sum(), positive.sum()
    best = (p * (n - p) / n - 1e-9 if n else 0.0, None, None)  # impurity, column and limit
    for c in range(x.shape[1]) if depth else ():
        left, right = (np.bincount(x[:, c], v, SIDE).cumsum()[:-1] for v in (rows, positive))
        for limit in np.flatnonzero((left > 0) & (left < n)):
            rest, others = n - left[limit], p - right[limit]
            impurity = right[limit] * (left[limit] - right[limit]) / left[limit] + others * (rest - others) / rest
            best = min(best, (impurity, c, limit), key=lambda b: b[0])
    if best[1] is None:
        return np.full(len(ask), (p + 0.5) / (n + 1))
    low, asked, out = x[:, best[1]] <= best[2], ask[:, best[1]] <= best[2], np.empty(len(ask))
    for side, of in ((low, asked), (~low, ~asked)):
        out[of] = _tree(x[side], rows[side], positive[side], ask[of], depth - 1)
    return out


def _area(score: np.ndarray, rows: np.ndarray, positive: np.ndarray) -> float:
    """Area under the ROC curve; ties count half."""
    _, number = np.unique(score, return_inverse=True)
    good, bad = np.bincount(number, positive), np.bincount(number, rows - positive)
    return float((good * (bad.cumsum() - bad / 2)).sum() / (good.sum() * bad.sum())) if good.sum() * bad.sum() else float("nan")


def feature_areas(df: DataFrame, key: str, label: str, features: Sequence[str], strong: str) -> DataFrame:
    """``feature`` and ``auc``: how well a decision tree tells positive rows by this feature and ``strong``.

    Each of four folds is scored by a tree that learned on the others; the areas' mean counts.
    """
    features = list(features)

    def count(rows, places, steps):
        fold = rows["fold"].to_numpy()
        for scored in range(FOLDS):
            at = np.empty(places.shape, np.int64)
            for k in range(FOLDS):
                at[fold == k] = steps({k, scored})[places[fold == k]]
            for i in range(len(features)):
                yield i * FOLDS + scored, (np.arange(2), (fold == scored).astype(np.int64)), at[:, i], at[:, -1]

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        asked = (cells["slice"] == 1).to_numpy()
        x, rows, positive = cells[["x", "y"]].to_numpy(), cells["rows"].to_numpy(float), cells["positive"].to_numpy(float)
        score = _tree(x[~asked], rows[~asked], positive[~asked], x[asked])
        return pd.DataFrame({"feature": [features[int(cells["model"].iloc[0]) // FOLDS]], "auc": [_area(score, rows[asked], positive[asked])]})

    cells = _cells(df.withColumn("slice", F.lit(None).cast("int")), key, label, [*features, strong], count)
    return cells.groupBy("model").applyInPandas(fit, "feature string, auc double").groupBy("feature").agg(F.avg("auc").alias("auc"))
