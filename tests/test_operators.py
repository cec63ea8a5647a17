"""Generic operators on small rows built here (made up for the tests), checked by brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercata.operators import clean, features, ranking, stats


def test_fill_drop_impute(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (2, "?", None), (3, None, 3.0), (4, "b", 5.0), (5, "b", None)],
                               "id int, s string, x double")
    assert {r.id for r in clean.drop_incomplete(df).collect()} == {1, 4}
    filled = {r.id: r.x for r in clean.fill_constants(df, {"x": 0.0}).collect()}
    assert filled[2] == 0.0 and filled[1] == 1.0
    means = {r.id: r.x for r in clean.impute(df, df, ["x"]).collect()}
    assert means[2] == pytest.approx(3.0)
    modes = {r.id: r.s for r in clean.impute(df, df, ["s"], strategy="mode").collect()}
    assert modes[3] == "b"


def test_group_median_impute(spark):
    rows = [(i, "g1" if i % 2 else "g2", float(i) if i % 5 else None) for i in range(1, 21)] + [(99, None, None)]
    df = spark.createDataFrame(rows, "id int, g string, x double")
    got = {r.id: r.x for r in clean.impute_group_median(df, "x", "g").collect()}
    for g in ("g1", "g2"):
        vals = [x for _, gg, x in rows if gg == g and x is not None]
        med = float(np.median(vals))
        for i, gg, x in rows:
            if gg == g and x is None:
                assert got[i] == med
    assert got[99] is None


def test_clip_bucket_prefix_precision(spark):
    df = spark.createDataFrame([(1, 5.0, 12, "abcdef", 1.234), (2, float("nan"), 35, "xyz", 2.5),
                                (3, None, None, None, None), (4, -3.0, 19, "abq", 0.0)],
                               "id int, x double, age int, code string, v double")
    clipped = {r.id: r.x for r in clean.clip_values(df, {"x": (0.0, 4.0)}).collect()}
    assert clipped == {1: 4.0, 2: 0.0, 3: None, 4: 0.0}
    got = {r.id: (r.b, r.p, r.f) for r in df.select(
        "id", clean.bucket(F.col("age"), [10, 20, 30]).alias("b"),
        clean.map_prefix(F.col("code"), {"abc": "A", "xyz": "X"}).alias("p"),
        clean.flag_excess_precision(["v"]).alias("f")).collect()}
    assert got[1] == (1, "A", True) and got[2] == (3, "X", False) and got[4] == (1, "other", False)
    assert got[3][0] is None


def test_splits_and_folds(spark):
    df = spark.range(2000).withColumnRenamed("id", "k").withColumn("label", (F.col("k") % 3).cast("int"))
    train, held = clean.split_holdout(df, "k", 0.2)
    assert train.count() + held.count() == 2000 and 300 < held.count() < 500
    again = clean.split_holdout(df.repartition(7), "k", 0.2)[1]
    assert sorted(r.k for r in held.collect()) == sorted(r.k for r in again.collect())
    folds = clean.assign_folds(df, "k", 5, stratify="label").collect()
    per = {}
    for r in folds:
        per.setdefault((r.label, r.fold), 0)
        per[(r.label, r.fold)] += 1
    for lab in range(3):
        sizes = [per.get((lab, f), 0) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    tagged = clean.split_by_time(df, "k", {"train": (0, 1499), "test": (1500, 1999)})
    assert tagged.filter(F.col("split") == "test").count() == 500


def test_datetime_log_boxcox(spark):
    df = spark.createDataFrame([("03/02/2021 04:05:06", 2.0, 1.0), ("junk", -1.0, 1.0), (None, 0.0, 100.0)],
                               "t string, y double, s double")
    parts = features.datetime_parts(df, "t").collect()
    assert (parts[0].t_year, parts[0].t_month, parts[0].t_day, parts[0].t_second) == (2021, 2, 3, 6)
    assert parts[1].t_year is None
    logs = [r.l for r in df.select(features.log_target(F.col("y")).alias("l")).collect()]
    assert logs == [pytest.approx(math.log1p(2.0)), 0.0, 0.0]
    out = features.boxcox_skewed(df, ["s", "y"], threshold=0.5).collect()
    assert out[2].s == pytest.approx(((1 + 100.0) ** 0.15 - 1) / 0.15)


def test_rows_and_projection(spark):
    df = spark.createDataFrame([(1, [3.0, 4.0]), (2, [0.0, 0.0])], "id int, v array<double>")
    got = {r.id: r.n for r in df.select("id", features.normalize_rows(F.col("v"), 2.0).alias("n")).collect()}
    assert got[1] == [pytest.approx(0.6), pytest.approx(0.8)] and got[2] == [0.0, 0.0]
    vecs = spark.createDataFrame([(i, [float(i), float(i * 2), 1.0, 0.5]) for i in range(10)], "id int, v array<double>")
    proj = {r.id: r.projection for r in features.random_projection(vecs, "id", "v", 3).collect()}
    assert all(len(p) == 3 for p in proj.values())
    assert proj[0] != proj[5]


def test_sets_lag_pad_concat(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(2, 0.5), (3, 0.1)], "k int, w double")
    stacked = features.union_tagged({"train": a, "test": b}).collect()
    assert len(stacked) == 5 and {r.source for r in stacked} == {"train", "test"}
    assert sorted(r.k for r in features.distinct_keys([a, b], ["k"]).collect()) == [1, 2, 3]
    assert [r.k for r in features.common_keys([a, b], ["k"]).collect()] == [2]
    log = spark.createDataFrame([(1, 1, 5.0), (1, 2, 7.0), (2, 1, 3.0)], "k int, t int, r double")
    lagged = {(r.k, r.t): r.prev_r for r in features.lagged(log, "r", "k", ["t"]).collect()}
    assert lagged == {(1, 1): 0.0, (1, 2): 5.0, (2, 1): 0.0}
    seqs = spark.createDataFrame([([1.0, 2.0, 3.0],), ([1.0],)], "s array<double>")
    pads = [r.p for r in seqs.select(features.pad_sequences(F.col("s"), 2, "pre", "pre").alias("p")).collect()]
    assert pads == [[2.0, 3.0], [0.0, 1.0]]
    text = spark.createDataFrame([("a", None)], "x string, y string")
    assert text.select(features.concat_fields(["x", "y"])).first()[0] == " cs000 a cs001 "


def test_metrics_and_ensembles(spark):
    rows = [(1, 3.0, 2.5), (2, 1.0, 1.5), (3, 0.0, -1.0)]
    df = spark.createDataFrame(rows, "id int, y double, p double")
    m = features.regression_metrics(df, "y", "p").first()
    y, p = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    assert m.mse == pytest.approx(((p - y) ** 2).mean())
    assert m.r2 == pytest.approx(1 - ((p - y) ** 2).mean() / y.var())
    assert m.rmsle == pytest.approx(np.sqrt(((np.log1p(np.maximum(p, 0)) - np.log1p(y)) ** 2).mean()))
    scores = spark.createDataFrame([(1, c, s, 2) for c, s in ((0, 0.1), (1, 0.5), (2, 0.9))]
                                   + [(2, c, s, 0) for c, s in ((0, 0.2), (1, 0.7), (2, 0.1))],
                                   "id int, cls int, score double, label int")
    acc = features.accuracy_at_k(scores, "id", "cls", "score", "label", (1, 2)).first()
    assert (acc.top1, acc.top2) == (50.0, 100.0)
    views = spark.createDataFrame([(1, m, v, c, s) for m in ("a", "b") for v in (0, 1) for c, s in ((0, 1.0), (1, 2.0))],
                                  "id int, model string, view int, cls int, score double")
    best = features.geometric_ensemble(views, "id", "model", "view", "cls", "score").first()
    assert best.cls == 1 and best.prob == pytest.approx(math.exp(2) / (math.exp(1) + math.exp(2)))
    avg = df.select(features.average_predictions(["y", "p"], [0.7, 0.3]).alias("a")).first().a
    assert avg == pytest.approx(0.7 * 3.0 + 0.3 * 2.5)
    aligned = features.align_predictions({"m1": df.select("id", F.col("p").alias("prediction")),
                                          "m2": df.filter("id < 3").select("id", F.col("y").alias("prediction"))},
                                         "id").collect()
    assert len(aligned) == 3 and {r.id: r.m2 for r in aligned}[3] is None
    w = features.weighted_mean(df, "y", "p").first()[0]
    assert w == pytest.approx((y * p).sum() / p.sum())


def test_sparse_filter_and_cumulative_sums(spark):
    long = spark.createDataFrame([(1, "f1", 1.0), (2, "f1", 2.0), (1, "f2", 1.0), (2, "f2", 0.0)],
                                 "row int, feature string, value double")
    assert {r.feature for r in features.filter_sparse_features(long).collect()} == {"f1"}
    vals = spark.range(1000).select(F.col("id"), (F.col("id") % 7).cast("double").alias("x"))
    run = {r.id: r.cum_x for r in ranking.cumulative_sums(vals, ["id"], ["x"], partitions=5).collect()}
    assert run[999] == sum(i % 7 for i in range(1000)) and run[10] == sum(i % 7 for i in range(11))
    q = stats.group_quantiles(vals, None, "x", [0.25, 0.5, 0.9]).first()
    xs = np.array([i % 7 for i in range(1000)], dtype=float)
    assert [q.q_0, q.q_1, q.q_2] == [pytest.approx(np.quantile(xs, p)) for p in (0.25, 0.5, 0.9)]
