"""Click-log jobs: SQL statements where exact, brute-force twins and model checks elsewhere."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercata.plans import clicks
from mercata.sources import sparse_lines
from tests.oracle import assert_same, duckdb_result

CASES = [
    (clicks.click_hour_features, clicks.CLICK_HOUR_FEATURES_SQL, ["impression_id"]),
    (clicks.click_value_counts, clicks.CLICK_VALUE_COUNTS_SQL, ["column_name", "value"]),
    (clicks.dominant_value_flags, clicks.DOMINANT_VALUE_FLAGS_SQL, ["impression_id"]),
    (clicks.click_cross_features, clicks.CLICK_CROSS_FEATURES_SQL, ["impression_id"]),
    (clicks.click_splits, clicks.CLICK_SPLITS_SQL, ["impression_id"]),
    (clicks.label_encode_sites, clicks.LABEL_ENCODE_SITES_SQL, ["site_id"]),
    (clicks.click_frequency_index, clicks.CLICK_FREQUENCY_INDEX_SQL, ["impression_id"]),
    (clicks.one_hot_frequent, clicks.ONE_HOT_FREQUENT_SQL, ["impression_id"]),
    (clicks.click_log_by_day, clicks.CLICK_LOG_BY_DAY_SQL, ["day"]),
    (clicks.site_rate_metrics, clicks.SITE_RATE_METRICS_SQL, None),
    (clicks.site_rate_roc_curve, clicks.SITE_RATE_ROC_CURVE_SQL, ["threshold"]),
    (clicks.hourly_signed_r, clicks.HOURLY_SIGNED_R_SQL, ["hour"]),
    (clicks.click_batches, clicks.CLICK_BATCHES_SQL, ["impression_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql, key):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), sql, tables, key, rel=1e-9, abs_=1e-12)


def test_device_model_hash_matches_hashlib(spark, odd_dir):
    got = {r.device_model: r.code for r in clicks.device_model_hash(spark, odd_dir).collect()}
    models = duckdb_result("SELECT DISTINCT device_model FROM ad_impressions", odd_dir)["device_model"]
    for m in models:
        m = None if m is None or (isinstance(m, float) and np.isnan(m)) else m
        want = -1 if m is None or m.strip() == "" else int(hashlib.sha224(m.encode()).hexdigest()[:4], 16)
        assert got[m] == want


def test_type_suggestions_brute_force(spark, odd_dir):
    raw = duckdb_result("SELECT * FROM ad_impressions", odd_dir)
    got = {r.column_name: r for r in clicks.click_type_suggestions(spark, odd_dir).collect()}
    assert set(got) == set(raw.columns)
    for col in raw.columns:
        values = raw[col].dropna()
        assert got[col]["distinct"] == values.nunique()
        if raw[col].dtype == object:
            want = "category" if values.nunique() / len(raw) < 0.5 else "string"
        else:
            lo, hi = int(values.min()), int(values.max())
            want = next(n for n, a, b in [("tinyint", -128, 127), ("smallint", -32768, 32767),
                                          ("int", -2 ** 31, 2 ** 31 - 1), ("bigint", -2 ** 63, 2 ** 63 - 1)]
                        if a <= lo and hi <= b)
            assert (got[col]["min"], got[col]["max"]) == (lo, hi)
        assert got[col]["suggested"] == want, col


def test_duplicate_columns_brute_force(spark):
    # Made-up rows: b repeats a, d repeats a only where nulls line up, e repeats c.
    rows = [(1, 1, 5, 1, 5), (2, 2, None, 2, None), (3, 3, 7, None, 7)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e int")
    from mercata.operators import profile
    got = {r.column_name: r.same_as for r in profile.duplicate_columns(df, df.columns).collect()}
    assert got == {"b": "a", "e": "c"}


def test_sparse_export_round_trip(spark, odd_dir):
    lines = clicks.sparse_click_lines(clicks.impressions(spark, odd_dir))
    n = duckdb_result("SELECT count(DISTINCT impression_id) AS n FROM ad_impressions", odd_dir)["n"][0]
    assert lines.count() == n
    parsed = sparse_lines.parse_sparse_lines(lines.select(F.col("line").alias("value")))
    per_line = parsed.select(F.size("indices").alias("k"), F.array_distinct("indices").alias("d")).collect()
    assert all(r.k == len(clicks.SPARSE_FIELDS) == len(r.d) for r in per_line)
    out = clicks.sparse_click_export(spark, odd_dir)
    assert out.count() == n


def test_sparse_lines_are_made_without_shuffling_single_values(spark):
    fields = clicks.SPARSE_FIELDS
    row = lambda i, model, c21: (i, i % 2, *[{"device_model": model, "c21": c21}.get(c, "7") for c in fields])
    rows = spark.createDataFrame([row(1, None, "10"), row(2, "b", "9"), row(3, "", "10")], "impression_id long, click int, " + ", ".join(f"{c} string" for c in fields))
    lines = clicks.sparse_click_lines(rows)
    assert "hashpartitioning(impression_id" not in lines._jdf.queryExecution().executedPlan().toString()
    model = fields.index("device_model")

    def line(click: int, named: int, last: int) -> str:
        places = [i + (i > model) + (named if i == model else 0) + (last if i == len(fields) - 1 else 0) for i in range(len(fields))]
        return " ".join([str(click), *(f"{p}:1" for p in places)])

    assert {r.impression_id: r.line for r in lines.collect()} == {1: line(1, 0, 0), 2: line(0, 1, 1), 3: line(1, 0, 0)}


def test_best_click_models_match_pandas(spark, sf_dir):
    import numpy as np

    df = clicks.impressions(spark, sf_dir)
    scored = clicks.rate_predictions(df.filter(clicks.day_of(F.col("hour")).between(21, 29)),
                                     df.filter(clicks.day_of(F.col("hour")) == 30)).toPandas()
    wins: dict = {}
    for _, g in scored.groupby("hour"):
        y = g["click"].astype(float).to_numpy()
        if y.min() == y.max():
            continue
        best = None
        for m in clicks.RATE_MODELS:
            r2 = 1 - ((y - g[f"p_{m}"]) ** 2).sum() / ((y - y.mean()) ** 2).sum()
            sr = np.sign(r2) * np.sqrt(abs(r2))
            if best is None or sr > best[0] + 1e-15 or (abs(sr - best[0]) <= 1e-15 and m < best[1]):
                best = (sr, m)
        wins[best[1]] = wins.get(best[1], 0) + 1
    want = sorted(wins.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    got = [(r.model, r.hours_won) for r in clicks.best_click_models(spark, sf_dir).orderBy("rank").collect()]
    assert got == want


def test_small_rates_leave_rows_in_place(spark, sf_dir):
    df = clicks.impressions(spark, sf_dir).checkpoint()
    plan = clicks.rate_predictions(df, df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == len(clicks.RATE_MODELS) and "SortMergeJoin" not in plan


def test_click_fold_scores(spark, sf_dir):
    rows = clicks.click_fold_scores(spark, sf_dir).collect()
    assert sorted(r.fold for r in rows) == list(range(5))
    train = clicks.impressions(spark, sf_dir).filter(clicks.day_of(F.col("hour")).between(21, 29)).count()
    assert sum(r.rows for r in rows) == train
    assert all(0 < r.log_loss < 1 and r.auc > 0.5 for r in rows)
