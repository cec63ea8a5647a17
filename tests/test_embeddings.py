"""Embedding jobs: SQL statements where exact, NumPy twins for matrix work, model checks."""

from __future__ import annotations

import numpy as np
import pytest

from mercata.plans import embeddings as emb
from tests.oracle import assert_same, duckdb_result

CASES = [
    (emb.project_embeddings, emb.PROJECT_EMBEDDINGS_SQL, ["vec_id"]),
    (emb.embedding_channel_stats, emb.EMBEDDING_CHANNEL_STATS_SQL, ["channel"]),
    (emb.column_stats, emb.COLUMN_STATS_SQL, ["component"]),
    (emb.low_variance_columns, emb.LOW_VARIANCE_COLUMNS_SQL, ["component"]),
    (emb.polynomial_expand, emb.POLYNOMIAL_EXPAND_SQL, ["vec_id"]),
    (emb.min_max_scale_embeddings, emb.MIN_MAX_SCALE_EMBEDDINGS_SQL, ["vec_id"]),
    (emb.standardize_embeddings, emb.STANDARDIZE_EMBEDDINGS_SQL, ["vec_id"]),
    (emb.robust_scale_embeddings, emb.ROBUST_SCALE_EMBEDDINGS_SQL, ["vec_id"]),
    (emb.calibrate_priors, emb.CALIBRATE_PRIORS_SQL, ["vec_id"]),
    (emb.knn_classify, emb.KNN_CLASSIFY_SQL, ["vec_id"]),
    (emb.log_scale_nonzero, emb.LOG_SCALE_NONZERO_SQL, ["id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql, key):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), sql, tables, key, rel=1e-9, abs_=1e-12)


def _matrix(folder):
    df = duckdb_result("SELECT vec_id, embedding, label FROM embeddings WHERE embedding IS NOT NULL "
                       "AND len(embedding) >= 64 ORDER BY vec_id", folder)
    return df, np.array([np.asarray(e[:64], dtype=np.float32).astype(float) for e in df["embedding"]])


def test_correlation_and_sums_match_numpy(spark, odd_dir):
    _, x = _matrix(odd_dir)
    want = np.corrcoef(x, rowvar=False)
    got = {(r.i, r.j): r.corr for r in emb.correlation_matrix(spark, odd_dir).collect()}
    assert len(got) == 64 * 63 // 2
    for (i, j), c in got.items():
        assert c == pytest.approx(want[i, j], abs=1e-9)
    pairs = {(i, j) for i in range(64) for j in range(i + 1, 64) if 0.6 < want[i, j] < 1}
    sums = emb.correlated_sums(spark, odd_dir).collect()
    assert {(r.i, r.j) for r in sums} == pairs
    assert len(sums) == len(pairs) * len(x)


def test_row_statistics_match_pandas_forms(spark, odd_dir):
    df, x = _matrix(odd_dir)
    got = {r.vec_id: r for r in emb.row_statistics(spark, odd_dir).collect()}
    for vid, row in zip(df["vec_id"], x):
        n = len(row)
        d = row - row.mean()
        m2, m3, m4 = (d ** 2).mean(), (d ** 3).mean(), (d ** 4).mean()
        g = got[vid]
        assert g.sum == pytest.approx(row.sum(), abs=1e-9)
        assert g.variance == pytest.approx(row.var(ddof=1))
        assert g.skew == pytest.approx(np.sqrt(n * (n - 1)) / (n - 2) * m3 / m2 ** 1.5, abs=1e-9)
        assert g.kurtosis == pytest.approx((n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * m4 / m2 ** 2 - 3 * (n - 1)),
                                           abs=1e-9)
    small = np.array([1.0, 2.0, 3.0, 10.0])
    d = small - small.mean()
    m2, m3 = (d ** 2).mean(), (d ** 3).mean()
    assert np.sqrt(4 * 3) / 2 * m3 / m2 ** 1.5 == pytest.approx(1.763633, abs=1e-6)


def test_pca_matches_numpy(spark, sf_dir):
    import hashlib
    df, x = _matrix(sf_dir)
    train = np.array([int(hashlib.md5(f"42:{v}".encode()).hexdigest()[:8], 16) >= 0x33333333 for v in df["vec_id"]])
    mean = x[train].mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(x[train], rowvar=False, bias=True))
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    want = (x - mean) @ top
    got = {r.vec_id: (r.pc1, r.pc2) for r in emb.pca_embeddings(spark, sf_dir).collect()}
    mat = np.array([got[v] for v in df["vec_id"]])
    for k in range(2):
        sign = 1.0 if np.dot(mat[:, k], want[:, k]) >= 0 else -1.0
        np.testing.assert_allclose(sign * mat[:, k], want[:, k], rtol=1e-6, atol=1e-9)


def test_standardize_inverts(spark, sf_dir):
    df, x = _matrix(sf_dir)
    z = {r.vec_id: np.array(r.z) for r in emb.standardize_embeddings(spark, sf_dir).collect()}
    import hashlib
    train = np.array([int(hashlib.md5(f"42:{v}".encode()).hexdigest()[:8], 16) >= 0x33333333 for v in df["vec_id"]])
    m, sd = x[train].mean(axis=0), x[train].std(axis=0, ddof=1)
    for vid, row in zip(df["vec_id"], x):
        np.testing.assert_allclose(z[vid] * sd + m, row, rtol=1e-9, atol=1e-12)


def test_feature_selection_shape(spark, sf_dir):
    rows = emb.feature_selection(spark, sf_dir).collect()
    assert sorted(r.component for r in rows) == list(range(64))
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert sum(r.keep for r in rows) == 20


def test_compare_classifiers_on_table(spark, sf_dir):
    rows = {r.model: r for r in emb.compare_classifiers(spark, sf_dir).collect()}
    assert {"softmax", "random_forest", "gaussian_bayes", "perceptron", "linear_svm"} == set(rows)
    assert all(0.0 <= r.accuracy <= 1.0 for r in rows.values())
    assert rows["linear_svm"].log_loss is None and rows["softmax"].log_loss > 0


def test_classifiers_recover_planted_signal(spark):
    from pyspark.ml.linalg import Vectors
    rng = np.random.default_rng(7)
    # Made-up rows: the class is decided by the sign pattern of the first two features.
    x = rng.normal(size=(600, 4))
    y = (x[:, 0] > 0).astype(int) + 2 * (x[:, 1] > 0).astype(int)
    rows = [(Vectors.dense(v.tolist()), float(c)) for v, c in zip(x, y)]
    train = spark.createDataFrame(rows[:450], ["features", "label"])
    test = spark.createDataFrame(rows[450:], ["features", "label"])
    got = {r.model: r.accuracy for r in emb.compare(train, test).collect()}
    majority = np.bincount(y[:450]).max() / 450
    assert max(got.values()) > majority + 0.3
