"""Listing jobs: SQL statements where exact, Python twins and model checks elsewhere."""

from __future__ import annotations

import math
import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercata.plans import listings
from tests.oracle import assert_same, duckdb_result

CASES = [
    (listings.listing_feature_matrix, listings.LISTING_FEATURE_MATRIX_SQL, ["listing_id", "feature"]),
    (listings.prepare_listings, listings.PREPARE_LISTINGS_SQL, ["listing_id"]),
    (listings.listing_pattern_numbers, listings.LISTING_PATTERN_NUMBERS_SQL, ["listing_id"]),
    (listings.collapse_rare_brands, listings.COLLAPSE_RARE_BRANDS_SQL, ["listing_id"]),
    (listings.category_median_price, listings.CATEGORY_MEDIAN_PRICE_SQL, ["listing_id"]),
    (listings.price_distribution, listings.PRICE_DISTRIBUTION_SQL, ["scale"]),
    (listings.factorize_brands, listings.FACTORIZE_BRANDS_SQL, ["listing_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql, key):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), sql, tables, key, rel=1e-9, abs_=1e-12)


def _raw(folder):
    df = duckdb_result("SELECT * FROM listings", folder)
    return df.astype(object).where(df.notna(), None)


def _clean(s):
    s = (s or "").lower()
    s = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
    for e in listings.EMOTICONS:
        s = s.replace(e, " smiley ")
    s = s.replace("-", " ")
    s = re.sub(r"([0-9])(gb|tb)", r"\1 \2", s)
    return " ".join(s.split())


def test_clean_text_twin_and_idempotent(spark, odd_dir):
    got = {r.listing_id: r for r in listings.clean_listing_text(spark, odd_dir).collect()}
    for row in _raw(odd_dir).itertuples(index=False):
        assert got[row.listing_id].name_clean == _clean(row.name)
        assert got[row.listing_id].description_clean == _clean(row.item_description)
    once = listings.clean_listing_text(spark, odd_dir)
    twice = once.select("listing_id", listings.clean_text(F.col("name_clean")).alias("n"),
                        listings.clean_text(F.col("description_clean")).alias("d"))
    assert twice.join(once, "listing_id").filter(
        (F.col("n") != F.col("name_clean")) | (F.col("d") != F.col("description_clean"))).count() == 0


def test_text_stats_twin(spark, odd_dir):
    got = {r.listing_id: r for r in listings.listing_text_stats(spark, odd_dir).collect()}
    for row in _raw(odd_dir).itertuples(index=False):
        d = row.item_description or ""
        years = [int(y) for y in re.findall(r"(?<![^\W])([0-9]{4})(?![^\W])", d) if 1970 <= int(y) <= 2018]
        g = got[row.listing_id]
        assert g.d_words == len(d.split()) and g.n_words == len((row.name or "").split())
        assert g.d_chars == len(d)
        assert g.d_log_chars == pytest.approx(math.log1p(len(d)) / 100)
        assert g.year == pytest.approx(max(years) / 2000 if years else 0.0)


def test_quantities_twin(spark, odd_dir):
    got = {r.listing_id: r.quantities for r in listings.listing_quantities(spark, odd_dir).collect()}
    pat = re.compile(r"([0-9]+(?:\.[0-9]+)?) *(gb|tb|oz|ml|pcs|inch)(?![^\W])")
    found = 0
    for row in _raw(odd_dir).itertuples(index=False):
        text = (row.name or "").lower() + " " + (row.item_description or "").lower()
        want: dict = {}
        for num, unit in pat.findall(text):
            if float(num) <= 3000:
                want[unit] = float(num)
                want[unit + "_value"] = 1.0
        found += bool(want)
        assert got[row.listing_id] == want
    assert found > 0


def test_brand_mentions_twin(spark, odd_dir):
    got = {r.listing_id: r.mention for r in listings.brand_mentions(spark, odd_dir).collect()}
    hits = 0
    for row in _raw(odd_dir).itertuples(index=False):
        want = False
        if row.item_description is not None and row.brand_name is not None:
            pat = r"(?<![^\W])(for|like|fits)\s+" + re.escape(row.brand_name.lower()) + r"(?![^\W])"
            want = re.search(pat, row.item_description.lower()) is not None
        hits += want
        assert got[row.listing_id] == want
    assert hits > 0


def test_describe_listings_twin(spark, odd_dir):
    got = {r.column_name: r for r in listings.describe_listings(spark, odd_dir).collect()}
    raw = duckdb_result("SELECT * FROM listings", odd_dir)
    for col in raw.columns:
        values = raw[col].dropna()
        g = got[col]
        assert g["count"] == len(values)
        if raw[col].dtype.kind in "if":
            v = values.astype(float).to_numpy()
            assert g.mean == pytest.approx(v.mean())
            assert g.std == pytest.approx(v.std(ddof=1))
            for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
                assert g[name] == pytest.approx(np.quantile(v, q))
        else:
            vc = values.value_counts()
            top = min(vc[vc == vc.max()].index)
            assert (g.distinct, g.top, g.top_count) == (len(vc), top, vc.max())


def test_ks_drift_twin(spark, odd_dir):
    raw = _raw(odd_dir)
    got = {r.column_name: r for r in listings.ks_drift(spark, odd_dir).collect()}
    series = {"item_condition_id": raw.item_condition_id, "shipping": raw.shipping,
              "description_length": raw.item_description.map(lambda d: len(d or ""))}
    for name, s in series.items():
        a = np.sort(s[raw.split == "train"].dropna().astype(float).to_numpy())
        b = np.sort(s[raw.split == "test"].dropna().astype(float).to_numpy())
        xs = np.union1d(a, b)
        d = np.max(np.abs(np.searchsorted(a, xs, "right") / len(a) - np.searchsorted(b, xs, "right") / len(b)))
        assert got[name].d == pytest.approx(d, abs=1e-12)
        assert 0.0 <= got[name].p <= 1.0


def test_quantile_targets_twin(spark, sf_dir):
    raw = _raw(sf_dir)
    tr = raw[(raw.split == "train") & (raw.price.map(lambda p: p is not None and p > 0))]
    y = np.log1p(tr.price.astype(float).to_numpy())
    edges = np.quantile(y, np.arange(65) / 64)
    mids = (edges[:-1] + edges[1:]) / 2
    got = {r.listing_id: r for r in listings.quantile_targets(spark, sf_dir).collect()}
    assert len(got) == len(tr)
    for lid, v in zip(tr.listing_id, y):
        w = np.exp(-80 * (v - mids) ** 2)
        w = w / w.sum()
        g = got[lid]
        assert g.bin == int(np.sum(edges[1:64] < v))
        assert g.decoded == pytest.approx(float(np.dot(w, mids)), rel=1e-9)
        assert sum(g.soft) == pytest.approx(1.0)


def test_price_model_beats_category_median(spark):
    import os
    from mercata.functions.hashing import is_holdout

    # The in-sample category median needs a few thousand listings to be beaten out of sample.
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")

    preds = listings.listing_price_model(spark, sf_dir)
    n_test = duckdb_result("SELECT count(*) AS n FROM listings WHERE split = 'test'", sf_dir)["n"][0]
    assert preds.count() == n_test and preds.filter(F.col("price") < 0).count() == 0
    feats = listings.price_features(listings._listings(spark, sf_dir))
    train = listings._train(feats)
    model = listings.fit_price_model(train.filter(~is_holdout("listing_id")))
    held = train.filter(is_holdout("listing_id"))
    scored = listings.predict_log_price(model, held).join(held.select("listing_id", "price"), "listing_id")
    rmse = scored.agg(F.sqrt(F.avg((F.col("log_pred") - F.log1p("price")) ** 2))).first()[0]
    base = listings.category_median_price(spark, sf_dir).join(held.select("listing_id"), "listing_id") \
        .agg(F.sqrt(F.avg("sq_log_error"))).first()[0]
    assert rmse < base


def test_hashed_text_names_no_columns(spark, sf_dir):
    features = listings._hashed_text(listings.price_features(listings._listings(spark, sf_dir))).schema["features"]
    assert features.metadata == {"ml_attr": {"num_attrs": (1 << 14) + (1 << 16)}}


def test_stack_within_one_percent_of_best_base(spark, sf_dir):
    out = listings.stacked_predictions(spark, sf_dir).filter(F.col("label").isNotNull())
    rmse = {c: out.agg(F.sqrt(F.avg((F.col(c) - F.col("label")) ** 2))).first()[0]
            for c in ("p_ridge", "p_gbt", "prediction")}
    assert rmse["prediction"] <= min(rmse["p_ridge"], rmse["p_gbt"]) * 1.01
    n = duckdb_result("SELECT count(*) AS n FROM listings", sf_dir)["n"][0]
    assert listings.stacked_ensemble(spark, sf_dir).count() == n


def test_number_weighted_terms_twin(spark, odd_dir):
    raw = _raw(odd_dir)
    num = re.compile(r"^[0-9]+(\.[0-9]+)?$")
    df_count: dict = {}
    for row in raw[raw.split == "train"].itertuples(index=False):
        for t in set(_clean(row.item_description).split()):
            if not num.match(t):
                df_count[t] = df_count.get(t, 0) + 1
    vocab = set(df_count)
    want = {}
    for row in raw.itertuples(index=False):
        pending, done = None, {}
        for t in _clean(row.item_description).split():
            if num.match(t) and 0 < float(t) <= 200:
                pending = float(t) / 200
            elif pending is not None and t in vocab and t not in done:
                done[t] = pending
                pending = None
        for t, w in done.items():
            want[(row.listing_id, t)] = w
    got = {(r.listing_id, r.term): r.weight for r in listings.number_weighted_terms(spark, odd_dir).collect()}
    assert got == want and len(want) > 0
