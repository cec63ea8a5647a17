"""Store-sales jobs: panel, anchor features and rolling dataset against SQL; forecasts by quality."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercata.plans import sales
from tests.oracle import assert_same

CASES = [
    (sales.sales_ingest, sales.SALES_INGEST_SQL, ["id"]),
    (sales.densify_sales_panel, sales.DENSIFY_SALES_PANEL_SQL, ["store_nbr", "item_nbr", "date"]),
    (sales.trailing_sales_features, sales.TRAILING_SALES_FEATURES_SQL, ["store_nbr", "item_nbr", "anchor"]),
    (sales.weekday_sales_means, sales.WEEKDAY_SALES_MEANS_SQL, ["store_nbr", "item_nbr", "anchor", "i"]),
    (sales.lead_targets, sales.LEAD_TARGETS_SQL, ["store_nbr", "item_nbr", "anchor"]),
    (sales.rolling_origin_dataset, sales.ROLLING_ORIGIN_DATASET_SQL, ["store_nbr", "item_nbr", "anchor"]),
    (sales.finalize_forecast, sales.FINALIZE_FORECAST_SQL, ["store_nbr", "item_nbr", "date"]),
    (sales.skew_report, sales.SKEW_REPORT_SQL, ["column_name"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql, key):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), sql, tables, key, rel=1e-9, abs_=1e-12)


def test_skew_of_small_sample(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    got = df.agg(F.skewness("x")).first()[0]
    assert got == pytest.approx(1.018234, abs=1e-6)


def test_later_days_do_not_change_features(spark, sf_dir):
    """Rows after an anchor's last lead day never change that anchor's features."""
    import datetime as dt
    from mercata.operators import timeseries as ts

    daily = sales._daily(spark, sf_dir)
    anchor = dt.date(2017, 5, 31)
    full = ts.anchor_features(daily, sales.KEYS, [anchor])
    cut = ts.anchor_features(daily.filter(F.col("date") < F.lit(anchor)), sales.KEYS, [anchor])
    cols = [c for c in full.columns if not c.startswith("lead_")]
    assert sorted(full.select(*cols).collect()) == sorted(cut.select(*cols).collect())


def test_horizon_models_beat_repeating_mean_14(spark, sf_dir):
    preds = sales.forecast_horizons(spark, sf_dir)
    truth = sales.rolling_dataset(spark, sf_dir, [sales.FORECAST_ANCHOR])
    rows = truth.select(*sales.KEYS, "weight", F.col("features")[3].alias("mean_14"),
                        F.posexplode("targets").alias("horizon", "y"))
    joined = rows.join(preds, [*sales.KEYS, "horizon"])
    assert preds.count() == rows.count() == joined.count()
    err = joined.agg((F.sum(F.col("weight") * (F.col("log_pred") - F.col("y")) ** 2) / F.sum("weight")).alias("m"),
                     (F.sum(F.col("weight") * (F.col("mean_14") - F.col("y")) ** 2) / F.sum("weight")).alias("b")
                     ).first()
    assert err.m < err.b
