"""Sales forecast against repeating the last weeks, and features that several kinds of trees agree on."""

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from mercata.plans import sales


def test_forecast_beats_last_weeks(spark, sf_dir):
    days = sales.sales_forecast(spark, sf_dir)
    pairs = spark.read.parquet(f"{sf_dir}/store_sales.parquet").select("store_nbr", "item_nbr").distinct().count()
    assert days.count() == days.select("store_nbr", "item_nbr", "date").distinct().count() == 32 * pairs
    assert days.where("unit_sales < 0 OR unit_sales > 1000 OR unit_sales IS NULL").count() == 0
    span = days.agg(F.min("date"), F.max("date")).first()
    assert tuple(span) == (dt.date(2017, 7, 26), dt.date(2017, 8, 31))
    error = sales.forecast_error(days.where("date < '2017-08-16'"), sales.rolling_dataset(spark, sf_dir, [sales.CHECK_ANCHOR])).first()
    assert 0 < error.forecast < error.last_weeks


def test_planted_copy_of_the_target_is_kept(spark, sf_dir):
    rows = sales.rolling_dataset(spark, sf_dir, sales._anchors()[:2])
    target = F.col("targets")[0]
    copied = F.concat(F.slice("features", 1, 30), F.array(target), F.slice("features", 32, 9))  # made up: one promotion becomes the target
    rows = rows.select(array_to_vector(copied).alias("features"), target.alias("label"), "weight").checkpoint()
    found = sales.tree_importances(rows, sales.FEATURE_NAMES).toPandas()
    assert len(found) == 80 and found[found["feature"] == "ahead_6"]["kept"].all() and found[found["feature"] == "ahead_6"]["rank"].max() <= 2
    for _, own in found.groupby("model"):
        assert sorted(own["rank"]) == list(range(1, 41)) and abs(own["importance"].sum() - 1) < 1e-9 and own["importance"].min() >= 0
    assert found.groupby("feature")["kept"].nunique().max() == 1
    assert set(found[found["kept"]]["feature"]) == set(found.groupby("feature")["rank"].max().loc[lambda r: r <= 10].index)
