"""Store-sales jobs: clean ingest, the daily panel, anchor features, the rolling dataset, forecasts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StructField,
                               StructType)

from ..operators import timeseries as ts
from ..session import checkpoint_dir, output_dir
from ..sources.files import write_delimited
from ..sources.tables import table
from .common import publish

KEYS = ["store_nbr", "item_nbr"]
PANEL_START = dt.date(2016, 1, 1)
PANEL_END = dt.date(2017, 8, 15)
FIRST_ANCHOR = dt.date(2017, 5, 31)
N_ANCHORS = 6
FORECAST_ANCHOR = dt.date(2017, 7, 31)
CHECK_ANCHOR, FUTURE_ANCHOR = dt.date(2017, 7, 26), dt.date(2017, 8, 16)
# The features of a row of the rolling dataset, in order.
FEATURE_NAMES = ["day_1", *(f"mean_{n}" for n in ts.TRAILING_SPANS), *(f"promo_{n}" for n in ts.PROMO_SPANS),
                 *(f"mean_{w}_{i}" for w in ts.WEEKDAY_WEEKS for i in range(7)), *(f"ahead_{h}" for h in range(ts.HORIZON))]

# The declared layout of the raw daily sales table.
SALES_SCHEMA = StructType([
    StructField("id", LongType()), StructField("date", DateType()), StructField("store_nbr", IntegerType()),
    StructField("item_nbr", IntegerType()), StructField("unit_sales", DoubleType()),
    StructField("onpromotion", BooleanType()),
])


def read_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw daily sales read with the declared schema; repeated ids (exact copies) kept once."""
    path = f"{tables_dir.rstrip('/')}/store_sales.parquet"
    return spark.read.schema(SALES_SCHEMA).parquet(path).dropDuplicates(["id"])


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = read_sales(spark, tables_dir).filter(F.col("date").between(F.lit(PANEL_START), F.lit(PANEL_END)))
    return ts.daily_totals(sales, KEYS)


def _anchors() -> list[dt.date]:
    return ts.weekly_anchors(FIRST_ANCHOR, N_ANCHORS)


def clean_sales(df: DataFrame) -> DataFrame:
    """Log units (0 for returns and zeros) and promotions with NULL as false."""
    return df.select("id", "date", "store_nbr", "item_nbr", ts.log_units(F.col("unit_sales")).alias("log_sales"),
                     F.coalesce(F.col("onpromotion"), F.lit(False)).alias("onpromotion"))


def sales_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean daily sales written as a table partitioned by date, late rows landing in their date."""
    return publish(spark, clean_sales(read_sales(spark, tables_dir)), "sales_clean", partition_by=["date"]) \
        .select("id", "date", "store_nbr", "item_nbr", "log_sales", "onpromotion")


def densify_sales_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store and item × every day, gaps as zero sales and no promotion."""
    return ts.dense_panel(_daily(spark, tables_dir), KEYS, PANEL_START, PANEL_END)


def _features(spark: SparkSession, tables_dir: str, anchors: list[dt.date] | None = None) -> DataFrame:
    return ts.anchor_features(_daily(spark, tables_dir), KEYS, anchors or _anchors())


def trailing_sales_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag, trailing means and promotion counts at the weekly anchors."""
    f = _features(spark, tables_dir)
    return f.select(*KEYS, "anchor", "day_1", *[f"mean_{n}" for n in ts.TRAILING_SPANS],
                    *[f"promo_{n}" for n in ts.PROMO_SPANS])


def weekday_sales_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-weekday means over the last 4 and 20 weeks, one row per anchor and weekday offset."""
    f = _features(spark, tables_dir)
    rows = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"wd4_{i}").alias("mean_4"),
                                        F.col(f"wd20_{i}").alias("mean_20")) for i in range(7)]))
    return f.select(*KEYS, "anchor", rows.alias("w")).select(*KEYS, "anchor", "w.i", "w.mean_4", "w.mean_20")


def lead_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion flags and log sales of the 16 days from each anchor."""
    f = _features(spark, tables_dir)
    promos, targets = ts.lead_arrays(f)
    return f.select(*KEYS, "anchor", promos.alias("promos"), targets.alias("targets"))


def rolling_dataset(spark: SparkSession, tables_dir: str, anchors: list[dt.date]) -> DataFrame:
    """(keys, anchor, features[40], targets[16], weight) for the given anchors."""
    f = _features(spark, tables_dir, anchors)
    items = table(spark, tables_dir, "store_items", "item_nbr", "perishable")
    _, targets = ts.lead_arrays(f)
    return (f.join(items, "item_nbr", "left")
             .select(*KEYS, "anchor", ts.feature_vector(ts.rolling_feature_columns()).alias("features"),
                     targets.alias("targets"),
                     (F.lit(1.0) + F.lit(0.25) * F.coalesce(F.col("perishable"), F.lit(0)).cast("double"))
                     .alias("weight")))


def rolling_origin_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty features, sixteen targets and a perishability weight per pair and weekly anchor."""
    return rolling_dataset(spark, tables_dir, _anchors())


def forecast_frame(preds: DataFrame, horizons: int = ts.HORIZON) -> DataFrame:
    """(keys, anchor, log_pred per horizon) to dated rows (keys, date, log_pred)."""
    return preds.select(*KEYS, F.date_add("anchor", F.col("horizon")).alias("date"), "log_pred")


def finalize(forecast: DataFrame, requests: DataFrame) -> DataFrame:
    """Dated unit forecasts for every request: ``clip(expm1(log), 0, 1000)``, missing as 0."""
    units = F.least(F.lit(1000.0), F.greatest(F.lit(0.0), F.expm1("log_pred")))
    return (requests.join(forecast, [*KEYS, "date"], "left")
                    .select(*KEYS, "date", F.coalesce(units, F.lit(0.0)).alias("unit_sales")))


def finalize_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in forecast (mean_14 at 2017-07-31 for every horizon) to a dated submission file."""
    f = _features(spark, tables_dir, [FORECAST_ANCHOR])
    preds = f.select(*KEYS, "anchor", F.explode(F.sequence(F.lit(0), F.lit(ts.HORIZON - 1))).alias("horizon"),
                     F.col("mean_14").alias("log_pred"))
    days = F.explode(F.sequence(F.lit(FORECAST_ANCHOR), F.lit(FORECAST_ANCHOR + dt.timedelta(days=ts.HORIZON - 1)),
                                F.expr("INTERVAL 1 DAY")))
    requests = _daily(spark, tables_dir).select(*KEYS).distinct().select(*KEYS, days.alias("date"))
    out = finalize(forecast_frame(preds), requests)
    path = output_dir(spark, "sales_submission")
    (out.select(*KEYS, F.date_format("date", "yyyy-MM-dd").alias("date"),
                F.format_string("%.3f", "unit_sales").alias("unit_sales"))
        .write.mode("errorifexists").option("header", True).csv(path))
    return out


def predict_days(train: DataFrame, rows: DataFrame, folder: str) -> DataFrame:
    """(keys, anchor, horizon, log_pred) from one weighted linear regressor per day ahead, each saved in ``folder``."""
    parts = []
    for h in range(ts.HORIZON):
        data = train.select("features", "weight", F.col("targets")[h].alias("label"))
        model = LinearRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                 regParam=0.01, elasticNetParam=0.0, solver="normal").fit(data)
        model.write().save(f"{folder}/h{h:02d}")
        parts.append(model.transform(rows).select(*KEYS, "anchor", F.lit(h).alias("horizon"), F.col("prediction").alias("log_pred")))
    return reduce(DataFrame.unionByName, parts)


def _model_rows(spark: SparkSession, tables_dir: str, anchors: list[dt.date]) -> DataFrame:
    rows = rolling_dataset(spark, tables_dir, anchors)
    return rows.select(*KEYS, "anchor", array_to_vector("features").alias("features"), "targets", "weight").checkpoint()


def forecast_horizons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weighted linear regressor per day ahead, trained on the weekly anchors.

    Each horizon's model is saved; the anchor 2017-07-31 is predicted with
    all sixteen.
    """
    checkpoint_dir(spark)
    train, test = (_model_rows(spark, tables_dir, anchors) for anchors in (_anchors(), [FORECAST_ANCHOR]))
    return predict_days(train, test, output_dir(spark, "sales_horizon_models")).drop("anchor")


def forecast_error(forecast: DataFrame, rows: DataFrame) -> DataFrame:
    """``forecast`` and ``last_weeks``: weighted mean squared log errors of a dated forecast, and of repeating
    the mean of the last 14 days, over the 16 days from the anchor of each of ``rows``."""
    days = rows.select(*KEYS, "anchor", "weight", F.col("features")[FEATURE_NAMES.index("mean_14")].alias("mean_14"),
                       F.posexplode("targets").alias("horizon", "log_sales"))
    held = days.withColumn("date", F.date_add("anchor", F.col("horizon"))).join(forecast, [*KEYS, "date"])
    error = lambda guess: F.sum(F.col("weight") * F.pow(guess - F.col("log_sales"), 2)) / F.sum("weight")
    return held.agg(error(F.log1p("unit_sales")).alias("forecast"), error(F.col("mean_14")).alias("last_weeks"))


def sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit sales of the 16 days after the data ends, and of 16 known days that the models haven't seen.

    Writes the error on the known days, and the future days as a delimited file, into one new folder.
    """
    checkpoint_dir(spark)
    folder = output_dir(spark, "sales_forecast")
    train, asked = (_model_rows(spark, tables_dir, anchors) for anchors in (_anchors(), [CHECK_ANCHOR, FUTURE_ANCHOR]))
    units = F.least(F.lit(1000.0), F.greatest(F.lit(0.0), F.expm1("log_pred")))
    (predict_days(train, asked, f"{folder}/models")
     .select(*KEYS, F.date_add("anchor", F.col("horizon")).alias("date"), units.alias("unit_sales")).write.parquet(f"{folder}/days"))
    days = spark.read.parquet(f"{folder}/days")
    check = rolling_dataset(spark, tables_dir, [CHECK_ANCHOR])
    forecast_error(days.where(F.col("date") < FUTURE_ANCHOR), check).write.option("header", True).csv(f"{folder}/error")
    future = days.where(F.col("date") >= FUTURE_ANCHOR).withColumn("date", F.date_format("date", "yyyy-MM-dd"))
    write_delimited(future, f"{folder}/future", [*KEYS, "date", "unit_sales"], decimals=4)
    return days


def tree_importances(rows: DataFrame, names: list[str], kept: int = 10) -> DataFrame:
    """How much each feature matters to boosted trees and to a forest, and whether both rank it among their ``kept`` best.

    ``rows`` hold ``features`` (in the order of ``names``), ``label`` and ``weight``.
    """
    learners = {"boosted": GBTRegressor(maxIter=20, maxDepth=4, weightCol="weight", seed=42),
                "forest": RandomForestRegressor(numTrees=40, maxDepth=7, weightCol="weight", seed=42)}
    found = [(name, model, float(value), place) for model, learner in learners.items()
             for place, (name, value) in enumerate(zip(names, learner.fit(rows).featureImportances.toArray()))]
    # A row for each feature and model: a table of fixed size.
    ranked = (rows.sparkSession.createDataFrame(found, "feature string, model string, importance double, place int")
              .withColumn("rank", F.row_number().over(Window.partitionBy("model").orderBy(F.col("importance").desc(), "place"))))
    return ranked.select("feature", "model", "importance", "rank", (F.max("rank").over(Window.partitionBy("feature")) <= kept).alias("kept"))


def sales_consensus_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of forty sales features for the next day's sales, and those that boosted trees and a forest agree on."""
    checkpoint_dir(spark)
    rows = rolling_dataset(spark, tables_dir, _anchors())
    return tree_importances(rows.select(array_to_vector("features").alias("features"), F.col("targets")[0].alias("label"), "weight").checkpoint(), FEATURE_NAMES)


def skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population skewness of listing price, condition, shipping and unit sales."""
    listings = table(spark, tables_dir, "listings", "price", "item_condition_id", "shipping")
    sales = read_sales(spark, tables_dir).select("unit_sales")

    def skew(df: DataFrame, col: str, name: str) -> DataFrame:
        x = F.col(col).cast("double")
        return df.filter(x.isNotNull()).agg(
            F.when(F.var_pop(x) > 0, F.skewness(x)).alias("skew")).select(F.lit(name).alias("column_name"), "skew")

    out = skew(listings, "price", "listings.price")
    for col, name in [("item_condition_id", "listings.item_condition_id"), ("shipping", "listings.shipping")]:
        out = out.unionByName(skew(listings, col, name))
    return out.unionByName(skew(sales, "unit_sales", "store_sales.unit_sales"))


# ---------------------------------------------------------------------------
# SQL statements of the same results, over views named like the tables.

PANEL_CTE = """
clean AS (SELECT DISTINCT * FROM store_sales),
daily AS (
  SELECT store_nbr, item_nbr, date,
         CASE WHEN sum(unit_sales) > 0 THEN ln(1 + sum(unit_sales)) ELSE 0.0 END AS log_sales,
         bool_or(coalesce(onpromotion, false)) AS onpromotion
  FROM clean WHERE date BETWEEN DATE '2016-01-01' AND DATE '2017-08-15' GROUP BY 1, 2, 3
),
pairs AS (SELECT DISTINCT store_nbr, item_nbr FROM daily),
panel AS (
  SELECT p.store_nbr, p.item_nbr, g.date::DATE AS date, coalesce(d.log_sales, 0.0) AS log_sales,
         coalesce(d.onpromotion, false) AS onpromotion
  FROM pairs p CROSS JOIN (SELECT unnest(range(DATE '2016-01-01', DATE '2017-08-16', INTERVAL 1 DAY)) AS date) g
  LEFT JOIN daily d ON d.store_nbr = p.store_nbr AND d.item_nbr = p.item_nbr AND d.date = g.date
),
anchors AS (SELECT (DATE '2017-05-31' + 7 * k::INT)::DATE AS anchor FROM range(6) t(k)),
pa AS (
  SELECT p.*, a.anchor, datediff('day', p.date, a.anchor) AS d FROM panel p, anchors a
  WHERE datediff('day', p.date, a.anchor) BETWEEN -15 AND 140
)
"""

SALES_INGEST_SQL = """
SELECT id, date, store_nbr, item_nbr, CASE WHEN unit_sales > 0 THEN ln(1 + unit_sales) ELSE 0.0 END AS log_sales,
       coalesce(onpromotion, false) AS onpromotion
FROM (SELECT DISTINCT * FROM store_sales)
"""

DENSIFY_SALES_PANEL_SQL = "WITH " + PANEL_CTE + "SELECT store_nbr, item_nbr, date, log_sales, onpromotion FROM panel"

TRAILING_BODY = """
SELECT store_nbr, item_nbr, anchor,
       sum(log_sales) FILTER (WHERE d = 1) AS day_1,
       sum(log_sales) FILTER (WHERE d BETWEEN 1 AND 3) / 3 AS mean_3,
       sum(log_sales) FILTER (WHERE d BETWEEN 1 AND 7) / 7 AS mean_7,
       sum(log_sales) FILTER (WHERE d BETWEEN 1 AND 14) / 14 AS mean_14,
       sum(log_sales) FILTER (WHERE d BETWEEN 1 AND 30) / 30 AS mean_30,
       sum(log_sales) FILTER (WHERE d BETWEEN 1 AND 60) / 60 AS mean_60,
       sum(log_sales) FILTER (WHERE d BETWEEN 1 AND 140) / 140 AS mean_140,
       count(*) FILTER (WHERE d BETWEEN 1 AND 14 AND onpromotion)::INT AS promo_14,
       count(*) FILTER (WHERE d BETWEEN 1 AND 60 AND onpromotion)::INT AS promo_60,
       count(*) FILTER (WHERE d BETWEEN 1 AND 140 AND onpromotion)::INT AS promo_140
FROM pa GROUP BY 1, 2, 3
"""

TRAILING_SALES_FEATURES_SQL = "WITH " + PANEL_CTE + TRAILING_BODY

WEEKDAY_BODY = """
SELECT store_nbr, item_nbr, anchor, i.i,
       sum(log_sales) FILTER (WHERE d IN (28 - i.i, 21 - i.i, 14 - i.i, 7 - i.i)) / 4 AS mean_4,
       sum(log_sales) FILTER (WHERE d BETWEEN 1 AND 140 AND (140 - i.i - d) % 7 = 0) / 20 AS mean_20
FROM pa, (SELECT unnest(range(7))::INT AS i) i GROUP BY 1, 2, 3, 4
"""

WEEKDAY_SALES_MEANS_SQL = "WITH " + PANEL_CTE + WEEKDAY_BODY

LEAD_BODY = """
SELECT store_nbr, item_nbr, anchor,
       list(onpromotion ORDER BY date) FILTER (WHERE d BETWEEN -15 AND 0) AS promos,
       list(log_sales ORDER BY date) FILTER (WHERE d BETWEEN -15 AND 0) AS targets
FROM pa GROUP BY 1, 2, 3
"""

LEAD_TARGETS_SQL = "WITH " + PANEL_CTE + LEAD_BODY

ROLLING_ORIGIN_DATASET_SQL = "WITH " + PANEL_CTE + ", t AS (" + TRAILING_BODY + "), w0 AS (" + WEEKDAY_BODY \
    + "), l AS (" + LEAD_BODY + """),
w AS (SELECT store_nbr, item_nbr, anchor, list(mean_4 ORDER BY i) AS m4, list(mean_20 ORDER BY i) AS m20
      FROM w0 GROUP BY 1, 2, 3)
SELECT t.store_nbr, t.item_nbr, t.anchor,
       [day_1, mean_3, mean_7, mean_14, mean_30, mean_60, mean_140,
        promo_14::DOUBLE, promo_60::DOUBLE, promo_140::DOUBLE] || w.m4 || w.m20
       || list_transform(l.promos, lambda p: p::INT::DOUBLE) AS features,
       l.targets, 1 + 0.25 * coalesce(si.perishable, 0)::DOUBLE AS weight
FROM t JOIN w USING (store_nbr, item_nbr, anchor) JOIN l USING (store_nbr, item_nbr, anchor)
LEFT JOIN store_items si USING (item_nbr)
"""

FINALIZE_FORECAST_SQL = "WITH " + PANEL_CTE.replace("DATE '2017-05-31' + 7 * k::INT", "DATE '2017-07-31' + 7 * k::INT")\
    .replace("range(6) t(k)", "range(1) t(k)") + """,
f AS (SELECT store_nbr, item_nbr, sum(log_sales) FILTER (WHERE d BETWEEN 1 AND 14) / 14 AS m FROM pa GROUP BY 1, 2)
SELECT p.store_nbr, p.item_nbr, g.date::DATE AS date,
       coalesce(least(1000.0, greatest(0.0, exp(f.m) - 1)), 0.0) AS unit_sales
FROM pairs p CROSS JOIN (SELECT unnest(range(DATE '2017-07-31', DATE '2017-08-16', INTERVAL 1 DAY)) AS date) g
LEFT JOIN f USING (store_nbr, item_nbr)
"""

SKEW_REPORT_SQL = """
WITH cols AS (
  SELECT 'listings.price' AS column_name, price::DOUBLE AS x FROM listings
  UNION ALL SELECT 'listings.item_condition_id', item_condition_id::DOUBLE FROM listings
  UNION ALL SELECT 'listings.shipping', shipping::DOUBLE FROM listings
  UNION ALL SELECT 'store_sales.unit_sales', unit_sales FROM (SELECT DISTINCT * FROM store_sales)
), m AS (
  SELECT column_name, x - avg(x) OVER (PARTITION BY column_name) AS c FROM cols WHERE x IS NOT NULL
)
SELECT column_name, CASE WHEN avg(c * c) > 0 THEN avg(c * c * c) / pow(avg(c * c), 1.5) END AS skew
FROM m GROUP BY column_name
"""
