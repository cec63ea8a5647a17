"""Customer order sequences: daily recency, frequency and amount windows and a next-month order model.

Each customer's window is built from at most (window length) aggregated
order days plus one earlier date, so the per-customer arrays are bounded by
the window, not by the customer's order count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import is_holdout, seeded_hash
from ..sources.tables import table

ANCHOR = dt.date(2001, 7, 3)
HISTORY, HORIZON = 90, 30


def daily_orders(orders: DataFrame) -> DataFrame:
    """(custkey, day, n, amount): orders and their total value per customer and day."""
    return (orders.filter(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
                  .groupBy(F.col("o_custkey").alias("custkey"), F.to_date("o_orderdate").alias("day"))
                  .agg(F.count(F.lit(1)).cast("int").alias("n"),
                       F.sum(F.coalesce(F.col("o_totalprice"), F.lit(0.0))).alias("amount")))


def rfm_windows(daily: DataFrame, anchor: dt.date = ANCHOR, history: int = HISTORY,
                horizon: int = HORIZON) -> DataFrame:
    """(custkey, history, labels): per day (recency, n, amount) before and from ``anchor``.

    recency is the number of days since the latest order on or before that
    day, −1 when there is none.
    """
    start = anchor - dt.timedelta(days=history)
    span = history + horizon
    off = F.datediff(F.col("day"), F.lit(start))
    inside = daily.filter(off.between(0, span - 1))
    per_cust = inside.groupBy("custkey").agg(
        F.collect_list(F.struct(off.alias("d"), F.col("n"), F.col("amount"))).alias("days"))
    before = daily.filter(F.col("day") < F.lit(start)).groupBy("custkey").agg(
        F.datediff(F.max("day"), F.lit(start)).alias("prev"))
    custs = daily.select("custkey").distinct()
    joined = custs.join(per_cust, "custkey", "left").join(before, "custkey", "left") \
        .withColumn("days", F.coalesce("days", F.array().cast("array<struct<d:int,n:int,amount:double>>")))

    def element(i):
        today = F.filter("days", lambda e: e["d"] == i)
        upto = F.array_max(F.transform(F.filter("days", lambda e: e["d"] <= i), lambda e: e["d"]))
        last = F.coalesce(upto, F.col("prev"))
        rec = F.when(last.isNull(), F.lit(-1)).otherwise(i - last).cast("int")
        n = F.coalesce(F.aggregate(today, F.lit(0), lambda a, e: a + e["n"]), F.lit(0)).cast("int")
        amount = F.aggregate(today, F.lit(0.0), lambda a, e: a + e["amount"])
        return F.struct(rec.alias("recency"), n.alias("n"), amount.alias("amount"))

    seq = F.transform(F.sequence(F.lit(0), F.lit(span - 1)), element)
    return joined.select("custkey", F.slice(seq, 1, history).alias("history"),
                         F.slice(seq, history + 1, horizon).alias("labels"))


def rfm_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """90 days of history and 30 days of labels of recency, frequency and amount per customer."""
    orders = table(spark, tables_dir, "orders", "o_custkey", "o_orderdate", "o_totalprice")
    return rfm_windows(daily_orders(orders))


def rfm_summary(history) -> F.Column:
    """Summary features of a history window: last recency, order counts over all and the
    last 30 days, log total amount, and whether any order fell in the window."""
    n_all = F.aggregate(history, F.lit(0), lambda a, e: a + e["n"])
    last30 = F.slice(history, -30, 30)
    n_30 = F.aggregate(last30, F.lit(0), lambda a, e: a + e["n"])
    amount = F.aggregate(history, F.lit(0.0), lambda a, e: a + e["amount"])
    last = F.element_at(history, -1)["recency"]
    return F.array(F.when(last < 0, F.lit(999.0)).otherwise(last.cast("double")), n_all.cast("double"),
                   n_30.cast("double"), F.log1p(amount), (n_all > 0).cast("double"))


def forecast_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression on history summaries: will the customer order in the next 30 days?

    The regularisation is chosen by seeded three-fold cross-validation on log
    loss (the strongest setting is close to the base rate alone). Trains
    outside the seeded hold-out and scores the hold-out customers.
    """
    seqs = rfm_sequences(spark, tables_dir)
    label = F.exists("labels", lambda e: e["n"] > 0).cast("int")
    data = seqs.select("custkey", array_to_vector(rfm_summary(F.col("history"))).alias("features"),
                       label.alias("label")).withColumn("y", F.col("label").cast("double"))
    train = data.filter(~is_holdout("custkey")).withColumn("fold", (seeded_hash("custkey", seed=7) % 3).cast("int"))
    lr = LogisticRegression(featuresCol="features", labelCol="y", maxIter=100)
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.001, 0.01, 0.1, 1.0, 100.0, 1e6]).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="y", metricName="logLoss")
    model = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=evaluator, foldCol="fold") \
        .fit(train).bestModel
    return model.transform(data.filter(is_holdout("custkey"))).select(
        "custkey", "label", vector_to_array("probability")[1].alias("probability"))


# ---------------------------------------------------------------------------
# SQL statements of the same results, over views named like the tables.

RFM_SEQUENCES_SQL = """
WITH d AS (
  SELECT o_custkey AS custkey, o_orderdate::DATE AS day, count(*)::INT AS n, sum(coalesce(o_totalprice, 0)) AS amount
  FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY 1, 2
), c AS (SELECT DISTINCT custkey FROM d),
g AS (SELECT c.custkey, i, DATE '2001-04-04' + i::INT AS day FROM c, range(120) t(i)),
e AS (
  SELECT g.custkey, g.i,
         coalesce((SELECT (g.day - max(x.day))::INT FROM d x WHERE x.custkey = g.custkey AND x.day <= g.day), -1)
           AS recency,
         coalesce(d.n, 0)::INT AS n, coalesce(d.amount, 0.0) AS amount
  FROM g LEFT JOIN d ON d.custkey = g.custkey AND d.day = g.day
)
SELECT custkey,
       list({'recency': recency, 'n': n, 'amount': amount} ORDER BY i) FILTER (WHERE i < 90) AS history,
       list({'recency': recency, 'n': n, 'amount': amount} ORDER BY i) FILTER (WHERE i >= 90) AS labels
FROM e GROUP BY custkey
"""
