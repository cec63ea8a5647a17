"""Daily panels and anchor-based window features without materialising the dense panel.

A dense panel (every key × every day) is mostly zeros. Trailing means, lags,
same-weekday means and lead targets at a few anchor days only need the days
that have sales: each daily row is paired with the anchors whose windows it
falls into (a fixed, short list of literal dates, so no join), and one
aggregate per (key, anchor) sums what it contributes. Missing days add zero,
which is exactly what the dense panel would hold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAILING_SPANS = (3, 7, 14, 30, 60, 140)
PROMO_SPANS = (14, 60, 140)
HORIZON = 16
WEEKDAY_WEEKS = (4, 20)


def log_units(units: Column) -> Column:
    """``ln(1 + units)``, 0 for units ≤ 0."""
    return F.when(units > 0, F.log1p(units)).otherwise(F.lit(0.0))


def daily_totals(sales: DataFrame, keys: Sequence[str], date: str = "date") -> DataFrame:
    """One row per key and day with sales: summed units logged, promotion if any row had it."""
    return (sales.groupBy(*keys, date)
                 .agg(F.sum("unit_sales").alias("_units"),
                      F.bool_or(F.coalesce(F.col("onpromotion"), F.lit(False))).alias("onpromotion"))
                 .select(*keys, date, log_units(F.col("_units")).alias("log_sales"), "onpromotion"))


def dense_panel(daily: DataFrame, keys: Sequence[str], start: dt.date, end: dt.date,
                date: str = "date") -> DataFrame:
    """Every key × every day in [start, end]; days without a row get 0 and false.

    Each key's days are generated with ``sequence`` next to the key (no
    cross join), then the daily rows are joined on (keys, date).
    """
    days = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))
    grid = daily.select(*keys).distinct().select(*keys, days.alias(date))
    return (grid.join(daily, [*keys, date], "left")
                .select(*keys, date, F.coalesce(F.col("log_sales"), F.lit(0.0)).alias("log_sales"),
                        F.coalesce(F.col("onpromotion"), F.lit(False)).alias("onpromotion")))


def weekly_anchors(first: dt.date, count: int, step: int = 7) -> list[dt.date]:
    return [first + dt.timedelta(days=step * k) for k in range(count)]


def anchor_features(daily: DataFrame, keys: Sequence[str], anchors: Sequence[dt.date],
                    date: str = "date") -> DataFrame:
    """Per key present in ``daily`` and anchor t, every window statistic at t.

    Columns: ``day_1``; ``mean_<n>`` for the trailing spans; ``promo_<n>``
    (int) for the promotion spans; ``wd4_<i>`` and ``wd20_<i>`` (same-weekday
    means over 4 and 20 weeks, i = 0…6 counted from the anchor); ``lead_promo_<h>``
    and ``lead_sales_<h>`` for h = 0…15.
    """
    lookback = max(max(TRAILING_SPANS), max(WEEKDAY_WEEKS) * 7)
    anchor_arr = F.array(*[F.lit(a) for a in anchors])
    pairs = daily.select(*keys, date, "log_sales", "onpromotion",
                         F.explode(anchor_arr).alias("anchor"))
    pairs = pairs.withColumn("_d", F.datediff(F.col("anchor"), F.col(date))) \
                 .filter(F.col("_d").between(-(HORIZON - 1), lookback))
    d, s = F.col("_d"), F.col("log_sales")
    promo = F.col("onpromotion").cast("int")
    aggs = [F.sum(F.when(d == 1, s).otherwise(0.0)).alias("day_1")]
    aggs += [(F.sum(F.when(d.between(1, n), s).otherwise(0.0)) / n).alias(f"mean_{n}") for n in TRAILING_SPANS]
    aggs += [F.sum(F.when(d.between(1, n), promo).otherwise(0)).cast("int").alias(f"promo_{n}")
             for n in PROMO_SPANS]
    weekday = F.pmod(-d, F.lit(7))
    for w in WEEKDAY_WEEKS:
        aggs += [(F.sum(F.when(d.between(1, 7 * w) & (weekday == i), s).otherwise(0.0)) / w).alias(f"wd{w}_{i}")
                 for i in range(7)]
    aggs += [F.bool_or(F.when(d == -h, F.col("onpromotion")).otherwise(False)).alias(f"lead_promo_{h}")
             for h in range(HORIZON)]
    aggs += [F.sum(F.when(d == -h, s).otherwise(0.0)).alias(f"lead_sales_{h}") for h in range(HORIZON)]
    sums = pairs.groupBy(*keys, "anchor").agg(*aggs)
    grid = daily.select(*keys).distinct().select(*keys, F.explode(anchor_arr).alias("anchor"))
    zero = {c: (False if c.startswith("lead_promo") else 0) for c in sums.columns if c not in (*keys, "anchor")}
    return grid.join(sums, [*keys, "anchor"], "left").fillna(zero)


def feature_vector(prefix_cols: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in prefix_cols])


def rolling_feature_columns() -> list[str]:
    """The 40 feature columns of a rolling-origin row, in order."""
    cols = ["day_1"] + [f"mean_{n}" for n in TRAILING_SPANS] + [f"promo_{n}" for n in PROMO_SPANS]
    cols += [f"wd4_{i}" for i in range(7)] + [f"wd20_{i}" for i in range(7)]
    cols += [f"lead_promo_{h}" for h in range(HORIZON)]
    return cols


def lead_arrays(feats: DataFrame) -> tuple[Column, Column]:
    promos = F.array(*[F.col(f"lead_promo_{h}") for h in range(HORIZON)])
    targets = F.array(*[F.col(f"lead_sales_{h}") for h in range(HORIZON)])
    return promos, targets
