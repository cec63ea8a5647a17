"""Column profiles: value frequencies, type suggestions, duplicate and constant columns.

Each profile is one pass (or one unpivot plus one aggregate) over the table,
whatever the number of columns: columns become rows with ``unpivot`` and are
aggregated together, never one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Integer types from narrowest to widest, with their ranges.
INT_TYPES = [
    ("tinyint", -(2 ** 7), 2 ** 7 - 1),
    ("smallint", -(2 ** 15), 2 ** 15 - 1),
    ("int", -(2 ** 31), 2 ** 31 - 1),
    ("bigint", -(2 ** 63), 2 ** 63 - 1),
]
_INTEGRAL = {"tinyint", "smallint", "int", "bigint"}


def long_form(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """(ids…, column_name, value) with every value cast to text."""
    return df.select(*ids, *[F.col(c).cast("string").alias(c) for c in columns]) \
             .unpivot(list(ids), list(columns), "column_name", "value")


def value_counts(df: DataFrame, columns: Sequence[str], min_count: int = 1) -> DataFrame:
    """(column_name, value, count) for every value of each column (NULL is a value)."""
    counts = long_form(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    return counts.filter(F.col("count") >= min_count)


def modes(df: DataFrame, columns: Sequence[str]) -> dict:
    """Most frequent non-null value of each column (ties: smallest text), as a dict.

    One value per column reaches the driver.
    """
    counts = value_counts(df, columns).filter(F.col("value").isNotNull())
    best = counts.groupBy("column_name").agg(
        F.min_by("value", F.struct(-F.col("count"), F.col("value"))).alias("mode"))
    return {r.column_name: r.mode for r in best.collect()}


def type_suggestions(df: DataFrame) -> DataFrame:
    """Narrowest safe integer type per integer column; category or string per text column.

    (column_name, min, max, distinct, suggested). ``distinct`` counts distinct
    non-null values (exactly); a text column is a category when
    distinct / rows < 0.5.
    """
    types = dict(df.dtypes)
    ints = [c for c in df.columns if types[c] in _INTEGRAL]
    texts = [c for c in df.columns if types[c] == "string"]
    spark = df.sparkSession
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.min(c).cast("bigint").alias(f"{c}__min") for c in ints],
                   *[F.max(c).cast("bigint").alias(f"{c}__max") for c in ints]).first()
    rows = stats["_rows"]
    distinct = (long_form(df, ints + texts).filter(F.col("value").isNotNull()).distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct")))
    meta = spark.createDataFrame(
        [(c, stats[f"{c}__min"], stats[f"{c}__max"], "int") for c in ints]
        + [(c, None, None, "text") for c in texts],
        "column_name string, min bigint, max bigint, kind string")
    out = meta.join(distinct, "column_name", "left").fillna(0, ["distinct"])
    int_choice = None
    for name, lo, hi in INT_TYPES:
        fits = (F.col("min") >= F.lit(lo)) & (F.col("max") <= F.lit(hi))
        int_choice = F.when(fits, F.lit(name)) if int_choice is None else int_choice.when(fits, F.lit(name))
    int_choice = int_choice.otherwise(F.lit("bigint"))
    text_choice = F.when(F.col("distinct") / F.lit(float(max(rows, 1))) < 0.5, F.lit("category")) \
        .otherwise(F.lit("string"))
    suggested = F.when(F.col("kind") == "int", int_choice).otherwise(text_choice)
    return out.select("column_name", "min", "max", F.col("distinct").cast("bigint"), suggested.alias("suggested"))


def duplicate_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, same_as) for each column equal in every row to an earlier one.

    All column pairs are tested in one aggregate (``bool_and`` of null-safe
    equality), so the table is read once; the first equal earlier column wins.
    """
    cols = list(columns)
    checks = []
    for j, b in enumerate(cols):
        for a in cols[:j]:
            checks.append(F.bool_and(F.col(a).eqNullSafe(F.col(b))).alias(f"{a}__{b}"))
    spark = df.sparkSession
    if not checks:
        return spark.createDataFrame([], "column_name string, same_as string")
    result = df.agg(*checks).first().asDict()
    found = []
    for j, b in enumerate(cols):
        for a in cols[:j]:
            if result[f"{a}__{b}"]:
                found.append((b, a))
                break
    return spark.createDataFrame(found, "column_name string, same_as string")
