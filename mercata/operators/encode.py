"""Encodings fitted on training rows: dictionary vectors and field offsets of sparse indices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import global_positions


def dict_vectorize(train: DataFrame, df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Long-form (key, feature, value): text columns become ``col=value`` indicators with value 1,
    numbers pass through as (col, value). Indicators unseen in ``train`` are dropped."""
    types = dict(df.dtypes)
    texts = [c for c in cols if types[c] == "string"]
    nums = [c for c in cols if c not in texts]

    def indicators(frame: DataFrame) -> DataFrame:
        if not texts:
            return frame.sparkSession.createDataFrame([], f"{key} {types[key]}, feature string, value double")
        return frame.select(key, F.explode(F.array(*[F.concat(F.lit(f"{c}="), F.col(c)) for c in texts]))
                            .alias("feature")).filter(F.col("feature").isNotNull()) \
            .withColumn("value", F.lit(1.0))

    vocab = indicators(train).select("feature").distinct()
    ind = indicators(df).join(vocab, "feature", "left_semi").select(key, "feature", "value")
    if nums:
        num = df.select(key, F.explode(F.array(*[F.struct(F.lit(c).alias("feature"),
                                                          F.col(c).cast("double").alias("value")) for c in nums]))
                        .alias("f")).select(key, "f.feature", "f.value").filter(F.col("value").isNotNull())
        ind = ind.unionByName(num)
    return ind


def split_fields(index: DataFrame, field: str = "field", feature: str = "feature") -> DataFrame:
    """(field, feature, global_index, field_offset, local_index): fields laid out one after another,
    features numbered in text order inside each field."""
    placed = global_positions(index.select(field, feature).distinct(), [field, feature], "global_index")
    offsets = placed.groupBy(field).agg(F.min("global_index").alias("field_offset"))
    return placed.join(offsets, field).withColumn("local_index", F.col("global_index") - F.col("field_offset"))


def context_frames(df: DataFrame, key: str, order: str, value: str, context: int = 9, stride: int = 2) -> DataFrame:
    """Every ``stride``-th frame of each sequence with ``context`` frames before and after (zero
    padded), z-scored over the whole sequence (population deviation).

    Windows are partitioned by the sequence key, so each task holds whole
    sequences, not the whole table.
    """
    w = Window.partitionBy(key).orderBy(order)
    whole = Window.partitionBy(key)
    z = (F.col(value) - F.avg(value).over(whole)) / F.stddev_pop(value).over(whole)
    numbered = df.withColumn("_n", F.row_number().over(w) - 1).withColumn("_z", F.coalesce(z, F.lit(0.0)))
    around = [F.coalesce(F.lag("_z", o).over(w), F.lit(0.0)) for o in range(context, 0, -1)] + [F.col("_z")] + \
             [F.coalesce(F.lead("_z", o).over(w), F.lit(0.0)) for o in range(1, context + 1)]
    return numbered.withColumn("window", F.array(*around)).filter(F.col("_n") % stride == 0) \
        .select(key, order, "window")
