"""Small helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedupe import latest_by_key, merge_latest
from ..session import output_dir

# The fixed "now" against which the music jobs judge recency.
MUSIC_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)


def publish(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh output folder and return it read back.

    Reading the written table back cuts the lineage, so the caller's later
    actions do not recompute the job.
    """
    path = output_dir(spark, name)
    if partition_by:
        # Rows of one partition value meet in few tasks (few files per folder); adaptive
        # execution splits a hot value and merges small ones.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def upsert(spark: SparkSession, updates: DataFrame, path: str, keys: list[str], order: list[str]) -> DataFrame:
    """Merge rows into the keyed table at ``path`` and return the table as it is afterwards.

    Of rows with equal ``keys``, in the table or new, that with the largest ``order`` stays. The
    table is made if there is none. Each merge writes a version beside the last one, so
    readers are never disturbed and a failed merge leaves the table as it was.
    """
    try:
        versions = spark.read.parquet(path)
        last = versions.agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    if last is not None:
        updates = merge_latest(versions.where(F.col("version") == last).drop("version"), updates, keys, order)
    else:
        updates = latest_by_key(updates, keys, order)
    new = f"{path}/version={0 if last is None else last + 1}"
    updates.write.parquet(new)
    return spark.read.parquet(new)


def assert_read_back(written: DataFrame, back: DataFrame, column: str = "line") -> DataFrame:
    """The rows of ``written``; reading them stops with an error if a line isn't among those read ``back``."""
    known = back.select(column, F.lit(True).alias("_back")).distinct()
    lost = F.raise_error(F.concat(F.lit("not read back as written: "), F.substring(column, 1, 200))).cast("string")
    return written.join(known, column, "left").withColumn(column, F.when(F.col("_back"), F.col(column)).otherwise(lost)).drop("_back")


def write_text(spark: SparkSession, lines: DataFrame, name: str) -> str:
    """Write a one-column ``value`` DataFrame as text files; returns the folder."""
    path = output_dir(spark, name)
    lines.write.mode("errorifexists").text(path)
    return path
