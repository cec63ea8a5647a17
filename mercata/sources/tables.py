"""Parquet tables by name.

Every job reads its inputs through :func:`table`, so column pruning and
filters reach the Parquet scan (``ReadSchema`` / ``PushedFilters``); Spark
pushes both below the round-robin spread described there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str, *columns: str, spread: bool = False) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, optionally selecting columns.

    With ``spread=True`` (for heavy per-row work such as tokenising long
    texts) a scan that yields fewer splits than the session has task slots
    (a table stored as one file with few row groups) is spread round-robin
    over all slots. On a cluster reading large tables the scan already has
    far more splits than slots and nothing is added.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if columns:
        df = df.select(*columns)
    if spread:
        slots = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < slots:
            df = df.repartition(slots)
    return df
