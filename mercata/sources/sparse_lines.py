"""Sparse ``label index:value …`` text lines (the LIBSVM layout), read and written.

Indices are kept exactly as written (Spark's built-in ``libsvm`` source
shifts them to zero-based), and each line becomes one row with parallel
index and value arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_sparse_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """(label, indices, values) from a column of sparse lines; blank lines are skipped."""
    parts = F.filter(F.split(F.trim(F.col(col)), r"\s+"), lambda p: p != F.lit(""))
    items = F.filter(parts, lambda p: p.contains(":"))
    parsed = lines.select(parts.alias("_p"), items.alias("_i")).filter(F.size("_p") > 0)
    return parsed.select(
        F.element_at("_p", 1).cast("double").alias("label"),
        F.transform("_i", lambda p: F.substring_index(p, ":", 1).cast("int")).alias("indices"),
        F.transform("_i", lambda p: F.substring_index(p, ":", -1).cast("double")).alias("values"))


def read_sparse_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read sparse text lines from ``path`` (a file or folder)."""
    return parse_sparse_lines(spark.read.text(path))
