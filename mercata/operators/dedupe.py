"""Keeping one row per key.

All of these are hash aggregates with a map-side partial step, so a hot key
is combined inside each map task before the shuffle: no task ever holds all
rows of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Per key, the row with the largest ``order`` tuple (later fields break ties).

    Implemented as ``max_by(struct(columns), struct(order))``: a single
    partial + final aggregate, robust to skewed keys.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    payload = F.struct(*[F.col(c) for c in columns])
    ordering = F.struct(*[F.col(c) for c in order])
    best = (df.groupBy(*keys)
              .agg(F.max_by(payload, ordering).alias("_best")))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


def merge_latest(current: DataFrame, updates: DataFrame, keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Upsert: union a table with new rows and keep the latest row per key."""
    return latest_by_key(current.unionByName(updates), keys, order)
