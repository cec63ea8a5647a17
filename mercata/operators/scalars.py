"""Attaching whole-table statistics to rows.

A global aggregate has exactly one row, so it is fetched to the driver (a few
numbers) and attached as literals: no cross join, and later stages can fold
the constants into generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scalars(agg: DataFrame) -> dict:
    """The single row of a global aggregate as a dict."""
    rows = agg.limit(2).collect()
    if len(rows) != 1:
        raise ValueError("expected a one-row aggregate")
    return rows[0].asDict()


def with_scalars(df: DataFrame, agg: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df`` as literals."""
    values = scalars(agg)
    types = dict(agg.dtypes)
    return df.withColumns({k: F.lit(v).cast(types[k]) for k, v in values.items()})
