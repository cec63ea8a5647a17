"""Seeded, partition-independent hashes.

``rand()`` and ``randomSplit`` depend on how rows are partitioned, so every
split, fold and shuffle in the library is driven by a hash of the row's key
instead: the first eight hex digits of ``md5('<seed>:<key>[:<key2>…]')`` read as
an unsigned 32-bit integer. The same value is easy to reproduce in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 0x33333333: the cut that puts about one row in five into the hold-out.
HOLDOUT_CUT = 0x33333333
TWO_POW_32 = 4294967296.0


def seeded_hash(*keys: Column | str, seed: int = 42) -> Column:
    """First 8 hex digits of md5('seed:k1:k2…') as a non-negative bigint."""
    parts: list[Column] = [F.lit(str(seed))]
    for key in keys:
        col = F.col(key) if isinstance(key, str) else key
        parts += [F.lit(":"), col.cast("string")]
    return F.conv(F.substring(F.md5(F.concat(*parts)), 1, 8), 16, 10).cast("bigint")


def is_holdout(*keys: Column | str, seed: int = 42) -> Column:
    """True for the ~20% of keys whose seeded hash falls below 0x33333333."""
    return seeded_hash(*keys, seed=seed) < F.lit(HOLDOUT_CUT)


def sha224_code(value: Column) -> Column:
    """First four hex digits of SHA-224 as an int; NULL or blank gives -1."""
    code = F.conv(F.substring(F.sha2(value, 224), 1, 4), 16, 10).cast("int")
    return F.when(value.isNull() | (F.trim(value) == ""), F.lit(-1)).otherwise(code)
