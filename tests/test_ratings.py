"""Song-rating jobs checked against SQL, plus properties of the model jobs."""

from __future__ import annotations

import pytest
from mercata.plans.common import upsert


def test_upsert_updates_the_same_table(spark, tmp_path):
    schema, path = "user_id int, song_id int, rated_at int, rating double", str(tmp_path / "table")
    merge = lambda rows: sorted(map(tuple, upsert(spark, spark.createDataFrame(rows, schema), path, ["user_id", "song_id"], ["rated_at", "rating"]).collect()))
    assert merge([(1, 1, 5, 2.0), (1, 1, 4, 9.0), (1, 2, 1, 1.0)]) == [(1, 1, 5, 2.0), (1, 2, 1, 1.0)]
    assert merge([(1, 1, 6, 3.0), (1, 2, 0, 8.0), (2, 1, 1, 4.0)]) == [(1, 1, 6, 3.0), (1, 2, 1, 1.0), (2, 1, 1, 4.0)]
