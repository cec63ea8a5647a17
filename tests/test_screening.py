"""Small models on planted columns, and the click jobs built on them."""

import numpy as np
import pytest
from mercata.plans import clicks


@pytest.fixture(scope="module")
def planted(spark):
    """Made up: clicks depend on ``good``; ``many`` has a value for nearly every row and ``noise`` a few, both without meaning."""
    rng = np.random.default_rng(6)
    good, strong, noise = rng.integers(0, 8, 12000), rng.integers(0, 3, 12000), rng.integers(0, 5, 12000)
    click = rng.random(12000) < 0.02 + 0.06 * good + 0.15 * strong
    rows = [(i, int(g), int(s), None if n == 4 else f"n{n}", f"id{i % 9000}", int(c), 1 + i % 3 if i >= 9000 else None)
            for i, (g, s, n, c) in enumerate(zip(good, strong, noise, click))]
    return spark.createDataFrame(rows, "id bigint, good int, strong int, noise string, many string, click int, hour int").cache()


def test_click_feature_screening(spark, sf_dir):
    rows = clicks.click_feature_screening(spark, sf_dir).collect()
    assert len({r.feature for r in rows}) == 21 and sorted(r["rank"] for r in rows) == list(range(1, 22)) and max(r.auc for r in rows) > .55
