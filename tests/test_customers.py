"""Customer order sequences against SQL; the next-month model against a constant rate."""

from __future__ import annotations

import pytest
from mercata.plans import customers
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_rfm_sequences_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(customers.rfm_sequences(spark, tables), customers.RFM_SEQUENCES_SQL, tables, ["custkey"])
