"""Every loan-book job against its reference SQL in DuckDB, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from riskloom.plans import credit
from riskloom.plans.credit_sql import QUERIES
from tests.helpers import assert_same_rows, duck, spark_rows


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf001, name):
    actual = spark_rows(getattr(credit, name)(spark, sf001))
    expected = duck(QUERIES[name], sf001)
    assert_same_rows(actual, expected, rel=1e-9, abs_=1e-7)
