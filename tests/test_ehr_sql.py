"""Health-record, profiling and modelling-input jobs against their reference SQL in DuckDB (sf0.01)."""

from __future__ import annotations

import pytest

from riskloom.plans import ehr, modelling, profiling
from riskloom.plans.ehr_sql import QUERIES
from tests.helpers import assert_same_rows, duck, spark_rows


def _job(name):
    for module in (ehr, profiling, modelling):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf001, name):
    actual = spark_rows(_job(name)(spark, sf001))
    expected = duck(QUERIES[name], sf001)
    assert_same_rows(actual, expected, rel=1e-9, abs_=1e-6)
