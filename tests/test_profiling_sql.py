"""Table-profiling jobs against their reference SQL in DuckDB, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from riskloom.plans import profiling
from riskloom.plans.profiling_sql import QUERIES
from tests.helpers import assert_same_rows, duck, spark_rows


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf001, name):
    actual = spark_rows(getattr(profiling, name)(spark, sf001))
    expected = duck(QUERIES[name], sf001)
    assert_same_rows(actual, expected, rel=1e-9, abs_=1e-9)


def test_sketched_overlap_close_to_exact(spark, sf001):
    exact = {(r["table_a"], r["table_b"]): (r["key"], r["overlap"])
             for r in profiling.ehr_relational_map(spark, sf001).collect()}
    disc = {(r["table_a"], r["table_b"], r["key"]): r["overlap"]
            for r in profiling.join_key_discovery(spark, sf001).collect()}
    approx = profiling.approx_join_key_overlap(spark, sf001).collect()
    assert {(r["table_a"], r["table_b"]) for r in approx} == set(exact)
    for r in approx:
        pair = (r["table_a"], r["table_b"])
        assert abs(r["overlap"] - exact[pair][1]) <= 0.05
        assert disc[(*pair, r["key"])] >= exact[pair][1] - 0.1
        assert 0.0 <= r["overlap"] <= 1.0
