"""Every job with reference SQL, on the small tables full of nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from riskloom.plans import credit, ehr, evaluation, modelling, profiling
from riskloom.plans.oracles import ORACLE_SQL
from tests.helpers import assert_same_rows, duck, spark_rows


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_odd_tables_match_reference_sql(spark, odd, name):
    job = next(getattr(m, name) for m in (credit, ehr, evaluation, modelling, profiling) if hasattr(m, name))
    assert_same_rows(spark_rows(job(spark, odd)), duck(ORACLE_SQL[name], odd), rel=1e-9, abs_=1e-6)
