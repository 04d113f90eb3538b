"""Checks of health records: what they return, and that rows stay where they are while few of them fail."""

from __future__ import annotations

from collections import Counter

import pytest

from riskloom.operators import validation
from riskloom.sources.tables import SCHEMAS

# Readings made up for the test: (DATE, PATIENT, VALUE, TYPE), with copies of a good one, a bad time and a bad value.
READINGS = [("2020-01-01", "a", "1", "numeric"), ("2020-01-01", "a", "1", "numeric"), ("2020-01-01", "a", "1", "numeric"),
            ("2020-01-01", "b", "1", "numeric"), ("2020-13-01", "a", "1", "numeric"), ("2020-13-01", "a", "1", "numeric"),
            ("2020-01-02", "a", "x", "numeric"), ("2020-01-02", "a", "x", "text"), ("2020-01-02", None, "2", "numeric"),
            ("2020-01-02", None, "2", "numeric"), (None, None, None, None)]


def _readings(spark):
    names = ("DATE", "PATIENT", "VALUE", "TYPE")
    rows = [tuple(dict(zip(names, r)).get(f.name) for f in SCHEMAS["observations"].fields) for r in READINGS]
    return spark.createDataFrame(rows, SCHEMAS["observations"])


def _exchanges_of_rows(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning")


@pytest.mark.parametrize("most", [validation.MOST_SHARED_HASHES, 0])
def test_outcomes_by_hash_and_by_whole_rows(spark, monkeypatch, most):
    monkeypatch.setattr(validation, "MOST_SHARED_HASHES", most)
    kept, quarantined = validation.split_outcomes(_readings(spark), "observations")
    assert Counter((r["DATE"], r["PATIENT"], r["VALUE"]) for r in kept.collect()) == {
        ("2020-01-01", "a", "1"): 1, ("2020-01-01", "b", "1"): 1, ("2020-01-02", "a", "x"): 1, ("2020-01-02", None, "2"): 1}
    assert Counter((r["DATE"], r["PATIENT"], r["outcome"]) for r in quarantined.collect()) == {
        ("2020-01-01", "a", "repeat"): 2, ("2020-13-01", "a", "bad_time"): 2, ("2020-01-02", "a", "bad_value"): 1,
        ("2020-01-02", None, "repeat"): 1, (None, None, "bad_time"): 1}
    assert _exchanges_of_rows(kept) == _exchanges_of_rows(quarantined) == 0
