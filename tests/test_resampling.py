"""Bootstrap intervals against resamples that are drawn row by row, and the laws of the draws."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.operators import credit as ops
from riskloom.operators import resampling
from riskloom.plans import credit


def test_every_resample_has_the_size_of_the_book():
    starts, sizes = np.array([0, 40, 40, 1000, 1007]), [40, 0, 960, 7]
    counts = [resampling.draw_counts(starts, block, np.ones(size, int), 400, 5) for block, size in enumerate(sizes) if size]
    assert (np.concatenate(counts, axis=1).sum(axis=1) == 1007).all()
    draws = np.concatenate(counts, axis=1)[1:]
    # Every record is drawn once on average, with the variance of a multinomial.
    assert draws.mean() == 1 and draws.var() == pytest.approx(1, abs=0.02)
    assert np.abs(draws.mean(axis=0) - 1).max() < 0.3


def test_values_are_those_of_the_report(spark, sf001):
    report = {r["period"]: r for r in credit.credit_risk_report(spark, sf001).collect()}
    rows = credit.credit_risk_intervals(spark, sf001).collect()
    assert len(rows) == 27
    for r in rows:
        assert r["value"] == pytest.approx(report[r["period"]][r["measure"]], rel=1e-9)
        assert r["low"] <= r["high"]
    assert sorted(rows) == sorted(credit.credit_risk_intervals(spark, sf001).collect())
    assert sorted(rows) != sorted(credit.credit_risk_intervals(spark, sf001, seed=43).collect())


def test_intervals_match_a_plain_bootstrap(spark, sf001, monkeypatch):
    """Ranks of the bounds among resamples made by picking whole rows, for a measure of the last period."""
    monkeypatch.setattr(resampling, "BLOCK_RECORDS", 100)
    book = credit._book(spark, sf001)
    found = {r["period"]: r for r in credit.credit_risk_intervals(spark, sf001).where("measure = 'expected_loss'").collect()}
    columns = ["rating_9", "rating_10", "lgd_pct_10", "ead_10"]
    rows = book.select(*[ops.normalize_rating(book[c]).alias(c) if c.startswith("rating") else c for c in columns]).toPandas()
    random, values = np.random.default_rng(0), []
    for _ in range(2000):
        drawn = rows.iloc[random.integers(0, len(rows), len(rows))]
        rated = drawn[drawn["rating_10"].notna() & drawn["rating_9"].notna()]
        chance = (rated["rating_10"] == "D").groupby(rated["rating_9"]).mean()
        chance["D"] = 1.0
        held = drawn.groupby("rating_10").agg(lgd=("lgd_pct_10", "mean"), ead=("ead_10", "sum"))
        values.append(sum(chance.get(r, 0.0) * x.lgd / 100 * x.ead for r, x in held.iterrows() if r in ops.SCALE and x.lgd == x.lgd))
    values = np.array(values)
    assert 0.005 <= (values < found[10]["low"]).mean() <= 0.045
    assert 0.955 <= (values < found[10]["high"]).mean() <= 0.995


def test_equal_records_and_empty_books(spark, sf001):
    book = credit._book(spark, sf001)
    same = book.limit(1).selectExpr("*", "explode(sequence(1, 500)) AS copy").drop("copy")
    assert all(r["low"] == pytest.approx(r["value"]) and r["high"] == pytest.approx(r["value"])
               for r in resampling.risk_intervals(same, resamples=50).where("measure != 'expected_loss'").collect())
    assert resampling.risk_intervals(book.limit(0)).count() == 0
