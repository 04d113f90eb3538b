"""Provisions worked out by hand, and the loss distribution against years that are drawn record by record."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import loss_distribution as losses
from riskloom.operators import provisions
from riskloom.plans import credit

# Yearly moves made up for the test: one in ten A loans falls to BB, one in five BB loans defaults.
MOVES = [("A", "A", 0.9), ("A", "BB", 0.1), ("BB", "BB", 0.8), ("BB", "D", 0.2), ("D", "A", 1.0)]


def _book(spark, *rows):
    """Rows of borrower, first rating, last rating, LGD and EAD; all other ratings are missing."""
    columns = [F.lit(None).cast("string").alias(f"rating_{t}") for t in range(2, 10)]
    return spark.createDataFrame(rows, "borrower_number long, rating_1 string, rating_10 string, lgd_pct_10 double, ead_10 double"
                                 ).select("*", *columns)


def test_provisions_by_hand(spark):
    matrix = spark.createDataFrame([(10, *move) for move in MOVES], "period int, from_rating string, to_rating string, probability double")
    chances = provisions.default_chances(matrix, years=2)
    book = _book(spark, (1, "A", "A", 50.0, 100.0), (2, "A", "BB", 50.0, 100.0), (2, "A", "BB", 50.0, 100.0),
                 (3, None, "8", 120.0, 10.0), (4, "NR", "5", 50.0, float("nan")), (5, "A", "NR", 50.0, 100.0),
                 (None, "D", "3", None, 100.0))
    found = provisions.provisions(book, chances)
    rows = {(r["borrower_number"], r["first_rating"], r["rating"], r["stage"]): r["provision"] for r in found.collect()}
    assert rows == {(1, "A", "A", 1): 0, (2, "A", "BB", 2): pytest.approx(0.36 * 50), (3, "D", "D", 3): pytest.approx(12),
                    (4, "BB", "BB", 1): None, (None, "D", "A", 1): None}
    totals = {r["stage"]: r for r in provisions.stage_totals(found).collect()}
    assert [totals[s]["records"] for s in (1, 2, 3)] == [3, 2, 1] and totals[1]["without_provision"] == 2
    assert totals[2]["exposure"] == 200 and totals[2]["provision"] == pytest.approx(36)


def test_record_without_any_rating_of_the_scale(spark):
    chances = spark.createDataFrame([("A", 0.1, 0.3)], "rating string, pd_year double, pd_life double")
    book = _book(spark, (1, None, "NR", 50.0, 100.0), (2, "A", "A", 50.0, 100.0))
    assert [r["borrower_number"] for r in provisions.provisions(book, chances).collect()] == [2]


def test_written_totals_cover_the_book(spark, sf001):
    out = tempfile.mkdtemp(prefix="provisions-") + "/out"
    rows = credit.loan_loss_provisions(spark, sf001, output_dir=out)
    gaps = spark.read.parquet(f"{out}/left_out").first()
    assert rows.count() + gaps["without_rating"] == credit._book(spark, sf001).count()
    assert rows.where("provision is null").count() == gaps["without_provision"]
    assert rows.where("pd_year > pd_life + 1e-12").count() == 0
    total = spark.read.parquet(f"{out}/stages").agg(F.sum("provision")).first()[0]
    assert total == pytest.approx(rows.agg(F.sum("provision")).first()[0])


def test_losses_match_years_drawn_record_by_record(spark):
    random = np.random.default_rng(1)
    cost, p = random.lognormal(3, 1, 300), np.tile([0.01, 0.05, 1.0], 100)
    book = _book(spark, *[(i, None, {0.01: "A", 0.05: "B", 1.0: "D"}[chance], 100.0, float(c))
                          for i, (c, chance) in enumerate(zip(cost, p))], (999, None, "A", None, 5.0), (999, None, "NR", 5.0, 5.0))
    pds = spark.createDataFrame([("A", 0.01), ("B", 0.05), ("D", 1.0)], "rating string, pd_used double")
    found = {r["return_years"]: r for r in losses.loss_distribution(losses.cost_groups(book, pds)).collect()}
    bound = np.array([np.inf if x == 1 else losses._NORMAL.inv_cdf(x) for x in p])
    drawn = np.sort(np.concatenate([
        (np.sqrt(0.15) * random.normal(size=(1000, 1)) + np.sqrt(0.85) * random.normal(size=(1000, 300)) < bound) @ cost
        for _ in range(200)]))[::-1]
    for n, row in found.items():
        assert row["expected_loss"] == pytest.approx((p * cost).sum())
        assert drawn[int(1.5 * len(drawn) / n)] <= row["bad_year_loss"] <= drawn[int(0.5 * len(drawn) / n)]
        assert row["mean_worse_loss"] == pytest.approx(drawn[:len(drawn) // n].mean(), rel=0.05)
    assert set(found) == {10, 20, 100, 1000}


def test_certain_and_impossible_defaults():
    groups = pd.DataFrame({"p": [0.0, 1.0], "records": [5, 3], "cost": [100.0, 2.0]})
    assert (losses.simulated_losses(groups, 0, 50, 50, 0.15, 1) == 6).all()


def test_loss_rows_repeat_and_an_empty_book_loses_nothing(spark, sf001):
    rows = credit.credit_loss_distribution(spark, sf001).collect()
    assert sorted(rows) == sorted(credit.credit_loss_distribution(spark, sf001).collect())
    assert all(r["expected_loss"] < r["bad_year_loss"] < r["mean_worse_loss"] for r in rows)
    empty = losses.cost_groups(credit._book(spark, sf001).limit(0), spark.createDataFrame([("A", 0.1)], "rating string, pd_used double"))
    assert {tuple(r)[1:] for r in losses.loss_distribution(empty).collect()} == {(0.0, 0.0, 0.0)}
