"""Backtests of the risk models: what they may know, whom they are tested on, and their AUC by comparing all pairs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from riskloom.plans import ehr, modelling


def test_models_know_neither_later_years_nor_held_out_patients(spark, sf001, monkeypatch):
    trained_on, fit = [], modelling.fit_baselines
    monkeypatch.setattr(modelling, "fit_baselines", lambda data: trained_on.append(data.rows) or fit(data))
    out = tempfile.mkdtemp(prefix="backtest-") + "/out"
    # Before 1800 there are no rows to train on.
    found = modelling.risk_model_backtest(spark, sf001, train_until=(1800, 2018), output_dir=out).collect()
    yearly = spark.read.parquet(f"{out}/yearly_features")
    assert yearly.count() == yearly.select("PATIENT", "year").distinct().count()
    people = yearly.groupBy("held_out").agg(F.count_distinct("PATIENT").alias("n")).collect()
    assert 0.1 < {r["held_out"]: r["n"] for r in people}[True] / sum(r["n"] for r in people) < 0.3
    assert len(trained_on) == 1 and trained_on[0].agg(F.max("year"), F.max("held_out")).first() == (2018, False)

    counts = {r["year"]: (r["n"], r["positives"]) for r in yearly.where("held_out and year >= 2018").groupBy("year").agg(
        F.count("*").alias("n"), F.sum("label").alias("positives")).collect()}
    assert {(r["model"], r["test_year"]) for r in found} == {(m, y) for m in modelling.BASELINES for y in counts}
    assert all((r["n_rows"], r["positives"]) == counts[r["test_year"]] and r["train_until"] == 2018 for r in found)
    scored = spark.read.parquet(f"{out}/scored/2018").toPandas()
    for r in found:
        part = scored[(scored["model"] == r["model"]) & (scored["test_year"] == r["test_year"])]
        ones, zeros = (part.loc[part["label"] == label, "score"].to_numpy() for label in (1, 0))
        if len(ones) and len(zeros):
            wins = (ones[:, None] > zeros).mean() + (ones[:, None] == zeros).mean() / 2
            assert r["auc"] == pytest.approx(wins)
        else:
            assert r["auc"] is None


def test_yearly_vitals_are_those_of_the_year(spark, sf001):
    levels = [("RACE", "white", "onehot_0")]
    rows = modelling.yearly_features(spark, sf001, levels)
    readings = ehr.classify_measurements(spark, sf001).where("vital = 'bmi'").groupBy("PATIENT", F.year("ts").alias("year")).agg(
        F.avg("value").alias("expected"), F.count("*").alias("n"))
    joined = rows.join(readings, ["PATIENT", "year"])
    assert joined.count() > 0
    assert joined.where("abs(mean_bmi - expected) > 1e-9 or n_obs_bmi <> n").count() == 0
