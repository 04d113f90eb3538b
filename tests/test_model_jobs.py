"""Laws of the modelling and sketch jobs on the sf0.01 tables."""

from __future__ import annotations

import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F
from riskloom.plans import ehr, modelling


@pytest.fixture(scope="module")
def tree_outputs(spark, sf001):
    return (modelling.train_decision_tree(spark, sf001).collect(), modelling.tree_rules(spark, sf001).collect(),
            modelling.feature_importance(spark, sf001).collect())


def test_tree_scores(tree_outputs):
    scores, _, _ = tree_outputs
    assert scores and all(0.0 <= r["score"] <= 1.0 for r in scores)
    assert {r["split"] for r in scores} == {"DS1_Test", "DS2_Test"}
    assert len({(r["PATIENT"], r["dataset"]) for r in scores}) == len(scores)


def test_tree_rules(tree_outputs):
    _, nodes, _ = tree_outputs
    by_id = {r["node_id"]: r for r in nodes}
    assert len(nodes) <= 15 and max(r["depth"] for r in nodes) <= 3
    assert sum(1 for r in nodes if r["parent_id"] is None) == 1
    for r in nodes:
        kids = [k for k in nodes if k["parent_id"] == r["node_id"]]
        if kids:
            assert len(kids) == 2 and sum(k["rows"] for k in kids) == r["rows"]
            assert r["feature"] is not None and r["threshold"] is not None
        if r["parent_id"] is not None:
            assert by_id[r["parent_id"]]["depth"] == r["depth"] - 1


def test_feature_importance(tree_outputs):
    _, _, top = tree_outputs
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len(top) == 10
    values = [r["importance"] for r in top]
    assert all(0.0 <= v <= 1.0 for v in values) and values == sorted(values, reverse=True)


def test_approx_cutoff_rank_error(spark, sf001):
    events = ehr.timed_events(spark, sf001)
    for r in ehr.approx_period_cutoff(spark, sf001).collect():
        ts = events.filter(F.col("source") == r["table_name"])
        n = ts.count()
        before = ts.filter(F.col("ts") < F.lit(r["cutoff"])).count()
        at_or_before = ts.filter(F.col("ts") <= F.lit(r["cutoff"])).count()
        assert r["n"] == n and r["ds1_rows"] + r["ds2_rows"] == n
        assert before <= 0.701 * n and at_or_before >= 0.699 * n


def test_adaptation_baselines_match_training_report(spark, sf001):
    report = {r["model"]: r for r in modelling.chronic_risk_model_training(spark, sf001)
              .filter(F.col("split") == "DS2_Test").collect()}
    adapted = {r["variant"]: r for r in modelling.continual_learning_adaptation(spark, sf001).collect()}
    assert set(adapted) == {"baseline_tree", "replay_tree", "baseline_mlp", "warm_start_mlp"}
    for variant, model in (("baseline_tree", "decision_tree"), ("baseline_mlp", "mlp")):
        for col in ("threshold", "accuracy", "precision", "recall", "f1", "auc"):
            assert adapted[variant][col] == pytest.approx(report[model][col])
        assert adapted[variant]["auc_before"] == pytest.approx(report[model]["auc"])
    for r in adapted.values():
        assert all(0.0 <= r[c] <= 1.0 for c in ("threshold", "accuracy", "precision", "recall", "f1", "auc"))


def test_models_beat_chance_with_many_patients(spark, data_root):
    report = modelling.chronic_risk_model_training(spark, f"{data_root}/sf0.1").collect()
    assert {r["model"]: r["auc"] > 0.6 for r in report if r["split"] == "DS1_Test"} == dict.fromkeys(modelling.BASELINES, True)


def test_replay_set_holds_the_later_period_twice(spark, sf001):
    out = tempfile.mkdtemp(prefix="replay-") + "/out"
    data, *_ = modelling._adapt(spark, sf001, out, warm_start=False)
    sizes = {r["dataset"]: r["count"] for r in spark.read.parquet(f"{out}/replay_training_set").groupBy("dataset").count().collect()}
    assert sizes == {"DS1": modelling.training_rows(data, "DS1").count(), "DS2": 2 * modelling.training_rows(data, "DS2").count()}


def test_drift_densities_integrate_to_one(spark, sf001):
    area = modelling.top_feature_drift(spark, sf001).groupBy("feature", "dataset").agg(
        F.sum(F.col("density") * (F.col("bin_high") - F.col("bin_low"))).alias("area")).collect()
    assert len(area) == 12 and all(r["area"] == pytest.approx(1) for r in area)


def test_diseases_are_trained_side_by_side(spark, sf0001, monkeypatch):
    """Each target waits for the other before it gets its data, so one after the other would never end."""
    both = threading.Barrier(2, timeout=60)

    def meet(*_, **__):
        both.wait()
        return modelling.ModellingData(spark.createDataFrame([("DS1", "train", 0)], "dataset STRING, split STRING, label INT"), [])

    monkeypatch.setattr(modelling, "modelling_data", meet)
    assert modelling.disease_risk_models(spark, sf0001, targets=["has_diabetes", "has_obesity"]).count() == 0


def test_years_are_tested_side_by_side(spark, sf001, monkeypatch):
    both = threading.Barrier(2, timeout=60)

    def meet(_):
        both.wait()
        raise InterruptedError("both have met")

    monkeypatch.setattr(modelling, "fit_baselines", meet)
    with pytest.raises(InterruptedError):
        modelling.risk_model_backtest(spark, sf001, train_until=(2018, 2021))


@pytest.mark.parametrize("job", ["continual_learning_adaptation", "saved_model_scoring", "fitted_model_evaluation"])
def test_a_first_run_builds_features_once(spark, sf001, tmp_path, monkeypatch, job):
    os.symlink(sf001, tmp_path / "tables")
    built, build = [], ehr.feature_table
    monkeypatch.setattr(ehr, "feature_table", lambda *args, **more: built.append(args) or build(*args, **more))
    assert getattr(modelling, job)(spark, str(tmp_path / "tables")).count() > 0
    assert len(built) == 1
