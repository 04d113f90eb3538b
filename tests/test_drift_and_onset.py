"""Drift between datasets and the onset table, on hand-worked rows and against plain recomputation."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import features as fops
from riskloom.operators import profiling as pops
from riskloom.plans import ehr, profiling
from riskloom.sources.tables import read_table
from tests.helpers import spark_rows


def test_discrete_quantiles(spark):
    from riskloom.operators.order_stats import exact_quantiles
    rows = [(f"n{n}", float(v)) for n in range(1, 25) for v in range(n)]
    probs = [k / 10 for k in range(1, 10)]
    found = exact_quantiles(spark.createDataFrame(rows, "g STRING, v DOUBLE"), ["g"], "v", probs, interpolate=False)
    for row in found.collect():
        assert list(row)[2:] == [float(-(-k * row["n"] // 10) - 1) for k in range(1, 10)]


def test_stability_of_hand_worked_features(spark):
    rows = [("DS1", v, 1) for v in [1.0] * 5 + [2.0, 3.0, 4.0, None, None]] + [("DS2", v, 0) for v in (1.0, 9.0, 9.0, None)]
    datasets = spark.createDataFrame(rows, "dataset STRING, x DOUBLE, b INT")
    flags = spark.createDataFrame([("F_a", "DS1", 5), ("F_a", "DS2", 1), ("F_b", None, 0)], "feature STRING, dataset STRING, rows LONG")
    found = {r["feature"]: r for r in pops.population_stability(datasets, ["x"], ["b"], flags).collect()}

    def psi(*pairs):
        return sum((max(q, 1e-4) - max(p, 1e-4)) * math.log(max(q, 1e-4) / max(p, 1e-4)) for p, q in pairs)

    # Edges of eight values are 1, 2, 3 and 4: bins hold 1, 2, 3, 4, what lies above, and the missing values.
    assert found["x"]["psi"] == pytest.approx(psi((.5, .25), (.1, 0), (.1, 0), (.1, 0), (0, .5), (.2, .25)))
    assert (found["x"]["null_share_ds1"], found["x"]["null_share_ds2"]) == (0.2, 0.25)
    assert found["b"]["psi"] == pytest.approx(psi((1, 0), (0, 1)))
    assert found["F_a"]["psi"] == pytest.approx(psi((.5, .25), (.5, .75))) and found["F_b"]["psi"] == 0


def test_stability_of_all_features(spark, sf001):
    found = {r["feature"]: r for r in profiling.feature_drift_psi(spark, sf001).collect()}
    rows = ehr.period_datasets(spark, sf001).toPandas()
    names = {r["feature"] for r in ehr.one_hot_categories(spark, sf001).select("feature").distinct().collect()}
    assert set(found) == names | set(fops.MODEL_FEATURES) and min(r["psi"] for r in found.values()) >= 0
    for feature in ("age", "INCOME", "mean_bmi", "n_obs_sbp", "trend_per_day_weight"):
        old, new = (rows.loc[rows["dataset"] == d, feature].astype(float).round(9).to_numpy() for d in ("DS1", "DS2"))
        known = np.sort(old[~np.isnan(old)])
        edges = np.unique([known[-(-k * len(known) // 10) - 1] for k in range(1, 10)])
        shares = [[*(np.bincount(np.searchsorted(edges, v[~np.isnan(v)]), minlength=len(edges) + 1) / len(v)), np.isnan(v).mean()]
                  for v in (old, new)]
        p, q = np.maximum(shares, 1e-4)
        assert found[feature]["psi"] == pytest.approx(((q - p) * np.log(q / p)).sum())


def test_onset_features_ignore_what_comes_later(spark, sf001):
    """Rows at or after the cutoff are changed or removed, and no feature moves."""
    tables = {name: read_table(spark, sf001, name) for name in ("patients", "encounters", "medications", "conditions")}
    readings = fops.classify_measurements(read_table(spark, sf001, "observations")).withColumn(
        "ts_us", F.unix_micros("ts").cast("double"))
    cutoff = 1.6e15
    later = F.coalesce(F.unix_micros(fops.parse_instant(F.col("START"))) >= cutoff, F.lit(False))
    first = fops.onset_dataset(readings, tables["encounters"], tables["medications"], tables["patients"],
                               tables["conditions"], cutoff)
    changed = fops.onset_dataset(
        readings.withColumn("value", F.when(F.col("ts_us") < cutoff, F.col("value")).otherwise(-1.0)),
        tables["encounters"].filter(~later), tables["medications"].unionByName(tables["medications"].filter(later)),
        tables["patients"], tables["conditions"].withColumn("DESCRIPTION", F.when(~later, F.col("DESCRIPTION"))), cutoff)
    before, after = (spark_rows(df.orderBy("PATIENT")) for df in (first, changed))
    assert len(before) > 100 and before["label"].sum() > 0 and after["label"].sum() == 0
    assert before.drop(columns=["label", "onset_date"]).equals(after.drop(columns=["label", "onset_date"]))


def test_onset_labels(spark, sf001):
    rows = ehr.onset_risk_dataset(spark, sf001)
    split = {r["table_name"]: r for r in ehr.quantile_period_split(spark, sf001).collect()}["observations"]
    wide = ehr.measurement_features_wide(spark, sf001).filter("period = 'DS1'")
    found = {r["PATIENT"]: r for r in rows.collect()}
    features = {r["PATIENT"]: r for r in wide.collect()}
    assert set(found) <= set(features) and len(found) == rows.count()
    for patient, row in found.items():
        assert (row["label"] == 1) == (row["onset_date"] is not None) and row["mean_bmi"] == features[patient]["mean_bmi"]
    assert rows.filter(F.unix_micros("onset_date") < split["cutoff_us"]).count() == 0
