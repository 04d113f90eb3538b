"""Edge cases of parsing, tagging, period cutoffs, trends, labels, demographics and overlaps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskloom.functions.clinical import vital_of
from riskloom.functions.parsing import parse_instant, parse_number
from riskloom.operators import features as fops
from riskloom.operators import profiling as pops


def test_time_layouts(spark):
    rows = ["2020-01-05T10:00:00Z", "2020-01-05 10:00:00", "2020-01-05", "2020-01-05T12:00:00+02:00",
            "2019-02-30", "N/A", "31/12/2019 10:00", "", None, " 2020-01-05", "2020-13-01T00:00:00Z"]
    got = [r[0] for r in spark.createDataFrame([(r,) for r in rows], "t STRING")
           .select(parse_instant(F.col("t"))).collect()]
    ten = dt.datetime(2020, 1, 5, 10, 0, 0)
    assert got[:4] == [ten, ten, dt.datetime(2020, 1, 5), ten]
    assert got[4:] == [None] * 7


def test_number_layouts(spark):
    rows = ["72.5", " 72.5 ", "-1e3", "+3.", ".5", "NaN", "72,5", "<5", "n/a", "", None, "1d", "inf"]
    got = [r[0] for r in spark.createDataFrame([(r,) for r in rows], "v STRING")
           .select(parse_number(F.col("v"))).collect()]
    assert got == [72.5, 72.5, -1000.0, 3.0, 0.5] + [None] * 8


def test_vital_rules(spark):
    descs = ["Weight-for-height", "Oxygen saturation by pulse oximetry", "BMI percentile for age and sex",
             "Weight-for-length percentile", "BODY WEIGHT", "systolic BP (sitting)", "Pulse rate at rest",
             "Respiratory rate", "Pain severity", None]
    got = [r[0] for r in spark.createDataFrame([(d,) for d in descs], "d STRING").select(vital_of(F.col("d"))).collect()]
    assert got == ["height", "heart_rate", "bmi", "weight", "weight", "sbp", "heart_rate", "resp_rate", None, None]


def _events(spark, times):
    return spark.createDataFrame([("observations", f"p{i}", t) for i, t in enumerate(times)],
                                 "source STRING, PATIENT STRING, ts TIMESTAMP").withColumn(
        "ts_us", F.unix_micros("ts").cast("double"))


def test_period_cutoff(spark):
    days = [dt.datetime(2020, 1, d) for d in (1, 2, 5, 11)]
    ev = _events(spark, days)
    cut = fops.period_cutoffs(ev)
    expected = dt.datetime(2020, 1, 5, 14, 24).replace(tzinfo=dt.timezone.utc).timestamp() * 1e6
    assert cut.first()["cutoff_us"] == pytest.approx(expected)
    periods = [r["period"] for r in fops.assign_periods(ev, cut).orderBy("ts").collect()]
    assert periods == ["DS1", "DS1", "DS1", "DS2"]
    same = _events(spark, [dt.datetime(2020, 1, 1)] * 3)
    assert {r["period"] for r in fops.assign_periods(same, fops.period_cutoffs(same)).collect()} == {"DS2"}


def test_trends(spark):
    rows = [("a", "DS1", "weight", dt.datetime(2020, 1, 1, 23), 70.0),
            ("a", "DS1", "weight", dt.datetime(2020, 1, 4, 1), 76.0),
            ("b", "DS1", "weight", dt.datetime(2020, 1, 1), 80.0)]
    df = spark.createDataFrame(rows, "PATIENT STRING, period STRING, vital STRING, ts TIMESTAMP, value DOUBLE")
    got = {r["PATIENT"]: r for r in fops.measurement_summary(df).collect()}
    assert got["a"]["trend_delta"] == 6 and got["a"]["trend_per_day"] == 3
    b = got["b"]
    assert (b["std"], b["trend_delta"], b["trend_per_day"], b["n_obs"]) == (0.0, 0.0, 0.0, 1)


def test_labels_and_demographics(spark):
    # Made-up patients and diagnoses for the test.
    patients = spark.createDataFrame(
        [("p1", "2030-01-01", "m"), ("p2", "unknown", "M"), ("p3", "1990-06-15", None), ("p4", "2000-01-01", "X")],
        "Id STRING, BIRTHDATE STRING, GENDER STRING").select(
        "*", F.lit(1.0).alias("INCOME"), F.lit(2.0).alias("HEALTHCARE_EXPENSES"), F.lit(3.0).alias("HEALTHCARE_COVERAGE"),
        F.lit(None).cast("string").alias("RACE"), F.lit("x").alias("ETHNICITY"))
    demo = {r["PATIENT"]: r for r in fops.demographic_features(patients).collect()}
    assert demo["p1"]["age"] == 0 and demo["p2"]["age"] is None and demo["p3"]["age"] > 35
    assert [demo[p]["gender_bin"] for p in ("p1", "p2", "p3", "p4")] == [0, 1, 0, 0]
    conditions = spark.createDataFrame(
        [("p1", "Hypertensive disorder of pregnancy"), ("p2", "Anémie ferriprive"), ("p3", "PREDIABETES"),
         ("p4", None), ("p9", "Obesity")], "PATIENT STRING, DESCRIPTION STRING")
    lab = {(r["PATIENT"], r["target"]): r["label"] for r in fops.cohort_label(patients, conditions).collect()}
    assert lab[("p1", "has_hypertension")] == 0 and lab[("p2", "has_chronic")] == 0
    assert lab[("p3", "has_diabetes")] == 1 and lab[("p3", "has_chronic")] == 1 and lab[("p4", "has_chronic")] == 0
    assert len(lab) == 16
    flags = fops.one_hot_categories(patients).groupBy("PATIENT").agg(F.sum(F.col("flag").cast("int")).alias("n"))
    assert {r["n"] for r in flags.collect()} == {2}


def test_key_overlap(spark):
    a = spark.createDataFrame([(str(i),) for i in (1, 2, 3)], "PATIENT STRING")
    b = spark.createDataFrame([(str(i),) for i in (2, 3, 4, 5)], "PATIENT STRING")
    got = pops.join_key_discovery({"a": a, "b": b}).first()
    assert (got["distinct_a"], got["distinct_b"], got["shared"]) == (3, 4, 2)
    assert got["overlap"] == pytest.approx(2 / 3) and got["is_best"]


def test_constant_column_correlation(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, None), (3.0, 5.0, 3.0)], "x DOUBLE, c DOUBLE, y DOUBLE")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in pops.correlation_matrix(df, ["x", "c", "y"]).collect()}
    assert got[("c", "c")] == 0 and got[("x", "c")] == 0 and got[("x", "y")] == pytest.approx(1.0)
    assert got[("x", "x")] == pytest.approx(1.0) and len(got) == 9
