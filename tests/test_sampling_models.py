"""Splits, oversampling, preprocessing fits and classifier properties."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.operators import sampling as sops


def _rows(spark, n_pos, n_neg, days=None):
    rows = [(f"p{i:03d}", "DS2", 1 if i < n_pos else 0) for i in range(n_pos + n_neg)]
    df = spark.createDataFrame(rows, "PATIENT STRING, dataset STRING, label INT")
    return df.withColumn("anchor_date", F.timestamp_seconds(F.lit(1_600_000_000) + F.expr("int(substr(PATIENT, 2)) * 86400")))


def test_oversample(spark):
    out = sops.oversample_positives(_rows(spark, 2, 8))
    counts = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts == {1: 12, 0: 8}
    assert out.select("PATIENT", "copy").distinct().count() == 20
    none = sops.oversample_positives(_rows(spark, 0, 5))
    assert none.count() == 5


@pytest.mark.parametrize("n_pos,n_neg", [(37, 113), (2, 9), (1, 30), (0, 12), (50, 50)])
def test_stratified_split(spark, n_pos, n_neg):
    df = _rows(spark, n_pos, n_neg)
    out = sops.stratified_split(df, ["PATIENT", "dataset"])
    got = out.collect()
    n = n_pos + n_neg
    assert len(got) == n and len({r["PATIENT"] for r in got}) == n
    test = [r for r in got if r["split"] == "test"]
    assert len(test) == math.ceil(0.2 * n)
    if n_pos >= 2 and n_neg >= 2:
        q = {0: 0.2 * n_neg, 1: 0.2 * n_pos}
        per = {lab: sum(1 for r in test if r["label"] == lab) for lab in (0, 1)}
        for lab in (0, 1):
            assert per[lab] in (math.floor(q[lab]), math.floor(q[lab]) + 1)
    again = {r["PATIENT"] for r in sops.stratified_split(df.repartition(3), ["PATIENT", "dataset"]).collect()
             if r["split"] == "test"}
    assert again == {r["PATIENT"] for r in test}


def test_flag_smallest(spark):
    df = spark.range(300).select((F.col("id") % 3).alias("g"), (F.col("id") % 17).cast("double").alias("o"),
                                 F.col("id").alias("key"))
    counts = spark.createDataFrame([(0, 10), (1, 0), (2, 55)], "g LONG, _k LONG")
    got = sops.flag_smallest(df, ["g"], "o", counts, [F.col("key")])
    picked = {(r["g"], r["key"]) for r in got.filter("_selected").collect()}
    rows = sorted(df.collect(), key=lambda r: (r["g"], r["o"], r["key"]))
    expected = set()
    for g, k in ((0, 10), (1, 0), (2, 55)):
        expected |= {(r["g"], r["key"]) for r in [x for x in rows if x["g"] == g][:k]}
    assert picked == expected


def test_chronological_holdout(spark):
    df = _rows(spark, 6, 18)  # 24 rows; positives are the earliest, so put two among the latest
    df = df.withColumn("label", F.when(F.col("PATIENT").isin("p023", "p021"), 1).otherwise(F.col("label")))
    out = {r["PATIENT"]: (r["split"], r["method"]) for r in sops.chronological_holdout(df, ["PATIENT", "dataset"]).collect()}
    assert {p for p, (s, _) in out.items() if s == "test"} == {"p020", "p021", "p022", "p023"}
    assert {m for _, m in out.values()} == {"chronological"}
    small = sops.chronological_holdout(df.filter(F.col("PATIENT") != "p000"), ["PATIENT", "dataset"]).collect()
    assert {r["method"] for r in small} == {"stratified"}  # 23 rows leave 19 < 20 for training
