"""Constant columns over many partitions, exact split quotas, strict number text and over-long CSV rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.functions.parsing import parse_number
from riskloom.operators.profiling import correlation_matrix, kernel_density
from riskloom.operators.sampling import stratified_quotas
from riskloom.sources.csv_folder import load_csv


def test_remainder_ties_go_to_label_0(spark):
    df = spark.range(1102).select((F.col("id") >= 101).cast("int").alias("label"))
    assert {r["_stratum"]: r["_k"] for r in stratified_quotas(df).collect()} == {0: 21, 1: 200}


def test_number_before_line_break_is_not_a_number(spark):
    df = spark.createDataFrame([("5.1\n",), (" 5.1 ",), ("5.1",)], "v string")
    assert [r[0] for r in df.select(parse_number(F.col("v"))).collect()] == [None, 5.1, 5.1]


def test_rows_longer_than_the_header_are_skipped(spark, tmp_path):
    # Rows made up for this test: short, right, and too long by filled and by empty fields.
    (tmp_path / "t.csv").write_text('a,b\n1\n2,x\n3,y,\n4,z,,\n5,"p,q"\n6,"p,q",r\n7,\n')
    rows = load_csv(spark, str(tmp_path / "t.csv")).orderBy("a").collect()
    assert [tuple(r) for r in rows] == [(1, None), (2, "x"), (5, "p,q"), (7, None)]
