"""Streaming jobs: a restart from the checkpoint with more files gives the batch answer over all files."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.functions.clinical import vital_of
from riskloom.functions.parsing import parse_instant, parse_number
from riskloom.operators import features
from riskloom.plans import ehr, modelling, streams
from riskloom.streaming import jobs
from tests.helpers import assert_same_rows, spark_rows


def _split_table(src: str, dest: str, name: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        # Each piece also repeats the first rows of the previous one, so repeats span files.
        lo = max(0, i * step - 5)
        path = os.path.join(dest, f"{name}-{i}.parquet")
        pq.write_table(table.slice(lo, step + (i * step - lo)), path)
        paths.append(path)
    return paths


@pytest.fixture()
def staged(sf0001):
    root = tempfile.mkdtemp(prefix="stream-test-")
    pieces = tempfile.mkdtemp(prefix="stream-pieces-")
    src = os.path.join(root, "source")
    os.makedirs(src)
    return root, src, pieces


def _arrive(paths, src, which):
    for p in which:
        os.link(paths[p], os.path.join(src, os.path.basename(paths[p])))


def _in_folder(spark, source: str, dest: str, table: str) -> str:
    """A copy of a table as a folder of several files, as Spark writes large tables."""
    spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{dest}/{table}.parquet")
    return dest


def test_observations_in_a_folder(spark, sf0001, tmp_path):
    got = streams.observation_stream_ingest(spark, _in_folder(spark, sf0001, str(tmp_path), "observations"))
    assert_same_rows(spark_rows(got), spark_rows(streams.observation_stream_ingest(spark, sf0001)))


def test_encounters_in_a_folder(spark, sf0001, tmp_path):
    got = streams.encounter_activity_stream(spark, _in_folder(spark, sf0001, str(tmp_path), "encounters"))
    assert_same_rows(spark_rows(got), spark_rows(streams.encounter_activity_stream(spark, sf0001)))


def test_vitals_in_a_folder(spark, sf0001, tmp_path):
    got = streams.vital_stats_stream(spark, _in_folder(spark, sf0001, str(tmp_path), "observations"))
    assert_same_rows(spark_rows(got), spark_rows(streams.vital_stats_stream(spark, sf0001)))


def test_risk_scores_in_a_folder(spark, sf0001, tmp_path):
    def score(rows):
        return rows.select("PATIENT", F.lit("count").alias("model"), "readings", "last_ts", F.lit(0.5).alias("score"),
                           F.lit(1).alias("predicted"))

    data, pattern = _in_folder(spark, sf0001, str(tmp_path / "tables"), "observations"), "observations.parquet"
    got = jobs.risk_score_stream(spark, data, f"{tmp_path}/out", f"{tmp_path}/cp", 0.0, score, pattern)
    assert got.agg(F.sum("readings")).first()[0] == ehr.timed_events(spark, sf0001, ["observations"]).where("ts_us >= 0").count() > 0


def test_observation_ingest_restart(spark, sf0001, staged):
    root, src, pieces = staged
    paths = _split_table(os.path.join(sf0001, "observations.parquet"), pieces, "observations", 3)
    out, cp = os.path.join(root, "out"), os.path.join(root, "cp")
    _arrive(paths, src, [0, 1])
    jobs.observation_stream_ingest(spark, src, out, cp)
    _arrive(paths, src, [2])
    got = jobs.observation_stream_ingest(spark, src, out, cp)
    raw = spark.read.parquet(*paths).distinct()
    expected = (raw.withColumn("ts", parse_instant(F.col("DATE"))).withColumn("value_num", parse_number(F.col("VALUE")))
                .filter(F.col("ts").isNotNull()).select(*jobs.OBSERVATION_COLUMNS))
    assert_same_rows(spark_rows(got), spark_rows(expected))
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert quarantined == raw.filter(parse_instant(F.col("DATE")).isNull()).count()


def test_vital_stats_restart(spark, sf0001, staged):
    root, src, pieces = staged
    paths = _split_table(os.path.join(sf0001, "observations.parquet"), pieces, "observations", 3)
    out, cp = os.path.join(root, "out"), os.path.join(root, "cp")
    _arrive(paths, src, [0])
    jobs.vital_stats_stream(spark, src, out, cp)
    _arrive(paths, src, [1, 2])
    got = jobs.vital_stats_stream(spark, src, out, cp)
    r = (spark.read.parquet(*paths)
         .select("PATIENT", parse_instant(F.col("DATE")).alias("ts"), parse_number(F.col("VALUE")).alias("value"),
                 vital_of(F.col("DESCRIPTION")).alias("vital"))
         .filter("ts IS NOT NULL AND value IS NOT NULL AND vital IS NOT NULL"))
    expected = r.groupBy("PATIENT", "vital").agg(
        F.count(F.lit(1)).alias("n_obs"), F.avg("value").alias("mean"),
        F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("std"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.max(F.struct("ts", "value"))["value"].alias("last_value"))
    assert_same_rows(spark_rows(got), spark_rows(expected), rel=1e-9, abs_=1e-9)


def test_encounter_activity_restart(spark, sf0001, staged):
    root, src, pieces = staged
    paths = _split_table(os.path.join(sf0001, "encounters.parquet"), pieces, "encounters", 2)
    out, cp = os.path.join(root, "out"), os.path.join(root, "cp")
    _arrive(paths, src, [1])
    jobs.encounter_activity_stream(spark, src, out, cp)
    _arrive(paths, src, [0])
    got = jobs.encounter_activity_stream(spark, src, out, cp)
    e = spark.read.parquet(*paths).withColumn("start", parse_instant(F.col("START"))).filter("start IS NOT NULL")
    expected = e.groupBy("PATIENT", "ENCOUNTERCLASS").agg(
        F.count(F.lit(1)).alias("encounter_count"), F.min("start").alias("first_start"),
        F.max("start").alias("last_start"), F.sum("TOTAL_CLAIM_COST").alias("total_claim_cost"))
    assert_same_rows(spark_rows(got), spark_rows(expected), rel=1e-9, abs_=1e-9)


def test_risk_scores_restart(spark, sf001, staged):
    """Readings arrive out of order and over a restart; the scores are those of the batch job that uses the same models."""
    root, src, _ = staged
    table = pq.read_table(os.path.join(sf001, "observations.parquet"))
    out, cp = os.path.join(root, "out"), os.path.join(root, "cp")
    cutoff = features.period_cutoffs(ehr.timed_events(spark, sf001, ["observations"])).first()["cutoff_us"]
    score, half = streams.patient_scorer(spark, sf001), table.num_rows // 2
    pq.write_table(table.slice(half), os.path.join(src, "observations-1.parquet"))
    first = jobs.risk_score_stream(spark, src, out, cp, cutoff, score).count()
    pq.write_table(table.slice(0, half), os.path.join(src, "observations-2.parquet"))
    rows = jobs.risk_score_stream(spark, src, out, cp, cutoff, score).collect()
    assert 0 < first <= len(rows)
    saved = {(r["PATIENT"], r["model"]): r for r in modelling.saved_model_scoring(spark, sf001).collect()}
    readings = ehr.timed_events(spark, sf001, ["observations"]).where(F.col("ts_us") >= cutoff)
    counts = {r["PATIENT"]: tuple(r)[1:] for r in readings.groupBy("PATIENT").agg(F.count("*"), F.max("ts")).collect()}
    known = {r["Id"] for r in spark.read.parquet(f"{sf001}/patients.parquet").select("Id").collect()}
    assert {(r["PATIENT"], r["model"]) for r in rows} == {(p, m) for p in counts if p in known for m in modelling.BASELINES}
    for r in rows:
        same = saved[r["PATIENT"], r["model"]]
        assert r["score"] == pytest.approx(same["score"], abs=1e-9) and r["predicted"] == same["predicted"]
        assert (r["readings"], r["last_ts"]) == counts[r["PATIENT"]]
