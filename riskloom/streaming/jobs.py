"""Structured Streaming jobs over append-only health-record files.

Sources are folders that receive Parquet files (``pattern`` selects a table's files, or folders of such files). Each job runs
with a checkpoint, so a restart resumes where it stopped: file sources remember which files were read,
stateful aggregations keep their state in the checkpoint, and sinks are written per micro-batch to a
folder named by the batch id, so a replayed batch overwrites its own output instead of duplicating it.

Stateful jobs use the RocksDB state store so that per-key state can exceed executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clinical import vital_of
from riskloom.functions.parsing import epoch_micros, parse_instant, parse_number
from riskloom.operators.features import classify_measurements, running_vitals
from riskloom.sources.tables import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Input of one micro-batch: enough to keep a large cluster busy, little enough to repeat after a failure.
BATCH_BYTES = 1 << 38
OBSERVATION_COLUMNS = ["PATIENT", "ENCOUNTER", "ts", "CATEGORY", "CODE", "DESCRIPTION", "VALUE", "value_num",
                       "UNITS", "TYPE"]


def read_stream(spark: SparkSession, source_dir: str, table: str, pattern: str | None = None,
                bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``table`` arriving in ``source_dir``, or in folders there that fit ``pattern``."""
    # Spark streams from a single file only if its path is a pattern, which the braces make of any name.
    files = f"{source_dir.rstrip('/')}/{{{pattern or f'{table}*.parquet'}}}"
    return spark.readStream.schema(SCHEMAS[table]).option("maxBytesPerTrigger", bytes_per_batch).parquet(files)


def _use_rocksdb(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _per_batch_writer(output_dir: str, split=None):
    """foreachBatch sink writing each micro-batch to ``<output>/<name>/batch_id=<id>`` (idempotent)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if split:
            batch.persist()
        parts = split(batch) if split else {"rows": batch}
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(f"{output_dir}/{name}/batch_id={batch_id}")
        if split:
            batch.unpersist()
    return write


def _run(query_writer, checkpoint_dir: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    q.awaitTermination()


def observation_stream_ingest(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                              pattern: str | None = None) -> DataFrame:
    """Parse, de-duplicate and route streamed readings; returns the clean readings table.

    Exact repeats collapse to one row (de-duplication state lives in the checkpoint, so repeats that
    arrive in later files or after a restart are still caught). Rows whose DATE does not parse go to
    ``quarantine``; the rest are appended to ``clean`` with the instant ``ts`` and ``value_num``.
    """
    _use_rocksdb(spark)
    raw = read_stream(spark, source_dir, "observations", pattern)
    distinct = raw.dropDuplicates(raw.columns)
    parsed = distinct.withColumn("ts", parse_instant(F.col("DATE"))).withColumn(
        "value_num", parse_number(F.col("VALUE")))

    def route(batch: DataFrame) -> dict[str, DataFrame]:
        return {"clean": batch.filter(F.col("ts").isNotNull()).select(*OBSERVATION_COLUMNS),
                "quarantine": batch.filter(F.col("ts").isNull()).withColumn("reason", F.lit("bad_time"))}

    _run(parsed.writeStream.foreachBatch(_per_batch_writer(output_dir, route)), checkpoint_dir)
    return spark.read.parquet(f"{output_dir}/clean").select(*OBSERVATION_COLUMNS)


def _latest_per_key(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest row per key from an update-mode log partitioned by batch id."""
    log = spark.read.parquet(path)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{v}").alias(v) for v in values])


def vital_stats_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                       pattern: str | None = None) -> DataFrame:
    """Running per-patient statistics of each vital over streamed readings (late rows included)."""
    _use_rocksdb(spark)
    raw = read_stream(spark, source_dir, "observations", pattern)
    readings = (raw.select("PATIENT", parse_instant(F.col("DATE")).alias("ts"),
                           parse_number(F.col("VALUE")).alias("value"), vital_of(F.col("DESCRIPTION")).alias("vital"))
                .filter(F.col("ts").isNotNull() & F.col("value").isNotNull() & F.col("vital").isNotNull()))
    stats = readings.groupBy("PATIENT", "vital").agg(
        F.count(F.lit(1)).alias("n_obs"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max(F.struct("ts", "value")).alias("_last"))
    stats = stats.select("PATIENT", "vital", "n_obs", "mean", "std", "first_ts", "last_ts",
                         F.col("_last.value").alias("last_value"))
    _run(stats.writeStream.outputMode("update").foreachBatch(_per_batch_writer(output_dir)), checkpoint_dir)
    out = _latest_per_key(spark, f"{output_dir}/rows", ["PATIENT", "vital"],
                          ["n_obs", "mean", "std", "first_ts", "last_ts", "last_value"])
    return out.withColumn("std", F.coalesce("std", F.lit(0.0))).withColumn("n_obs", F.col("n_obs").cast("long"))


def encounter_activity_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                              pattern: str | None = None) -> DataFrame:
    """Per-patient visit counts, first and latest visit and claim cost by encounter class."""
    _use_rocksdb(spark)
    raw = read_stream(spark, source_dir, "encounters", pattern)
    visits = raw.select("PATIENT", "ENCOUNTERCLASS", parse_instant(F.col("START")).alias("start"),
                        "TOTAL_CLAIM_COST").filter(F.col("start").isNotNull())
    agg = visits.groupBy("PATIENT", "ENCOUNTERCLASS").agg(
        F.count(F.lit(1)).alias("encounter_count"), F.min("start").alias("first_start"),
        F.max("start").alias("last_start"), F.sum("TOTAL_CLAIM_COST").alias("total_claim_cost"))
    _run(agg.writeStream.outputMode("update").foreachBatch(_per_batch_writer(output_dir)), checkpoint_dir)
    out = _latest_per_key(spark, f"{output_dir}/rows", ["PATIENT", "ENCOUNTERCLASS"],
                          ["encounter_count", "first_start", "last_start", "total_claim_cost"])
    return out.withColumn("encounter_count", F.col("encounter_count").cast("long"))


def risk_score_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, cutoff_us: float,
                      score: Callable[[DataFrame], DataFrame], pattern: str | None = None) -> DataFrame:
    """Current risk scores of every patient with a reading at or after the cutoff, late and repeated readings included.

    The state holds one row of running statistics per patient. Each micro-batch writes the patients that it changed to
    ``features`` and what ``score`` makes of them (``PATIENT, model, readings, last_ts, score, predicted``) to ``rows``. After a
    restart, give the same cutoff and models.
    """
    _use_rocksdb(spark)
    readings = classify_measurements(read_stream(spark, source_dir, "observations", pattern))
    features = running_vitals(readings.where(epoch_micros(F.col("ts")) >= F.lit(cutoff_us)))

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = f"{output_dir}/features/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(changed)
        score(spark.read.parquet(changed)).write.mode("overwrite").parquet(f"{output_dir}/rows/batch_id={batch_id}")

    _run(features.writeStream.outputMode("update").foreachBatch(write), checkpoint_dir)
    return _latest_per_key(spark, f"{output_dir}/rows", ["PATIENT", "model"], ["readings", "last_ts", "score", "predicted"])
