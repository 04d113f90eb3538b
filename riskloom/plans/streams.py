"""Streaming jobs run over a folder of tables: each reads its table as a stream to the end, with output
and checkpoint in a fresh folder below the checkpoint root, and returns the final result table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.clinical import DEFAULT_TARGET
from riskloom.operators import features
from riskloom.plans import ehr, modelling
from riskloom.plans.saved_runs import run_of
from riskloom.session import cut_lineage, new_run_dir, use_utc
from riskloom.sources.tables import read_table
from riskloom.streaming import jobs


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    return f"{run}/output", f"{run}/checkpoint"


def observation_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, de-duplicated readings appended from the observations stream."""
    use_utc(spark)
    out, cp = _dirs(spark, "observation_stream_ingest")
    return jobs.observation_stream_ingest(spark, data_dir, out, cp, pattern="observations.parquet")


def vital_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running vital-sign statistics per patient from the observations stream."""
    use_utc(spark)
    out, cp = _dirs(spark, "vital_stats_stream")
    return jobs.vital_stats_stream(spark, data_dir, out, cp, pattern="observations.parquet")


def encounter_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit counts, first / latest visit and claim cost per patient and class from the encounters stream."""
    use_utc(spark)
    out, cp = _dirs(spark, "encounter_activity_stream")
    return jobs.encounter_activity_stream(spark, data_dir, out, cp, pattern="encounters.parquet")


def patient_scorer(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> Callable[[DataFrame], DataFrame]:
    """Scores rows of running vital statistics by the models of the last training run, with what is known of each patient."""
    run = run_of(modelling.chronic_risk_model_training, spark, data_dir, target)
    fitted = modelling.load_baselines(spark, f"{run}/models")
    patients = read_table(spark, data_dir, "patients")
    people = cut_lineage(features.demographic_features(patients).join(
        features.one_hot_wide(patients, fitted.levels), "PATIENT", "left"))
    kept = ["PATIENT", "readings", "last_ts"]
    return lambda rows: modelling.scores_of_all(fitted, rows.join(people, "PATIENT"), kept).select(
        "PATIENT", "model", "readings", "last_ts", "score", "predicted")


def risk_score_stream(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Current disease risk of every patient with later-period readings, from the observations stream and saved models.

    The cutoff between the periods is that of the readings present when the stream starts.
    """
    use_utc(spark)
    cutoff = features.period_cutoffs(ehr.timed_events(spark, data_dir, ["observations"])).first()
    out, cp = _dirs(spark, "risk_score_stream")
    return jobs.risk_score_stream(spark, data_dir, out, cp, cutoff["cutoff_us"] if cutoff else 0.0,
                                  patient_scorer(spark, data_dir, target), pattern="observations.parquet")
