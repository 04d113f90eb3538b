"""Health-record feature jobs: cleaning, period split, vital statistics, utilisation, labels, features.

Every job takes a session and the folder of Parquet tables (patients, encounters, conditions,
medications, observations) and returns a DataFrame.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clinical import DEFAULT_TARGET
from riskloom.operators import features as ops
from riskloom.operators import reference_checks, validation
from riskloom.session import cut_lineage, new_run_dir, reuse, use_utc
from riskloom.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def timed_events(spark: SparkSession, data_dir: str, sources: Sequence[str] = ops.EVENT_SOURCES) -> DataFrame:
    """Tagged readings, encounters and medications with parsed times, materialised once.

    Parsing is the costly step and every later statistic (cutoffs, periods, features) rereads these
    rows, so they are written to the checkpoint folder rather than recomputed. Only the given tables are read.
    """
    use_utc(spark)
    return cut_lineage(ops.timed_events({name: _t(spark, data_dir, name) for name in sources}))


def events_with_periods(spark: SparkSession, data_dir: str,
                        sources: Sequence[str] = ops.EVENT_SOURCES) -> tuple[DataFrame, DataFrame]:
    events = timed_events(spark, data_dir, sources)
    cutoffs = reuse(ops.period_cutoffs(events))
    return ops.assign_periods(events, cutoffs), cutoffs


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with parsed UTC times (and numeric reading values) from the three event tables."""
    use_utc(spark)
    return ops.clean_events(_t(spark, data_dir, "observations"), _t(spark, data_dir, "encounters"),
                            _t(spark, data_dir, "medications"))


def classify_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings tagged with the vital sign they measure."""
    use_utc(spark)
    return ops.classify_measurements(_t(spark, data_dir, "observations"))


def quantile_period_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event table's exact 70% time cutoff and its DS1 / DS2 row counts."""
    periods, cutoffs = events_with_periods(spark, data_dir)
    return ops.period_split_summary(periods, cutoffs)


def approx_period_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same split from a bounded-memory quantile sketch, for very large tables."""
    return ops.approx_period_cutoffs(timed_events(spark, data_dir))


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return events_with_periods(spark, data_dir, ["observations"])[0]


def measurement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each vital per patient and period."""
    return ops.measurement_summary(_readings(spark, data_dir)).select("PATIENT", "period", "vital", "mean", "std")


def measurement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading count, last-minus-first change and change per elapsed day per vital, patient and period."""
    return ops.measurement_summary(_readings(spark, data_dir)).select(
        "PATIENT", "period", "vital", "n_obs", "trend_delta", "trend_per_day")


def measurement_features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row of vital features per patient and period."""
    return ops.measurement_features_wide(_readings(spark, data_dir))


def latest_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest event time per event table, patient and period."""
    periods, _ = events_with_periods(spark, data_dir)
    return ops.latest_activity(periods)


def utilization_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter and medication counts and latest dates per patient and period."""
    return ops.utilization_counts(events_with_periods(spark, data_dir, ["encounters", "medications"])[0])


def demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age at the as-of date, binary gender and money columns per patient."""
    return ops.demographic_features(_t(spark, data_dir, "patients"))


def cohort_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient and target: 1 when a recorded condition matches the target."""
    return ops.cohort_label(_t(spark, data_dir, "patients"), _t(spark, data_dir, "conditions"))


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race and ethnicity one-hot flags per patient (long form)."""
    return ops.one_hot_categories(_t(spark, data_dir, "patients"))


def feature_table(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    periods, _ = events_with_periods(spark, data_dir)
    return ops.feature_table(periods, _t(spark, data_dir, "patients"), _t(spark, data_dir, "conditions"), target)


def ehr_feature_build(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET,
                      output_dir: str | None = None) -> DataFrame:
    """The patient-by-period feature table, written with its DS1 / DS2 datasets and feature list.

    Under ``output_dir`` (a fresh folder below the checkpoint root by default): ``feature_table``,
    ``datasets`` partitioned by dataset, and ``feature_columns.json``.
    """
    out = output_dir or new_run_dir(spark, "ehr_feature_build")
    feature_table(spark, data_dir, target).write.mode("overwrite").parquet(f"{out}/feature_table")
    table = spark.read.parquet(f"{out}/feature_table")
    ops.period_datasets(table).write.mode("overwrite").partitionBy("dataset").parquet(f"{out}/datasets")
    levels = ops.one_hot_levels(_t(spark, data_dir, "patients"))
    columns = {"numeric": ops.MODEL_FEATURES, "one_hot": [name for _, _, name in levels]}
    payload = json.dumps(columns, indent=1)
    spark.createDataFrame([(payload,)], "json STRING").coalesce(1).write.mode("overwrite").text(
        f"{out}/feature_columns.json")
    return table


def period_datasets(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """DS1 and DS2 modelling rows with anchor date and model features."""
    return ops.period_datasets(feature_table(spark, data_dir, target))


def onset_risk_dataset(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Training table for predicting new disease: nothing recorded after the cutoff enters a feature.

    The cutoff is the readings' own 70% time quantile.
    """
    readings = timed_events(spark, data_dir, ["observations"])
    cutoff = ops.period_cutoffs(readings).first()
    # Without readings nobody has features.
    return ops.onset_dataset(readings, _t(spark, data_dir, "encounters"), _t(spark, data_dir, "medications"),
                             _t(spark, data_dir, "patients"), _t(spark, data_dir, "conditions"),
                             cutoff["cutoff_us"] if cutoff else 0.0, target)


VALIDATED_TABLES = ("patients", "encounters", "conditions", "medications", "observations")


def ehr_ingest_validate(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Declared-schema load, time and value parsing, quarantine and outcome counts per table.

    Under ``output_dir`` (a fresh folder below the checkpoint root by default): ``kept/<table>`` with
    parsed ``ts`` and ``value_num`` columns and ``quarantine/<table>`` with each row's outcome. The
    counts are read back from what was written, so they describe exactly the stored rows.
    """
    use_utc(spark)
    out = output_dir or new_run_dir(spark, "ehr_ingest_validate")
    reports = None
    for table in VALIDATED_TABLES:
        rows = _t(spark, data_dir, table)
        kept, quarantined = validation.split_outcomes(rows, table)
        kept.write.mode("overwrite").parquet(f"{out}/kept/{table}")
        quarantined.write.mode("overwrite").parquet(f"{out}/quarantine/{table}")
        counts = validation.outcome_counts(table, spark.read.parquet(f"{out}/kept/{table}"),
                                           spark.read.parquet(f"{out}/quarantine/{table}"))
        reports = counts if reports is None else reports.unionByName(counts)
    return reports


def ehr_reference_check(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """How many health records point to patients, visits and payers that don't exist, or to another patient's visit.

    Under ``output_dir`` (a fresh folder below the checkpoint root by default): ``quarantine/<table>`` with each broken row
    once and all its failed references, and ``kept/<table>`` with the others. Quarantined visits still count as parents.
    """
    out = output_dir or new_run_dir(spark, "ehr_reference_check")
    tables = {name: _t(spark, data_dir, name) for name in {*reference_checks.REFERENCES, *reference_checks.PARENTS.values()}}
    parents, visits = reference_checks.parent_keys(tables), reference_checks.visit_patients(tables["encounters"])
    reports = []
    for table, columns in reference_checks.REFERENCES.items():
        checked = reference_checks.checked_references(tables[table], columns, parents, visits)
        kept, broken = reference_checks.split_by_references(tables[table], columns, checked)
        kept.write.mode("overwrite").parquet(f"{out}/kept/{table}")
        broken.write.mode("overwrite").parquet(f"{out}/quarantine/{table}")
        reports.append(reference_checks.reference_counts(table, columns, checked))
    return reduce(DataFrame.unionByName, reports)
