"""Patient-by-period features from health-record event tables.

Each event table (tagged readings, encounters, medications) is split into an earlier period DS1 and a
later DS2 at its own 70% time quantile. Readings are first summed up per patient, period and vital, with five
aggregates for each reading; only these few rows are turned into wide ones. The hot patient (a large share of all
readings) is absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.clinical import DEFAULT_TARGET, TARGETS, VITALS, target_matches, vital_of
from riskloom.functions.parsing import MICROS_PER_DAY, epoch_micros, parse_instant, parse_number, whole_days_between
from riskloom.operators.order_stats import exact_quantiles

PERIOD_QUANTILE = 0.70
AS_OF = "2026-01-01 00:00:00"
STATS = ["mean", "std", "n_obs", "trend_delta", "trend_per_day"]
EVENT_SOURCES = ("observations", "encounters", "medications")


# --------------------------------------------------------------------------------------------- cleaning

def clean_observations(obs: DataFrame) -> DataFrame:
    """Readings whose time parses and whose value is a plain decimal."""
    return (obs.select("PATIENT", parse_instant(F.col("DATE")).alias("ts"), "DESCRIPTION",
                       parse_number(F.col("VALUE")).alias("value"))
            .filter(F.col("ts").isNotNull() & F.col("value").isNotNull()))


def clean_starts(events: DataFrame) -> DataFrame:
    """Encounters or medications whose START parses."""
    return events.select("PATIENT", parse_instant(F.col("START")).alias("ts")).filter(F.col("ts").isNotNull())


def clean_events(obs: DataFrame, enc: DataFrame, med: DataFrame) -> DataFrame:
    o = clean_observations(obs).select(F.lit("observations").alias("source"), "PATIENT", "ts", "DESCRIPTION", "value")
    e = clean_starts(enc).select(F.lit("encounters").alias("source"), "PATIENT", "ts",
                                 F.lit(None).cast("string").alias("DESCRIPTION"), F.lit(None).cast("double").alias("value"))
    m = clean_starts(med).select(F.lit("medications").alias("source"), "PATIENT", "ts",
                                 F.lit(None).cast("string").alias("DESCRIPTION"), F.lit(None).cast("double").alias("value"))
    return o.unionByName(e).unionByName(m)


def classify_measurements(obs: DataFrame) -> DataFrame:
    """Cleaned readings tagged with their vital; untagged readings are dropped, repeats kept."""
    return (clean_observations(obs).withColumn("vital", vital_of(F.col("DESCRIPTION")))
            .filter(F.col("vital").isNotNull()).select("PATIENT", "ts", "value", "DESCRIPTION", "vital"))


def timed_events(tables: dict[str, DataFrame]) -> DataFrame:
    """The events that define periods and features: (source, PATIENT, ts, vital, value, ts_us) of the given tables."""
    parts = []
    for source, table in tables.items():
        rows = classify_measurements(table) if source == "observations" else clean_starts(table).withColumns(
            {"vital": F.lit(None).cast("string"), "value": F.lit(None).cast("double")})
        parts.append(rows.select(F.lit(source).alias("source"), "PATIENT", "ts", "vital", "value"))
    return reduce(DataFrame.unionByName, parts).withColumn("ts_us", epoch_micros(F.col("ts")).cast("double"))


# ---------------------------------------------------------------------------------------------- periods

def period_cutoffs(events: DataFrame, quantile: float = PERIOD_QUANTILE) -> DataFrame:
    """Per source: n and the exact interpolated time quantile in epoch microseconds (fractions kept)."""
    q = exact_quantiles(events, ["source"], "ts_us", [quantile], names=["cutoff_us"])
    return q.select(F.col("source").alias("table_name"), F.col("n").cast("long"), "cutoff_us")


def assign_periods(events: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """DS1 when strictly before the source's cutoff, else DS2 (all-equal times give all DS2)."""
    # One row per source table: three rows at most.
    c = F.broadcast(cutoffs.select(F.col("table_name").alias("source"), "cutoff_us"))
    return events.join(c, "source", "inner").withColumn(
        "period", F.when(F.col("ts_us") < F.col("cutoff_us"), F.lit("DS1")).otherwise(F.lit("DS2")))


def period_split_summary(periods: DataFrame, cutoffs: DataFrame) -> DataFrame:
    counts = periods.groupBy(F.col("source").alias("table_name")).agg(
        F.count_if(F.col("period") == "DS1").alias("ds1_rows"), F.count_if(F.col("period") == "DS2").alias("ds2_rows"))
    return cutoffs.join(counts, "table_name", "inner").select("table_name", "n", "cutoff_us", "ds1_rows", "ds2_rows")


def approx_period_cutoffs(events: DataFrame, quantile: float = PERIOD_QUANTILE, accuracy: int = 10_000) -> DataFrame:
    """Cutoff from a bounded-memory quantile sketch: rank error at most n / accuracy."""
    cut = events.groupBy("source").agg(F.count(F.lit(1)).alias("n"),
                                       F.percentile_approx("ts_us", quantile, accuracy).alias("_cut"))
    split = events.join(F.broadcast(cut.select("source", "_cut")), "source").groupBy("source").agg(
        F.count_if(F.col("ts_us") < F.col("_cut")).alias("ds1_rows"),
        F.count_if(F.col("ts_us") >= F.col("_cut")).alias("ds2_rows"))
    return cut.join(split, "source").select(
        F.col("source").alias("table_name"), F.col("n").cast("long"),
        F.timestamp_micros(F.col("_cut").cast("long")).alias("cutoff"), "ds1_rows", "ds2_rows")


# ------------------------------------------------------------------------------------ vital statistics

def _trend_parts(first: Column, last: Column):
    delta = last["value"] - first["value"]
    days = F.floor((epoch_micros(last["ts"]) - epoch_micros(first["ts"])) / F.lit(MICROS_PER_DAY))
    return delta, delta / F.greatest(F.lit(1), days)


def measurement_summary(readings: DataFrame) -> DataFrame:
    """Per PATIENT, period and vital: mean, sample std (0 for one), n_obs, trends and latest time, in one aggregate."""
    agg = readings.groupBy("PATIENT", "period", "vital").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("_std"), F.count(F.lit(1)).alias("n_obs"),
        F.min(F.struct("ts", "value")).alias("_first"), F.max(F.struct("ts", "value")).alias("_last"))
    delta, per_day = _trend_parts(F.col("_first"), F.col("_last"))
    return agg.select("PATIENT", "period", "vital", "mean", F.coalesce("_std", F.lit(0.0)).alias("std"),
                      F.col("n_obs").cast("long"), delta.alias("trend_delta"), per_day.alias("trend_per_day"),
                      F.col("_last.ts").alias("latest"))


VITAL_FEATURES = [f"{stat}_{v}" for stat in STATS for v in VITALS]


def measurement_features_wide(readings: DataFrame) -> DataFrame:
    """One row per PATIENT and period with readings: 35 STAT_VITAL columns and the obs anchor."""
    columns = [F.max(F.when(F.col("vital") == v, F.col(stat))).alias(f"{stat}_{v}") for stat in STATS for v in VITALS]
    return measurement_summary(readings).groupBy("PATIENT", "period").agg(
        F.max("latest").alias("obs_anchor_date"), *columns)


def running_vitals(readings: DataFrame) -> DataFrame:
    """One row per PATIENT: ``readings``, ``last_ts`` and the 35 STAT_VITAL columns, from a single aggregate as streams need."""
    parts = []
    for v in VITALS:
        value, point = (F.when(F.col("vital") == v, x) for x in (F.col("value"), F.struct("ts", "value")))
        parts += [F.avg(value).alias(f"mean_{v}"), F.stddev_samp(value).alias(f"_std_{v}"), F.count(value).alias(f"_n_{v}"),
                  F.min(point).alias(f"_first_{v}"), F.max(point).alias(f"_last_{v}")]
    sums = readings.groupBy("PATIENT").agg(F.count("*").alias("readings"), F.max("ts").alias("last_ts"), *parts)
    columns = {}
    for v in VITALS:
        seen = F.col(f"_n_{v}") > 0
        delta, per_day = _trend_parts(F.col(f"_first_{v}"), F.col(f"_last_{v}"))
        columns |= {f"mean_{v}": F.col(f"mean_{v}"), f"std_{v}": F.when(seen, F.coalesce(f"_std_{v}", F.lit(0.0))),
                    f"n_obs_{v}": F.when(seen, F.col(f"_n_{v}")), f"trend_delta_{v}": delta, f"trend_per_day_{v}": per_day}
    return sums.select("PATIENT", "readings", "last_ts", *[columns[name].alias(name) for name in VITAL_FEATURES])


def latest_activity(periods: DataFrame) -> DataFrame:
    return periods.groupBy("source", "PATIENT", "period").agg(F.max("ts").alias("anchor_date"))


def utilization_counts(periods: DataFrame) -> DataFrame:
    """Encounter and medication counts and latest dates per PATIENT and period present in either."""
    util = periods.filter(F.col("source").isin("encounters", "medications"))
    return util.groupBy("PATIENT", "period").agg(
        F.count_if(F.col("source") == "encounters").alias("encounter_count"),
        F.count_if(F.col("source") == "medications").alias("medication_count"),
        F.max(F.when(F.col("source") == "encounters", F.col("ts"))).alias("enc_anchor_date"),
        F.max(F.when(F.col("source") == "medications", F.col("ts"))).alias("med_anchor_date"))


# ------------------------------------------------------------------------------------ patient columns

def demographic_features(patients: DataFrame, as_of: str = AS_OF) -> DataFrame:
    birth = parse_instant(F.col("BIRTHDATE"))
    days = whole_days_between(birth, F.to_timestamp(F.lit(as_of + "Z"), "yyyy-MM-dd HH:mm:ssX"))
    age = F.when(birth.isNotNull(), F.greatest(F.lit(0.0), days / 365.25))
    return patients.select(F.col("Id").alias("PATIENT"), age.alias("age"),
                           F.when(F.col("GENDER") == "M", 1).otherwise(0).cast("int").alias("gender_bin"),
                           "INCOME", "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE")


def cohort_flags(conditions: DataFrame, targets: Sequence[str] = tuple(TARGETS)) -> DataFrame:
    """Per patient with conditions: 1 / 0 per target, from one aggregate over conditions."""
    return conditions.groupBy("PATIENT").agg(
        *[F.max(target_matches(F.col("DESCRIPTION"), t).cast("int")).alias(t) for t in targets])


def cohort_label(patients: DataFrame, conditions: DataFrame, targets: Sequence[str] = tuple(TARGETS)) -> DataFrame:
    """One row per patient and target: 1 when any of the patient's conditions matches."""
    flags = cohort_flags(conditions, targets)
    j = patients.select(F.col("Id").alias("PATIENT")).join(flags, "PATIENT", "left")
    rows = F.array(*[F.struct(F.lit(t).alias("target"), F.coalesce(F.col(t), F.lit(0)).cast("int").alias("label"))
                     for t in targets])
    return j.select("PATIENT", F.inline(rows))


def patient_label(patients: DataFrame, conditions: DataFrame, target: str = DEFAULT_TARGET) -> DataFrame:
    key = target if target in TARGETS else DEFAULT_TARGET
    return cohort_label(patients, conditions, [key]).select("PATIENT", "label")


def onset_dataset(readings: DataFrame, encounters: DataFrame, medications: DataFrame, patients: DataFrame,
                  conditions: DataFrame, cutoff_us: float, target: str = DEFAULT_TARGET) -> DataFrame:
    """Features from before a cutoff and whether a first diagnosis follows, for patients not diagnosed before it.

    ``readings`` are tagged and timed (``ts_us``). Patients without any before the cutoff, and those with a diagnosis that is
    earlier or has no readable date, are left out. ``onset_date`` is the first diagnosis' date, null for label 0.
    """
    before = F.col("ts_us") < F.lit(cutoff_us)
    vitals = measurement_features_wide(readings.filter(before).withColumn("period", F.lit("DS1")))

    def counts(events: DataFrame, name: str) -> DataFrame:
        timed = clean_starts(events).withColumn("ts_us", epoch_micros(F.col("ts")))
        return timed.filter(before).groupBy("PATIENT").agg(F.count(F.lit(1)).alias(name))

    dated = conditions.filter(target_matches(F.col("DESCRIPTION"), target)).select(
        "PATIENT", parse_instant(F.col("START")).alias("ts"))
    known = F.coalesce(epoch_micros(F.col("ts")) < F.lit(cutoff_us), F.lit(True))
    diagnoses = dated.groupBy("PATIENT").agg(F.max(known).alias("_known"), F.min("ts").alias("onset_date"))
    people = (demographic_features(patients).select("PATIENT", "age", "gender_bin", "INCOME")
              .join(diagnoses, "PATIENT", "left").filter(~F.coalesce("_known", F.lit(False))))
    joined = (people.join(vitals, "PATIENT").join(counts(encounters, "encounter_count"), "PATIENT", "left")
              .join(counts(medications, "medication_count"), "PATIENT", "left"))
    return joined.select(
        "PATIENT", F.col("onset_date").isNotNull().cast("int").alias("label"), "onset_date",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("encounter_count", "medication_count")],
        "age", "gender_bin", "INCOME", *VITAL_FEATURES)


def category_levels(patients: DataFrame, column: str) -> list[str]:
    """All distinct levels of a categorical column (null as Unknown), sorted."""
    levels = (patients.select(F.coalesce(F.col(column), F.lit("Unknown")).alias("v")).distinct()
              .collect())
    return sorted(r["v"] for r in levels)


ONE_HOT = (("RACE", "RACE_"), ("ETHNICITY", "ETH_"))


def one_hot_levels(patients: DataFrame) -> list[tuple[str, str, str]]:
    """(column, level, feature name) for every observed level of race and ethnicity."""
    return [(col, lvl, prefix + lvl) for col, prefix in ONE_HOT for lvl in category_levels(patients, col)]


def one_hot_categories(patients: DataFrame, levels: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Long one-hot flags: one row per patient and level."""
    levels = levels if levels is not None else one_hot_levels(patients)
    value = {col: F.coalesce(F.col(col), F.lit("Unknown")) for col, _ in ONE_HOT}
    rows = F.array(*[F.struct(F.lit(name).alias("feature"), (value[col] == F.lit(lvl)).alias("flag"))
                     for col, lvl, name in levels])
    return patients.select(F.col("Id").alias("PATIENT"), F.inline(rows))


def one_hot_wide(patients: DataFrame, levels: list[tuple[str, str, str]]) -> DataFrame:
    """The same flags as 0/1 columns keyed by PATIENT, for model inputs."""
    value = {col: F.coalesce(F.col(col), F.lit("Unknown")) for col, _ in ONE_HOT}
    return patients.select(F.col("Id").alias("PATIENT"),
                           *[(value[col] == F.lit(lvl)).cast("double").alias(name) for col, lvl, name in levels])


# ------------------------------------------------------------------------------------- feature table

FEATURE_TABLE_COLUMNS = (["PATIENT", "period", "label", "obs_anchor_date", "enc_anchor_date", "med_anchor_date",
                          "anchor_date", "encounter_count", "medication_count", "age", "gender_bin", "INCOME",
                          "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE"] + VITAL_FEATURES)
MODEL_FEATURES = ["age", "gender_bin", "INCOME"] + VITAL_FEATURES


def feature_table(periods: DataFrame, patients: DataFrame, conditions: DataFrame,
                  target: str = DEFAULT_TARGET) -> DataFrame:
    """One row per PATIENT and period with any event, for patients present in ``patients``."""
    # Both sides are grouped by the same keys, so they meet without another shuffle.
    vitals = measurement_features_wide(periods.filter(F.col("source") == "observations"))
    wide = vitals.join(utilization_counts(periods), ["PATIENT", "period"], "full")
    # One patient-side table (demographics and label) so the event aggregate meets patients in one join.
    key = target if target in TARGETS else DEFAULT_TARGET
    people = (demographic_features(patients).join(cohort_flags(conditions, [key]), "PATIENT", "left")
              .withColumn("label", F.coalesce(F.col(key), F.lit(0)).cast("int")).drop(key))
    joined = wide.join(people, "PATIENT", "inner")
    latest = F.greatest("obs_anchor_date", "enc_anchor_date", "med_anchor_date")
    out = joined.withColumn("anchor_date", latest)
    return out.select(*FEATURE_TABLE_COLUMNS)


PERIOD_DATASET_COLUMNS = ["PATIENT", "dataset", "label", "anchor_date", "age", "gender_bin", "INCOME"] + VITAL_FEATURES


def period_datasets(features: DataFrame) -> DataFrame:
    return features.withColumnRenamed("period", "dataset").select(*PERIOD_DATASET_COLUMNS)
