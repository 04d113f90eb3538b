"""Reference SQL (DuckDB dialect) for the health-record jobs, written from their definitions.

Time text is parsed here with ``try_strptime`` and an explicit offset, numbers with ``TRY_CAST`` after a
layout check, quantiles with ``quantile_cont`` and correlations with ``corr``: independent routes to the
same results as the Spark jobs.
"""

from __future__ import annotations

_TIME = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}))?(Z|[+-]\d{2}:\d{2})?$"
_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
VITALS = ["weight", "height", "bmi", "dbp", "sbp", "heart_rate", "resp_rate"]
STATS = ["mean", "std", "n_obs", "trend_delta", "trend_per_day"]
VITAL_COLUMNS = [f"{s}_{v}" for s in STATS for v in VITALS]
MODEL_FEATURES = ["age", "gender_bin", "INCOME"] + VITAL_COLUMNS


def _instant(col: str) -> str:
    zone = f"regexp_extract({col}, '{_TIME}', 3)"
    offset = (f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END)"
              f" * (CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END)")
    local = (f"try_strptime(regexp_extract({col}, '{_TIME}', 1) || ' ' || "
             f"coalesce(nullif(regexp_extract({col}, '{_TIME}', 2), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S')")
    return f"(CASE WHEN regexp_full_match({col}, '{_TIME}') THEN {local} - {offset} * INTERVAL 1 MINUTE END)"


def _number(col: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({col}), '{_NUMBER}') THEN TRY_CAST(trim({col}) AS DOUBLE) END)"


def _vital(col: str) -> str:
    return (f"(CASE WHEN regexp_matches({col}, '(?i)respiratory rate') THEN 'resp_rate' "
            f"WHEN regexp_matches({col}, '(?i)heart rate|pulse') THEN 'heart_rate' "
            f"WHEN regexp_matches({col}, '(?i)systolic') THEN 'sbp' "
            f"WHEN regexp_matches({col}, '(?i)diastolic') THEN 'dbp' "
            f"WHEN regexp_matches({col}, '(?i)body mass index|bmi') THEN 'bmi' "
            f"WHEN regexp_matches({col}, '(?i)height') THEN 'height' "
            f"WHEN regexp_matches({col}, '(?i)weight') THEN 'weight' END)")


CLEAN_EVENTS = f"""SELECT * FROM (
  SELECT 'observations' AS source, PATIENT, {_instant('DATE')} AS ts, DESCRIPTION, {_number('VALUE')} AS value
  FROM observations) o WHERE ts IS NOT NULL AND value IS NOT NULL
UNION ALL SELECT * FROM (
  SELECT 'encounters', PATIENT, {_instant('START')} AS ts, NULL::VARCHAR, NULL::DOUBLE FROM encounters) e
  WHERE ts IS NOT NULL
UNION ALL SELECT * FROM (
  SELECT 'medications', PATIENT, {_instant('START')} AS ts, NULL::VARCHAR, NULL::DOUBLE FROM medications) m
  WHERE ts IS NOT NULL"""

CLASSIFY_MEASUREMENTS = f"""SELECT PATIENT, ts, value, DESCRIPTION, vital FROM (
  SELECT PATIENT, ts, value, DESCRIPTION, {_vital('DESCRIPTION')} AS vital
  FROM ({CLEAN_EVENTS}) c WHERE source = 'observations') x WHERE vital IS NOT NULL"""

_EVENTS = f"""(SELECT 'observations' AS source, PATIENT, ts, value, vital FROM ({CLASSIFY_MEASUREMENTS}) r
  UNION ALL SELECT source, PATIENT, ts, NULL::DOUBLE, NULL::VARCHAR FROM ({CLEAN_EVENTS}) c
  WHERE source IN ('encounters', 'medications'))"""

_CUTOFFS = f"""(SELECT source, count(*) AS n, quantile_cont(epoch_us(ts)::DOUBLE, 0.7) AS cutoff_us
  FROM {_EVENTS} e GROUP BY source)"""

_PERIODS = f"""(SELECT e.*, CASE WHEN epoch_us(e.ts)::DOUBLE < c.cutoff_us THEN 'DS1' ELSE 'DS2' END AS period
  FROM {_EVENTS} e JOIN {_CUTOFFS} c ON c.source = e.source)"""

QUANTILE_PERIOD_SPLIT = f"""SELECT c.source AS table_name, c.n::BIGINT AS n, c.cutoff_us,
  count(*) FILTER (WHERE p.period = 'DS1')::BIGINT AS ds1_rows, count(*) FILTER (WHERE p.period = 'DS2')::BIGINT AS ds2_rows
FROM {_CUTOFFS} c JOIN {_PERIODS} p ON p.source = c.source GROUP BY c.source, c.n, c.cutoff_us"""

_SUMMARY = f"""(SELECT PATIENT, period, vital, avg(value) AS mean, coalesce(stddev_samp(value), 0.0) AS std,
  count(*)::BIGINT AS n_obs, arg_max(value, (ts, value)) - arg_min(value, (ts, value)) AS trend_delta,
  (arg_max(value, (ts, value)) - arg_min(value, (ts, value)))
   / greatest(1, floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 86400000000.0)) AS trend_per_day
  FROM {_PERIODS} p WHERE source = 'observations' GROUP BY PATIENT, period, vital)"""

MEASUREMENT_STATS = f"SELECT PATIENT, period, vital, mean, std FROM {_SUMMARY} s"
MEASUREMENT_TREND = f"SELECT PATIENT, period, vital, n_obs, trend_delta, trend_per_day FROM {_SUMMARY} s"

LATEST_ACTIVITY = f"SELECT source, PATIENT, period, max(ts) AS anchor_date FROM {_PERIODS} p GROUP BY ALL"

UTILIZATION_COUNTS = f"""SELECT PATIENT, period,
  count(*) FILTER (WHERE source = 'encounters')::BIGINT AS encounter_count,
  count(*) FILTER (WHERE source = 'medications')::BIGINT AS medication_count,
  max(ts) FILTER (WHERE source = 'encounters') AS enc_anchor_date,
  max(ts) FILTER (WHERE source = 'medications') AS med_anchor_date
FROM {_PERIODS} p WHERE source IN ('encounters', 'medications') GROUP BY PATIENT, period"""

_WIDE_COLS = ", ".join(
    [f"max(mean) FILTER (WHERE vital = '{v}') AS mean_{v}" for v in VITALS]
    + [f"max(std) FILTER (WHERE vital = '{v}') AS std_{v}" for v in VITALS]
    + [f"max(n_obs) FILTER (WHERE vital = '{v}') AS n_obs_{v}" for v in VITALS]
    + [f"max(trend_delta) FILTER (WHERE vital = '{v}') AS trend_delta_{v}" for v in VITALS]
    + [f"max(trend_per_day) FILTER (WHERE vital = '{v}') AS trend_per_day_{v}" for v in VITALS])

MEASUREMENT_FEATURES_WIDE = f"""WITH s AS {_SUMMARY},
a AS (SELECT PATIENT, period, max(ts) AS obs_anchor_date FROM {_PERIODS} p WHERE source = 'observations'
      GROUP BY PATIENT, period)
SELECT s.PATIENT, s.period, a.obs_anchor_date, {_WIDE_COLS}
FROM s JOIN a ON a.PATIENT = s.PATIENT AND a.period = s.period GROUP BY s.PATIENT, s.period, a.obs_anchor_date"""

DEMOGRAPHIC_FEATURES = f"""SELECT Id AS PATIENT,
  CASE WHEN {_instant('BIRTHDATE')} IS NULL THEN NULL ELSE
    greatest(0.0, floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us({_instant('BIRTHDATE')}))
                        / 86400000000.0) / 365.25) END AS age,
  (CASE WHEN GENDER = 'M' THEN 1 ELSE 0 END)::INTEGER AS gender_bin, INCOME, HEALTHCARE_EXPENSES, HEALTHCARE_COVERAGE
FROM patients"""

_TARGETS = {"has_chronic": "hypertension|diabetes|obesity|prediabetes|anemia|ischemic heart",
            "has_hypertension": "hypertension", "has_diabetes": "diabetes|prediabetes", "has_obesity": "obesity"}

COHORT_LABEL = " UNION ALL ".join(
    f"SELECT p.Id AS PATIENT, '{t}' AS target, (CASE WHEN EXISTS (SELECT 1 FROM conditions c WHERE c.PATIENT = p.Id "
    f"AND regexp_matches(c.DESCRIPTION, '(?i){pat}')) THEN 1 ELSE 0 END)::INTEGER AS label FROM patients p"
    for t, pat in _TARGETS.items())

ONE_HOT_CATEGORIES = """WITH r AS (SELECT DISTINCT coalesce(RACE, 'Unknown') AS lvl FROM patients),
e AS (SELECT DISTINCT coalesce(ETHNICITY, 'Unknown') AS lvl FROM patients)
SELECT p.Id AS PATIENT, 'RACE_' || r.lvl AS feature, coalesce(p.RACE, 'Unknown') = r.lvl AS flag FROM patients p, r
UNION ALL
SELECT p.Id, 'ETH_' || e.lvl, coalesce(p.ETHNICITY, 'Unknown') = e.lvl FROM patients p, e"""

_FEATURES = f"""(WITH w AS ({MEASUREMENT_FEATURES_WIDE}),
u AS ({UTILIZATION_COUNTS}),
keys AS (SELECT PATIENT, period FROM w UNION SELECT PATIENT, period FROM u),
d AS ({DEMOGRAPHIC_FEATURES}),
l AS (SELECT PATIENT, label FROM ({COHORT_LABEL}) x WHERE target = 'has_chronic'),
j AS (SELECT k.PATIENT, k.period, l.label, w.obs_anchor_date, u.enc_anchor_date, u.med_anchor_date,
             u.encounter_count, u.medication_count, d.age, d.gender_bin, d.INCOME, d.HEALTHCARE_EXPENSES,
             d.HEALTHCARE_COVERAGE, {", ".join(f"w.{c}" for c in VITAL_COLUMNS)}
      FROM keys k JOIN d ON d.PATIENT = k.PATIENT
      LEFT JOIN w ON w.PATIENT = k.PATIENT AND w.period = k.period
      LEFT JOIN u ON u.PATIENT = k.PATIENT AND u.period = k.period
      LEFT JOIN l ON l.PATIENT = k.PATIENT)
SELECT PATIENT, period, label, obs_anchor_date, enc_anchor_date, med_anchor_date,
       coalesce(greatest(obs_anchor_date, enc_anchor_date, med_anchor_date),
                (SELECT max(greatest(obs_anchor_date, enc_anchor_date, med_anchor_date)) FROM j)) AS anchor_date,
       encounter_count, medication_count, age, gender_bin, INCOME, HEALTHCARE_EXPENSES, HEALTHCARE_COVERAGE,
       {", ".join(VITAL_COLUMNS)}
FROM j)"""

EHR_FEATURE_BUILD = f"SELECT * FROM {_FEATURES} f"
PERIOD_DATASETS = (f"SELECT PATIENT, period AS dataset, label, anchor_date, {', '.join(MODEL_FEATURES)} "
                   f"FROM {_FEATURES} f")

_WITH_D = f"WITH d AS MATERIALIZED ({PERIOD_DATASETS})"

CLASS_BALANCE = f"""{_WITH_D}
SELECT d.dataset, l.label::INTEGER AS label, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE d.label = l.label)::BIGINT AS count,
       100.0 * count(*) FILTER (WHERE d.label = l.label) / count(*) AS percent,
       count(*) FILTER (WHERE d.label = 1)::DOUBLE / count(*) AS positive_rate
FROM d, (VALUES (0), (1)) l(label) GROUP BY d.dataset, l.label"""

_HIST = ["mean_weight", "mean_height", "mean_bmi", "mean_dbp", "mean_sbp", "mean_heart_rate"]
_LONG_HIST = " UNION ALL ".join(f"SELECT dataset, label, '{f}' AS feature, {f} AS value FROM d "
                                f"WHERE {f} IS NOT NULL" for f in _HIST)

HISTOGRAM_BY_CLASS = f"""{_WITH_D}, v AS MATERIALIZED ({_LONG_HIST}),
b AS (SELECT dataset, feature, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM v GROUP BY dataset, feature),
g AS (SELECT b.*, (hi - lo) / 25 AS w, i.range AS bin, l.label FROM b, range(0, 25) i, (VALUES (0), (1)) l(label))
SELECT g.dataset, g.feature, g.bin::INTEGER AS bin, g.label::INTEGER AS label, g.lo + g.bin * g.w AS bin_low,
       g.lo + (g.bin + 1) * g.w AS bin_high,
       (SELECT count(*) FROM v WHERE v.dataset = g.dataset AND v.feature = g.feature AND v.label = g.label
          AND v.value >= g.lo + g.bin * g.w AND (v.value < g.lo + (g.bin + 1) * g.w OR (g.bin = 24 AND v.value <= g.hi))
       )::BIGINT AS count
FROM g"""

_DRIFT = ["mean_bmi", "mean_sbp", "mean_dbp", "mean_heart_rate"]
_LONG_DRIFT = " UNION ALL ".join(f"SELECT dataset, '{f}' AS feature, {f} AS value FROM d "
                                 f"WHERE {f} IS NOT NULL" for f in _DRIFT)

DRIFT_BOX_STATS = f"""{_WITH_D}, v AS MATERIALIZED ({_LONG_DRIFT}),
q AS (SELECT feature, dataset, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY feature, dataset)
SELECT q.feature, q.dataset, q.n::BIGINT AS n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.value < q.q1 - 1.5 * (q.q3 - q.q1) OR v.value > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS outliers
FROM q JOIN v ON v.feature = q.feature AND v.dataset = q.dataset GROUP BY q.feature, q.dataset, q.n, q.q1, q.median, q.q3"""

CORRELATION_MATRIX = f"""{_WITH_D}, ds1 AS MATERIALIZED (SELECT * FROM d WHERE dataset = 'DS1')
""" + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN isnan(coalesce(corr({b}, {a}), 'NaN'::DOUBLE)) THEN 0.0 "
    f"ELSE least(1.0, greatest(-1.0, corr({b}, {a}))) END AS corr FROM ds1"
    for a in MODEL_FEATURES for b in MODEL_FEATURES)

MISSING_RATIOS = f"""{_WITH_D},
m AS ({" UNION ALL ".join(f"SELECT dataset, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::DOUBLE / count(*) "
                          f"AS missing_ratio FROM d GROUP BY dataset"
                          for c in ["PATIENT", "dataset", "label", "anchor_date"] + MODEL_FEATURES)}),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY missing_ratio DESC, column_name) AS rank FROM m)
SELECT dataset, rank::INTEGER AS rank, column_name, missing_ratio FROM r WHERE rank <= 12"""

CHRONOLOGICAL_HOLDOUT = f"""{_WITH_D}, ds2 AS (SELECT * FROM d WHERE dataset = 'DS2'),
k AS (SELECT greatest(1, floor(0.2 * count(*)))::BIGINT AS k FROM ds2),
r AS (SELECT *, row_number() OVER (ORDER BY anchor_date DESC, PATIENT DESC) AS pos FROM ds2)
SELECT PATIENT, dataset, label, anchor_date, CASE WHEN pos <= (SELECT k FROM k) THEN 'test' ELSE 'train' END AS split,
       'chronological' AS method
FROM r"""

_COPIES = "(SELECT range AS copy FROM range(0, 6)) c"

OVERSAMPLE_POSITIVES = f"""{_WITH_D}
SELECT PATIENT, dataset, label, c.copy::INTEGER AS copy FROM d, {_COPIES}
WHERE dataset = 'DS1' AND (c.copy = 0 OR label = 1)"""

_WITH_TRAIN = f"""{_WITH_D}, t AS MATERIALIZED (SELECT d.* FROM d, {_COPIES}
  WHERE dataset = 'DS1' AND (c.copy = 0 OR label = 1))"""

MEDIAN_IMPUTE = _WITH_TRAIN + "\n" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, median({f}::DOUBLE) AS median, count({f}) > 0 AS kept FROM t"
    for f in MODEL_FEATURES)

STANDARDIZE = _WITH_TRAIN + ", med AS MATERIALIZED (SELECT " + ", ".join(
    f"median({f}::DOUBLE) AS m_{f}" for f in MODEL_FEATURES) + " FROM t)\n" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, avg(coalesce({f}::DOUBLE, med.m_{f})) AS mean, "
    f"CASE WHEN stddev_pop(coalesce({f}::DOUBLE, med.m_{f})) > 0 THEN stddev_pop(coalesce({f}::DOUBLE, med.m_{f})) "
    f"ELSE 1.0 END AS scale FROM t, med GROUP BY med.m_{f} HAVING count({f}) > 0"
    for f in MODEL_FEATURES)

BALANCED_CLASS_WEIGHTS = f"""{_WITH_TRAIN}
SELECT label::INTEGER AS label, count(*)::BIGINT AS rows,
       (SELECT count(*) FROM t)::DOUBLE / ((SELECT count(DISTINCT label) FROM t) * count(*)) AS weight
FROM t GROUP BY label"""

_TIME_COLS = {"encounters": "START", "conditions": "START", "medications": "START", "observations": "DATE"}


def _validation(table: str) -> str:
    time_col = _TIME_COLS.get(table)
    bad_time = f"{_instant(time_col)} IS NULL" if time_col else "FALSE"
    bad_value = f"(TYPE = 'numeric' AND {_number('VALUE')} IS NULL)" if table == "observations" else "FALSE"
    return f"""SELECT * FROM (
  WITH m AS (SELECT *, CASE WHEN {bad_time} THEN 'bad_time' WHEN {bad_value} THEN 'bad_value' END AS outcome
             FROM {table}),
  ok AS (SELECT * EXCLUDE (outcome) FROM m WHERE outcome IS NULL)
  SELECT '{table}' AS table_name, outcome, count(*)::BIGINT AS row_count FROM m WHERE outcome IS NOT NULL
  GROUP BY outcome
  UNION ALL SELECT '{table}', 'repeat', ((SELECT count(*) FROM ok) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ok)))::BIGINT
  UNION ALL SELECT '{table}', 'kept', (SELECT count(*) FROM (SELECT DISTINCT * FROM ok))::BIGINT
) x WHERE row_count > 0"""


EHR_INGEST_VALIDATE = " UNION ALL ".join(
    _validation(t) for t in ("patients", "encounters", "conditions", "medications", "observations"))

def _reference(table: str, column: str, parent: str) -> str:
    exists = f"EXISTS (SELECT 1 FROM {parent} p WHERE p.Id = t.{column})"
    other = (f"""EXISTS (SELECT 1 FROM encounters e WHERE e.Id = t.ENCOUNTER AND e.PATIENT <> t.PATIENT)
        AND NOT EXISTS (SELECT 1 FROM encounters e WHERE e.Id = t.ENCOUNTER AND e.PATIENT = t.PATIENT)"""
             if column == "ENCOUNTER" else "false")
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table, count(*) AS row_count,
    count(*) FILTER (WHERE t.{column} IS NULL) AS null_refs,
    count(*) FILTER (WHERE t.{column} IS NOT NULL AND NOT {exists}) AS orphans, count(*) FILTER (WHERE {other}) AS mismatched
    FROM {table} t"""


EHR_REFERENCE_CHECK = " UNION ALL ".join(_reference(*r) for r in [
    ("encounters", "PATIENT", "patients"), ("encounters", "PAYER", "payers"), ("conditions", "PATIENT", "patients"),
    ("conditions", "ENCOUNTER", "encounters"), ("medications", "PATIENT", "patients"), ("medications", "ENCOUNTER", "encounters"),
    ("medications", "PAYER", "payers"), ("observations", "PATIENT", "patients"), ("observations", "ENCOUNTER", "encounters")])

QUERIES = {
    "ehr_reference_check": EHR_REFERENCE_CHECK,
    "ehr_ingest_validate": EHR_INGEST_VALIDATE,
    "clean_events": CLEAN_EVENTS,
    "classify_measurements": CLASSIFY_MEASUREMENTS,
    "quantile_period_split": QUANTILE_PERIOD_SPLIT,
    "measurement_stats": MEASUREMENT_STATS,
    "measurement_trend": MEASUREMENT_TREND,
    "measurement_features_wide": MEASUREMENT_FEATURES_WIDE,
    "latest_activity": LATEST_ACTIVITY,
    "utilization_counts": UTILIZATION_COUNTS,
    "demographic_features": DEMOGRAPHIC_FEATURES,
    "cohort_label": COHORT_LABEL,
    "one_hot_categories": ONE_HOT_CATEGORIES,
    "ehr_feature_build": EHR_FEATURE_BUILD,
    "period_datasets": PERIOD_DATASETS,
    "class_balance": CLASS_BALANCE,
    "histogram_by_class": HISTOGRAM_BY_CLASS,
    "drift_box_stats": DRIFT_BOX_STATS,
    "correlation_matrix": CORRELATION_MATRIX,
    "missing_ratios": MISSING_RATIOS,
    "chronological_holdout": CHRONOLOGICAL_HOLDOUT,
    "oversample_positives": OVERSAMPLE_POSITIVES,
    "median_impute": MEDIAN_IMPUTE,
    "standardize": STANDARDIZE,
    "balanced_class_weights": BALANCED_CLASS_WEIGHTS,
}
