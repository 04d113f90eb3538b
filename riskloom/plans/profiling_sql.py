"""Reference SQL (DuckDB dialect) for the table-profiling jobs over the health-record tables."""

from __future__ import annotations

from riskloom.plans.ehr_sql import PERIOD_DATASETS

TABLES = ["patients", "encounters", "conditions", "medications", "observations", "payers"]
KEYS = ["Id", "PATIENT", "ENCOUNTER", "PAYER", "PROVIDER", "ORGANIZATION", "CLAIMID"]
_T = ", ".join(f"'{t}'" for t in TABLES)
_K = ", ".join(f"'{k}'" for k in KEYS)

TABLE_INVENTORY = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS row_count, "
    f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}')::INTEGER AS column_count, "
    f"(SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name COLLATE C), '-') "
    f"FROM information_schema.columns WHERE table_name = '{t}' AND column_name IN ({_K})) AS key_columns"
    for t in TABLES)


def _values() -> str:
    from riskloom.sources.tables import SCHEMAS
    parts = []
    for t in TABLES:
        for k in (f.name for f in SCHEMAS[t].fields if f.name in KEYS):
            parts.append(f"SELECT DISTINCT '{t}' AS t, '{k}' AS k, CAST({k} AS VARCHAR) AS v FROM {t} WHERE {k} IS NOT NULL")
    return " UNION ALL ".join(parts)


JOIN_KEY_DISCOVERY = f"""WITH kv AS ({_values()}),
cand AS (SELECT a.table_name AS table_a, b.table_name AS table_b, a.column_name AS key
         FROM information_schema.columns a JOIN information_schema.columns b
           ON a.column_name = b.column_name AND a.table_name < b.table_name
         WHERE a.column_name IN ({_K}) AND a.table_name IN ({_T}) AND b.table_name IN ({_T})),
n AS (SELECT t, k, count(*) AS n FROM kv GROUP BY t, k),
s AS (SELECT a.t AS table_a, b.t AS table_b, a.k AS key, count(*) AS shared FROM kv a JOIN kv b
      ON a.k = b.k AND a.v = b.v AND a.t < b.t GROUP BY a.t, b.t, a.k),
j AS (SELECT c.table_a, c.table_b, c.key, coalesce(na.n, 0)::BIGINT AS distinct_a, coalesce(nb.n, 0)::BIGINT AS distinct_b,
             coalesce(s.shared, 0)::BIGINT AS shared
      FROM cand c LEFT JOIN n na ON na.t = c.table_a AND na.k = c.key LEFT JOIN n nb ON nb.t = c.table_b AND nb.k = c.key
      LEFT JOIN s ON s.table_a = c.table_a AND s.table_b = c.table_b AND s.key = c.key),
o AS (SELECT *, CASE WHEN least(distinct_a, distinct_b) > 0 THEN shared::DOUBLE / least(distinct_a, distinct_b)
                     ELSE 0.0 END AS overlap FROM j)
SELECT table_a, table_b, key, distinct_a, distinct_b, shared, overlap,
       row_number() OVER (PARTITION BY table_a, table_b ORDER BY overlap DESC, key COLLATE C) = 1 AS is_best
FROM o"""

EHR_RELATIONAL_MAP = f"SELECT table_a, table_b, key, overlap FROM ({JOIN_KEY_DISCOVERY}) d WHERE is_best"

STRONGEST_JOIN_PATHS = f"""SELECT (row_number() OVER (ORDER BY overlap DESC, table_a, table_b))::INTEGER AS rank,
       table_a, table_b, key, overlap
FROM ({EHR_RELATIONAL_MAP}) e ORDER BY overlap DESC, table_a, table_b LIMIT 20"""

JOIN_OVERLAP_MATRIX = f"""WITH e AS ({EHR_RELATIONAL_MAP}),
t AS (SELECT unnest([{_T}]) AS name)
SELECT a.name AS table_from, b.name AS table_to,
       coalesce((SELECT max(overlap) FROM e WHERE (e.table_a = a.name AND e.table_b = b.name)
                 OR (e.table_a = b.name AND e.table_b = a.name)), 0.0) AS overlap
FROM t a, t b"""

_NUMERIC = ["INCOME", "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE"]
_TEXT = ["Id", "BIRTHDATE", "DEATHDATE", "GENDER", "RACE", "ETHNICITY"]

DESCRIBE_COLUMNS = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, 'numeric' AS kind, count({c})::BIGINT AS count, avg({c}) AS mean, "
     f"stddev_samp({c}) AS std, min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
     f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, "
     f"NULL::BIGINT AS freq FROM patients" for c in _NUMERIC]
    + [f"SELECT '{c}', 'text', (SELECT count({c}) FROM patients)::BIGINT, NULL, NULL, NULL, NULL, NULL, NULL, NULL, "
       f"(SELECT CASE WHEN count({c}) > 0 THEN count(DISTINCT {c}) END FROM patients)::BIGINT, "
       f"(SELECT v FROM (SELECT {c} AS v, count(*) AS f FROM patients WHERE {c} IS NOT NULL GROUP BY {c}) "
       f"ORDER BY f DESC, v COLLATE C LIMIT 1), "
       f"(SELECT max(f) FROM (SELECT count(*) AS f FROM patients WHERE {c} IS NOT NULL GROUP BY {c}))::BIGINT"
       for c in _TEXT])

_HIST = ["mean_weight", "mean_height", "mean_bmi", "mean_dbp", "mean_sbp", "mean_heart_rate"]

KERNEL_DENSITY = f"""WITH d AS MATERIALIZED ({PERIOD_DATASETS}),
v AS MATERIALIZED ({" UNION ALL ".join(f"SELECT dataset, label, '{f}' AS feature, {f} AS value FROM d WHERE {f} IS NOT NULL"
                                        for f in _HIST)}),
g AS (SELECT dataset, feature, label, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h,
             min(value) AS lo, max(value) AS hi FROM v GROUP BY dataset, feature, label
      HAVING count(*) >= 2 AND stddev_samp(value) > 0),
x AS (SELECT g.*, p.range AS point, (g.lo - 3 * g.h) + p.range * ((g.hi + 3 * g.h) - (g.lo - 3 * g.h)) / 199 AS x
      FROM g, range(0, 200) p)
SELECT x.dataset, x.feature, x.label::INTEGER AS label, x.point::INTEGER AS point, x.x,
       sum(exp(-pow(x.x - v.value, 2) / (2 * pow(x.h, 2)))) / (x.n * x.h * sqrt(2 * pi())) AS density
FROM x JOIN v ON v.dataset = x.dataset AND v.feature = x.feature AND v.label = x.label
GROUP BY x.dataset, x.feature, x.label, x.point, x.x, x.n, x.h"""

QUERIES = {
    "table_inventory": TABLE_INVENTORY,
    "join_key_discovery": JOIN_KEY_DISCOVERY,
    "ehr_relational_map": EHR_RELATIONAL_MAP,
    "strongest_join_paths": STRONGEST_JOIN_PATHS,
    "join_overlap_matrix": JOIN_OVERLAP_MATRIX,
    "describe_columns": DESCRIBE_COLUMNS,
    "kernel_density": KERNEL_DENSITY,
}
