"""All reference SQL by job name, for comparing the Spark jobs with an independent engine."""

from __future__ import annotations

from riskloom.plans import credit_sql, ehr_sql, profiling_sql

ORACLE_SQL: dict[str, str] = {**credit_sql.QUERIES, **ehr_sql.QUERIES,
                              **profiling_sql.QUERIES}
