"""Declared schemas of the input tables and a reader that never infers types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PERIODS = 10


_TYPES = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(), "DOUBLE": T.DoubleType()}


def _fields(spec: str) -> T.StructType:
    """Schema from a ``name TYPE, ...`` list of flat columns (no session needed at import time)."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


def _borrower_ratings_ddl(periods: int = PERIODS) -> str:
    cols = ["borrower_number BIGINT"]
    cols += [f"rating_code_{t} INT" for t in range(1, periods + 1)]
    cols += [f"rating_{t} STRING" for t in range(1, periods + 1)]
    for block in ("amount", "lgd_pct", "ead"):
        cols += [f"{block}_{t} DOUBLE" for t in range(1, periods + 1)]
    return ", ".join(cols)


def _stress_scenarios_ddl(periods: int = PERIODS) -> str:
    cols = ["line_no INT", "group_no INT"]
    cols += [f"year_{t} DOUBLE" for t in range(1, periods + 1)]
    cols += [f"{r} STRING" for r in ("aaa", "aa", "a", "bbb", "bb", "b", "c", "d")]
    return ", ".join(cols)


SCHEMAS: dict[str, T.StructType] = {
    "borrower_ratings": _fields(_borrower_ratings_ddl()),
    "stress_scenarios": _fields(_stress_scenarios_ddl()),
    "patients": _fields(
        "Id STRING, BIRTHDATE STRING, DEATHDATE STRING, GENDER STRING, RACE STRING, ETHNICITY STRING, "
        "INCOME DOUBLE, HEALTHCARE_EXPENSES DOUBLE, HEALTHCARE_COVERAGE DOUBLE"),
    "encounters": _fields(
        "Id STRING, START STRING, STOP STRING, PATIENT STRING, ORGANIZATION STRING, PROVIDER STRING, "
        "PAYER STRING, ENCOUNTERCLASS STRING, CODE BIGINT, DESCRIPTION STRING, BASE_ENCOUNTER_COST DOUBLE, "
        "TOTAL_CLAIM_COST DOUBLE, PAYER_COVERAGE DOUBLE, REASONCODE BIGINT, REASONDESCRIPTION STRING"),
    "conditions": _fields(
        "START STRING, STOP STRING, PATIENT STRING, ENCOUNTER STRING, CODE BIGINT, DESCRIPTION STRING"),
    "medications": _fields(
        "START STRING, STOP STRING, PATIENT STRING, PAYER STRING, ENCOUNTER STRING, CODE BIGINT, "
        "DESCRIPTION STRING, BASE_COST DOUBLE, PAYER_COVERAGE DOUBLE, DISPENSES INT, TOTALCOST DOUBLE"),
    "observations": _fields(
        "DATE STRING, PATIENT STRING, ENCOUNTER STRING, CATEGORY STRING, CODE STRING, DESCRIPTION STRING, "
        "VALUE STRING, UNITS STRING, TYPE STRING"),
    "payers": _fields("Id STRING, NAME STRING, OWNERSHIP STRING, REVENUE DOUBLE"),
    "model_scores": _fields("row_id BIGINT, model STRING, split STRING, label INT, score DOUBLE"),
}

# The health-record tables, in the order reports list them.
EHR_TABLES = ("patients", "encounters", "conditions", "medications", "observations", "payers")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema (no inference, so types are stable)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names=EHR_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}
