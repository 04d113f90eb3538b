"""Checks that health records point to existing patients, visits and payers.

Rows of a table that have the same references are counted together first, so a patient or visit that very many rows point to is
looked up once. Only the distinct combinations of references meet the parent tables, and the ones that fail are joined back to
their rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import cut_lineage

PARENTS = {"PATIENT": "patients", "ENCOUNTER": "encounters", "PAYER": "payers"}
REFERENCES = {"encounters": ("PATIENT", "PAYER"), "conditions": ("PATIENT", "ENCOUNTER"),
              "medications": ("PATIENT", "ENCOUNTER", "PAYER"), "observations": ("PATIENT", "ENCOUNTER")}
ORPHAN, MISMATCHED = "orphan", "mismatched"
# So many failing combinations are sent to every task; with more, all rows are exchanged to meet them.
MOST_SENT = 500_000


def parent_keys(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Distinct ids of each parent table, written so that joins with them can be split where keys are hot.

    ``_owned`` says whether a visit has a patient; it is never null.
    """
    keys = {}
    for column, parent in PARENTS.items():
        owned = F.max(F.col("PATIENT").isNotNull()) if column == "ENCOUNTER" else F.max(F.lit(False))
        keys[column] = cut_lineage(tables[parent].where("Id is not null").groupBy(F.col("Id").alias(column)).agg(owned.alias("_owned")))
    return keys


def visit_patients(encounters: DataFrame) -> DataFrame:
    """Distinct pairs of a visit and a patient that it belongs to."""
    return cut_lineage(encounters.where("Id is not null and PATIENT is not null").select(
        F.col("Id").alias("ENCOUNTER"), "PATIENT").distinct())


def checked_references(rows: DataFrame, columns: tuple[str, ...], parents: dict[str, DataFrame],
                       visits: DataFrame) -> DataFrame:
    """Each distinct combination of references with its ``row_count`` and a ``fault`` per column, null where none.

    A reference is an orphan if no parent has its id, and a visit is mismatched if it exists but belongs to other patients
    only. Values are compared as they are. Null references are no faults, and a row or visit without a patient
    can't disagree with the other.
    """
    found = cut_lineage(rows.groupBy(*columns).agg(F.count("*").alias("row_count")))
    for column in columns:
        found = found.join(parents[column].withColumnRenamed("_owned", f"_owned_{column}"), column, "left").withColumn(
            f"_{column}", F.when(F.col(column).isNotNull() & F.col(f"_owned_{column}").isNull(), ORPHAN))
    if "ENCOUNTER" in columns:
        found = found.join(visits.withColumn("_same", F.lit(True)), ["ENCOUNTER", "PATIENT"], "left")
        other = F.col("_owned_ENCOUNTER") & F.col("_same").isNull() & F.col("PATIENT").isNotNull()
        found = found.withColumn("_ENCOUNTER", F.coalesce("_ENCOUNTER", F.when(other, MISMATCHED)))
    return cut_lineage(found.select(*columns, "row_count", *[F.col(f"_{column}").alias(f"fault_{column}") for column in columns]))


def reference_counts(table: str, columns: tuple[str, ...], checked: DataFrame) -> DataFrame:
    """One row per reference of a table, also for a table without rows."""
    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("row_count"))), F.lit(0))

    return checked.agg(F.array(*[F.struct(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(PARENTS[column]).alias("parent_table"),
        rows_where(F.lit(True)).alias("row_count"), rows_where(F.col(column).isNull()).alias("null_refs"),
        rows_where(F.col(f"fault_{column}") == ORPHAN).alias("orphans"),
        rows_where(F.col(f"fault_{column}") == MISMATCHED).alias("mismatched")) for column in columns]).alias("rows")
    ).select(F.inline("rows"))


def split_by_references(rows: DataFrame, columns: tuple[str, ...], checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose references all hold, and the others with ``failed_references``, such as ``ENCOUNTER orphan``."""
    named = [F.concat(F.lit(f"{column} "), F.col(f"fault_{column}")) for column in columns]
    broken = cut_lineage(checked.select(*[F.col(column).alias(f"_{column}") for column in columns],
                                        F.array_compact(F.array(*named)).alias("failed_references"))
                         .where("size(failed_references) > 0"))
    if broken.count() <= MOST_SENT:
        broken = F.broadcast(broken)
    same = reduce(Column.__and__, [F.col(column).eqNullSafe(F.col(f"_{column}")) for column in columns])
    return (rows.join(broken, same, "left_anti"),
            rows.join(broken, same).select(*rows.columns, "failed_references"))
