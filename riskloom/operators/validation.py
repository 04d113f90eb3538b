"""Ingestion checks for health-record tables: unparseable times, non-numeric readings and exact repeats.

Every row gets the first outcome that applies: ``bad_time``, ``bad_value``, ``repeat`` (an exact copy of
another row that passed the first two checks; one copy of each group is kept) or ``kept``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.parsing import parse_instant, parse_number
from riskloom.session import cut_lineage

# The time column checked in each table; tables without one have no bad_time rows.
TIME_COLUMNS = {"observations": "DATE", "encounters": "START", "conditions": "START", "medications": "START"}
OUTCOMES = ("bad_time", "bad_value", "repeat", "kept")
# So many hashes fit into every task's memory.
MOST_SHARED_HASHES = 4_000_000


def mark_rows(df: DataFrame, table: str) -> DataFrame:
    """Adds the parsed ``ts`` / ``value_num`` and the first failing check (null when none fails)."""
    time_col = TIME_COLUMNS.get(table)
    ts = parse_instant(F.col(time_col)) if time_col else F.lit(None).cast("timestamp")
    value = parse_number(F.col("VALUE")) if table == "observations" else F.lit(None).cast("double")
    bad_time = ts.isNull() if time_col else F.lit(False)
    bad_value = (F.col("TYPE") == "numeric") & value.isNull() if table == "observations" else F.lit(False)
    outcome = F.when(bad_time, F.lit("bad_time")).when(bad_value, F.lit("bad_value"))
    return df.select("*", ts.alias("ts"), value.alias("value_num"), outcome.alias("outcome"))


def outcome_groups(df: DataFrame, table: str) -> DataFrame:
    """Identical rows collapsed with their copy count and first failing check, in one shuffle."""
    return (mark_rows(df, table).groupBy(*df.columns, "ts", "value_num", "outcome")
            .agg(F.count(F.lit(1)).alias("_copies")))


def split_outcomes(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(kept rows, quarantined rows with their outcome).

    Failed rows come back once per copy; among rows passing both checks one copy of each group is kept
    and the others are repeats. Only rows that share their hash with another are compared as a whole; the others are never
    exchanged between tasks, unless shared hashes are too many to be sent to every task.
    """
    cols = df.columns
    hashed = df.withColumn("_hash", F.xxhash64(*cols))
    shared = cut_lineage(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").select("_hash"))
    few = shared.count() <= MOST_SHARED_HASHES
    compared = hashed.join(F.broadcast(shared), "_hash", "left_semi").select(*cols) if few else df
    groups = cut_lineage(outcome_groups(compared, table))
    kept = groups.filter(F.col("outcome").isNull()).select(*cols, "ts", "value_num")
    failed = (groups.filter(F.col("outcome").isNotNull())
              .select(*cols, "ts", "value_num", "outcome", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_c"))
              .drop("_c"))
    repeats = (groups.filter(F.col("outcome").isNull() & (F.col("_copies") > 1))
               .select(*cols, "ts", "value_num", F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("_c"))
               .drop("_c").withColumn("outcome", F.lit("repeat")))
    quarantined = failed.unionByName(repeats)
    if few:
        single = mark_rows(hashed.join(F.broadcast(shared), "_hash", "left_anti").select(*cols), table)
        kept = kept.unionByName(single.filter(F.col("outcome").isNull()).drop("outcome"))
        quarantined = quarantined.unionByName(single.filter(F.col("outcome").isNotNull()))
    return kept, quarantined


def outcome_counts(table: str, kept: DataFrame, quarantined: DataFrame) -> DataFrame:
    q = quarantined.groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count"))
    k = kept.agg(F.lit("kept").alias("outcome"), F.count(F.lit(1)).alias("row_count"))
    return q.unionByName(k).filter(F.col("row_count") > 0).select(
        F.lit(table).alias("table_name"), "outcome", F.col("row_count").cast("long"))
