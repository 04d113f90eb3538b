"""Checks of a loan book before a risk study: faulty cells per year, repeated records, and conflicting ones.

Equal rows become one by a grouped aggregate over all columns, so thousands of copies of one record cost no more than two.
What is left is compared by borrower number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.ratings import SCALE, code_to_rating, normalize_rating
from riskloom.operators.credit import PERIODS
from riskloom.session import cut_lineage

CELL_CHECKS = ("letter_off_scale", "code_off_scale", "blocks_disagree", "one_block_null", "lgd_out_of_range",
               "loss_data_null")
REPEATED, CONFLICTING = "repeated_record", "conflicting_record"


def _is_null(column: str) -> Column:
    return F.col(column).isNull() | F.isnan(column)


def _cell_faults(t: int) -> dict[str, Column]:
    letter, code, lgd = normalize_rating(F.col(f"rating_{t}")), F.col(f"rating_code_{t}"), F.col(f"lgd_pct_{t}")
    on_scale = F.coalesce(letter.isin(SCALE), F.lit(False))
    return {"letter_off_scale": letter.isNotNull() & ~on_scale,
            "code_off_scale": ~code.between(1, len(SCALE)),
            "blocks_disagree": on_scale & (code_to_rating(code) != letter),
            "one_block_null": letter.isNull() != code.isNull(),
            "lgd_out_of_range": ~_is_null(f"lgd_pct_{t}") & ((lgd < 0) | (lgd > 100)),
            "loss_data_null": on_scale & (_is_null(f"lgd_pct_{t}") | _is_null(f"ead_{t}"))}


def cell_faults(book: DataFrame, periods: int = PERIODS) -> DataFrame:
    """``period, check, failed``: how many rows fail each check in each period, from one pass over the book."""
    faults = {(t, name): fault for t in range(1, periods + 1) for name, fault in _cell_faults(t).items()}
    counts = book.agg(*[F.count_if(fault).alias(f"{name}_{t}") for (t, name), fault in faults.items()])
    return counts.select(F.inline(F.array(*[F.struct(
        F.lit(t).alias("period"), F.lit(name).alias("check"), F.col(f"{name}_{t}").alias("failed"))
        for t, name in faults])))


def split_records(book: DataFrame) -> DataFrame:
    """Each distinct row once with its ``copies``, and a ``check`` for those that share a borrower number.

    NaN counts as null. A borrower number with very many different records is no hot spot: the numbers in doubt are
    joined to the written rows, where a large partition can be split.
    """
    plain = [F.nanvl(name, F.lit(None).cast("double")).alias(name) if kind == "double" else F.col(name)
             for name, kind in book.dtypes]
    rows = cut_lineage(book.select(*plain).groupBy(*book.columns).agg(F.count("*").alias("copies")))
    shared = cut_lineage(rows.groupBy("borrower_number").agg(F.count("*").alias("records")).where("records > 1").select(
        F.col("borrower_number").alias("_number")))
    joined = rows.join(shared, F.col("borrower_number").eqNullSafe(F.col("_number")), "left")
    # A missing number is no number that rows could share.
    return joined.withColumn("check", F.when(F.col("_number").isNotNull(), CONFLICTING)).drop("_number")


def record_faults(split: DataFrame) -> DataFrame:
    """``period, check, failed`` for whole records, as period 0."""
    counts = split.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias(REPEATED),
                       F.count_if(F.col("check") == CONFLICTING).alias(CONFLICTING))
    return counts.select(F.inline(F.array(*[F.struct(F.lit(0).alias("period"), F.lit(name).alias("check"),
                                                     F.col(name).alias("failed")) for name in (REPEATED, CONFLICTING)])))


def quarantined(split: DataFrame) -> DataFrame:
    """All rows that are not kept, each with its check: conflicting records, and every copy beyond the first."""
    conflicting = split.where("check is not null").drop("copies")
    copies = split.where("copies > 1").withColumn("check", F.lit(REPEATED)).select(
        "*", F.explode(F.sequence(F.lit(2), F.col("copies"))).alias("_copy")).drop("copies", "_copy")
    return conflicting.unionByName(copies)
