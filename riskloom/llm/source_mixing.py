"""Mixes document sources to target weights by repeating documents.

Words are added up per source; a source's target divided by its words is its repetition rate. A document is emitted
floor(rate) times, and once more with the rate's fraction as probability, drawn from a hash of the document, so that
reruns agree. Everything runs in built-in expressions, joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import cut_lineage

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
_DRAW_STEPS = 1 << 52


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _running(table: DataFrame, order: Sequence[Column], sums: dict[str, Column]) -> DataFrame:
    """Adds running sums in a global order: range partitions are summed apart, then offset by those before them."""
    placed = cut_lineage(table.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition meets in this window.
    offsets = placed.groupBy("part").agg(*[F.sum(v).alias(f"{k}_part") for k, v in sums.items()]).select(
        "part", *[F.coalesce(F.sum(f"{k}_part").over(before), F.lit(0)).alias(f"{k}_before") for k in sums])
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(offsets, "part").select(
        *table.columns, *[(F.sum(v).over(inside) + F.col(f"{k}_before")).alias(k) for k, v in sums.items()])


def source_targets(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """One row per source: ``source, source_size, target``.

    Sources in order of their names (by code point, null last) take ``weights`` in turn and share all words by
    weight. No target exceeds ``most`` times the source's own words; what is cut off goes to the others by weight.
    """
    sizes = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    ranked = _running(sizes, [F.col("source").asc_nulls_last()], {"place": F.lit(1)})
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    limited = ranked.select("source", "source_size", weight.alias("weight"),
                            (F.col("source_size") * float(most)).alias("limit"))
    # Raising one common level per weight, sources reach their limits in order of limit / weight.
    filled = cut_lineage(_running(limited.withColumn("level", F.col("limit") / F.col("weight")),
                                  [F.col("level"), F.col("source").asc_nulls_last()],
                                  {"limits": F.col("limit"), "weights": F.col("weight")}))
    words, all_weights = filled.agg(F.sum("source_size"), F.sum("weight")).first()
    at_limit = F.col("limits") + F.col("level") * (F.lit(all_weights) - F.col("weights")) <= F.lit(words)
    spent, free = filled.agg(F.sum(F.when(at_limit, F.col("limit")).otherwise(0.0)),
                             F.sum(F.when(at_limit, 0.0).otherwise(F.col("weight")))).first()
    level = (words - spent) / free if free else 0.0
    return cut_lineage(filled.select("source", "source_size", F.when(at_limit, F.col("limit")).otherwise(
        F.col("weight") * F.lit(level)).alias("target")))


def repetition_plan(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_REPEATS,
                    seed: int = 1) -> DataFrame:
    """Each document as ``row`` with ``size``, its source's ``source_size`` and ``target``, and its ``copies``.

    Null texts have size 0; a null source is a source of its own; equal rows draw alike. An empty table gives
    no rows.
    """
    targets = source_targets(docs, weights, most).withColumnRenamed("source", "name")
    rows = docs.select(F.struct("*").alias("row"), word_count(F.col("text")).alias("size"),
                       F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(_DRAW_STEPS)).alias("draw"))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most))))
    extra = (F.col("draw") / F.lit(float(_DRAW_STEPS)) < F.col("rate") - F.floor("rate")).cast("int")
    return (rows.join(targets, F.col("row.source").eqNullSafe(F.col("name")))
            .withColumn("rate", F.coalesce(rate, F.lit(0.0)))
            .select("row", "size", "source_size", "target", (F.floor("rate") + extra).cast("int").alias("copies")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as planned, with its own columns."""
    return (repetition_plan(docs, **options).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
