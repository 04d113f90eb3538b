"""Exact quantiles per group without gathering a group into one task.

Spark's ``percentile`` keeps every distinct value of a group in one buffer, which breaks on a hot group or on
timestamps (almost all distinct). Here a quantile sketch of bounded size brackets each wanted rank; a second pass
counts the rows on either side of the bracket and keeps only the distinct values inside it, about a thousandth of
the group, which are then ordered to find the value at the exact rank.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The sketch's rank error is at most a group's rows divided by this.
SKETCH_ACCURACY = 10_000
# Half the width of a bracket in sketch errors.
BRACKET_ERRORS = 4


def exact_quantiles(values: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, accuracy: int = SKETCH_ACCURACY,
                    interpolate: bool = True) -> DataFrame:
    """Linear-interpolation quantiles (position p * (n - 1), 0-based) per group, plus ``n``.

    Without ``interpolate``, the smallest value that at least a share p of the group's values don't exceed.

    Returns the group columns, ``n`` and one column per probability (named by ``names``). Null and NaN values are
    left out; groups without other values, and null groups, have no row.
    """
    groups = list(groups)
    if not groups:
        return exact_quantiles(values.withColumn("_g", F.lit(0)), ["_g"], value, probs, names, accuracy, interpolate).drop(
            "_g")
    names = list(names) if names else [f"q{int(round(p * 100))}" for p in probs]
    clean = values.select(*groups, F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    margin = BRACKET_ERRORS / accuracy
    ends = [min(max(p + shift, 0.0), 1.0) for p in probs for shift in (-margin, margin)]
    brackets = clean.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"),
                                          F.percentile_approx("_v", ends, accuracy).alias("_ends"))
    sides = []
    for i in range(len(probs)):
        low, high = F.col("_ends")[2 * i], F.col("_ends")[2 * i + 1]
        side = F.when(F.col("_v") < low, -1).when(F.col("_v") > high, 1).otherwise(0)
        sides.append(F.struct(F.lit(i).alias("_i"), side.alias("_side"), F.when(side == 0, F.col("_v")).alias("_key")))
    # One row per group is broadcast; all rows outside a bracket become one row per task before the shuffle.
    counted = (clean.join(F.broadcast(brackets), groups).select(*groups, "n", "_v", F.inline(F.array(*sides)))
               .groupBy(*groups, "n", "_i", "_side", "_key")
               .agg(F.count(F.lit(1)).alias("_rows"), F.min("_v").alias("_first"), F.max("_v").alias("_last")))
    ranks = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    if not interpolate:
        shares = [Fraction(str(p)) for p in probs]
        # In whole numbers, since 0.7 * 10 is a little more than 7.
        ranks = [F.greatest(F.floor((F.col("n") * s.numerator + s.denominator - 1) / s.denominator) - 1, F.lit(0)).cast(
            "double") for s in shares]
    along = Window.partitionBy(*groups, "_i").orderBy("_side", "_key").rowsBetween(Window.unboundedPreceding, 0)
    placed = (counted.withColumn("_stop", F.sum("_rows").over(along))
              .withColumn("_at", F.array(*ranks)[F.col("_i")])
              # In small groups a rank can be the row just outside its bracket.
              .withColumn("_found", F.when(F.col("_side") < 0, F.col("_last")).otherwise(F.col("_first"))))

    def value_at(i: int, rank):
        inside = (F.col("_i") == i) & (rank < F.col("_stop")) & (rank >= F.col("_stop") - F.col("_rows"))
        return F.max(F.when(inside, F.col("_found")))

    picked = placed.groupBy(*groups, "n").agg(
        *[value_at(i, F.floor("_at")).alias(f"_low{i}") for i in range(len(probs))],
        *[value_at(i, F.ceil("_at")).alias(f"_high{i}") for i in range(len(probs))])
    part = [rank - F.floor(rank) for rank in ranks]
    return picked.select(*groups, F.col("n").cast("long").alias("n"), *[
        (F.col(f"_low{i}") + part[i] * (F.col(f"_high{i}") - F.col(f"_low{i}"))).alias(name)
        for i, name in enumerate(names)])
