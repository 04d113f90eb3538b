"""Box-plot statistics per group: quartiles, Tukey whiskers at 1.5 IQR and outlier counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.order_stats import exact_quantiles

BOX_COLUMNS = ["n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"]


def box_stats(values: DataFrame, groups: Sequence[str], value: str, whisker: float = 1.5) -> DataFrame:
    """One row per group with at least one non-null value.

    q1, median and q3 interpolate linearly at position p * (n - 1); the lower whisker is the smallest value
    at or above q1 - 1.5 iqr, the upper the largest at or below q3 + 1.5 iqr; outliers lie outside them.
    """
    groups = list(groups)
    q = exact_quantiles(values, groups, value, [0.25, 0.5, 0.75], names=["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    v = values.select(*groups, F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    low_fence = F.col("q1") - whisker * F.col("iqr")
    high_fence = F.col("q3") + whisker * F.col("iqr")
    # A value lies below the lower whisker exactly when it lies below the lower fence, so one pass
    # gives whiskers and outlier counts together.
    stats = (v.join(F.broadcast(q.select(*groups, "q1", "q3", "iqr")), on=groups, how="inner")
             .groupBy(*groups)
             .agg(F.min(F.when(F.col("_v") >= low_fence, F.col("_v"))).alias("lower_whisker"),
                  F.max(F.when(F.col("_v") <= high_fence, F.col("_v"))).alias("upper_whisker"),
                  F.count_if((F.col("_v") < low_fence) | (F.col("_v") > high_fence)).alias("outliers")))
    return q.join(stats, on=groups, how="inner").select(*groups, *BOX_COLUMNS)
