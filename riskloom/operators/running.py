"""Running sums along an ordered column within groups, without one task per group.

A window partitioned only by a coarse key (a model, a label) sends the whole group to one task, and ranges of equal width do
the same where values pile up. Here rows are sorted over all tasks by sampled bounds, so each task holds about as many rows
as any other. Totals per group and task (a small table) give each task its offset, and the running sum inside a task is a
window partitioned by both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import cut_lineage


def running_sums(df: DataFrame, groups: Sequence[str], order: str, values: Sequence[str],
                 descending: bool = False) -> DataFrame:
    """Adds ``cum_<v>`` = sum of ``v`` over rows of the group at or before this row in ``order``.

    ``order`` must be unique within a group (aggregate ties first) for the sums to be well defined.
    """
    groups = list(groups)
    along = F.desc(order) if descending else F.asc(order)
    # Written with the task that each row was sorted into, which a second run of the sort might choose otherwise.
    ordered = cut_lineage(df.orderBy(*groups, along).withColumn("_task", F.spark_partition_id()))
    totals = ordered.groupBy(*groups, "_task").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(g).alias(f"_g_{g}") for g in groups], F.col("_task").alias("_of"),
                            *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values])
    same = ordered["_task"] == F.col("_of")
    for g in groups:
        same &= ordered[g].eqNullSafe(F.col(f"_g_{g}"))
    inside = Window.partitionBy(*groups, "_task").orderBy(along).rowsBetween(Window.unboundedPreceding, 0)
    # A row per group and task: no larger than the number of groups and tasks together.
    return ordered.join(F.broadcast(offsets), same).select(
        *df.columns, *[(F.col(f"_o_{v}") + F.sum(v).over(inside)).alias(f"cum_{v}") for v in values])
