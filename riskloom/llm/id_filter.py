"""Narrows a table to the rows whose id may be in a set, before a join shuffles whole texts.

Ids are hashed to the positions of a bitmap of fixed size, which is broadcast: one megabyte whatever the number of
ids. Rows without their bit are certainly not in the set. Where the set is so large that most bits are set, most rows
pass and the join that follows does the work alone, so results never depend on the filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_BITS = 4096 * 8
PARTS = 256


def _position(column: Column) -> tuple[Column, Column]:
    place = F.pmod(F.xxhash64(column), F.lit(PART_BITS * PARTS))
    return F.floor(place / PART_BITS).cast("int"), place % PART_BITS


def with_possible(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Adds a boolean ``possible`` to ``rows``: false only if the row's ``id`` is not among those of ``ids``."""
    part, bit = _position(F.col("id"))
    bitmaps = ids.groupBy(part.alias("bitmap_part")).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    byte = F.conv(F.hex(F.substr("bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    possible = F.coalesce(F.floor(byte / F.pow(F.lit(2), bit % 8)).cast("int") % 2 == 1, F.lit(False))
    return (rows.withColumn("bitmap_part", part).join(F.broadcast(bitmaps), "bitmap_part", "left")
            .withColumn("possible", possible).drop("bitmap_part", "bitmap"))
