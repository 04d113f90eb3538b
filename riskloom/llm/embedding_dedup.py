"""Near-duplicate embedding vectors by quantised tile products with exact error bounds.

Vectors are compared with all others of their label. A label's vectors are dealt to blocks, and each pair of blocks is
one tile: a task multiplies the unit vectors as 8-bit integers, adds how far rounding can have moved the cosine of each
pair at most, and recomputes in double precision only pairs that the threshold could fall between. Equal vectors are
one row with a count, so copies in any number cost as much as one vector. A tile returns link counts and a spanning
forest of its links, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrow_groups import prepare_workers
from riskloom.llm.components import connected_components, local_components
from riskloom.session import cut_lineage

BLOCK_ROWS = 2048
# Rows of one block that are multiplied with the other block at a time.
STRIPE_ROWS = 512


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as whole numbers up to 127, the scale of each, and the length of what rounding left out."""
    scale = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / scale[:, None])
    lost = np.linalg.norm(vectors - whole * scale[:, None], axis=1)
    return whole.astype(np.int8), scale, lost


def tile_links(left: np.ndarray, right: np.ndarray, least: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of unit vectors with cosine of at least ``least``; above the diagonal if ``same``."""
    left_whole, left_scale, left_lost = quantised(left)
    right_whole, right_scale, right_lost = quantised(right)
    # Sums of products of 8-bit numbers are exact in single precision up to 1,040 dimensions.
    exact = np.float32 if left.shape[1] <= 1040 else np.float64
    turned = right_whole.astype(exact).T
    rows, columns = [], []
    for start in range(0, len(left), STRIPE_ROWS):
        part = slice(start, start + STRIPE_ROWS)
        cosine = (left_whole[part].astype(exact) @ turned) * left_scale[part, None] * right_scale
        # |xy - x'y'| <= |x - x'||y| + |x'||y - y'|, and |x'| <= 1 + |x - x'|.
        error = left_lost[part, None] + (1 + left_lost[part, None]) * right_lost + 1e-6
        if same:
            cosine[np.arange(len(left))[part, None] >= np.arange(len(right))] = -2
        i, j = np.nonzero(cosine + error >= least)
        sure = cosine[i, j] - error[i, j] >= least
        unsure = np.flatnonzero(~sure)
        sure[unsure] = np.einsum("ij,ij->i", left[start + i[unsure]], right[j[unsure]]) >= least
        rows.append(start + i[sure])
        columns.append(j[sure])
    return np.concatenate(rows), np.concatenate(columns)


def _block(rows: pa.Table) -> pa.Table:
    """One row for a block of vectors: ids, numbers of copies, and components as bytes."""
    vectors = np.array(rows["vector"].to_pylist(), np.float32)
    return pa.table({"part": rows["part"][:1], "blocks": rows["blocks"][:1], "block": rows["block"][:1],
                     "ids": [rows["id"].to_pylist()], "copies": [rows["copies"].to_pylist()],
                     "vectors": pa.array([vectors.tobytes()], pa.binary())},
                    schema=pa.schema([("part", pa.int64()), ("blocks", pa.int32()), ("block", pa.int32()),
                                      ("ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())),
                                      ("vectors", pa.binary())]))


def _compare(tile: pd.DataFrame, least: float) -> pd.DataFrame:
    tile = tile.sort_values("block")
    alone = bool((tile["low"] == tile["high"]).iloc[0])
    if len(tile) == 1 and not alone:  # the other block is empty
        return pd.DataFrame({"id": [], "root": [], "links": []}, dtype=np.int64)
    units = []
    for ids, data in zip(tile["ids"], tile["vectors"]):
        raw = np.frombuffer(data, np.float32).reshape(len(ids), -1).astype(np.float64)
        raw /= np.abs(raw).max(axis=1, keepdims=True)
        units.append(raw / np.linalg.norm(raw, axis=1, keepdims=True))
    a, b = tile_links(units[0], units[-1], least, alone)
    ids, copies = np.concatenate(tile["ids"].to_list()), np.concatenate(tile["copies"].to_list())
    if len(tile) > 1:
        b = b + len(units[0])
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    root = local_components(len(ids), a, b)
    linked = links > 0
    return pd.DataFrame({"id": ids[linked], "root": ids[root[linked]], "links": links[linked].astype(np.int64)})


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and without null, infinite or undefined components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def linked_vectors(embeddings: DataFrame, least_cosine: float = 0.93, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors are linked when their labels are equal, their lengths too, and their cosine is at least ``least_cosine``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id reachable over links and
    ``kept`` marks that row. Null, zero, null-holding and non-finite vectors, rows without a label and rows without an
    id link with nothing. Rows that repeat an id count each. Other columns are ignored, an empty table gives no rows.
    """
    prepare_workers(embeddings.sparkSession)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<float>")
                             .alias("vector"), "label")
    usable = _usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull()
    rows = rows.withColumn("vector", F.when(usable, F.col("vector"))).withColumn(
        "part", F.xxhash64("label", F.size("vector")))
    classes = cut_lineage(rows.where("vector is not null").groupBy("part", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")))
    sizes = classes.groupBy("part").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    dealt = classes.join(sizes, "part").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    blocks = cut_lineage(dealt.groupBy("part", "block").applyInArrow(
        _block, "part long, blocks int, block int, ids array<long>, copies array<long>, vectors binary"))
    tiles = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = cut_lineage(tiles.groupBy("part", "low", "high").applyInPandas(
        lambda tile: _compare(tile, least_cosine), "id long, root long, links long"))
    groups = connected_components(found, "id", "root")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    judged = (classes.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("part", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "id").alias("component")))
    return rows.join(judged, ["part", "vector"], "left").select(
        F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"))
