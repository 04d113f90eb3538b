"""Bootstrap intervals for the loan book's measures: all resamples in one pass over the book.

A resample draws as many records as the book has, with replacement. How often it draws a record is multinomial, and a
multinomial draw can be split: first over blocks of records, then within each block. Every block works out its own share of
each resample by walking a binary tree over the blocks' sizes with seeds taken from the tree's nodes, so blocks need nothing
from each other and each resample still has exactly the size of the book. Within a block, the numbers of draws times the
records' rating flags, LGDs and EADs give weighted sums for all resamples in one matrix product.

Records are dealt to blocks and ordered by their content, and equal records are drawn together, so the result depends on the
seed and the data alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.ratings import SCALE, normalize_rating, scale_array
from riskloom.operators.credit import PERIODS
from riskloom.session import cut_lineage, ship_package

RESAMPLES = 1000
SEED = 42
LOW, HIGH = 0.025, 0.975
BLOCK_RECORDS = 2048

# Ratings off the scale, and none at all.
OFF_SCALE, UNRATED = len(SCALE), -1
# Weighted sums per period and rating: records coming from the rating, those of them that default, records holding it,
# those with an LGD, and the sums of LGD and EAD.
_COUNTS = ("came_from", "defaulted", "held", "n_lgd")
_SUMS = ("sum_lgd", "sum_ead")


def block_totals(starts: np.ndarray, block: int, resamples: int, seed: int) -> np.ndarray:
    """How many of each resample's draws fall into a block; ``starts`` are running sizes of the blocks from 0 on."""
    low, high = 0, len(starts) - 1
    draws = np.full(resamples, starts[-1])
    while high - low > 1:
        middle = (low + high) // 2
        share = (starts[middle] - starts[low]) / max(starts[high] - starts[low], 1)
        left = np.random.default_rng([seed, low, high]).binomial(draws, share)
        if block < middle:
            high, draws = middle, left
        else:
            low, draws = middle, draws - left
    return draws


def draw_counts(starts: np.ndarray, block: int, copies: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """How often each resample draws each distinct record of a block; the first row is the book itself."""
    totals = block_totals(starts, block, resamples, seed)
    draws = np.random.default_rng([seed, block]).multinomial(totals, copies / copies.sum())
    return np.concatenate([copies[None], draws]).astype(np.float64)


def _weighted_sums(records: pd.DataFrame, draws: np.ndarray, periods: int) -> np.ndarray:
    """Array of resamples x periods x ratings x sums."""
    ratings = np.arange(len(SCALE) + 1)
    out = np.zeros((len(draws), periods, len(ratings), len(_COUNTS) + len(_SUMS)))
    before = np.full(len(records), UNRATED)
    for period in range(periods):
        now = records[f"rating_{period + 1}"].to_numpy()
        lgd, ead = (records[f"{name}_{period + 1}"].to_numpy(np.float64) for name in ("lgd", "ead"))
        came, holds = before[:, None] == ratings, now[:, None] == ratings
        columns = [came & (now != UNRATED)[:, None], came & (now == OFF_SCALE - 1)[:, None], holds,
                   holds & ~np.isnan(lgd)[:, None], holds * np.nan_to_num(lgd)[:, None], holds * np.nan_to_num(ead)[:, None]]
        sums = draws @ np.concatenate(columns, axis=1).astype(np.float64)
        out[:, period] = sums.reshape(len(draws), len(columns), len(ratings)).transpose(0, 2, 1)
        before = now
    return out


def _resample(batches: Iterable[pa.RecordBatch], starts: np.ndarray, periods: int, resamples: int,
              seed: int) -> Iterator[pa.RecordBatch]:
    """One task's sums over all its blocks; holds one block at a time."""
    total, held = None, None

    def add(rows: pd.DataFrame) -> None:
        nonlocal total
        draws = draw_counts(starts, int(rows["block"].iloc[0]), rows["copies"].to_numpy(), resamples, seed)
        sums = _weighted_sums(rows, draws, periods)
        total = sums if total is None else total + sums

    for batch in batches:
        rows = batch.to_pandas()
        held = rows if held is None else pd.concat([held, rows], ignore_index=True)
        cuts = np.flatnonzero(np.diff(held["block"].to_numpy())) + 1
        for first, stop in zip([0, *cuts[:-1]], cuts):
            add(held.iloc[first:stop])
        held = held.iloc[cuts[-1]:] if len(cuts) else held
    if held is not None and len(held):
        add(held)
    if total is not None:
        places = np.indices(total.shape[:3]).reshape(3, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(places[0]), pa.array(places[1] + 1), pa.array(places[2]), *map(pa.array, total.reshape(-1, 6).T)],
            names=["resample", "period", "rating", *_COUNTS, *_SUMS])


def _measures(sums: pd.DataFrame) -> pd.DataFrame:
    """Portfolio PD, expected loss and cumulative PD of one resample for periods 2 and later."""
    sums = sums.sort_values(["period", "rating"])
    came_from, defaulted, held, n_lgd, sum_lgd, sum_ead = (
        sums[name].to_numpy(np.float64).reshape(-1, len(SCALE) + 1) for name in (*_COUNTS, *_SUMS))
    scale = slice(0, len(SCALE))
    chance = (defaulted / np.maximum(came_from, 1))[:, scale]
    share = (held / np.maximum(held.sum(axis=1, keepdims=True), 1))[:, scale]
    charged = chance.copy()
    charged[:, -1] = 1.0
    loss = charged * (sum_lgd / np.maximum(n_lgd, 1) / 100 * sum_ead)[:, scale]
    survival = np.cumprod(1 - chance[1:], axis=0)
    values = {"portfolio_pd": (share * chance).sum(axis=1)[1:], "expected_loss": loss.sum(axis=1)[1:],
              "cumulative_pd": (share[0] * (1 - survival)).sum(axis=1)}
    return pd.concat([pd.DataFrame({"resample": sums["resample"].iloc[0], "period": np.arange(2, len(value) + 2),
                                    "measure": name, "value": value}) for name, value in values.items()])


def risk_intervals(book: DataFrame, periods: int = PERIODS, resamples: int = RESAMPLES, seed: int = SEED) -> DataFrame:
    """``period, measure, value, low, high`` for ``portfolio_pd``, ``expected_loss`` and ``cumulative_pd``.

    ``value`` is the whole book's, ``low`` and ``high`` enclose 95 percent of the resamples' values. Repeated rows are
    separate records. Null and NaN LGDs and EADs are left out; an empty book gives no rows.
    """
    ship_package(book.sparkSession)
    columns = []
    for t in range(1, periods + 1):
        rating = normalize_rating(F.col(f"rating_{t}"))
        place = F.array_position(scale_array(), rating).cast("int")
        columns += [F.when(rating.isNull(), UNRATED).when(place > 0, place - 1).otherwise(OFF_SCALE).alias(f"rating_{t}"),
                    F.nanvl(f"lgd_pct_{t}", F.lit(None).cast("double")).alias(f"lgd_{t}"),
                    F.nanvl(f"ead_{t}", F.lit(None).cast("double")).alias(f"ead_{t}")]
    records = book.select(*columns)
    distinct = cut_lineage(records.groupBy(*records.columns).agg(F.count("*").alias("copies"))
                           .withColumn("content", F.xxhash64(*records.columns)))
    blocks = max(1, -(-distinct.count() // BLOCK_RECORDS))
    distinct = distinct.withColumn("block", F.pmod("content", F.lit(blocks)))
    # Eight bytes for each block of records reach the driver and the tasks.
    sizes = {row["block"]: row["records"] for row in distinct.groupBy("block").agg(F.sum("copies").alias("records")).collect()}
    starts = np.cumsum([0] + [sizes.get(block, 0) for block in range(blocks)])
    sums = (distinct.repartition("block").sortWithinPartitions("block", "content", *records.columns)
            .mapInArrow(lambda batches: _resample(batches, starts, periods, resamples, seed),
                        "resample int, period int, rating int, " + ", ".join(f"{name} double" for name in (*_COUNTS, *_SUMS))))
    # Decimal sums don't depend on the order in which tasks end.
    merged = sums.groupBy("resample", "period", "rating").agg(
        *[F.sum(F.col(name).cast("decimal(38, 9)")).cast("double").alias(name) for name in (*_COUNTS, *_SUMS)])
    values = merged.groupBy("resample").applyInPandas(_measures, "resample int, period int, measure string, value double")
    drawn = F.when(F.col("resample") > 0, F.col("value"))
    return values.groupBy("period", "measure").agg(
        F.max(F.when(F.col("resample") == 0, F.col("value"))).alias("value"), F.percentile(drawn, F.lit(LOW)).alias("low"),
        F.percentile(drawn, F.lit(HIGH)).alias("high"))
